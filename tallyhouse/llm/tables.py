"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import fresh_dir


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    Later reads neither repeat its work nor depend on executors that made it.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def rows_at_once(spark: SparkSession, rows: int) -> Iterator[None]:
    """Plans that run inside hand Python so many rows at a time, which bounds what long texts take of its memory."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(rows))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def packed(df: DataFrame) -> DataFrame:
    """The rows of ``df`` as one struct column ``row``, so that no added column can clash with theirs."""
    return df.select(F.struct("*").alias("row"))


def unpacked(df: DataFrame, columns: list[str], **added: Column) -> DataFrame:
    """The inverse of :func:`packed`: ``columns`` of ``row``, then ``added``, which replaces columns of the same name."""
    kept = [F.col("row")[c].alias(c) if c not in added else added.pop(c).alias(c) for c in columns]
    return df.select(*kept, *[value.alias(name) for name, value in added.items()])
