"""KPI requests answered as a stream against static warehouse tables.

The per-merchant suffix totals and the known merchant ids are computed once and
kept; each micro-batch of requests is answered from them and written to its own
partition (``batch_id=N``) with an overwrite, so a replayed batch never answers
a request twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.operators import kpi
from tallyhouse.streaming.payments import file_stream

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("route", T.StringType()),
        T.StructField("merchant_id", T.StringType()),
    ]
)
ANSWER_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("as_of", T.DateType()),
        T.StructField("found", T.BooleanType()),
        T.StructField("kpi", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def request_stream(spark: SparkSession, folder: str, pattern: str = "kpi_requests*.parquet", **batches: int) -> DataFrame:
    """The KPI requests of ``folder`` as a stream. Every micro-batch goes through all merchants' totals once."""
    return file_stream(spark, REQUEST_SCHEMA, f"{folder.rstrip('/')}/{pattern}", **batches)


def run_request_stream(
    spark: SparkSession, stream: DataFrame, facts: DataFrame, dim: DataFrame, statuses: DataFrame, out: str, checkpoint: str
) -> None:
    """Answer every available request once; answers land under ``out``."""
    suffix, known = kpi.answer_tables(facts, dim, statuses)
    suffix, known = suffix.persist(), known.persist()

    def answer(batch: DataFrame, batch_id: int) -> None:
        answers = kpi.answer_with(batch, suffix, known).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        answers.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(out)

    query = (
        stream.writeStream.foreachBatch(answer)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    suffix.unpersist()
    known.unpersist()


def answers(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(ANSWER_SCHEMA).parquet(out).drop("batch_id")
