"""Records of large CSV files whose quoted fields may hold line breaks.

A line break belongs to a field where an odd number of quotes stands before it, a doubled quote
counting as two. So lines are cut into blocks, the quotes of each block are counted, and the sums
carry from block to block whether it begins inside a field. Every block then finds its own records.
One file of any size is read by many tasks; only a few numbers per block meet in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Lines that one task goes through in order.
BLOCK_LINES = 200_000


def numbered_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``(file_name, line_no, line)`` of text files, lines numbered from 1 within each file.

    Spark reads a large file in splits; each split numbers its own lines, and the line counts of those
    before it in the file are added.
    """
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.regexp_replace("value", "\r$", "").alias("line"),
    )
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = lines.groupBy("file", "block").count().select(
        "file", "block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")
    )
    own = F.row_number().over(Window.partitionBy("file", "block").orderBy("place"))
    return lines.withColumn("own", own).join(offsets, ["file", "block"]).select(
        F.regexp_extract("file", r"([^/]*)$", 1).alias("file_name"), (F.col("before") + F.col("own")).alias("line_no"), "line"
    )


def csv_records(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """The records of ``lines(file_name, line_no, line)``, each under the number of its first line.

    Line numbers ascend within a file and may have gaps. The lines of a record are joined by line
    breaks; a record on one line, the usual case, is passed on where it is.
    """
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    counted = lines.select(
        "file_name", "line_no", "line", F.floor(F.col("line_no") / block_lines).alias("block"), quotes.alias("quotes")
    )
    in_block = Window.partitionBy("file_name", "block").orderBy("line_no")
    so_far = F.sum("quotes").over(in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    odd_before = (so_far - F.col("quotes")) % 2

    # The last record start of a block, if it begins outside a field (even) and inside one (odd).
    blocks = (
        counted.withColumn("odd_before", odd_before)
        .groupBy("file_name", "block")
        .agg(
            F.sum("quotes").alias("quotes"),
            F.max(F.when(F.col("odd_before") == 0, F.col("line_no"))).alias("even_start"),
            F.max(F.when(F.col("odd_before") == 1, F.col("line_no"))).alias("odd_start"),
        )
    )
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2
    blocks = blocks.withColumn("inside", inside).withColumn(
        "last_start", F.when(F.col("inside") == 0, F.col("even_start")).otherwise(F.col("odd_start"))
    )
    blocks = blocks.select(
        "file_name", "block", "inside", F.last("last_start", ignorenulls=True).over(earlier).alias("open_start")
    )

    starts = F.col("odd_before") == F.col("inside")
    placed = counted.withColumn("odd_before", odd_before).join(blocks, ["file_name", "block"]).withColumn("starts", starts)
    whole = placed.where(F.col("starts") & (F.col("quotes") % 2 == 0)).select("file_name", "line_no", "line")
    start = F.last(F.when(F.col("starts"), F.col("line_no")), ignorenulls=True).over(in_block)
    parts = (
        placed.withColumn("start", F.coalesce(start, "open_start"))
        .where(~F.col("starts") | (F.col("quotes") % 2 == 1))
        .groupBy("file_name", "start")
        .agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("parts"))
    )
    joined = F.array_join(F.transform("parts", lambda part: part["line"]), "\n")
    return whole.unionByName(parts.select("file_name", F.col("start").alias("line_no"), joined.alias("line")))
