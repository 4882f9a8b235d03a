"""Raw CSV feed lines to typed staging rows, with every refused line kept.

Files are comma separated with one header line; columns bind by position.
Fields may be enclosed in double quotes, a quote inside being doubled. Unquoted
``NULL``, an empty field and ``""`` are null; the text ``null`` stays text.
Number and date fields ignore blanks around an unquoted value; text fields keep
their blanks and case. Dates come in five accepted forms.

Tokenising, unquoting, typing and rule checks are built-in Spark expressions,
so parsing runs inside whole-stage code generation on every executor. A line is
either staged or refused with the sorted list of its reasons, never both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import parse_feed_date
from tallyhouse.session import cut_lineage
from tallyhouse.sources.csv_records import csv_records, numbered_lines
from tallyhouse.schema import (
    MERCHANT_COLUMNS,
    MERCHANT_MAX_LENGTH,
    MERCHANT_REQUIRED,
    MONEY,
    PAYMENT_COLUMNS,
    PAYMENT_MAX_LENGTH,
    PAYMENT_REQUIRED,
)

# A field after its comma: quoted up to a quote before a comma or the end, else up to the next
# comma. Possessive repeats never go back, so long fields neither slow the match nor exhaust the stack.
FIELD = ',("[^"]*+(?:""[^"]*+)*+"(?=,|$)|[^,]*+)'
INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

PAYMENT_KINDS = {
    "payment_id": "integer",
    "merchant_id": "text",
    "payment_amount": "decimal",
    "payment_method": "text",
    "status": "text",
    "payment_date": "date",
    "customer_id": "text",
    "ingestion_date": "date",
}
MERCHANT_KINDS = {c: ("date" if c == "ingestion_date" else "text") for c in MERCHANT_COLUMNS}


def read_feed_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The records of CSV files as (file_name, line_no, line), each under the number of its first line.

    A large file is read by many tasks, also where quoted fields hold line breaks.
    """
    return csv_records(numbered_lines(spark, paths))


def _field(fields: Column, i: int) -> Column:
    return F.get(fields, i)


def _is_quoted(raw: Column) -> Column:
    return (F.length(raw) >= 2) & raw.startswith('"') & raw.endswith('"')


def _unquoted(raw: Column) -> Column:
    return F.regexp_replace(F.substring(raw, F.lit(2), F.length(raw) - 2), '""', '"')


def field_text(raw: Column, trim_blanks: bool) -> Column:
    """The field's value as text, or null for NULL, empty and ``""``."""
    bare = F.trim(raw) if trim_blanks else raw
    quoted_value = _unquoted(bare)
    return (
        F.when(raw.isNull(), F.lit(None))
        .when(_is_quoted(bare), F.when(quoted_value == "", F.lit(None)).otherwise(quoted_value))
        .when(bare.isin("NULL", ""), F.lit(None))
        .otherwise(bare)
    )


def _parse(lines: DataFrame, kinds: dict[str, str], required, max_length) -> DataFrame:
    """Tokenise and type feed lines; adds the typed columns and ``reasons``."""
    n = len(kinds)
    tok = lines.withColumn("_f", F.regexp_extract_all(F.concat(F.lit(","), F.col("line")), F.lit(FIELD), 1))
    texts = {c: field_text(_field(F.col("_f"), i), kinds[c] != "text") for i, c in enumerate(kinds)}
    tok = tok.select("*", *[texts[c].alias(f"_t_{c}") for c in kinds])
    typed, bad_number, overflow, bad_date = {}, [], [], []
    for c, kind in kinds.items():
        t = F.col(f"_t_{c}")
        if kind == "integer":
            ok = t.rlike(INTEGER_TEXT)
            typed[c] = F.when(ok, F.expr(f"try_cast(`_t_{c}` as bigint)"))
            bad_number.append(t.isNotNull() & (~ok | typed[c].isNull()))
        elif kind == "decimal":
            ok = t.rlike(DECIMAL_TEXT)
            typed[c] = F.when(ok, F.expr(f"try_cast(`_t_{c}` as {MONEY.simpleString()})"))
            bad_number.append(t.isNotNull() & ~ok)
            overflow.append(t.isNotNull() & ok & typed[c].isNull())
        elif kind == "date":
            typed[c] = parse_feed_date(t)
            bad_date.append(t.isNotNull() & typed[c].isNull())
        else:
            typed[c] = t
    missing = [F.col(f"_t_{c}").isNull() for c in required]
    too_long = [F.coalesce(F.char_length(F.col(f"_t_{c}")) > F.lit(limit), F.lit(False)) for c, limit in max_length.items()]

    def any_of(conds):
        out = F.lit(False)
        for cond in conds:
            out = out | cond
        return out

    field_count = F.size("_f") != F.lit(n)
    reasons = F.when(field_count, F.array(F.lit("field_count"))).otherwise(
        F.array_sort(
            F.array_compact(
                F.array(
                    F.when(any_of(bad_number), F.lit("bad_number")),
                    F.when(any_of(overflow), F.lit("amount_overflow")),
                    F.when(any_of(bad_date), F.lit("bad_date")),
                    F.when(any_of(missing), F.lit("missing_required")),
                    F.when(any_of(too_long), F.lit("too_long")),
                )
            )
        )
    )
    return tok.select(
        "file_name", "line_no", "line", *[typed[c].alias(c) for c in kinds], reasons.alias("reasons")
    )


def data_lines(lines: DataFrame, prefix: str) -> DataFrame:
    """Data lines of the files starting with ``prefix``: header and empty lines skipped."""
    return lines.where(F.col("file_name").startswith(prefix) & (F.col("line_no") > 1) & (F.col("line") != ""))


def parse_payment_lines(lines: DataFrame) -> DataFrame:
    """Parsed payment lines (all of them) with ``reasons``, empty when the line is good."""
    return _parse(data_lines(lines, "payments"), PAYMENT_KINDS, PAYMENT_REQUIRED, PAYMENT_MAX_LENGTH)


def parse_merchant_lines(lines: DataFrame) -> DataFrame:
    """Parsed merchant lines (all of them) with ``reasons``, empty when the line is good."""
    return _parse(data_lines(lines, "merchants"), MERCHANT_KINDS, MERCHANT_REQUIRED, MERCHANT_MAX_LENGTH)


def staged_rows(parsed: DataFrame, columns) -> DataFrame:
    return parsed.where(F.size("reasons") == 0).select("file_name", "line_no", *columns)


def refused_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.size("reasons") > 0).select("file_name", "line_no", "line", "reasons")


def stage_payments(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good typed payment rows, refused payment lines).

    Lines are parsed once and materialised; both outputs are filters of that.
    Filtering the unmaterialised parse would let the optimiser push the filter on
    ``reasons`` below the projection and evaluate the tokeniser once per use.
    """
    parsed = cut_lineage(parse_payment_lines(lines))
    return staged_rows(parsed, PAYMENT_COLUMNS), refused_lines(parsed)


def stage_merchants(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good typed merchant rows, refused merchant lines); see :func:`stage_payments`."""
    parsed = cut_lineage(parse_merchant_lines(lines))
    return staged_rows(parsed, MERCHANT_COLUMNS), refused_lines(parsed)
