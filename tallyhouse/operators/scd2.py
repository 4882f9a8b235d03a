"""The type-2 merchant dimension: snapshots in, non-overlapping versions out.

A version is valid on the closed interval ``[from_date, to_date]``; the current
one ends on 2999-12-31. Staged snapshots are reduced to one per merchant and day
(the greatest attributes win), repeats of the previous state are dropped (A, B, A
gives three versions) and each remaining snapshot becomes a version that ends the
day before the next one starts. Attributes compare null-safely and exactly.

Every step is a per-merchant aggregate or window, so the work is partitioned by
merchant; one merchant has at most one snapshot per day, which bounds a window
partition by the number of days, whatever the data volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import attrs_differ, attrs_struct, is_placeholder, open_end, row_fingerprint
from tallyhouse.operators.keys import max_key, number_rows
from tallyhouse.operators.validation import valid_snapshots
from tallyhouse.schema import MERCHANT_ATTRS, MERCHANT_COLUMNS, MERCHANT_DIM_COLUMNS



def _attrs_desc() -> list:
    """Attributes descending with nulls last: the tie order of same-day snapshots."""
    return [F.col(n).desc_nulls_last() for n in MERCHANT_ATTRS]

VERSION_COLUMNS = ("merchant_pk", "merchant_id", *MERCHANT_ATTRS, "from_date", "to_date")


def dated_snapshots(snapshots: DataFrame) -> DataFrame:
    """Snapshots with a merchant id and a date: the ones that can be placed in time."""
    return snapshots.where(F.col("merchant_id").isNotNull() & F.col("ingestion_date").isNotNull())


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Each merchant's newest snapshot and its number of dated rows.

    A struct maximum orders by date, then by the attributes with nulls lowest, so
    the greatest attributes win a same-day tie. One partially aggregated shuffle.
    """
    return (
        dated_snapshots(snapshots)
        .groupBy("merchant_id")
        .agg(
            F.max(F.struct("ingestion_date", *MERCHANT_ATTRS)).alias("s"),
            F.count(F.lit(1)).alias("snapshot_count"),
        )
        .select("merchant_id", *[F.col(f"s.{n}").alias(n) for n in MERCHANT_ATTRS], "s.ingestion_date", "snapshot_count")
    )


def snapshot_rank(snapshots: DataFrame) -> DataFrame:
    """Number each merchant's dated snapshots from 1, newest first."""
    w = Window.partitionBy("merchant_id").orderBy(F.col("ingestion_date").desc(), *_attrs_desc())
    return dated_snapshots(snapshots).select(*MERCHANT_COLUMNS, F.row_number().over(w).alias("rn"))


def fingerprints(snapshots: DataFrame) -> DataFrame:
    """Change-detection fingerprint of every snapshot, null when an attribute is null."""
    return snapshots.select("merchant_id", "ingestion_date", row_fingerprint().alias("details"))


def reduce_snapshots(snapshots: DataFrame) -> DataFrame:
    """One valid snapshot per (merchant_id, ingestion_date), greatest attributes first."""
    return (
        valid_snapshots(snapshots)
        .groupBy("merchant_id", "ingestion_date")
        .agg(F.max(attrs_struct()).alias("a"))
        .select("merchant_id", "ingestion_date", *[F.col(f"a.{n}").alias(n) for n in MERCHANT_ATTRS])
    )


def _drop_repeats(seq: DataFrame, keep_first: F.Column | None = None) -> DataFrame:
    """Drop rows whose attributes equal the previous row's, per merchant by date."""
    w = Window.partitionBy("merchant_id").orderBy("d")
    prev = F.lag(attrs_struct()).over(w)
    keep = prev.isNull() | ~attrs_struct().eqNullSafe(prev)
    if keep_first is not None:
        keep = keep | keep_first
    return seq.withColumn("_keep", keep).where("_keep").drop("_keep")


def _close_intervals(seq: DataFrame) -> DataFrame:
    """``next_from``: the start of the following row of the same merchant."""
    w = Window.partitionBy("merchant_id").orderBy("d")
    return seq.withColumn("next_from", F.lead("d").over(w))


def versions_from_snapshots(reduced: DataFrame) -> DataFrame:
    """Chain reduced snapshots into versions: (merchant_id, attrs, from_date, to_date)."""
    seq = _close_intervals(_drop_repeats(reduced.withColumnRenamed("ingestion_date", "d")))
    return seq.select(
        "merchant_id",
        *MERCHANT_ATTRS,
        F.col("d").alias("from_date"),
        F.coalesce(F.date_sub("next_from", 1), open_end()).alias("to_date"),
    )


def merge_snapshots(snapshots: DataFrame) -> DataFrame:
    """The merchant history from snapshots alone, keys from 1 by (merchant_id, from_date)."""
    chained = versions_from_snapshots(reduce_snapshots(snapshots))
    return number_rows(chained, ["merchant_id", "from_date"], 0, "merchant_pk").select(*VERSION_COLUMNS)


def newest_versions(dim: DataFrame) -> DataFrame:
    """Each merchant's newest version: largest from_date, then largest key."""
    return (
        dim.groupBy("merchant_id")
        .agg(F.max(F.struct("from_date", "merchant_pk", "to_date", *MERCHANT_ATTRS)).alias("n"))
        .select(
            "merchant_id",
            F.col("n.merchant_pk").alias("n_pk"),
            F.col("n.from_date").alias("n_from"),
            F.col("n.to_date").alias("n_to"),
            *[F.col(f"n.{a}").alias(f"n_{a}") for a in MERCHANT_ATTRS],
        )
    )


def changed_merchants(dim: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Known merchants with a valid snapshot, on or after the newest version's start,
    that differs from that version; the earliest such date and whether it is a
    same-day correction."""
    newest = newest_versions(dim)
    differing = (
        valid_snapshots(snapshots)
        .join(newest, "merchant_id")
        .where((F.col("ingestion_date") >= F.col("n_from")) & attrs_differ("", "n_"))
    )
    return differing.groupBy("merchant_id", "n_pk", "n_from").agg(F.min("ingestion_date").alias("first_change_date")).select(
        "merchant_id",
        F.col("n_pk").alias("newest_pk"),
        "first_change_date",
        (F.col("first_change_date") == F.col("n_from")).alias("same_day_correction"),
    )


def new_merchants(dim: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Merchants of valid snapshots with no version yet (placeholders count as versions)."""
    known = dim.select("merchant_id").distinct()
    return (
        valid_snapshots(snapshots)
        .join(known, "merchant_id", "left_anti")
        .groupBy("merchant_id")
        .agg(
            F.min("ingestion_date").alias("first_ingestion_date"),
            F.count_distinct(F.struct("ingestion_date", *MERCHANT_ATTRS)).alias("distinct_snapshots"),
        )
    )


def merge_incremental(
    dim: DataFrame,
    snapshots: DataFrame,
    run_ts: dt.datetime,
    key_order: tuple[str, ...] = ("merchant_id", "from_date"),
) -> DataFrame:
    """Merge staged snapshots into an existing dimension; returns the whole dimension.

    Per known merchant the newest version N is the anchor: snapshots dated before
    it are ignored, one dated on its start corrects it in place (same key), and
    later ones that change something become new versions, N closing the day before
    the first. Unknown merchants get their chained history. New keys continue after
    the largest existing key in ``key_order`` (by default (merchant_id, from_date));
    every other row is left exactly as it was. ``data_modified`` is stamped on closed or corrected rows,
    both audit times on added rows.

    The result carries ``_change`` ('closed', 'corrected', 'added' or null) so that
    callers can report what moved.
    """
    run_ts_col = F.lit(run_ts).cast("timestamp_ntz")
    dim = dim.select(*MERCHANT_DIM_COLUMNS)
    reduced = reduce_snapshots(snapshots)
    newest = newest_versions(dim)

    known = reduced.join(newest, "merchant_id").where(F.col("ingestion_date") >= F.col("n_from"))
    same_day = known.where(F.col("ingestion_date") == F.col("n_from")).select(
        "merchant_id", F.lit(True).alias("has_same_day"), *[F.col(a).alias(f"c_{a}") for a in MERCHANT_ATTRS]
    )
    later = known.where(F.col("ingestion_date") > F.col("n_from")).select(
        "merchant_id",
        F.col("ingestion_date").alias("d"),
        *MERCHANT_ATTRS,
        F.lit(True).alias("is_added"),
        F.lit(None).cast("bigint").alias("n_pk"),
    )
    anchors = (
        newest.join(known.select("merchant_id").distinct(), "merchant_id", "left_semi")
        .join(same_day, "merchant_id", "left")
        .select(
            "merchant_id",
            F.col("n_from").alias("d"),
            *[F.when(F.col("has_same_day"), F.col(f"c_{a}")).otherwise(F.col(f"n_{a}")).alias(a) for a in MERCHANT_ATTRS],
            F.lit(False).alias("is_added"),
            "n_pk",
        )
    )
    seq = _close_intervals(_drop_repeats(anchors.unionByName(later), keep_first=~F.col("is_added")))

    added_known = seq.where(F.col("is_added")).select(
        "merchant_id",
        *MERCHANT_ATTRS,
        F.col("d").alias("from_date"),
        F.coalesce(F.date_sub("next_from", 1), open_end()).alias("to_date"),
    )
    anchor_updates = seq.where(~F.col("is_added")).select(
        F.col("n_pk").alias("merchant_pk"),
        F.lit(True).alias("_anchor"),
        *[F.col(a).alias(f"u_{a}") for a in MERCHANT_ATTRS],
        F.date_sub("next_from", 1).alias("u_to"),
    )

    unknown = reduced.join(dim.select("merchant_id").distinct(), "merchant_id", "left_anti")
    added = added_known.unionByName(versions_from_snapshots(unknown))
    added = number_rows(added, list(key_order), max_key(dim, "merchant_pk"), "merchant_pk").select(
        *VERSION_COLUMNS,
        run_ts_col.alias("date_created"),
        run_ts_col.alias("data_modified"),
        F.lit("added").alias("_change"),
    )

    existing = dim.join(anchor_updates, "merchant_pk", "left")
    anchored = F.coalesce(F.col("_anchor"), F.lit(False))
    new_attrs = {a: F.when(anchored, F.col(f"u_{a}")).otherwise(F.col(a)) for a in MERCHANT_ATTRS}
    new_to = F.coalesce(F.col("u_to"), F.col("to_date"))
    attrs_changed = ~F.struct(*[new_attrs[a].alias(a) for a in MERCHANT_ATTRS]).eqNullSafe(attrs_struct())
    to_changed = new_to != F.col("to_date")
    existing = existing.select(
        "merchant_pk",
        "merchant_id",
        *[new_attrs[a].alias(a) for a in MERCHANT_ATTRS],
        "from_date",
        new_to.alias("to_date"),
        "date_created",
        F.when(attrs_changed | to_changed, run_ts_col).otherwise(F.col("data_modified")).alias("data_modified"),
        F.when(attrs_changed, F.lit("corrected")).when(to_changed, F.lit("closed")).alias("_change"),
    )
    return existing.unionByName(added)


def one_day_changes(dim: DataFrame, snapshots: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The versions that one day's ``snapshots``, one per merchant, add or change; those of other merchants aren't touched.

    ``dim`` may hold a version several times, with a ``step`` that tells which values are current. A snapshot dated
    on the newest version's start corrects it, and a later one that differs closes it and opens the next, which has
    no key yet.
    """
    version_of = F.struct("from_date", "merchant_pk", "step", "to_date", *MERCHANT_ATTRS, "date_created", "data_modified")
    # Only versions of merchants sent that day are shuffled, not the dimension.
    known = dim.join(snapshots.select("merchant_id"), "merchant_id", "left_semi")
    newest = known.groupBy("merchant_id").agg(F.max(version_of).alias("n"))
    sent = snapshots.select("merchant_id", F.struct("ingestion_date", *MERCHANT_ATTRS).alias("s")).join(newest, "merchant_id", "left")
    start, first, last_day = F.col("s.ingestion_date"), F.col("n.from_date"), F.date_sub("s.ingestion_date", 1)
    changing = sent.where(F.col("n").isNull() | (attrs_differ("s.", "n.") & (start >= first)))
    now = F.lit(run_ts).cast("timestamp_ntz")

    def version(key, attrs: str, start, end, created):
        values = [key, F.col("merchant_id"), *[F.col(f"{attrs}{a}") for a in MERCHANT_ATTRS], start, end, created, now]
        return F.struct(*[v.alias(name) for name, v in zip(MERCHANT_DIM_COLUMNS, values, strict=True)])

    corrected = version(F.col("n.merchant_pk"), "s.", first, F.col("n.to_date"), F.col("n.date_created"))
    closed = version(F.col("n.merchant_pk"), "n.", first, last_day, F.col("n.date_created"))
    added = version(F.lit(None).cast("bigint"), "s.", start, open_end(), now)
    both = F.array_compact(F.array(F.when(F.col("n.to_date") != last_day, closed), added))
    return changing.select(F.inline(F.when(start == first, F.array(corrected)).otherwise(both)))


def with_changes(dim: DataFrame, changes: DataFrame) -> DataFrame:
    """The dimension with each version as its latest change left it.

    New versions get the keys after the largest one, by the day that added them and by merchant.
    """
    columns = [c for c in MERCHANT_DIM_COLUMNS if c not in ("merchant_pk", "merchant_id", "from_date")]
    latest = changes.groupBy("merchant_pk", "merchant_id", "from_date").agg(F.max_by(F.struct(*columns), "step").alias("v"))
    latest = latest.select("merchant_pk", "merchant_id", "from_date", "v.*")
    changed, added = latest.where("merchant_pk IS NOT NULL"), latest.where("merchant_pk IS NULL").drop("merchant_pk")
    numbered = number_rows(added, ["from_date", "merchant_id"], max_key(dim, "merchant_pk"), "merchant_pk")
    return dim.join(changed, "merchant_pk", "left_anti").select(*MERCHANT_DIM_COLUMNS).unionByName(changed).unionByName(numbered)


def closed_versions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Existing versions whose end or attributes changed in a merge."""
    a = after.select(
        "merchant_pk",
        F.col("to_date").alias("new_to_date"),
        *[F.col(x).alias(f"new_{x}") for x in MERCHANT_ATTRS],
    )
    joined = before.join(a, "merchant_pk")
    corrected = attrs_differ("", "new_")
    return joined.where(corrected | (F.col("to_date") != F.col("new_to_date"))).select(
        "merchant_pk", "merchant_id", F.col("to_date").alias("old_to_date"), "new_to_date", corrected.alias("corrected")
    )


def change_history(dim: DataFrame) -> DataFrame:
    """Per merchant: version counts, first start, open versions, and how often each
    attribute changed between consecutive real versions."""
    placeholder = is_placeholder()
    w = Window.partitionBy("merchant_id").orderBy("from_date", "merchant_pk")
    real = dim.where(~placeholder)
    changes = real.select(
        "merchant_id",
        *[
            F.coalesce(~F.col(a).eqNullSafe(F.lag(a).over(w)) & F.lag(F.lit(True)).over(w), F.lit(False))
            .cast("int")
            .alias(f"{a}_chg")
            for a in MERCHANT_ATTRS
        ],
    ).groupBy("merchant_id").agg(
        F.sum("merchant_name_chg").alias("name_changes"),
        F.sum("address_chg").alias("address_changes"),
        F.sum("phone_number_chg").alias("phone_changes"),
        F.sum("email_chg").alias("email_changes"),
    )
    totals = dim.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(~placeholder).alias("real_versions"),
        F.min("from_date").alias("first_from_date"),
        F.count_if(F.col("to_date") == open_end()).alias("open_versions"),
        F.max(placeholder).alias("has_placeholder"),
    )
    zero = F.lit(0).cast("bigint")
    return totals.join(changes, "merchant_id", "left").select(
        "merchant_id",
        "versions",
        "real_versions",
        "first_from_date",
        "open_versions",
        *[F.coalesce(F.col(x).cast("bigint"), zero).alias(x) for x in ("name_changes", "address_changes", "phone_changes", "email_changes")],
        "has_placeholder",
    )


def lookup_latest(dim: DataFrame) -> DataFrame:
    """One row per merchant: largest to_date, then from_date, then key."""
    s = dim.groupBy("merchant_id").agg(
        F.max(F.struct("to_date", "from_date", "merchant_pk", *MERCHANT_ATTRS)).alias("s")
    )
    return s.select(
        "merchant_id",
        F.col("s.merchant_pk").alias("merchant_pk"),
        *[F.col(f"s.{a}").alias(a) for a in MERCHANT_ATTRS],
        F.col("s.from_date").alias("from_date"),
        F.col("s.to_date").alias("to_date"),
    )


def as_of_view(dim: DataFrame, on_day: dt.date) -> DataFrame:
    """Every merchant as it was on ``on_day``: the covering version with the largest
    from_date, then the largest key."""
    d = F.lit(on_day)
    s = (
        dim.where((F.col("from_date") <= d) & (F.col("to_date") >= d))
        .groupBy("merchant_id")
        .agg(F.max(F.struct("from_date", "merchant_pk", *MERCHANT_ATTRS)).alias("s"))
    )
    return s.select(
        "merchant_id",
        F.col("s.merchant_pk").alias("merchant_pk"),
        *[F.col(f"s.{a}").alias(a) for a in MERCHANT_ATTRS],
        is_placeholder("s.").alias("is_placeholder"),
    )
