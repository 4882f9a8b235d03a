"""Merchant dimension jobs: snapshot views, change detection, type-2 merges and
dimension reports over a data folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import scd2
from tallyhouse.plans.sql_rules import ATTRS, VALID_SNAPSHOT
from tallyhouse.sources import tables as t

DEFAULT_RUN_TS = dt.datetime(2024, 4, 5)
AS_OF_VIEW_DAY = dt.date(2024, 2, 15)


def latest_merchant_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Each merchant's newest staged snapshot and its snapshot count."""
    return scd2.latest_snapshot(t.snapshots(spark, root))


def merchant_snapshot_rank(spark: SparkSession, root: str) -> DataFrame:
    """Each merchant's staged snapshots numbered newest first."""
    return scd2.snapshot_rank(t.snapshots(spark, root))


def merchant_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """The change-detection fingerprint of every staged snapshot."""
    return scd2.fingerprints(t.snapshots(spark, root))


def new_merchants(spark: SparkSession, root: str) -> DataFrame:
    """Staged merchants with no version in the dimension yet."""
    return scd2.new_merchants(t.versions(spark, root), t.snapshots(spark, root))


def changed_merchants(spark: SparkSession, root: str) -> DataFrame:
    """Known merchants whose staged snapshots differ from their newest version."""
    return scd2.changed_merchants(t.versions(spark, root), t.snapshots(spark, root))


def scd2_merge_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The type-2 merchant history built from staged snapshots alone."""
    return scd2.merge_snapshots(t.snapshots(spark, root))


def scd2_merge_incremental(spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The merchant dimension after merging the staged snapshots into it."""
    merged = scd2.merge_incremental(t.versions(spark, root), t.snapshots(spark, root), run_ts)
    return merged.select(*scd2.VERSION_COLUMNS)


def scd2_close_versions(spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Existing versions whose end or attributes the merge changes."""
    before = t.versions(spark, root)
    after = scd2.merge_incremental(before, t.snapshots(spark, root), run_ts)
    return scd2.closed_versions(before, after)


def merchant_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Per merchant: versions, attribute changes and placeholder origin."""
    return scd2.change_history(t.versions(spark, root))


def merchant_lookup_latest(spark: SparkSession, root: str) -> DataFrame:
    """One dimension row per merchant: its newest version."""
    return scd2.lookup_latest(t.versions(spark, root))


def merchant_as_of_view(spark: SparkSession, root: str, day: dt.date = AS_OF_VIEW_DAY) -> DataFrame:
    """Every merchant as it was on ``day``."""
    return scd2.as_of_view(t.versions(spark, root), day)


# ---------------------------------------------------------------------------
# Oracle SQL over the tables registered as views under their names.

_ATTR_DESC = "merchant_name DESC NULLS LAST, address DESC NULLS LAST, phone_number DESC NULLS LAST, email DESC NULLS LAST"
_DIFFERS = " OR ".join(f"s.{a} IS DISTINCT FROM n.{a}" for a in ATTRS.split(", "))

LATEST_MERCHANT_SNAPSHOT_SQL = f"""
SELECT merchant_id, {ATTRS}, ingestion_date, snapshot_count FROM (
  SELECT *, row_number() OVER (PARTITION BY merchant_id ORDER BY ingestion_date DESC, {_ATTR_DESC}) AS rn,
         count(*) OVER (PARTITION BY merchant_id) AS snapshot_count
  FROM merchant_snapshots WHERE merchant_id IS NOT NULL AND ingestion_date IS NOT NULL)
WHERE rn = 1
"""

MERCHANT_SNAPSHOT_RANK_SQL = f"""
SELECT merchant_id, {ATTRS}, ingestion_date,
       CAST(row_number() OVER (PARTITION BY merchant_id ORDER BY ingestion_date DESC, {_ATTR_DESC}) AS INTEGER) AS rn
FROM merchant_snapshots WHERE merchant_id IS NOT NULL AND ingestion_date IS NOT NULL
"""

MERCHANT_FINGERPRINTS_SQL = """
SELECT merchant_id, ingestion_date,
       md5('(' || merchant_name || ',|,' || address || ',|,' || phone_number || ',|,' || email || ')') AS details
FROM merchant_snapshots
"""

NEW_MERCHANTS_SQL = f"""
SELECT merchant_id, min(ingestion_date) AS first_ingestion_date,
       count(DISTINCT (ingestion_date, {ATTRS})) AS distinct_snapshots
FROM merchant_snapshots
WHERE {VALID_SNAPSHOT} AND merchant_id NOT IN (SELECT merchant_id FROM merchant_versions)
GROUP BY merchant_id
"""

_NEWEST = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY merchant_id
              ORDER BY from_date DESC, merchant_pk DESC) AS rn FROM merchant_versions) WHERE rn = 1)"""

CHANGED_MERCHANTS_SQL = f"""
SELECT n.merchant_id, n.merchant_pk AS newest_pk, min(s.ingestion_date) AS first_change_date,
       min(s.ingestion_date) = n.from_date AS same_day_correction
FROM {_NEWEST} n JOIN (SELECT * FROM merchant_snapshots WHERE {VALID_SNAPSHOT}) s
  ON s.merchant_id = n.merchant_id AND s.ingestion_date >= n.from_date
WHERE {_DIFFERS}
GROUP BY n.merchant_id, n.merchant_pk, n.from_date
"""

_REDUCED = f"""(SELECT merchant_id, ingestion_date, {ATTRS} FROM (
   SELECT *, row_number() OVER (PARTITION BY merchant_id, ingestion_date ORDER BY {_ATTR_DESC}) AS rn
   FROM merchant_snapshots WHERE {VALID_SNAPSHOT}) WHERE rn = 1)"""

_LAG_DIFFERS = " OR ".join(f"{a} IS DISTINCT FROM lag({a}) OVER w" for a in ATTRS.split(", "))

SCD2_MERGE_SNAPSHOTS_SQL = f"""
WITH k AS (SELECT *, lag(ingestion_date) OVER w IS NULL OR {_LAG_DIFFERS} AS keep
           FROM {_REDUCED} WINDOW w AS (PARTITION BY merchant_id ORDER BY ingestion_date)),
v AS (SELECT merchant_id, {ATTRS}, ingestion_date AS from_date,
             coalesce(lead(ingestion_date) OVER (PARTITION BY merchant_id ORDER BY ingestion_date) - 1,
                      DATE '2999-12-31') AS to_date
      FROM k WHERE keep)
SELECT row_number() OVER (ORDER BY merchant_id, from_date) AS merchant_pk, merchant_id, {ATTRS}, from_date, to_date
FROM v
"""

_U = ", ".join(f"CASE WHEN sd.merchant_id IS NOT NULL THEN sd.{a} ELSE n.{a} END AS {a}" for a in ATTRS.split(", "))

SCD2_MERGE_INCREMENTAL_SQL = f"""
WITH r AS {_REDUCED},
n AS {_NEWEST},
known AS (SELECT r.*, n.from_date AS n_from FROM r JOIN n USING (merchant_id) WHERE r.ingestion_date >= n.from_date),
sd AS (SELECT * FROM known WHERE ingestion_date = n_from),
seq AS (
  SELECT n.merchant_id, n.from_date AS d, {_U}, false AS is_added, n.merchant_pk AS n_pk
  FROM n LEFT JOIN sd USING (merchant_id) WHERE n.merchant_id IN (SELECT merchant_id FROM known)
  UNION ALL
  SELECT merchant_id, ingestion_date, {ATTRS}, true, NULL FROM known WHERE ingestion_date > n_from
  UNION ALL
  SELECT merchant_id, ingestion_date, {ATTRS}, true, NULL FROM r
  WHERE merchant_id NOT IN (SELECT merchant_id FROM merchant_versions)),
kept AS (SELECT * FROM (SELECT *, NOT is_added OR lag(d) OVER w IS NULL OR {_LAG_DIFFERS} AS keep
                        FROM seq WINDOW w AS (PARTITION BY merchant_id ORDER BY d)) WHERE keep),
closed AS (SELECT *, lead(d) OVER (PARTITION BY merchant_id ORDER BY d) AS next_from FROM kept),
added AS (SELECT (SELECT max(merchant_pk) FROM merchant_versions) + row_number() OVER (ORDER BY merchant_id, d)
                 AS merchant_pk, merchant_id, {ATTRS}, d AS from_date,
                 coalesce(next_from - 1, DATE '2999-12-31') AS to_date
          FROM closed WHERE is_added),
upd AS (SELECT n_pk, {ATTRS}, next_from - 1 AS u_to FROM closed WHERE NOT is_added)
SELECT v.merchant_pk, v.merchant_id,
       {", ".join(f"CASE WHEN upd.n_pk IS NOT NULL THEN upd.{a} ELSE v.{a} END AS {a}" for a in ATTRS.split(", "))},
       v.from_date, coalesce(upd.u_to, v.to_date) AS to_date
FROM merchant_versions v LEFT JOIN upd ON upd.n_pk = v.merchant_pk
UNION ALL
SELECT merchant_pk, merchant_id, {ATTRS}, from_date, to_date FROM added
"""

SCD2_CLOSE_VERSIONS_SQL = f"""
WITH m AS ({SCD2_MERGE_INCREMENTAL_SQL})
SELECT v.merchant_pk, v.merchant_id, v.to_date AS old_to_date, m.to_date AS new_to_date,
       ({" OR ".join(f"v.{a} IS DISTINCT FROM m.{a}" for a in ATTRS.split(", "))}) AS corrected
FROM merchant_versions v JOIN m USING (merchant_pk)
WHERE v.to_date <> m.to_date OR ({" OR ".join(f"v.{a} IS DISTINCT FROM m.{a}" for a in ATTRS.split(", "))})
"""

_IS_PH = " AND ".join(f"coalesce({a} = 'unknown', false)" for a in ATTRS.split(", "))


def _CHG(a: str) -> str:
    return f"coalesce({a} IS DISTINCT FROM lag({a}) OVER w AND lag(true) OVER w, false)"


MERCHANT_CHANGE_HISTORY_SQL = f"""
WITH real AS (SELECT *, {", ".join(f"CAST({_CHG(a)} AS INT) AS c_{a}" for a in ATTRS.split(", "))}
              FROM merchant_versions WHERE NOT ({_IS_PH})
              WINDOW w AS (PARTITION BY merchant_id ORDER BY from_date, merchant_pk)),
chg AS (SELECT merchant_id, sum(c_merchant_name) AS name_changes, sum(c_address) AS address_changes,
               sum(c_phone_number) AS phone_changes, sum(c_email) AS email_changes FROM real GROUP BY 1)
SELECT v.merchant_id, count(*) AS versions, count(*) FILTER (WHERE NOT ({_IS_PH})) AS real_versions,
       min(from_date) AS first_from_date, count(*) FILTER (WHERE to_date = DATE '2999-12-31') AS open_versions,
       CAST(coalesce(any_value(chg.name_changes), 0) AS BIGINT) AS name_changes,
       CAST(coalesce(any_value(chg.address_changes), 0) AS BIGINT) AS address_changes,
       CAST(coalesce(any_value(chg.phone_changes), 0) AS BIGINT) AS phone_changes,
       CAST(coalesce(any_value(chg.email_changes), 0) AS BIGINT) AS email_changes,
       bool_or({_IS_PH}) AS has_placeholder
FROM merchant_versions v LEFT JOIN chg USING (merchant_id) GROUP BY v.merchant_id
"""

MERCHANT_LOOKUP_LATEST_SQL = f"""
SELECT merchant_id, merchant_pk, {ATTRS}, from_date, to_date FROM (
  SELECT *, row_number() OVER (PARTITION BY merchant_id ORDER BY to_date DESC, from_date DESC, merchant_pk DESC) AS rn
  FROM merchant_versions) WHERE rn = 1
"""

MERCHANT_AS_OF_VIEW_SQL = f"""
SELECT merchant_id, merchant_pk, {ATTRS}, {_IS_PH} AS is_placeholder FROM (
  SELECT *, row_number() OVER (PARTITION BY merchant_id ORDER BY from_date DESC, merchant_pk DESC) AS rn
  FROM merchant_versions WHERE from_date <= DATE '2024-02-15' AND to_date >= DATE '2024-02-15') WHERE rn = 1
"""
