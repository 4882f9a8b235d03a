"""KPI jobs over a data folder: trailing-window counts and amounts per merchant,
per version, per day, as a daily series, and answers to logged API requests.

Each job reads the tables it needs from ``root`` and returns a DataFrame. The
SQL constants state the same results over tables registered as views under their
names, and serve as test oracles.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import kpi, reports
from tallyhouse.operators.joins import hot_keys, lookup_join
from tallyhouse.sources import tables as t

DEFAULT_AS_OF = dt.date(2024, 3, 10)
SERIES_FIRST_DAY = dt.date(2024, 1, 8)
SERIES_LAST_DAY = dt.date(2024, 3, 10)
TOP_K = 100


def _star(spark: SparkSession, root: str):
    return t.facts(spark, root), t.versions(spark, root), t.statuses(spark, root)


def merchant_scorecard(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """All four trailing-window KPIs for every known merchant."""
    facts, dim, statuses = _star(spark, root)
    return kpi.merchant_scorecard(facts, dim, statuses, as_of)


def chosen_merchants_kpis(
    spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, merchant_ids: Iterable[str] | None = None
) -> DataFrame:
    """All four KPIs for the chosen merchants, by default those in the request log, and which of them are unknown."""
    if merchant_ids is None:
        chosen = t.kpi_requests(spark, root)
    else:
        chosen = spark.createDataFrame([(m,) for m in merchant_ids], "merchant_id string")
    return kpi.chosen_scorecard(chosen, *_star(spark, root), as_of)


def payments_count_7d(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Payments per merchant in the trailing window, any status."""
    return merchant_scorecard(spark, root, as_of).select("merchant_id", "payments_count")


def rejected_count_7d(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Rejected payments per merchant in the trailing window."""
    return merchant_scorecard(spark, root, as_of).select("merchant_id", "rejected_payments_count")


def payments_amount_7d(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Amount per merchant in the trailing window, rejected payments included."""
    return merchant_scorecard(spark, root, as_of).select("merchant_id", "payments_amount")


def rejected_amount_7d(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Rejected amount per merchant in the trailing window."""
    return merchant_scorecard(spark, root, as_of).select("merchant_id", "rejected_payments_amount")


def merchant_version_scorecard(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The four KPIs per merchant version."""
    facts, dim, statuses = _star(spark, root)
    return kpi.version_scorecard(facts, dim, statuses, as_of)


def trailing_window_payments(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Facts inside the KPI window, all columns unchanged."""
    return kpi.trailing_window(t.facts(spark, root), as_of)


def rejected_status_filter(spark: SparkSession, root: str) -> DataFrame:
    """Facts whose status is named exactly 'Rejected'."""
    return kpi.rejected_facts(t.facts(spark, root), t.statuses(spark, root))


def scorecard_as_of_series(
    spark: SparkSession, root: str, first_day: dt.date = SERIES_FIRST_DAY, last_day: dt.date = SERIES_LAST_DAY
) -> DataFrame:
    """The scorecard for every as_of of a period, merchants with payments only."""
    facts, dim, statuses = _star(spark, root)
    return kpi.scorecard_series(facts, dim, statuses, first_day, last_day)


def rolling_7d_merchant_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per merchant and fact date, KPIs over that day and the seven before it."""
    facts, dim, statuses = _star(spark, root)
    return kpi.rolling_metrics(facts, dim, statuses)


def top_merchants_7d(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, k: int = TOP_K) -> DataFrame:
    """The k merchants with the largest trailing-window amount."""
    return kpi.top_merchants(merchant_scorecard(spark, root, as_of), k)


def answer_kpi_requests(spark: SparkSession, root: str) -> DataFrame:
    """Each logged KPI request answered for its own day, or marked unknown."""
    facts, dim, statuses = _star(spark, root)
    return kpi.answer_requests(t.kpi_requests(spark, root), facts, dim, statuses)


def daily_merchant_status_totals(spark: SparkSession, root: str) -> DataFrame:
    """Daily counts and amounts per merchant and status name."""
    facts, dim, statuses = _star(spark, root)
    return reports.daily_status_totals(facts, dim, statuses)


def rejection_rate_by_method(spark: SparkSession, root: str) -> DataFrame:
    """Daily rejection share per payment method."""
    return reports.rejection_rate_by_method(t.facts(spark, root), t.methods(spark, root), t.statuses(spark, root))


def star_join_payments(spark: SparkSession, root: str) -> DataFrame:
    """Facts denormalised with their merchant version, method and status."""
    facts, dim, statuses = _star(spark, root)
    v = dim.select(
        F.col("merchant_pk").alias("merchant_fk"), "merchant_pk", "merchant_id", "merchant_name", "address",
        "phone_number", "email", "from_date", "to_date",
    )
    m = t.methods(spark, root).select(F.col("payment_method_pk").alias("payment_method_fk"), F.col("payment_method_name").alias("method_name"))
    s = statuses.select(F.col("payment_status_pk").alias("payment_status_fk"), F.col("payment_status_name").alias("status_name"))
    # A merchant may hold a large share of all facts; its versions' keys are salted.
    joined = lookup_join(facts, v, ["merchant_fk"], "inner", hot=hot_keys(facts, ["merchant_fk"]))
    joined = lookup_join(joined, m, ["payment_method_fk"], "inner")
    joined = lookup_join(joined, s, ["payment_status_fk"], "inner")
    return joined.select(
        "payment_id", "payment_date", "payment_amount", "merchant_pk", "merchant_id", "merchant_name", "address",
        "phone_number", "email", "from_date", "to_date", "method_name", "status_name",
    )


def kpi_version_gap(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Window payments a per-version merchant lookup misses, per merchant."""
    return kpi.version_gap(t.facts(spark, root), t.versions(spark, root), as_of)


# Oracle SQL. Window: payment_date >= as_of - 7 with as_of = 2024-03-10.
MERCHANT_SCORECARD_SQL = """
WITH f AS (
  SELECT p.*, coalesce(s.payment_status_name = 'Rejected', false) AS rej
  FROM posted_payments p LEFT JOIN status_keys s ON p.payment_status_fk = s.payment_status_pk
  WHERE p.payment_date >= DATE '2024-03-10' - INTERVAL 7 DAY
)
SELECT v.merchant_id,
       CAST(count(f.payment_id) AS BIGINT) AS payments_count,
       CAST(count(f.payment_id) FILTER (WHERE f.rej) AS BIGINT) AS rejected_payments_count,
       CAST(coalesce(sum(f.payment_amount), 0) AS DECIMAL(20,2)) AS payments_amount,
       CAST(coalesce(sum(f.payment_amount) FILTER (WHERE f.rej), 0) AS DECIMAL(20,2)) AS rejected_payments_amount
FROM merchant_versions v LEFT JOIN f ON f.merchant_fk = v.merchant_pk
GROUP BY v.merchant_id
"""

CHOSEN_MERCHANTS_KPIS_SQL = f"""
SELECT r.merchant_id, c.merchant_id IS NOT NULL AS found, c.* EXCLUDE (merchant_id)
FROM (SELECT DISTINCT merchant_id FROM kpi_requests) r LEFT JOIN ({MERCHANT_SCORECARD_SQL}) c ON r.merchant_id = c.merchant_id
"""

PAYMENTS_COUNT_7D_SQL = f"SELECT merchant_id, payments_count FROM ({MERCHANT_SCORECARD_SQL})"
REJECTED_COUNT_7D_SQL = f"SELECT merchant_id, rejected_payments_count FROM ({MERCHANT_SCORECARD_SQL})"
PAYMENTS_AMOUNT_7D_SQL = f"SELECT merchant_id, payments_amount FROM ({MERCHANT_SCORECARD_SQL})"
REJECTED_AMOUNT_7D_SQL = f"SELECT merchant_id, rejected_payments_amount FROM ({MERCHANT_SCORECARD_SQL})"

MERCHANT_VERSION_SCORECARD_SQL = """
WITH f AS (
  SELECT p.*, coalesce(s.payment_status_name = 'Rejected', false) AS rej
  FROM posted_payments p LEFT JOIN status_keys s ON p.payment_status_fk = s.payment_status_pk
  WHERE p.payment_date >= DATE '2024-03-10' - INTERVAL 7 DAY
)
SELECT v.merchant_pk, v.merchant_id, v.from_date, v.to_date,
       CAST(count(f.payment_id) AS BIGINT) AS payments_count,
       CAST(count(f.payment_id) FILTER (WHERE f.rej) AS BIGINT) AS rejected_payments_count,
       CAST(coalesce(sum(f.payment_amount), 0) AS DECIMAL(20,2)) AS payments_amount,
       CAST(coalesce(sum(f.payment_amount) FILTER (WHERE f.rej), 0) AS DECIMAL(20,2)) AS rejected_payments_amount
FROM merchant_versions v LEFT JOIN f ON f.merchant_fk = v.merchant_pk
GROUP BY v.merchant_pk, v.merchant_id, v.from_date, v.to_date
"""

TRAILING_WINDOW_PAYMENTS_SQL = """
SELECT * FROM posted_payments WHERE payment_date >= DATE '2024-03-10' - INTERVAL 7 DAY
"""

REJECTED_STATUS_FILTER_SQL = """
SELECT p.* FROM posted_payments p
WHERE p.payment_status_fk IN (SELECT payment_status_pk FROM status_keys WHERE payment_status_name = 'Rejected')
"""

SCORECARD_AS_OF_SERIES_SQL = """
WITH f AS (
  SELECT v.merchant_id, p.payment_date, p.payment_amount,
         coalesce(s.payment_status_name = 'Rejected', false) AS rej
  FROM posted_payments p
  JOIN merchant_versions v ON p.merchant_fk = v.merchant_pk
  LEFT JOIN status_keys s ON p.payment_status_fk = s.payment_status_pk
), days AS (
  SELECT CAST(d AS DATE) AS as_of FROM range(DATE '2024-01-08', DATE '2024-03-11', INTERVAL 1 DAY) r(d)
)
SELECT days.as_of, f.merchant_id,
       CAST(count(*) AS BIGINT) AS payments_count,
       CAST(count(*) FILTER (WHERE f.rej) AS BIGINT) AS rejected_payments_count,
       CAST(sum(f.payment_amount) AS DECIMAL(20,2)) AS payments_amount,
       CAST(coalesce(sum(f.payment_amount) FILTER (WHERE f.rej), 0) AS DECIMAL(20,2)) AS rejected_payments_amount
FROM days JOIN f ON f.payment_date >= days.as_of - INTERVAL 7 DAY
GROUP BY days.as_of, f.merchant_id
"""

ROLLING_7D_MERCHANT_METRICS_SQL = """
WITH f AS (
  SELECT v.merchant_id, p.payment_date, p.payment_amount,
         coalesce(s.payment_status_name = 'Rejected', false) AS rej
  FROM posted_payments p
  JOIN merchant_versions v ON p.merchant_fk = v.merchant_pk
  LEFT JOIN status_keys s ON p.payment_status_fk = s.payment_status_pk
), d AS (SELECT DISTINCT merchant_id, payment_date AS day FROM f)
SELECT d.merchant_id, d.day,
       CAST(count(*) AS BIGINT) AS payments_count,
       CAST(count(*) FILTER (WHERE f.rej) AS BIGINT) AS rejected_payments_count,
       CAST(sum(f.payment_amount) AS DECIMAL(20,2)) AS payments_amount,
       CAST(coalesce(sum(f.payment_amount) FILTER (WHERE f.rej), 0) AS DECIMAL(20,2)) AS rejected_payments_amount
FROM d JOIN f ON f.merchant_id = d.merchant_id AND f.payment_date BETWEEN d.day - INTERVAL 7 DAY AND d.day
GROUP BY d.merchant_id, d.day
"""

TOP_MERCHANTS_7D_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY payments_amount DESC, merchant_id) AS INTEGER) AS rank,
       merchant_id, payments_amount, payments_count
FROM ({MERCHANT_SCORECARD_SQL}) WHERE payments_count > 0
ORDER BY payments_amount DESC, merchant_id LIMIT 100
"""

ANSWER_KPI_REQUESTS_SQL = """
WITH r AS (
  SELECT request_id, CAST(requested_at AS DATE) AS as_of, merchant_id,
         CASE route WHEN 'get_merchant_rejected_payments_7_lastdays' THEN 'rejected_payments_count'
                    WHEN 'get_merchant_payments_7_lastdays' THEN 'payments_count'
                    WHEN 'get_merchant_rejected_payments_amount_7_lastdays' THEN 'rejected_payments_amount'
                    WHEN 'get_merchant_payments_amount_7_lastdays' THEN 'payments_amount' END AS kpi
  FROM kpi_requests
), f AS (
  SELECT v.merchant_id, p.payment_date, p.payment_amount,
         coalesce(s.payment_status_name = 'Rejected', false) AS rej
  FROM posted_payments p
  JOIN merchant_versions v ON p.merchant_fk = v.merchant_pk
  LEFT JOIN status_keys s ON p.payment_status_fk = s.payment_status_pk
), a AS (
  SELECT r.request_id,
         count(f.merchant_id) AS n, count(f.merchant_id) FILTER (WHERE f.rej) AS nr,
         sum(f.payment_amount) AS amt, sum(f.payment_amount) FILTER (WHERE f.rej) AS ramt
  FROM r LEFT JOIN f ON f.merchant_id = r.merchant_id AND f.payment_date >= r.as_of - INTERVAL 7 DAY
  GROUP BY r.request_id
)
SELECT r.request_id, r.as_of,
       r.merchant_id IN (SELECT merchant_id FROM merchant_versions) AS found,
       r.kpi,
       CASE WHEN r.merchant_id NOT IN (SELECT merchant_id FROM merchant_versions) THEN NULL
            WHEN r.kpi = 'payments_count' THEN CAST(a.n AS VARCHAR)
            WHEN r.kpi = 'rejected_payments_count' THEN CAST(a.nr AS VARCHAR)
            WHEN r.kpi = 'payments_amount' THEN CASE WHEN a.n = 0 THEN '0' ELSE CAST(CAST(a.amt AS DECIMAL(20,2)) AS VARCHAR) END
            ELSE CASE WHEN a.nr = 0 THEN '0' ELSE CAST(CAST(a.ramt AS DECIMAL(20,2)) AS VARCHAR) END END AS value
FROM r JOIN a USING (request_id)
"""

DAILY_MERCHANT_STATUS_TOTALS_SQL = """
SELECT v.merchant_id, p.payment_date, s.payment_status_name AS status_name,
       CAST(count(*) AS BIGINT) AS payments, CAST(sum(p.payment_amount) AS DECIMAL(20,2)) AS amount
FROM posted_payments p
JOIN merchant_versions v ON p.merchant_fk = v.merchant_pk
JOIN status_keys s ON p.payment_status_fk = s.payment_status_pk
GROUP BY 1, 2, 3
"""

REJECTION_RATE_BY_METHOD_SQL = """
SELECT p.payment_date, m.payment_method_name AS method_name,
       CAST(count(*) AS BIGINT) AS payments,
       CAST(count(*) FILTER (WHERE s.payment_status_name = 'Rejected') AS BIGINT) AS rejected,
       count(*) FILTER (WHERE s.payment_status_name = 'Rejected') / count(*) AS rejected_share
FROM posted_payments p
JOIN method_keys m ON p.payment_method_fk = m.payment_method_pk
JOIN status_keys s ON p.payment_status_fk = s.payment_status_pk
GROUP BY 1, 2
"""

STAR_JOIN_PAYMENTS_SQL = """
SELECT p.payment_id, p.payment_date, p.payment_amount, v.merchant_pk, v.merchant_id, v.merchant_name, v.address,
       v.phone_number, v.email, v.from_date, v.to_date, m.payment_method_name AS method_name,
       s.payment_status_name AS status_name
FROM posted_payments p
JOIN merchant_versions v ON p.merchant_fk = v.merchant_pk
JOIN method_keys m ON p.payment_method_fk = m.payment_method_pk
JOIN status_keys s ON p.payment_status_fk = s.payment_status_pk
"""

KPI_VERSION_GAP_SQL = """
WITH f AS (SELECT merchant_fk FROM posted_payments WHERE payment_date >= DATE '2024-03-10' - INTERVAL 7 DAY),
newest AS (SELECT merchant_id, merchant_pk AS newest_pk FROM (
  SELECT *, row_number() OVER (PARTITION BY merchant_id ORDER BY to_date DESC, from_date DESC, merchant_pk DESC) AS rn
  FROM merchant_versions) WHERE rn = 1)
SELECT v.merchant_id, count(*) AS payments_count,
       count(*) FILTER (WHERE v.merchant_pk = n.newest_pk) AS newest_version_count,
       count(*) - count(*) FILTER (WHERE v.merchant_pk = n.newest_pk) AS missed
FROM f JOIN merchant_versions v ON f.merchant_fk = v.merchant_pk JOIN newest n USING (merchant_id)
GROUP BY v.merchant_id HAVING count(*) - count(*) FILTER (WHERE v.merchant_pk = n.newest_pk) > 0
"""
