"""Physical plans: filters reach the scan, KPI scans prune date partitions, no
nested-loop or cartesian joins, and no Python UDF on the batch paths."""

import contextlib
import datetime as dt
import io
import os

import pytest

from conftest import data_root
from tallyhouse.operators import kpi
from tallyhouse.plans import dimension_jobs, fact_jobs, kpi_jobs, staged_jobs
from tallyhouse.sources import tables as t

BAD_OPERATORS = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


JOBS = [
    kpi_jobs.merchant_scorecard,
    kpi_jobs.answer_kpi_requests,
    kpi_jobs.scorecard_as_of_series,
    kpi_jobs.rolling_7d_merchant_metrics,
    kpi_jobs.star_join_payments,
    fact_jobs.resolve_payment_keys,
    fact_jobs.build_fact_rows,
    dimension_jobs.scd2_merge_incremental,
    staged_jobs.version_overlap_check,
    staged_jobs.star_constraint_report,
    staged_jobs.late_arriving_merchants,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_nested_loops_or_python(spark, job):
    text = plan_text(job(spark, os.path.join(data_root(), "sf0.001")))
    for op in BAD_OPERATORS:
        assert op not in text, op


def test_kpi_scan_prunes_date_partitions_and_columns(spark):
    root = os.path.join(data_root(), "sf0.001")
    facts = fact_jobs.write_fact_partitioned(spark, root)
    card = kpi.merchant_scorecard(facts, t.versions(spark, root), t.statuses(spark, root), dt.date(2024, 3, 10))
    text = plan_text(card)
    assert "PartitionFilters: [isnotnull(payment_date" in text and "2024-03-03" in text
    assert "sys_loading_date" not in text.split("ReadSchema")[1].split("\n")[0]


def test_watermark_filter_is_pushed_to_the_scan(spark):
    text = plan_text(staged_jobs.incremental_payments(spark, os.path.join(data_root(), "sf0.001")))
    assert "PushedFilters: [IsNotNull(ingestion_date), GreaterThan(ingestion_date" in text
