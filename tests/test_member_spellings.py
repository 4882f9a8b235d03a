"""Members that differ only in case or outer blanks become one, and their facts move."""

import datetime as dt
import tempfile

from tallyhouse.plans import pipeline
from tallyhouse.plans.repair_jobs import merge_spellings
from tallyhouse.plans.warehouse import FACT_TABLE, Warehouse
from tallyhouse.schema import FACT_SCHEMA, MERCHANT_DIM_SCHEMA, METHOD_SCHEMA, STATUS_SCHEMA

NOW = dt.datetime(2024, 4, 5)
OPEN = dt.date(2999, 12, 31)


def _day(n):
    return dt.date(2024, 1, n)


def _version(pk, merchant_id, name, start, end=OPEN):
    return (pk, merchant_id, name, name, name, name, start, end, NOW, NOW)


def test_facts_move_to_the_spelling_that_stays(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="spellings-"))
    versions = [
        _version(1, "m1 ", "unknown", _day(1)),
        _version(2, "M1", "Shop", _day(5), _day(9)),
        _version(3, "M1", "Shop 2", _day(10)),
        _version(4, "m1", "Store", _day(1)),
        _version(5, "other", "unknown", _day(1)),
    ]
    wh.create_if_missing("dim_merchant", spark.createDataFrame(versions, MERCHANT_DIM_SCHEMA))
    wh.create_if_missing("dim_payment_method", spark.createDataFrame([(1, "card", NOW), (2, "Card", NOW), (3, "cash", NOW)], METHOD_SCHEMA))
    wh.create_if_missing("dim_payment_status", spark.createDataFrame([(1, "rejected", NOW), (2, "Rejected", NOW), (3, "Approved", NOW)], STATUS_SCHEMA))
    facts = [
        {"payment_id": 1, "merchant_fk": 4, "payment_method_fk": 2, "payment_status_fk": 1, "payment_date": _day(6)},
        {"payment_id": 2, "merchant_fk": 4, "payment_method_fk": 3, "payment_status_fk": 3, "payment_date": _day(12)},
        {"payment_id": 3, "merchant_fk": 1, "payment_method_fk": 1, "payment_status_fk": 2, "payment_date": _day(2)},
        {"payment_id": 4, "merchant_fk": 5, "payment_method_fk": 1, "payment_status_fk": 3, "payment_date": _day(2)},
        {"payment_id": 4, "merchant_fk": 99, "payment_method_fk": 1, "payment_status_fk": 3, "payment_date": _day(3)},
    ]
    wh.create_if_missing(FACT_TABLE, spark.createDataFrame([{f: r.get(f) for f in FACT_SCHEMA.fieldNames()} for r in facts], FACT_SCHEMA))

    assert set(merge_spellings(wh, NOW)) == {_day(2), _day(6), _day(12)}
    out = pipeline.business_facts(wh).select("payment_id", "merchant_id", "merchant_from_date", "method_name", "status_name").collect()
    assert sorted(map(tuple, out), key=lambda r: (r[0], r[1] or "")) == [
        (1, "M1", _day(5), "card", "Rejected"),
        (2, "M1", _day(10), "cash", "Approved"),
        (3, "M1", _day(2), "card", "Rejected"),  # before the first version: on a new placeholder
        (4, None, None, "card", "Approved"),
        (4, "other", _day(1), "card", "Approved"),
    ]
    assert merge_spellings(wh, NOW) == []
