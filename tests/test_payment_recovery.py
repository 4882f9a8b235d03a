"""Rejected payments and the approved ones that recover them, against a search payment by payment."""

import datetime as dt
import random
from collections import defaultdict

from tallyhouse.operators.recovery import recovered_payments

SCHEMA = "payment_id bigint, merchant_id string, customer_id string, status string, payment_date date, payment_amount decimal(10,2)"


def _one_by_one(rows):
    """The recovering payment of each rejected one, chosen in the order of the rule."""
    found, free = {}, defaultdict(list)
    for i, merchant, customer, status, day, _ in sorted(rows, key=lambda r: (r[4], r[0])):
        if status == "Approved":
            free[merchant, customer].append((day, i))
    for i, merchant, customer, status, day, _ in sorted(rows, key=lambda r: (r[4], r[0])):
        if status == "Rejected":
            waiting = [] if merchant is None or customer is None else free[merchant, customer]
            found[i] = next((a for a in waiting if 0 <= (a[0] - day).days <= 7), None)
            if found[i]:
                waiting.remove(found[i])
    return found


def test_recovery_equals_a_search_payment_by_payment(spark):
    pick = random.Random(5)
    rows = [
        (
            i,
            pick.choice(["A", "B", None]),
            pick.choice(["x", "x", "y", None]),
            pick.choice(["Rejected", "Approved", "Approved", "rejected", None]),
            dt.date(2024, 1, 1) + dt.timedelta(pick.randrange(90)),
            None,
        )
        for i in range(600)
    ]
    got = recovered_payments(spark.createDataFrame(rows, SCHEMA)).collect()
    want = _one_by_one(rows)
    assert {r["payment_id"]: r["recovered_by"] and (r["recovered_on"], r["recovered_by"]) for r in got} == want
    assert len(got) == len(want) and sum(v is not None for v in want.values()) > 50


def test_nothing_to_recover(spark):
    assert recovered_payments(spark.createDataFrame([], SCHEMA)).count() == 0
