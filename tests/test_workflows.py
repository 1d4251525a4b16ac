"""Batch workflows on small made-up request logs."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from stallworks.plans.compliance import decide_completions
from stallworks.schemas import SCHEMAS

T0 = dt.datetime(2026, 1, 1, 12, 0)


def log(spark, rows):
    """Request log rows: (seq, user, route, path_param, body); made up for the test."""
    full = [
        (seq, T0 + dt.timedelta(seconds=seq), user, route, path, None, "application/json" if body else None, body)
        for seq, user, route, path, body in rows
    ]
    return spark.createDataFrame(full, SCHEMAS["request_log"])


def catalogue(spark):
    products = spark.createDataFrame(
        [(1, 1, "Rice", None, None, Decimal("5.00"), 0), (2, 1, "Tea", None, None, Decimal("2.00"), 0)],
        SCHEMAS["products"],
    )
    options = spark.createDataFrame(
        [
            (1, 10, 1, "Size", "radio", True, 0, "Small", Decimal("0.00"), 0),
            (2, 10, 1, "Size", "radio", True, 0, "Large", Decimal("0.50"), 1),
            (7, 11, 1, "Extras", "checkbox", False, 1, "Egg", Decimal("2.00"), 0),
            (15, 20, 2, "Sugar", "radio", False, 0, "Less", Decimal("0.00"), 0),
        ],
        SCHEMAS["addon_options"],
    )
    return products, options


def empty_cart(spark):
    return spark.createDataFrame([], SCHEMAS["cart_items"])


def test_completions(spark):
    insp = spark.createDataFrame(
        [
            (1, 1, "Lee", dt.date(2026, 1, 1), "Scheduled", None, None, None, T0),
            (2, 1, "Lee", dt.date(2026, 1, 1), "Completed", dt.date(2026, 1, 2), 90, None, T0),
            (3, 1, "Lee", dt.date(2026, 1, 1), "Cancelled", None, None, None, T0),
        ],
        SCHEMAS["inspections"],
    )
    route = "PUT /api/inspections/:id/complete"
    reqs = log(spark, [
        (1, None, route, "1", '{"score": 101}'),
        (2, None, route, "1", '{"score": 84, "completedDate": "2024-02-29"}'),
        (3, None, route, "1", '{"score": 90}'),
        (4, None, route, "2", '{"score": 90}'),
        (5, None, route, "3", '{"score": "55", "completedDate": "2026-02-30"}'),
        (6, None, route, "9", '{"score": 50}'),
        (7, None, route, "3", '{"score": 4.5}'),
    ])
    got = {r.seq: (r.outcome, r.grade, r.valid_from, r.valid_to) for r in decide_completions(reqs, insp).collect()}
    assert got[1][0] == "invalid"
    assert got[2] == ("ok", "B", dt.date(2024, 2, 29), dt.date(2025, 3, 1))
    assert got[3][0] == "invalid"
    assert got[4][0] == "invalid"
    assert got[5] == ("ok", "C", dt.date(2026, 7, 1), dt.date(2027, 7, 1))
    assert got[6][0] == "not_found"
    assert got[7][0] == "invalid"
