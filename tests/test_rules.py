"""Boundary cases of the business rules, on small rows built here."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from stallworks.functions import parsing as P
from stallworks.functions import rules as R
from stallworks.plans.compliance import agreement_status
from stallworks.plans.promotions import check_codes
from stallworks.sources.requests import decode_body
from stallworks.schemas import SCHEMAS


def _one(spark, col, values, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(col(F.col("x"))).collect()]


def test_grades_by_score(spark):
    got = _one(spark, R.score_to_grade, [100, 85, 84, 70, 69, 55, 54, 0, None], "int")
    assert got == ["A", "A", "B", "B", "C", "C", "D", "D", None]


def test_one_year_later_rolls_leap_day(spark):
    got = _one(spark, R.one_year_later, [dt.date(2026, 5, 12), dt.date(2024, 2, 29), dt.date(2025, 12, 31)], "date")
    assert got == [dt.date(2027, 5, 12), dt.date(2025, 3, 1), dt.date(2026, 12, 31)]


def test_discount_text(spark):
    df = spark.createDataFrame(
        [("fixed", "5.00"), ("fixed", "10.50"), ("percent", "100.00"), ("percent", "12.50"), ("fixed", "0.05")],
        "t string, v string",
    ).select("t", F.col("v").cast("decimal(6,2)").alias("v"))
    got = [r[0] for r in df.select(R.discount_text(F.col("t"), F.col("v"))).collect()]
    assert got == ["$5 off", "$10.5 off", "100% off", "12.5% off", "$0.05 off"]


def test_order_item_name(spark):
    df = spark.createDataFrame([("Rice", ["Roasted", "Egg"]), ("Tea", []), ("N" * 98, ["Large"])], "n string, a array<string>")
    got = [r[0] for r in df.select(R.order_item_name(F.col("n"), F.col("a"))).collect()]
    assert got == ["Rice (Roasted, Egg)", "Tea", "N" * 98 + " ("]


def test_leading_int_reads_like_the_server(spark):
    got = _one(spark, P.leading_int, ["2.9", "12abc", " 4 ", "x1", "-3", "", None, "+7"])
    assert got == [2, 12, 4, None, -3, None, None, 7]


def test_real_date_is_strict(spark):
    got = _one(spark, P.real_date, ["2026-02-28", "2026-02-30", "2026-2-3", "20260-01-01", None])
    assert got == [dt.date(2026, 2, 28), None, None, None, None]


def test_decode_bodies(spark):
    # Made-up request bodies covering JSON, form encoding and broken input.
    rows = [
        ('{"a": 4.5, "b": [66, 65], "c": true, "d": null, "e": "x y"}', "application/json"),
        ('{"a": 1} trailing', "application/json"),
        ('{"productId": ', "application/json"),
        ("a=1&b=x+y%20z&a=3", "application/x-www-form-urlencoded"),
        ("a=1&b", "application/x-www-form-urlencoded"),
        (None, None),
        ('{"quantity": 3}', None),
    ]
    df = spark.createDataFrame(rows, "body string, ct string")
    p, m = decode_body(F.col("body"), F.col("ct"))
    got = [(r[0], r[1]) for r in df.select(p, m).collect()]
    assert got[0] == ({"a": "4.5", "b": "[66,65]", "c": "true", "e": "x y"}, False)
    assert got[1] == (None, True)
    assert got[2] == (None, True)
    assert got[3] == ({"a": "3", "b": "x y z"}, False)
    assert got[4] == (None, True)
    assert got[5] == ({}, False)
    assert got[6] == ({"quantity": "3"}, False)


def test_promo_check_messages(spark):
    """Each made-up code differs from a usable one in what its name says."""
    usable = {"kind": "percent", "value": "12.50", "expires": dt.date(2026, 9, 9), "limit": 3, "used": 2, "active": True}
    yesterday, today = dt.date(2026, 6, 30), dt.date(2026, 7, 1)
    changes = {
        "LASTUSE": {},
        "USEDUP": {"used": 3},
        "OVERUSED": {"used": 8},
        "ENDSTODAY": {"expires": today},
        "ENDEDYESTERDAY": {"expires": yesterday},
        "OFF": {"active": False},
        "OFFANDENDED": {"active": False, "expires": yesterday},
        "ENDEDANDUSEDUP": {"expires": yesterday, "used": 3},
        "WHOLE": {"value": "20.00"},
        "CENTS": {"kind": "fixed", "value": "0.05"},
        "TENS": {"kind": "fixed", "value": "100.00"},
    }
    rows = []
    for k, (code, change) in enumerate(changes.items()):
        c = usable | change
        rows.append((k, code, c["kind"], Decimal(c["value"]), c["expires"], c["limit"], c["used"], c["active"]))
    asked = spark.createDataFrame([*enumerate(changes), (99, "lastuse")], "seq bigint, code string")
    found = {r.code: (r.valid, r.message) for r in check_codes(asked, spark.createDataFrame(rows, SCHEMAS["promo_codes"])).collect()}
    assert found == {
        "LASTUSE": (True, "LASTUSE applied: 12.5% off"),
        "USEDUP": (False, "Code usage limit reached"),
        "OVERUSED": (False, "Code usage limit reached"),
        "ENDSTODAY": (True, "ENDSTODAY applied: 12.5% off"),
        "ENDEDYESTERDAY": (False, "Code expired"),
        "OFF": (False, "Code is inactive"),
        "OFFANDENDED": (False, "Code is inactive"),
        "ENDEDANDUSEDUP": (False, "Code expired"),
        "WHOLE": (True, "WHOLE applied: 20% off"),
        "CENTS": (True, "CENTS applied: $0.05 off"),
        "TENS": (True, "TENS applied: $100 off"),
        "lastuse": (False, "Invalid promo code"),
    }


def test_agreement_display_status_boundaries(spark):
    exp = [dt.date(2026, 6, 30), dt.date(2026, 7, 1), dt.date(2026, 7, 31), dt.date(2026, 8, 1), dt.date(2030, 1, 1)]
    rows = [(i, 1, "a", "Rental", dt.date(2025, 1, 1), e, None, "Active") for i, e in enumerate(exp)]
    rows.append((9, 1, "t", "Other", dt.date(2025, 1, 1), dt.date(2030, 1, 1), None, "Terminated"))
    df = spark.createDataFrame(rows, SCHEMAS["agreements"])
    got = {r.agreement_id: (r.days_to_expiry, r.display_status) for r in agreement_status(df).collect()}
    assert got == {
        0: (-1, "Expired"), 1: (0, "Expiring Soon"), 2: (30, "Expiring Soon"), 3: (31, "Active"),
        4: (1280, "Active"), 9: (1280, "Terminated"),
    }


def test_report_labels(spark):
    df = spark.createDataFrame([(5, "0.50"), (1, "0.00"), (3, "12.00")], "r int, p string").select(
        "r", F.col("p").cast("decimal(10,2)").alias("p")
    )
    got = [(a, b) for a, b in df.select(R.rating_stars(F.col("r")), R.option_price_label(F.col("p"))).collect()]
    assert got == [("★★★★★", "(+$0.50)"), ("★☆☆☆☆", ""), ("★★★☆☆", "(+$12.00)")]


def test_agreement_labels(spark):
    from stallworks.plans.compliance import agreement_report_labels

    rows = [
        (1, 1, "a", "Rental", dt.date(2025, 9, 30), dt.date(2026, 7, 2), Decimal("1850.00"), "Active"),
        (2, 1, "b", "Other", dt.date(2026, 3, 1), dt.date(2026, 7, 1), None, "Active"),
        (3, 1, "c", "Rental", dt.date(2026, 3, 1), dt.date(2027, 3, 1), None, "Active"),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["agreements"])
    got = {r.agreement_id: tuple(r)[1:] for r in agreement_report_labels(df).collect()}
    assert got[1] == ("Expiring Soon", "30 Sep 2025", "2 Jul 2026", "S$1850.00", "1 day left")
    assert got[2] == ("Expiring Soon", "1 Mar 2026", "1 Jul 2026", None, "0 days left")
    assert got[3] == ("Active", "1 Mar 2026", "1 Mar 2027", None, None)
