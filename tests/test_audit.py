"""The constraint audit on small made-up tables that break every kind of rule."""

import datetime as dt
from decimal import Decimal
from types import SimpleNamespace

from stallworks.plans.quality import audit_constraints, check_references
from stallworks.schemas import SCHEMAS

T0 = dt.datetime(2026, 1, 1)


def tables(spark):
    def df(name, rows):
        return spark.createDataFrame(rows, SCHEMAS[name])

    return SimpleNamespace(
        stalls=df("stalls", [(1, 1, "C", None, None, None, "S", None), (1, 1, "C", None, None, None, "S", None),
                             (2, 1, "C", None, None, None, "x" * 101, None)]),
        # Made-up accounts: two share an email apart from case; one has an unknown role.
        accounts=df("accounts", [(1, "A", "a@x.example", "customer", None, T0), (2, "B", "A@X.example", "vendor", 9, T0),
                                 (3, "C", "c@x.example", "owner", None, T0)]),
        products=df("products", [(10, 1, "Rice", "d" * 501, None, Decimal("5.00"), 0), (11, 7, "Tea", None, None, Decimal("2.00"), 0)]),
        addon_options=df("addon_options", [(100, 1, 99, "G", "radio", True, 0, "L", Decimal("0.00"), 0)]),
        cart_items=df("cart_items", [(5, "1", 10, 1, Decimal("5.00"), [(1, 100, "L", Decimal("0")), (2, 555, "Gone", Decimal("1"))])]),
        order_headers=df("order_headers", []),
        agreements=df("agreements", [(1, 1, "a", "Rent", dt.date(2026, 1, 1), dt.date(2026, 1, 1), None, "Open")]),
        promo_codes=df("promo_codes", [(1, "X", "percent", Decimal("150.00"), dt.date(2026, 1, 1), 0, -1, True),
                                       (2, "X", "fixed", Decimal("0.00"), dt.date(2026, 1, 1), 1, 0, None)]),
        feedback=df("feedback", [(1, 1, "u", 6, None, T0), (2, 1, "u", None, "c" * 1001, T0)]),
        complaints=df("complaints", [(1, 77, "u", None, "d" * 1001, "any", T0), (2, 1, "u", None, "d" * 1000, "any", T0)]),
        inspections=df("inspections", [(1, 1, "o", dt.date(2026, 1, 1), "Done", None, 101, None, T0)]),
        hygiene_grades=df("hygiene_grades", [(1, 1, 42, "E", dt.date(2026, 1, 1), dt.date(2027, 1, 1), T0)]),
    )


def test_audit_finds_every_kind_of_violation(spark):
    got = {tuple(r) for r in audit_constraints(tables(spark)).collect()}
    assert got == {
        ("stalls", "1", "stall_id", "key"),
        ("stalls", "2", "name", "length"),
        ("accounts", "1", "email", "unique"),
        ("accounts", "2", "email", "unique"),
        ("accounts", "2", "stall_id", "reference"),
        ("accounts", "3", "role", "check"),
        ("products", "10", "description", "length"),
        ("products", "11", "stall_id", "reference"),
        ("addon_options", "100", "product_id", "reference"),
        ("cart_items", "5", "addons.option_id", "reference"),
        ("agreements", "1", "expiry_date", "check"),
        ("agreements", "1", "agreement_type", "check"),
        ("agreements", "1", "status", "check"),
        ("promo_codes", "1", "code", "unique"),
        ("promo_codes", "2", "code", "unique"),
        ("promo_codes", "1", "discount_value", "check"),
        ("promo_codes", "2", "discount_value", "check"),
        ("promo_codes", "1", "usage_limit", "check"),
        ("promo_codes", "1", "times_used", "check"),
        ("feedback", "1", "rating", "check"),
        ("feedback", "2", "comment", "length"),
        ("complaints", "1", "stall_id", "reference"),
        ("complaints", "1", "description", "length"),
        ("inspections", "1", "score", "check"),
        ("inspections", "1", "status", "check"),
        ("hygiene_grades", "1", "grade", "check"),
        ("hygiene_grades", "1", "inspection_id", "reference"),
    }


def test_reference_counts_and_orphans(spark):
    counts, orphans = check_references(tables(spark))
    got = {(r.child_table, r.column_name): (r.passing, r.orphaned) for r in counts.collect()}
    assert got[("products", "stall_id")] == (1, 1)
    assert got[("accounts", "stall_id")] == (2, 1)
    assert got[("hygiene_grades", "inspection_id")] == (0, 1)
    assert [r.product_id for r in orphans["products__stall_id"].collect()] == [11]
