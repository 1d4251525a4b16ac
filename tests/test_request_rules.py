"""What each write route accepts, on made-up requests."""

import datetime as dt
import json
from decimal import Decimal

from stallworks.plans import validation as V
from stallworks.schemas import SCHEMAS
from tests.test_workflows import T0, log


def checked(spark, validate, route, bodies, path=None):
    """The results for JSON bodies, in their order."""
    rows = [(k, "1", route, path, body) for k, body in enumerate(bodies)]
    return sorted(validate(log(spark, rows)).results.collect())


def failures(spark, validate, route, cases):
    found = checked(spark, validate, route, [body for body, _ in cases])
    assert [(cases[r.seq][0], list(r.error_fields)) for r in found] == cases
    assert all(r.valid == (not r.error_fields) for r in found)


def test_cart_numbers_are_read_by_their_type(spark):
    bodies = [
        '{"productId": 1e3, "quantity": 2.9}',
        '{"productId": "1e3", "quantity": " 4 "}',
        '{"productId": "12abc"}',
        '{"productId": 0.5e1, "quantity": 0.9}',
        '{"productId": "x1"}',
        '{"productId": 5, "quantity": null}',
        '{"quantity": 1}',
        '{"productId": ',
    ]
    found = checked(spark, V.validate_cart_requests, V.CART_ADD, bodies)
    assert [(r.product_id, r.quantity, list(r.error_fields)) for r in found] == [
        (1000, 2, []), (1, 4, []), (12, 1, []), (None, None, ["quantity"]), (None, None, ["productId"]), (5, 1, []),
        (None, None, ["productId"]), (None, None, ["body"]),
    ]


def test_menu_prices_are_rounded_first(spark):
    dish = '{{"name": "Laksa", "basePrice": {}}}'
    cases = [(dish.format(p), e) for p, e in [
        ("0.004", ["basePrice"]), ("0.005", []), ("0", ["basePrice"]), ("-3", ["basePrice"]), ('"3.333"', []), ('"3x"', ["basePrice"]), ("true", ["basePrice"]),
    ]]
    failures(spark, V.validate_menu_items, V.MENU_ROUTES[0], cases)


def with_fields(base, *changes):
    """JSON bodies like ``base``, each with some fields changed (None removes one), and what fails in them."""
    out = []
    for change, errors in changes:
        fields = {**base, **change}
        out.append((json.dumps({k: v for k, v in fields.items() if v is not None}), errors))
    return out


BROKEN = [('{"name": ', ["body"]), ("[1]", ["body"])]  # bodies cut off or of the wrong shape, made up


def test_products(spark):
    cases = with_fields(
        {"stallId": 3, "name": "Soup", "basePrice": 4.5},
        ({}, []), ({"stallId": " 12th"}, []), ({"basePrice": 0}, []), ({"basePrice": "4.50 dollars"}, []), ({"extra": 1}, []),
        ({"stallId": None, "name": None}, ["stallId"]), ({"stallId": "stall 3"}, ["stallId"]),
        ({"name": " S "}, ["name"]), ({"name": 12}, ["name"]), ({"name": None}, ["name"]),
        ({"basePrice": -0.01}, ["basePrice"]), ({"basePrice": "free"}, ["basePrice"]), ({"basePrice": None}, ["basePrice"]),
    )
    failures(spark, V.validate_products, V.PRODUCT_ROUTES[0], cases + BROKEN)


def test_menu_items_list_every_fault(spark):
    cases = with_fields(
        {"name": "Soup", "basePrice": "4.5"},
        ({}, []), ({"name": "é" * 100, "description": "😀" * 500, "imagePath": ""}, []),
        ({"name": "x" * 101, "description": "d" * 501, "imagePath": "i" * 301, "basePrice": 0},
         ["basePrice", "description", "imagePath", "name"]),
        ({"name": "  ", "stallId": 4, "colour": "red"}, ["colour", "name", "stallId"]), ({"description": 5}, ["description"]),
    )
    failures(spark, V.validate_menu_items, V.MENU_ROUTES[1], cases + BROKEN)


def test_checkouts(spark):
    cases = with_fields(
        {"paymentMethod": "visa", "fulfillment": "delivery"},
        ({}, []), ({"paymentMethod": "Visa"}, ["paymentMethod"]), ({"paymentMethod": "cash "}, ["paymentMethod"]),
        ({"fulfillment": "pickup"}, ["fulfillment"]), ({"paymentMethod": None, "fulfillment": None}, ["paymentMethod"]),
    )
    failures(spark, V.validate_checkouts, V.CHECKOUT_ROUTE, cases + BROKEN)


def test_promos(spark):
    base = {"code": "noodle7", "discountType": "percent", "discountValue": 100, "expiryDate": "2028-02-29", "usageLimit": 1}
    cases = with_fields(
        base,
        ({}, []), ({"code": " abc "}, []), ({"discountType": "fixed", "discountValue": "100.5"}, []), ({"isActive": 0}, []),
        ({"isActive": False}, []),
        ({"code": "ab"}, ["code"]), ({"code": "a b c"}, ["code"]), ({"code": 1234}, ["code"]), ({"code": "x" * 51}, ["code"]),
        ({"discountType": "Percent"}, ["discountType"]), ({"discountValue": 100.01}, ["discountValue"]),
        ({"discountValue": 0}, ["discountValue"]), ({"expiryDate": "2027-02-29"}, ["expiryDate"]),
        ({"expiryDate": "29/02/2028"}, ["expiryDate"]), ({"usageLimit": 0}, ["usageLimit"]), ({"usageLimit": "many"}, ["usageLimit"]),
        ({"isActive": "true"}, ["isActive"]), ({"isActive": 2}, ["isActive"]),
    )
    failures(spark, V.validate_promos, V.PROMO_ROUTES[0], cases + BROKEN)
    kept = checked(spark, V.validate_promos, V.PROMO_ROUTES[0], [
        json.dumps({**base, "code": " abC9 ", "discountValue": "12.345%", "usageLimit": "7x", "isActive": 0}), json.dumps({**base, "usageLimit": 0}),
    ])
    assert [tuple(r)[3:] for r in kept] == [("ABC9", Decimal("12.35"), 7, False), (None, None, None, None)]


def test_agreements_list_every_fault(spark):
    cases = with_fields(
        {"name": "Unit 4", "agreementType": "Rental", "startDate": "2027-01-01", "expiryDate": "2027-01-02", "monthlyRent": 900.5},
        ({}, []), ({"agreementType": "Other", "monthlyRent": None}, []), ({"agreementType": "Other", "monthlyRent": 0}, []),
        ({"status": "Terminated"}, []),
        ({"monthlyRent": None}, ["monthlyRent"]), ({"monthlyRent": 0}, ["monthlyRent"]), ({"monthlyRent": 1.005}, ["monthlyRent"]),
        ({"agreementType": "Other", "monthlyRent": -1}, ["monthlyRent"]), ({"expiryDate": "2027-01-01"}, ["expiryDate"]),
        ({"name": "n" * 151, "agreementType": "rental", "startDate": "soon", "expiryDate": "2027-13-01", "status": "Expired", "stallId": 1},
         ["agreementType", "expiryDate", "name", "stallId", "startDate", "status"]),
    )
    failures(spark, V.validate_agreements, V.AGREEMENT_ROUTES[0], cases + BROKEN)


def test_accounts_list_every_fault(spark):
    base = {"name": "Ana", "email": " ana@mail.example "}
    both = [
        ({}, []), ({"name": "A"}, ["name"]), ({"email": "ana@mail"}, ["email"]), ({"email": "a@b@mail.example"}, ["email"]),
        ({"email": "an a@mail.example"}, ["email"]), ({"email": "a" * 250 + "@b.example"}, ["email"]), ({"name": 5, "email": None, "age": 3}, ["age", "email", "name"]),
    ]
    signup = [({"role": "vendor", "password": "x"}, []), ({"role": "admin"}, ["role"])]
    edit = [({"role": "vendor", "password": "x"}, ["password", "role"])]
    failures(spark, V.validate_users, V.SIGNUP, with_fields(base, *both, *signup) + BROKEN)
    failures(spark, V.validate_users, V.PROFILE, with_fields(base, *both, *edit) + BROKEN)


def test_reviews(spark):
    ratings = [({"rating": 1}, []), ({"rating": "5"}, []), ({"rating": 5.1}, ["rating"]), ({"rating": 0}, ["rating"]),
               ({"rating": "4 stars"}, ["rating"]), ({"rating": None}, ["rating"])]
    new = [({"stallId": 0, "userId": ""}, ["stallId"]), ({"userId": ""}, ["userId"]), ({"userId": None, "rating": None}, ["userId"])]
    failures(spark, V.validate_feedback, V.FEEDBACK_CREATE, with_fields({"stallId": 1, "userId": "u", "rating": 3}, *ratings, *new) + BROKEN)
    failures(spark, V.validate_feedback, V.FEEDBACK_EDIT, with_fields({}, *ratings) + BROKEN)


def test_complaints(spark):
    new = with_fields(
        {"stallId": 1, "userId": "u", "description": "cold"},
        ({}, []), ({"category": 5}, []), ({"stallId": None, "description": ""}, ["stallId"]), ({"userId": 0}, ["userId"]),
        ({"description": ""}, ["description"]),
    )
    failures(spark, V.validate_complaints, V.COMPLAINT_CREATE, new + BROKEN)
    changed = with_fields({}, ({"status": "anything"}, []), ({"status": ""}, ["status"]), ({}, ["status"]))
    failures(spark, V.validate_complaints, V.COMPLAINT_STATUS, changed + BROKEN)


def stored(spark):
    """Stall 1 and its inspection 8, made up."""
    return (spark.createDataFrame([(1, 1, "C", None, None, None, "S", None)], SCHEMAS["stalls"]),
            spark.createDataFrame([(8, 1, "o", dt.date(2026, 1, 1), "Scheduled", None, None, None, T0)], SCHEMAS["inspections"]))


def test_inspections(spark):
    cases = with_fields(
        {"stallId": "1", "officerName": "Lim", "scheduledDate": "2027-03-01"},
        ({}, []), ({"status": "Cancelled"}, []), ({"stallId": 0}, ["stallId"]), ({"stallId": "1a"}, ["stallId"]),
        ({"stallId": 2, "officerName": " "}, ["officerName"]), ({"scheduledDate": "2027-02-30"}, ["scheduledDate"]),
        ({"stallId": 2, "status": "done"}, ["status"]), ({"stallId": 2}, ["stallId"]), ({"stallId": 1.5}, ["stallId"]),
    )
    stalls, _ = stored(spark)
    failures(spark, lambda log: V.validate_inspections(log, stalls), V.INSPECTION_ROUTES[0], cases + BROKEN)


def test_grades(spark):
    cases = with_fields(
        {"stallId": 1, "grade": "b", "validFrom": "2027-01-01", "validTo": "2028-01-01"},
        ({}, []), ({"inspectionId": 8}, []), ({"stallId": None}, ["stallId"]), ({"stallId": 2, "grade": "E"}, ["grade"]),
        ({"validFrom": "x", "validTo": "x"}, ["validFrom"]), ({"validTo": "x"}, ["validTo"]), ({"validTo": "2027-01-01"}, ["validTo"]),
        ({"stallId": 2, "inspectionId": 9}, ["stallId"]), ({"inspectionId": 9}, ["inspectionId"]),
    )
    check = lambda log: V.validate_grades(log, *stored(spark))
    failures(spark, check, V.GRADE_ROUTES[0], cases + BROKEN)
    assert [r.grade for r in checked(spark, check, V.GRADE_ROUTES[0], [cases[0][0], cases[3][0]])] == ["B", None]


def test_refused_requests_keep_their_input_and_say_what_is_wrong(spark):
    rows = [
        (1, "7", V.CART_SET, "55", '{"quantity": 0, "note": "x"}'),
        (2, None, V.SIGNUP, None, '{"name": "A", "email": "nobody", "password": "made-up", "role": "admin", "pet": "cat"}'),
        (3, "7", V.PROFILE, None, '{"name": "Ana", "email": "ana@mail.example", "password": "made-up"}'),
        (4, "7", V.CHECKOUT_ROUTE, None, '{"paymentMethod": '),
        (5, "7", V.CHECKOUT_ROUTE, None, '{"paymentMethod": "cash", "fulfillment": "takeaway"}'),
    ]
    out = V.validate_rules(log(spark, rows), *stored(spark))
    refused = {r.seq: r for r in out.rejected.collect()}
    assert [r.seq for r in out.accepted.collect()] == [5] and set(refused) == {1, 2, 3, 4}
    assert (refused[1].user_id, refused[1].path_param, refused[1].fields) == ("7", "55", {"quantity": "0", "note": "x"})
    assert [tuple(p) for p in refused[1].problems] == [("quantity", "0", "quantity must be at least 1")]
    assert [tuple(p) for p in refused[2].problems] == [
        ("email", "nobody", "email must be an email address"), ("name", "A", "name must be text of 2 to 100 characters"),
        ("pet", "cat", "pet is not a field of this request"), ("role", "admin", "role must be one of: customer, vendor"),
    ]
    assert [tuple(p) for p in refused[3].problems] == [("password", None, "password is not a field of this request")]
    assert "made-up" not in str(refused)
    assert [tuple(p) for p in refused[4].problems] == [("body", None, "body can't be read")] and refused[4].fields is None
