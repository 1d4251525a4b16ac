"""Payload checks for every write route of the application.

Each validator reads the requests of its routes (one row per distinct
seq, body decoded) and returns a ``Validated``: one row per request with
``valid`` and ``error_fields``, split into accepted and rejected.  The
rules reproduce how the application's handlers read loosely typed
input: numbers at the start of text, numeric text, JSON types, trimmed
text lengths counted in code points, and real ISO dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallworks.functions.parsing import field, js_trim, leading_int, leading_number, numeric, present, real_date, whole_part
from stallworks.functions.rules import (
    AGREEMENT_STATUSES,
    AGREEMENT_TYPES,
    DISCOUNT_TYPES,
    FULFILLMENTS,
    GRADES,
    INSPECTION_STATUSES,
    PAYMENT_METHODS,
)
from stallworks.operators.validate import Rule, Validated, fields_of, problems, run_rules
from stallworks.sources.requests import computed_once, requests
from stallworks.sources.tables import SnapshotStore, Tables

def v(name: str) -> Column:
    return field(F.col("payload"), name)


def has(name: str) -> Column:
    return present(F.col("payload"), name)


def kind(name: str) -> Column:
    return F.element_at(F.col("types"), F.lit(name))


def is_text(name: str) -> Column:
    return F.coalesce(kind(name) == "string", F.lit(False))


def trimmed_len(name: str) -> Column:
    return F.char_length(js_trim(v(name)))


def falsy(name: str) -> Column:
    """Absent, NULL, empty text, false or the number 0, as a JavaScript truth test sees it."""
    k = kind(name)
    return (
        ~has(name)
        | (v(name) == "")
        | ((k == "boolean") & (v(name) == "false"))
        | ((k == "number") & (numeric(v(name)) == 0))
    )


def not_in(c: Column, values: list[str]) -> Column:
    return ~F.coalesce(c.isin(values), F.lit(False))


A_DATE = "must be a date written as YYYY-MM-DD"


def one_of(values: list[str]) -> str:
    return "must be one of: " + ", ".join(values)


def at_most_two_decimals(c: Column) -> Column:
    return js_trim(c).rlike(r"^[+-]?[0-9]*(\.[0-9]{0,2})?$") | js_trim(c).rlike(r"^[+-]?[0-9]+\.[0-9]{0,2}0*$")


def _results(df: DataFrame, *extra: Column) -> DataFrame:
    return df.select("seq", "valid", "error_fields", *extra)


PRODUCT_ROUTES = ["POST /api/products", "PUT /api/products/:id"]


def product_rules() -> list[Rule]:
    price = leading_number(v("basePrice"))
    return [
        Rule("stallId", ~has("stallId") | leading_int(v("stallId")).isNull(), "must be a number"),
        Rule("name", ~has("name") | ~is_text("name") | (trimmed_len("name") < 2), "must have at least 2 characters"),
        Rule("basePrice", ~has("basePrice") | price.isNull() | (price < 0), "must be a number of at least 0"),
    ]


def validate_products(log: DataFrame) -> Validated:
    r = run_rules(requests(log, PRODUCT_ROUTES), product_rules(), "first")
    return Validated(_results(r))


MENU_ROUTES = ["POST /api/vendors/menu", "PUT /api/vendors/menu/:id"]
MENU_FIELDS = ["name", "description", "imagePath", "basePrice"]


def _optional_text(name: str, limit: int) -> Column:
    given = has(name) & (v(name) != "")
    return given & (~is_text(name) | (F.char_length(v(name)) > limit))


def menu_rules() -> list[Rule]:
    price = numeric(v("basePrice"))
    return [
        Rule("name", ~is_text("name") | (trimmed_len("name") < 1) | (trimmed_len("name") > 100), "must be text of 1 to 100 characters"),
        Rule("description", _optional_text("description", 500), "must be text of at most 500 characters"),
        Rule("imagePath", _optional_text("imagePath", 300), "must be text of at most 300 characters"),
        Rule("basePrice", price.isNull() | (F.round(price, 2) <= 0), "must be a price above 0"),
    ]


def validate_menu_items(log: DataFrame) -> Validated:
    r = run_rules(requests(log, MENU_ROUTES), menu_rules(), "all", MENU_FIELDS)
    return Validated(_results(r))


CART_ADD, CART_SET = "POST /api/cart", "PUT /api/cart/:cartItemId"


def whole(name: str) -> Column:
    return whole_part(v(name), kind(name) == "number")


def cart_rules(is_add: Column) -> list[Rule]:
    qty = whole("quantity")
    return [
        Rule("productId", is_add & whole("productId").isNull(), "must be a number"),
        Rule("quantity", is_add & has("quantity") & (qty.isNull() | (qty < 1)), "must be at least 1 if it is given"),
        Rule("quantity", ~is_add & (qty.isNull() | (qty < 1)), "must be at least 1"),
    ]


def validate_cart_requests(log: DataFrame) -> Validated:
    is_add = F.col("route") == CART_ADD
    qty = whole("quantity")
    r = run_rules(requests(log, [CART_ADD, CART_SET]), cart_rules(is_add), "first")
    ok = F.col("valid")
    return Validated(
        _results(
            r,
            F.when(ok & is_add, whole("productId")).alias("product_id"),
            F.when(ok, F.when(is_add & ~has("quantity"), F.lit(1)).otherwise(qty)).try_cast("int").alias("quantity"),
        )
    )


CHECKOUT_ROUTE = "POST /api/orders"


from stallworks.plans.body_sql import MALFORMED, field as body_field, leading_int as sql_leading_int, present as body_present

VALIDATE_CHECKOUTS_SQL = f"""
WITH r AS (
  SELECT DISTINCT seq, {MALFORMED} AS malformed, {body_field("paymentMethod")} AS pm, {body_field("fulfillment")} AS ff
  FROM request_log WHERE route = 'POST /api/orders'
), e AS (
  SELECT seq, CASE WHEN malformed THEN ['body']
                   WHEN pm IS NULL OR pm NOT IN ('cash', 'paynow', 'visa', 'mastercard') THEN ['paymentMethod']
                   WHEN ff IS NULL OR ff NOT IN ('takeaway', 'delivery') THEN ['fulfillment']
                   ELSE []::VARCHAR[] END AS error_fields
  FROM r
)
SELECT seq, len(error_fields) = 0 AS valid, error_fields FROM e
"""

VALIDATE_CART_REQUESTS_SQL = f"""
WITH r AS (
  SELECT DISTINCT seq, route, {MALFORMED} AS malformed, {sql_leading_int(body_field("productId"))} AS pid,
         {body_present("quantity")} AS qs, {sql_leading_int(body_field("quantity"))} AS q
  FROM request_log WHERE route IN ('POST /api/cart', 'PUT /api/cart/:cartItemId')
), e AS (
  SELECT *, CASE WHEN malformed THEN ['body']
                 WHEN route = 'POST /api/cart' AND pid IS NULL THEN ['productId']
                 WHEN route = 'POST /api/cart' AND qs AND (q IS NULL OR q < 1) THEN ['quantity']
                 WHEN route <> 'POST /api/cart' AND (q IS NULL OR q < 1) THEN ['quantity']
                 ELSE []::VARCHAR[] END AS error_fields
  FROM r
)
SELECT seq, len(error_fields) = 0 AS valid, error_fields,
       CASE WHEN len(error_fields) = 0 AND route = 'POST /api/cart' THEN pid END AS product_id,
       CASE WHEN len(error_fields) = 0 THEN CAST(CASE WHEN route = 'POST /api/cart' AND NOT qs THEN 1 ELSE q END AS INTEGER) END AS quantity
FROM e
"""


def _num_sql(expr: str) -> str:
    """A number written as the whole text, white space allowed around it."""
    return (f"CASE WHEN regexp_full_match({expr}, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*') "
            f"THEN TRY_CAST(trim({expr}) AS DOUBLE) END")


def _kind_sql(name: str) -> str:
    """The JSON type of a body field ('VARCHAR', 'BIGINT', ...), form fields being text."""
    return (f"(CASE WHEN coalesce(content_type, '') LIKE 'application/x-www-form-urlencoded%' "
            f"THEN CASE WHEN {body_present(name)} THEN 'VARCHAR' END "
            f"ELSE CASE WHEN json_valid(body) THEN json_type(json_extract(body, '$.{name}')) END END)")


def _falsy_sql(name: str) -> str:
    f, k = body_field(name), _kind_sql(name)
    return (f"({f} IS NULL OR {f} = '' OR ({k} = 'BOOLEAN' AND {f} = 'false') "
            f"OR ({k} IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND {_num_sql(f)} = 0))")


VALIDATE_PRODUCTS_SQL = f"""
WITH r AS (
  SELECT DISTINCT seq, {MALFORMED} AS malformed, {sql_leading_int(body_field("stallId"))} AS stall,
         {body_field("name")} AS name, {_kind_sql("name")} AS name_kind,
         TRY_CAST(NULLIF(regexp_extract({body_field("basePrice")}, '^\\s*([+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?)', 1), '') AS DOUBLE) AS price
  FROM request_log WHERE route IN ('POST /api/products', 'PUT /api/products/:id')
), e AS (
  SELECT seq, CASE WHEN malformed THEN ['body'] WHEN stall IS NULL THEN ['stallId']
                   WHEN name IS NULL OR name_kind <> 'VARCHAR' OR length(trim(name)) < 2 THEN ['name']
                   WHEN price IS NULL OR price < 0 THEN ['basePrice'] ELSE []::VARCHAR[] END AS error_fields
  FROM r
)
SELECT seq, len(error_fields) = 0 AS valid, error_fields FROM e
"""

VALIDATE_FEEDBACK_SQL = f"""
WITH r AS (
  SELECT DISTINCT seq, route, {MALFORMED} AS malformed, {_falsy_sql("stallId")} AS no_stall,
         {_falsy_sql("userId")} AS no_user, {body_present("rating")} AS has_rating, {_num_sql(body_field("rating"))} AS rating
  FROM request_log WHERE route IN ('POST /api/feedback', 'PUT /api/feedback/:id')
), e AS (
  SELECT seq, CASE WHEN malformed THEN ['body']
                   WHEN route = 'POST /api/feedback' AND no_stall THEN ['stallId']
                   WHEN route = 'POST /api/feedback' AND no_user THEN ['userId']
                   WHEN NOT has_rating OR rating IS NULL OR rating < 1 OR rating > 5 THEN ['rating']
                   ELSE []::VARCHAR[] END AS error_fields
  FROM r
)
SELECT seq, len(error_fields) = 0 AS valid, error_fields FROM e
"""

VALIDATE_COMPLAINTS_SQL = f"""
WITH r AS (
  SELECT DISTINCT seq, route, {MALFORMED} AS malformed, {_falsy_sql("stallId")} AS a, {_falsy_sql("userId")} AS b,
         {_falsy_sql("description")} AS c, {body_field("status")} AS status
  FROM request_log WHERE route IN ('POST /api/complaints', 'PUT /api/complaints/:id')
), e AS (
  SELECT seq, CASE WHEN malformed THEN ['body']
                   WHEN route = 'POST /api/complaints' AND a THEN ['stallId']
                   WHEN route = 'POST /api/complaints' AND b THEN ['userId']
                   WHEN route = 'POST /api/complaints' AND c THEN ['description']
                   WHEN route <> 'POST /api/complaints' AND (status IS NULL OR status = '') THEN ['status']
                   ELSE []::VARCHAR[] END AS error_fields
  FROM r
)
SELECT seq, len(error_fields) = 0 AS valid, error_fields FROM e
"""

_DATE_SQL = "CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({x} AS DATE) END"

VALIDATE_PROMOS_SQL = f"""
WITH r AS (
  SELECT DISTINCT seq, {MALFORMED} AS malformed, {body_field("code")} AS code, {_kind_sql("code")} AS code_kind,
         {body_field("discountType")} AS dtype,
         TRY_CAST(NULLIF(regexp_extract({body_field("discountValue")}, '^\\s*([+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?)', 1), '') AS DOUBLE) AS dval,
         {_DATE_SQL.format(x=body_field("expiryDate"))} AS expiry,
         {sql_leading_int(body_field("usageLimit"))} AS lim,
         {body_present("isActive")} AS has_active, {_kind_sql("isActive")} AS active_kind, {body_field("isActive")} AS active
  FROM request_log WHERE route IN ('POST /api/promos', 'PUT /api/promos/:id')
), e AS (
  SELECT *, CASE WHEN malformed THEN ['body']
                 WHEN code IS NULL OR code_kind <> 'VARCHAR' OR NOT regexp_full_match(trim(code), '[A-Za-z0-9]{{3,50}}') THEN ['code']
                 WHEN dtype IS NULL OR dtype NOT IN ('percent', 'fixed') THEN ['discountType']
                 WHEN dval IS NULL OR dval <= 0 OR (dtype = 'percent' AND dval > 100) THEN ['discountValue']
                 WHEN expiry IS NULL THEN ['expiryDate']
                 WHEN lim IS NULL OR lim < 1 THEN ['usageLimit']
                 WHEN has_active AND NOT (active_kind = 'BOOLEAN' OR (active_kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                      AND {_num_sql("active")} IN (0, 1))) THEN ['isActive']
                 ELSE []::VARCHAR[] END AS error_fields
  FROM r
)
SELECT seq, len(error_fields) = 0 AS valid, error_fields,
       CASE WHEN len(error_fields) = 0 THEN upper(trim(code)) END AS code,
       CASE WHEN len(error_fields) = 0 THEN CAST(round(dval, 2) AS DECIMAL(6,2)) END AS discount_value,
       CASE WHEN len(error_fields) = 0 THEN CAST(lim AS INTEGER) END AS usage_limit,
       CASE WHEN len(error_fields) = 0 THEN CASE WHEN NOT has_active THEN true WHEN active_kind = 'BOOLEAN' THEN active = 'true'
                                                 ELSE {_num_sql("active")} <> 0 END END AS is_active
FROM e
"""


def _keys_sql() -> str:
    """Names of the non-null body fields."""
    return ("(CASE WHEN coalesce(content_type, '') LIKE 'application/x-www-form-urlencoded%' "
            "THEN list_transform(string_split(body, '&'), lambda p: url_decode(replace(split_part(p, '=', 1), '+', ' '))) "
            "ELSE list_filter(json_keys(body), lambda k: json_type(json_extract(body, '$.\"' || k || '\"')) <> 'NULL') END)")


def _all_errors_sql(checks: list[tuple[str, str]], known: list[str]) -> str:
    """Sorted distinct failing fields in 'all' mode, unknown fields included."""
    cases = ", ".join(f"CASE WHEN coalesce({cond}, true) THEN '{name}' END" for name, cond in checks)
    known_list = ", ".join(f"'{k}'" for k in known)
    return (f"CASE WHEN malformed THEN ['body'] ELSE list_sort(list_distinct(list_filter([{cases}], lambda x: x IS NOT NULL) "
            f"|| list_filter(coalesce(keys, []), lambda k: NOT list_contains([{known_list}], k)))) END")


_MENU_CHECKS = [
    ("name", f"NOT ({_kind_sql('name')} = 'VARCHAR' AND length(trim({body_field('name')})) BETWEEN 1 AND 100)"),
    ("description", f"{body_field('description')} IS NOT NULL AND {body_field('description')} <> '' "
                    f"AND NOT ({_kind_sql('description')} = 'VARCHAR' AND length({body_field('description')}) <= 500)"),
    ("imagePath", f"{body_field('imagePath')} IS NOT NULL AND {body_field('imagePath')} <> '' "
                  f"AND NOT ({_kind_sql('imagePath')} = 'VARCHAR' AND length({body_field('imagePath')}) <= 300)"),
    ("basePrice", f"NOT coalesce({_num_sql(body_field('basePrice'))} > 0, false)"),
]

VALIDATE_MENU_ITEMS_SQL = f"""
WITH r AS (
  SELECT DISTINCT seq, body, content_type, {MALFORMED} AS malformed
  FROM request_log WHERE route IN ('POST /api/vendors/menu', 'PUT /api/vendors/menu/:id')
), k AS (SELECT *, CASE WHEN NOT malformed AND body IS NOT NULL THEN {_keys_sql()} END AS keys FROM r),
e AS (SELECT seq, {_all_errors_sql(_MENU_CHECKS, ["name", "description", "imagePath", "basePrice"])} AS error_fields FROM k)
SELECT seq, len(error_fields) = 0 AS valid, error_fields FROM e
"""


_RENT = body_field("monthlyRent")
_TWO_DECIMALS = (f"(regexp_full_match(trim({_RENT}), '[+-]?[0-9]*(\\.[0-9]{{0,2}})?') "
                 f"OR regexp_full_match(trim({_RENT}), '[+-]?[0-9]+\\.[0-9]{{0,2}}0*'))")
_START = _DATE_SQL.format(x=body_field("startDate"))
_EXPIRY = _DATE_SQL.format(x=body_field("expiryDate"))
_AGREEMENT_CHECKS = [
    ("name", f"NOT ({_kind_sql('name')} = 'VARCHAR' AND length(trim({body_field('name')})) BETWEEN 1 AND 150)"),
    ("agreementType", f"NOT coalesce({body_field('agreementType')} IN "
                      "('Rental', 'Store Licence', 'Food Safety', 'Fire Safety', 'Other'), false)"),
    ("startDate", f"{_START} IS NULL"),
    ("expiryDate", f"{_EXPIRY} IS NULL OR ({_START} IS NOT NULL AND {_EXPIRY} <= {_START})"),
    ("monthlyRent", f"CASE WHEN coalesce({body_field('agreementType')} = 'Rental', false) "
                    f"THEN {_num_sql(_RENT)} IS NULL OR {_num_sql(_RENT)} <= 0 OR NOT coalesce({_TWO_DECIMALS}, false) "
                    f"ELSE {_RENT} IS NOT NULL AND ({_num_sql(_RENT)} IS NULL OR {_num_sql(_RENT)} < 0 "
                    f"OR NOT coalesce({_TWO_DECIMALS}, false)) END"),
    ("status", f"{body_present('status')} AND NOT coalesce({body_field('status')} IN ('Active', 'Terminated'), false)"),
]

VALIDATE_AGREEMENTS_SQL = f"""
WITH r AS (
  SELECT DISTINCT seq, body, content_type, {MALFORMED} AS malformed
  FROM request_log WHERE route IN ('POST /api/vendors/agreements', 'PUT /api/vendors/agreements/:id')
), k AS (SELECT *, CASE WHEN NOT malformed AND body IS NOT NULL THEN {_keys_sql()} END AS keys FROM r),
e AS (SELECT seq, {_all_errors_sql(_AGREEMENT_CHECKS, ["name", "agreementType", "startDate", "expiryDate", "monthlyRent", "status"])} AS error_fields FROM k)
SELECT seq, len(error_fields) = 0 AS valid, error_fields FROM e
"""

_EMAIL = f"trim({body_field('email')})"
_USER_CHECKS = [
    ("name", f"NOT ({_kind_sql('name')} = 'VARCHAR' AND length(trim({body_field('name')})) BETWEEN 2 AND 100)"),
    ("email", f"NOT ({_kind_sql('email')} = 'VARCHAR' AND length({_EMAIL}) <= 255 "
              f"AND regexp_full_match({_EMAIL}, '[^\\s@]+@([A-Za-z0-9-]+\\.)+[A-Za-z0-9-]+'))"),
]
_ROLE_CHECK = ("role", f"{body_present('role')} AND NOT coalesce({body_field('role')} IN ('customer', 'vendor'), false)")

VALIDATE_USERS_SQL = f"""
WITH r AS (
  SELECT DISTINCT seq, route, body, content_type, {MALFORMED} AS malformed
  FROM request_log WHERE route IN ('POST /api/auth/signup', 'PUT /api/auth/me')
), k AS (SELECT *, CASE WHEN NOT malformed AND body IS NOT NULL THEN {_keys_sql()} END AS keys FROM r),
e AS (
  SELECT seq, {_all_errors_sql(_USER_CHECKS + [_ROLE_CHECK], ["name", "email", "role", "password"])} AS error_fields
  FROM k WHERE route = 'POST /api/auth/signup'
  UNION ALL
  SELECT seq, {_all_errors_sql(_USER_CHECKS, ["name", "email"])} FROM k WHERE route = 'PUT /api/auth/me'
)
SELECT seq, len(error_fields) = 0 AS valid, error_fields FROM e
"""


VALIDATE_INSPECTIONS_SQL = f"""
WITH r AS (
  SELECT DISTINCT seq, {MALFORMED} AS malformed, {_num_sql(body_field("stallId"))} AS stall,
         {body_field("officerName")} AS officer, {_kind_sql("officerName")} AS officer_kind,
         {_DATE_SQL.format(x=body_field("scheduledDate"))} AS d,
         {body_present("status")} AS has_status, {body_field("status")} AS status
  FROM request_log WHERE route IN ('POST /api/inspections', 'PUT /api/inspections/:id')
), e AS (
  SELECT seq, CASE WHEN malformed THEN ['body'] WHEN stall IS NULL OR stall = 0 THEN ['stallId']
                   WHEN officer IS NULL OR officer_kind <> 'VARCHAR' OR trim(officer) = '' THEN ['officerName']
                   WHEN d IS NULL THEN ['scheduledDate']
                   WHEN has_status AND status NOT IN ('Scheduled', 'Completed', 'Cancelled') THEN ['status']
                   WHEN stall <> floor(stall) OR CAST(stall AS BIGINT) NOT IN (SELECT stall_id FROM stalls) THEN ['stallId']
                   ELSE []::VARCHAR[] END AS error_fields
  FROM r
)
SELECT seq, len(error_fields) = 0 AS valid, error_fields FROM e
"""

VALIDATE_GRADES_SQL = f"""
WITH r AS (
  SELECT DISTINCT seq, {MALFORMED} AS malformed, {_num_sql(body_field("stallId"))} AS stall,
         upper({body_field("grade")}) AS grade, {_DATE_SQL.format(x=body_field("validFrom"))} AS vf,
         {_DATE_SQL.format(x=body_field("validTo"))} AS vt, {body_present("inspectionId")} AS has_insp,
         {_num_sql(body_field("inspectionId"))} AS insp
  FROM request_log WHERE route IN ('POST /api/hygiene-grades', 'PUT /api/hygiene-grades/:id')
), e AS (
  SELECT seq, grade, CASE WHEN malformed THEN ['body'] WHEN stall IS NULL OR stall = 0 THEN ['stallId']
                   WHEN grade IS NULL OR grade NOT IN ('A', 'B', 'C', 'D') THEN ['grade']
                   WHEN vf IS NULL THEN ['validFrom'] WHEN vt IS NULL THEN ['validTo'] WHEN vt <= vf THEN ['validTo']
                   WHEN stall <> floor(stall) OR CAST(stall AS BIGINT) NOT IN (SELECT stall_id FROM stalls) THEN ['stallId']
                   WHEN has_insp AND (insp IS NULL OR insp <> floor(insp)
                        OR CAST(insp AS BIGINT) NOT IN (SELECT inspection_id FROM inspections)) THEN ['inspectionId']
                   ELSE []::VARCHAR[] END AS error_fields
  FROM r
)
SELECT seq, len(error_fields) = 0 AS valid, error_fields, CASE WHEN len(error_fields) = 0 THEN grade END AS grade FROM e
"""


def checkout_rules() -> list[Rule]:
    return [
        Rule("paymentMethod", not_in(v("paymentMethod"), PAYMENT_METHODS), one_of(PAYMENT_METHODS)),
        Rule("fulfillment", not_in(v("fulfillment"), FULFILLMENTS), one_of(FULFILLMENTS)),
    ]


def validate_checkouts(log: DataFrame) -> Validated:
    return Validated(_results(run_rules(requests(log, [CHECKOUT_ROUTE]), checkout_rules(), "first")))


PROMO_ROUTES = ["POST /api/promos", "PUT /api/promos/:id"]


def promo_rules() -> list[Rule]:
    value = leading_number(v("discountValue"))
    limit = leading_int(v("usageLimit"))
    active_ok = (
        ((kind("isActive") == "boolean"))
        | ((kind("isActive") == "number") & numeric(v("isActive")).isin([0.0, 1.0]))
    )
    return [
        Rule("code", ~is_text("code") | ~js_trim(v("code")).rlike("^[A-Za-z0-9]{3,50}$"),
             "must be 3 to 50 letters and digits"),
        Rule("discountType", not_in(v("discountType"), DISCOUNT_TYPES), one_of(DISCOUNT_TYPES)),
        Rule(
            "discountValue",
            value.isNull() | (value <= 0) | ((v("discountType") == "percent") & (value > 100)),
            "must be above 0, and at most 100 for a percentage",
        ),
        Rule("expiryDate", real_date(v("expiryDate")).isNull(), A_DATE),
        Rule("usageLimit", limit.isNull() | (limit < 1), "must be at least 1"),
        Rule("isActive", has("isActive") & ~F.coalesce(active_ok, F.lit(False)), "must be true, false, 1 or 0"),
    ]


def cleaned_promo(ok: Column) -> list[Column]:
    active = F.when(~has("isActive"), F.lit(True)).when(
        kind("isActive") == "boolean", v("isActive") == "true"
    ).otherwise(numeric(v("isActive")) != 0)
    return [
        F.when(ok, F.upper(js_trim(v("code")))).alias("code"),
        F.when(ok, F.round(leading_number(v("discountValue")), 2).try_cast("decimal(6,2)")).alias("discount_value"),
        F.when(ok, leading_int(v("usageLimit")).try_cast("int")).alias("usage_limit"),
        F.when(ok, active).alias("is_active"),
    ]


def validate_promos(log: DataFrame) -> Validated:
    r = run_rules(requests(log, PROMO_ROUTES), promo_rules(), "first")
    return Validated(_results(r, *cleaned_promo(F.col("valid"))))


AGREEMENT_ROUTES = ["POST /api/vendors/agreements", "PUT /api/vendors/agreements/:id"]
AGREEMENT_FIELDS = ["name", "agreementType", "startDate", "expiryDate", "monthlyRent", "status"]


def agreement_rules() -> list[Rule]:
    start, expiry = real_date(v("startDate")), real_date(v("expiryDate"))
    rent = numeric(v("monthlyRent"))
    rental = F.coalesce(v("agreementType") == "Rental", F.lit(False))
    rent_bad_rental = rent.isNull() | (rent <= 0) | ~at_most_two_decimals(v("monthlyRent"))
    rent_bad_other = has("monthlyRent") & (rent.isNull() | (rent < 0) | ~at_most_two_decimals(v("monthlyRent")))
    return [
        Rule("name", ~is_text("name") | (trimmed_len("name") < 1) | (trimmed_len("name") > 150), "must be text of 1 to 150 characters"),
        Rule("agreementType", not_in(v("agreementType"), AGREEMENT_TYPES), one_of(AGREEMENT_TYPES)),
        Rule("startDate", start.isNull(), A_DATE),
        Rule("expiryDate", expiry.isNull() | (start.isNotNull() & (expiry <= start)), "must be a date after startDate"),
        Rule("monthlyRent", F.when(rental, rent_bad_rental).otherwise(rent_bad_other),
             "must be an amount with at most two decimals, and above 0 for a rental"),
        Rule("status", has("status") & not_in(v("status"), AGREEMENT_STATUSES), one_of(AGREEMENT_STATUSES)),
    ]


def validate_agreements(log: DataFrame) -> Validated:
    r = run_rules(requests(log, AGREEMENT_ROUTES), agreement_rules(), "all", AGREEMENT_FIELDS)
    return Validated(_results(r))


OPEN_ROLES = ["customer", "vendor"]  # roles that a new account may choose
SIGNUP, PROFILE = "POST /api/auth/signup", "PUT /api/auth/me"
EMAIL_PATTERN = r"^[^\s@]+@([A-Za-z0-9-]+\.)+[A-Za-z0-9-]+$"


def user_rules(signup: bool) -> list[Rule]:
    email = js_trim(v("email"))
    rules = [
        Rule("name", ~is_text("name") | (trimmed_len("name") < 2) | (trimmed_len("name") > 100), "must be text of 2 to 100 characters"),
        Rule("email", ~is_text("email") | (F.char_length(email) > 255) | ~email.rlike(EMAIL_PATTERN), "must be an email address"),
    ]
    if signup:
        rules.append(Rule("role", has("role") & not_in(v("role"), OPEN_ROLES), one_of(OPEN_ROLES)))
    return rules


SIGNUP_FIELDS, PROFILE_FIELDS = ["name", "email", "role", "password"], ["name", "email"]


def validate_users(log: DataFrame) -> Validated:
    r = requests(log, [SIGNUP, PROFILE])
    sign = run_rules(r.where(F.col("route") == SIGNUP), user_rules(True), "all", SIGNUP_FIELDS)
    edit = run_rules(r.where(F.col("route") == PROFILE), user_rules(False), "all", PROFILE_FIELDS)
    return Validated(_results(sign).unionByName(_results(edit)))


FEEDBACK_CREATE, FEEDBACK_EDIT = "POST /api/feedback", "PUT /api/feedback/:id"


def feedback_rules(create: Column) -> list[Rule]:
    rating = numeric(v("rating"))
    return [
        Rule("stallId", create & falsy("stallId"), "is required"),
        Rule("userId", create & falsy("userId"), "is required"),
        Rule("rating", ~has("rating") | rating.isNull() | (rating < 1) | (rating > 5), "must be a number from 1 to 5"),
    ]


def validate_feedback(log: DataFrame) -> Validated:
    r = requests(log, [FEEDBACK_CREATE, FEEDBACK_EDIT])
    return Validated(_results(run_rules(r, feedback_rules(F.col("route") == FEEDBACK_CREATE), "first")))


COMPLAINT_CREATE, COMPLAINT_STATUS = "POST /api/complaints", "PUT /api/complaints/:id"


def complaint_rules(create: Column) -> list[Rule]:
    return [
        Rule("stallId", create & falsy("stallId"), "is required"),
        Rule("userId", create & falsy("userId"), "is required"),
        Rule("description", create & falsy("description"), "is required"),
        Rule("status", ~create & (~has("status") | (v("status") == "")), "is required"),
    ]


def validate_complaints(log: DataFrame) -> Validated:
    r = requests(log, [COMPLAINT_CREATE, COMPLAINT_STATUS])
    return Validated(_results(run_rules(r, complaint_rules(F.col("route") == COMPLAINT_CREATE), "first")))


INSPECTION_ROUTES = ["POST /api/inspections", "PUT /api/inspections/:id"]


def _stall_number() -> Column:
    return numeric(v("stallId"))


def with_known_stalls(df: DataFrame, stalls: DataFrame) -> DataFrame:
    known = stalls.select(F.col("stall_id").alias("known_stall"), F.lit(True).alias("stall_exists")).distinct()
    sid = F.when(_stall_number() == F.floor(_stall_number()), _stall_number().try_cast("bigint"))
    return df.withColumn("stall_num", sid).join(
        known, F.col("stall_num") == F.col("known_stall"), "left"
    ).withColumn("stall_exists", F.coalesce(F.col("stall_exists"), F.lit(False)))


def inspection_rules() -> list[Rule]:
    stall = _stall_number()
    return [
        Rule("stallId", ~has("stallId") | stall.isNull() | (stall == 0), "must be a number"),
        Rule("officerName", ~is_text("officerName") | (trimmed_len("officerName") == 0), "is required"),
        Rule("scheduledDate", real_date(v("scheduledDate")).isNull(), A_DATE),
        Rule("status", has("status") & not_in(v("status"), INSPECTION_STATUSES), one_of(INSPECTION_STATUSES)),
        Rule("stallId", ~F.col("stall_exists"), "names no stored stall"),
    ]


def validate_inspections(log: DataFrame, stalls: DataFrame) -> Validated:
    r = with_known_stalls(requests(log, INSPECTION_ROUTES), stalls)
    return Validated(_results(run_rules(r, inspection_rules(), "first")))


GRADE_ROUTES = ["POST /api/hygiene-grades", "PUT /api/hygiene-grades/:id"]


def grade_rules() -> list[Rule]:
    stall = _stall_number()
    vf, vt = real_date(v("validFrom")), real_date(v("validTo"))
    return [
        Rule("stallId", ~has("stallId") | stall.isNull() | (stall == 0), "must be a number"),
        Rule("grade", ~has("grade") | not_in(F.upper(v("grade")), GRADES), one_of(GRADES)),
        Rule("validFrom", vf.isNull(), A_DATE),
        Rule("validTo", vt.isNull(), A_DATE),
        Rule("validTo", vt <= vf, "must be after validFrom"),
        Rule("stallId", ~F.col("stall_exists"), "names no stored stall"),
        Rule("inspectionId", has("inspectionId") & ~F.col("inspection_exists"), "names no stored inspection"),
    ]


def with_known_inspections(df: DataFrame, inspections: DataFrame) -> DataFrame:
    known = inspections.select(F.col("inspection_id").alias("known_inspection"), F.lit(True).alias("inspection_exists")).distinct()
    num = numeric(v("inspectionId"))
    iid = F.when(num == F.floor(num), num.try_cast("bigint"))
    return df.withColumn("inspection_num", iid).join(
        known, F.col("inspection_num") == F.col("known_inspection"), "left"
    ).withColumn("inspection_exists", F.coalesce(F.col("inspection_exists"), F.lit(False)))


def validate_grades(log: DataFrame, stalls: DataFrame, inspections: DataFrame) -> Validated:
    r = with_known_inspections(with_known_stalls(requests(log, GRADE_ROUTES), stalls), inspections)
    r = run_rules(r, grade_rules(), "first")
    return Validated(_results(r, F.when(F.col("valid"), F.upper(v("grade"))).alias("grade")))


def _job(fn, *tables):
    def run(spark: SparkSession, root: str) -> DataFrame:
        t = Tables(spark, root)
        return fn(t.request_log, *[getattr(t, n) for n in tables]).results

    run.__name__ = fn.__name__ + "_job"
    run.__doc__ = f"All requests checked by {fn.__name__}, with their valid flag and failing fields."
    return run


validate_products_job = _job(validate_products)
validate_menu_items_job = _job(validate_menu_items)
validate_cart_requests_job = _job(validate_cart_requests)
validate_checkouts_job = _job(validate_checkouts)
validate_promos_job = _job(validate_promos)
validate_agreements_job = _job(validate_agreements)
validate_users_job = _job(validate_users)
validate_feedback_job = _job(validate_feedback)
validate_complaints_job = _job(validate_complaints)
validate_inspections_job = _job(validate_inspections, "stalls")
validate_grades_job = _job(validate_grades, "stalls", "inspections")


ROUTE_RULES = {
    "products": (PRODUCT_ROUTES, lambda: product_rules(), None),
    "menu_items": (MENU_ROUTES, lambda: menu_rules(), MENU_FIELDS),
    "checkouts": ([CHECKOUT_ROUTE], lambda: checkout_rules(), None),
    "promos": (PROMO_ROUTES, lambda: promo_rules(), None),
    "agreements": (AGREEMENT_ROUTES, lambda: agreement_rules(), AGREEMENT_FIELDS),
    "feedback": ([FEEDBACK_CREATE, FEEDBACK_EDIT], lambda: feedback_rules(F.col("route") == FEEDBACK_CREATE), None),
    "complaints": ([COMPLAINT_CREATE, COMPLAINT_STATUS],
                   lambda: complaint_rules(F.col("route") == COMPLAINT_CREATE), None),
    "cart_requests": ([CART_ADD, CART_SET], lambda: cart_rules(F.col("route") == CART_ADD), None),
    "signups": ([SIGNUP], lambda: user_rules(True), SIGNUP_FIELDS),
    "profiles": ([PROFILE], lambda: user_rules(False), PROFILE_FIELDS),
    "inspections": (INSPECTION_ROUTES, lambda: inspection_rules(), None),
    "grades": (GRADE_ROUTES, lambda: grade_rules(), None),
}


# Body fields that are never stored with a checked request.
SECRET_FIELDS = ["password"]


def validate_rules(log: DataFrame, stalls: DataFrame, inspections: DataFrame, mode: str = "all") -> Validated:
    """Run every route's rule set over the whole log in one mode, decoding it once.

    In ``all`` mode every failing field of a request is listed; in
    ``first`` mode only the first.  Unknown fields count only in ``all``
    mode and only for rule sets that list their fields.  Each request keeps
    who sent it, its path parameter and its fields, and each problem its
    value and a message; passwords are left out of both.  A body that can't
    be read has no fields: look it up in the log by ``seq``.
    """
    r = requests(log, [route for routes, _, _ in ROUTE_RULES.values() for route in routes])
    r = with_known_inspections(with_known_stalls(r, stalls), inspections)
    rule_sets, found = [], []
    for name, (routes, rules, known) in ROUTE_RULES.items():
        here = F.col("route").isin(routes)
        rule_sets.append(F.when(here, F.lit(name)))
        found.append(F.when(here, problems(rules(), mode, known if mode == "all" else None)))
    r = computed_once(r, {"found": F.coalesce(*found)})
    secret = lambda name: name.isin(SECRET_FIELDS)
    shown = F.transform(F.col("found"), lambda p: p.withField("value", F.when(~secret(p["field"]), p["value"])))
    return Validated(r.select(
        "seq", "route", F.coalesce(*rule_sets).alias("rule_set"), (F.size("found") == 0).alias("valid"),
        fields_of(F.col("found")).alias("error_fields"), "received_at", "user_id", "path_param",
        F.map_filter("payload", lambda name, _: ~secret(name)).alias("fields"), shown.alias("problems"),
    ))


def validate_rules_job(spark: SparkSession, root: str) -> DataFrame:
    """Check every write request of the log and publish accepted and rejected ones apart.

    Both lie in one dataset partitioned by ``valid``, so they come from one
    pass over the log, and a reader of the rejected requests opens only theirs."""
    t = Tables(spark, root)
    checked = validate_rules(t.request_log, t.stalls, t.inspections).results
    with SnapshotStore.for_job(spark, "checked_requests").draft() as new:
        written = new.write("requests", checked, partition_by=("valid",))
    return written.withColumn("valid", F.col("valid").cast("boolean")).select(*checked.columns)
