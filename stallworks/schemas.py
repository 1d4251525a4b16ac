"""Declared schemas of the twelve stored marketplace tables.

Tables are read against these declarations and never inferred; a file
whose columns or types differ is refused (see ``sources.tables``).
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
PROMO_VALUE = T.DecimalType(6, 2)
TS = T.TimestampNTZType()


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


ADDON = _struct(
    ("cart_item_addon_id", T.LongType()),
    ("option_id", T.LongType()),
    ("label", T.StringType()),
    ("price_at_add", MONEY),
)

ORDER_LINE = _struct(
    ("order_item_id", T.LongType()),
    ("product_name", T.StringType()),
    ("quantity", T.IntegerType()),
    ("item_total", MONEY),
    ("product_id", T.LongType()),
    ("stall_id", T.LongType()),
)

SCHEMAS: dict[str, T.StructType] = {
    "stalls": _struct(
        ("stall_id", T.LongType()),
        ("center_id", T.LongType()),
        ("center_name", T.StringType()),
        ("center_location", T.StringType()),
        ("center_description", T.StringType()),
        ("center_image_path", T.StringType()),
        ("name", T.StringType()),
        ("image_path", T.StringType()),
    ),
    "accounts": _struct(
        ("user_id", T.LongType()),
        ("name", T.StringType()),
        ("email", T.StringType()),
        ("role", T.StringType()),
        ("stall_id", T.LongType()),
        ("created_at", TS),
    ),
    "products": _struct(
        ("product_id", T.LongType()),
        ("stall_id", T.LongType()),
        ("name", T.StringType()),
        ("description", T.StringType()),
        ("image_path", T.StringType()),
        ("base_price", MONEY),
        ("likes", T.IntegerType()),
    ),
    "addon_options": _struct(
        ("option_id", T.LongType()),
        ("group_id", T.LongType()),
        ("product_id", T.LongType()),
        ("group_title", T.StringType()),
        ("group_type", T.StringType()),
        ("is_required", T.BooleanType()),
        ("group_sort_order", T.IntegerType()),
        ("label", T.StringType()),
        ("price", MONEY),
        ("sort_order", T.IntegerType()),
    ),
    "cart_items": _struct(
        ("cart_item_id", T.LongType()),
        ("user_id", T.StringType()),
        ("product_id", T.LongType()),
        ("quantity", T.IntegerType()),
        ("unit_price", MONEY),
        ("addons", T.ArrayType(ADDON, True)),
    ),
    "order_headers": _struct(
        ("order_id", T.LongType()),
        ("user_id", T.StringType()),
        ("center_id", T.LongType()),
        ("subtotal", MONEY),
        ("total", MONEY),
        ("payment_method", T.StringType()),
        ("fulfillment", T.StringType()),
        ("status", T.StringType()),
        ("created_at", TS),
        ("lines", T.ArrayType(ORDER_LINE, True)),
    ),
    "agreements": _struct(
        ("agreement_id", T.LongType()),
        ("stall_id", T.LongType()),
        ("name", T.StringType()),
        ("agreement_type", T.StringType()),
        ("start_date", T.DateType()),
        ("expiry_date", T.DateType()),
        ("monthly_rent", MONEY),
        ("status", T.StringType()),
    ),
    "promo_codes": _struct(
        ("promo_id", T.LongType()),
        ("code", T.StringType()),
        ("discount_type", T.StringType()),
        ("discount_value", PROMO_VALUE),
        ("expiry_date", T.DateType()),
        ("usage_limit", T.IntegerType()),
        ("times_used", T.IntegerType()),
        ("is_active", T.BooleanType()),
    ),
    "feedback": _struct(
        ("feedback_id", T.LongType()),
        ("stall_id", T.LongType()),
        ("user_id", T.StringType()),
        ("rating", T.IntegerType()),
        ("comment", T.StringType()),
        ("created_at", TS),
    ),
    "inspections": _struct(
        ("inspection_id", T.LongType()),
        ("stall_id", T.LongType()),
        ("officer_name", T.StringType()),
        ("scheduled_date", T.DateType()),
        ("status", T.StringType()),
        ("completed_date", T.DateType()),
        ("score", T.IntegerType()),
        ("remarks", T.StringType()),
        ("created_at", TS),
    ),
    "hygiene_grades": _struct(
        ("grade_id", T.LongType()),
        ("stall_id", T.LongType()),
        ("inspection_id", T.LongType()),
        ("grade", T.StringType()),
        ("valid_from", T.DateType()),
        ("valid_to", T.DateType()),
        ("created_at", TS),
    ),
    "request_log": _struct(
        ("seq", T.LongType()),
        ("received_at", TS),
        ("user_id", T.StringType()),
        ("route", T.StringType()),
        ("path_param", T.StringType()),
        ("query_string", T.StringType()),
        ("content_type", T.StringType()),
        ("body", T.StringType()),
    ),
}

# Order in which a full load or export writes the tables: parents first.
LOAD_ORDER = [
    "stalls",
    "accounts",
    "products",
    "addon_options",
    "promo_codes",
    "agreements",
    "feedback",
    "inspections",
    "hygiene_grades",
    "cart_items",
    "order_headers",
    "request_log",
]

COMPLAINTS = _struct(
    ("complaint_id", T.LongType()),
    ("stall_id", T.LongType()),
    ("user_id", T.StringType()),
    ("category", T.StringType()),
    ("description", T.StringType()),
    ("status", T.StringType()),
    ("created_at", TS),
)
SCHEMAS["complaints"] = COMPLAINTS


def key_of(table: str) -> str:
    """The key column of a stored table: its first column."""
    return SCHEMAS[table].fields[0].name
