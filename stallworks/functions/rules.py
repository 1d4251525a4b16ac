"""Business rules of the marketplace as Spark column expressions.

Fees, grades, grade validity, promo discount text, order line names and
report labels.  Each is a native expression applied to whole columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stallworks.schemas import MONEY

# Checkout fee rules: a fixed delivery fee, and a minimum spend for
# delivery whose shortfall is charged as a small-order fee.
DELIVERY_FEE = "5.00"
MIN_ORDER = "12.00"

# Inspection score thresholds for hygiene grades A, B and C; lower is D.
GRADE_THRESHOLDS = [(85, "A"), (70, "B"), (55, "C")]
GRADES = ["A", "B", "C", "D"]

# Accepted values of the enumerated columns.
PAYMENT_METHODS = ["cash", "paynow", "visa", "mastercard"]
FULFILLMENTS = ["takeaway", "delivery"]
ROLES = ["customer", "vendor", "admin"]
AGREEMENT_TYPES = ["Rental", "Store Licence", "Food Safety", "Fire Safety", "Other"]
AGREEMENT_STATUSES = ["Active", "Terminated"]
INSPECTION_STATUSES = ["Scheduled", "Completed", "Cancelled"]
DISCOUNT_TYPES = ["percent", "fixed"]
ORDER_STATUSES = ["paid", "refunded"]
GROUP_TYPES = ["radio", "checkbox"]

# Default "today" of the reports and checks.
AS_OF = "2026-07-01"

# An agreement is "Expiring Soon" up to this many days before expiry.
EXPIRING_SOON_DAYS = 30


def money(c: Column) -> Column:
    return c.cast(MONEY)


def order_fees(subtotal: Column, is_delivery: Column) -> dict[str, Column]:
    """Fees for a subtotal: delivery pays the fixed fee plus any shortfall
    below the minimum order; takeaway pays nothing extra."""
    sub = F.coalesce(subtotal, F.lit(0)).cast("decimal(20,2)")
    deliv = F.coalesce(is_delivery, F.lit(False))
    fee = F.when(deliv, F.lit(DELIVERY_FEE).cast(MONEY)).otherwise(F.lit("0.00").cast(MONEY))
    short = F.greatest(F.lit(MIN_ORDER).cast(MONEY) - sub, F.lit(0).cast(MONEY))
    min_fee = F.when(deliv, short).otherwise(F.lit(0))
    return {
        "subtotal": money(sub),
        "delivery_fee": money(fee),
        "min_order_fee": money(min_fee),
        "total": money(sub + fee + min_fee),
        "min_order": F.lit(MIN_ORDER).cast(MONEY),
    }


def score_to_grade(score: Column) -> Column:
    out = None
    for bound, letter in GRADE_THRESHOLDS:
        out = (F.when(score >= bound, letter) if out is None else out.when(score >= bound, letter))
    return F.when(score.isNull(), F.lit(None).cast("string")).otherwise(out.otherwise("D"))


def one_year_later(d: Column) -> Column:
    """The same month and day one year on; 29 February becomes 1 March."""
    return F.date_add(F.add_months(F.trunc(d, "MM"), 12), F.dayofmonth(d) - 1)


def trim_decimal_text(v: Column) -> Column:
    """Decimal text without trailing zeros or a trailing point (10.50 -> 10.5)."""
    s = v.cast("string")
    s = F.regexp_replace(s, r"^(-?[0-9]+\.[0-9]*[1-9])0+$", "$1")
    return F.regexp_replace(s, r"^(-?[0-9]+)\.0*$", "$1")


def discount_text(discount_type: Column, value: Column) -> Column:
    v = trim_decimal_text(value)
    return F.when(discount_type == "percent", F.concat(v, F.lit("% off"))).otherwise(
        F.concat(F.lit("$"), v, F.lit(" off"))
    )


def order_item_name(name: Column, labels: Column) -> Column:
    """'Name (a, b)' from a product name and its add-on labels, or just
    'Name'; cut to 100 characters."""
    full = F.when(
        F.size(labels) > 0, F.concat(name, F.lit(" ("), F.array_join(labels, ", "), F.lit(")"))
    ).otherwise(name)
    return F.substring(full, 1, 100)


def days_to_expiry(expiry: Column, as_of: str) -> Column:
    return F.datediff(expiry, F.lit(as_of).cast("date"))


def agreement_display_status(status: Column, days: Column) -> Column:
    return (
        F.when(status == "Terminated", "Terminated")
        .when(days < 0, "Expired")
        .when(days <= EXPIRING_SOON_DAYS, "Expiring Soon")
        .otherwise("Active")
    )


def date_label(d: Column) -> Column:
    """'30 Sep 2026': day without leading zero, English month, year."""
    return F.date_format(d, "d MMM yyyy")


def rating_stars(rating: Column) -> Column:
    """A five-star bar for a 1-5 rating: filled stars, then empty ones."""
    r = F.greatest(F.least(rating, F.lit(5)), F.lit(0))
    return F.concat(F.repeat(F.lit("★"), r), F.repeat(F.lit("☆"), F.lit(5) - r))


def dollars(amount: Column, prefix: str = "S$") -> Column:
    """Money with exactly two decimals and no separators ('S$1850.00')."""
    return F.concat(F.lit(prefix), amount.cast("decimal(20,2)").cast("string"))


def option_price_label(price: Column) -> Column:
    """'(+$0.50)' beside a priced option, nothing for a free one."""
    return F.when(price > 0, F.concat(F.lit("(+"), dollars(price, "$"), F.lit(")"))).otherwise(F.lit(""))
