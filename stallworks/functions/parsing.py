"""Column expressions that read loosely typed request text.

Request fields arrive as text (JSON values rendered as text, or form
values).  These helpers parse them the way the application's server
does, as native Spark expressions that stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed by the server's string trim: spaces, tabs, line
# breaks, form feeds and the no-break space.
WS = r"[\s\u00a0\ufeff]"

_LEADING_INT = rf"^{WS}*([+-]?[0-9]+)"
_LEADING_NUM = rf"^{WS}*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)"
_WHOLE_NUM = rf"^{WS}*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?{WS}*$"
_DIGITS = r"^[0-9]+$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def js_trim(c: Column) -> Column:
    """Trim white space at both ends, as a JavaScript string trim does."""
    return F.regexp_replace(c, rf"^{WS}+|{WS}+$", "")


def leading_int(c: Column) -> Column:
    """The whole number at the start of the text after white space
    ('2.9' -> 2, '12abc' -> 12, ' 4 ' -> 4); NULL when there is none."""
    digits = F.regexp_extract(c, _LEADING_INT, 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def leading_number(c: Column) -> Column:
    """The decimal number at the start of the text ('4.5kg' -> 4.5)."""
    num = F.regexp_extract(c, _LEADING_NUM, 1)
    return F.when(num != "", num.try_cast("double"))


def numeric(c: Column) -> Column:
    """The number the whole text spells (white space allowed around it)."""
    return F.when(c.rlike(_WHOLE_NUM), js_trim(c).try_cast("double"))


def whole_part(c: Column, is_number: Column) -> Column:
    """The whole number that a field holds: a JSON number's whole part (1e3 -> 1000),
    or the one at the start of a text."""
    return F.when(F.coalesce(is_number, F.lit(False)), c.try_cast("double").try_cast("bigint")).otherwise(leading_int(c))


def whole_number(c: Column) -> Column:
    """An id given as digits only; NULL for anything else."""
    return F.when(c.rlike(_DIGITS), c.try_cast("bigint"))


def real_date(c: Column) -> Column:
    """A real calendar date written yyyy-mm-dd; NULL for anything else."""
    return F.when(c.rlike(_ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def present(payload: Column, name: str) -> Column:
    """True when the decoded body holds the field (JSON nulls are absent)."""
    return F.map_contains_key(payload, F.lit(name))


def field(payload: Column, name: str) -> Column:
    """A body field as text, NULL when absent."""
    return F.element_at(payload, F.lit(name))


def blank(c: Column) -> Column:
    """Absent, empty or only white space."""
    return c.isNull() | (js_trim(c) == "")
