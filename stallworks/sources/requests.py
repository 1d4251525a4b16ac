"""The raw request log as typed request rows.

The log holds every HTTP request the application received, in arrival
order (``seq``), with repeats of a delivery and bodies in JSON or form
encoding.  ``requests`` gives one row per distinct ``seq`` for the routes
asked for, with the body decoded into a ``payload`` map of text values
and a ``malformed`` flag; every request job reads the log through it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FORM = "application/x-www-form-urlencoded"


def percent_decode(c: Column, plus_is_space: bool) -> Column:
    """Percent-decode text; text that does not decode is kept as sent."""
    src = c if plus_is_space else F.replace(c, F.lit("+"), F.lit("%2B"))
    return F.coalesce(F.try_url_decode(src), c)


def last_value_map(entries: Column) -> Column:
    """A map from key/value entries in which a repeated key keeps its last
    value.  The entries are read once (a fold), so the expression stays
    linear in its input however the optimizer inlines it."""
    empty = F.create_map().cast("map<string,string>")
    return F.aggregate(
        entries,
        empty,
        lambda acc, e: F.map_concat(
            F.map_filter(acc, lambda k, v: k != e["key"]), F.create_map(e["key"], e["value"])
        ),
    )


def _is_form(content_type: Column) -> Column:
    return F.coalesce(F.lower(content_type).startswith(FORM), F.lit(False))


STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A number with a fraction or an exponent would be rewritten by parsing (12.50 to
# 12.5), so its text is first put between marks, as a string.  The pattern goes
# from number to number and steps over whole strings.
MARK = "\ue000"
_NUMBER_TOKEN = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)'


def _keep_number_text(body: Column) -> Column:
    marked = F.regexp_replace(body, _NUMBER_TOKEN, f'$1"{MARK}$2{MARK}"')
    return F.when(body.rlike(r"[0-9][.eE]|-0"), marked).otherwise(body)


def _without_marks(value: Column) -> Column:
    return F.regexp_replace(value, f'"?{MARK}([-+.0-9eE]+){MARK}"?', "$1")


def json_object(body: Column) -> Column:
    """The fields of a body that is one JSON object, as text; NULL for any other.

    The body is parsed inside a list, followed by another field, so text after
    the object's end breaks the whole."""
    return _only_object(_parsed(_keep_number_text(body)))


def _parsed(body: Column) -> Column:
    whole = F.concat(F.lit('{"body":['), body, F.lit('],"end":[]}'))
    return F.from_json(whole, "map<string,array<map<string,string>>>", STRICT)


def _only_object(parsed: Column) -> Column:
    one = (F.size(parsed) == 2) & (F.size(parsed["body"]) == 1) & parsed["end"].isNotNull()
    return F.when(one, parsed["body"][0])


def _json_ok(body: Column) -> Column:
    return _only_object(_parsed(body)).isNotNull()  # without keeping the text of numbers


def _json_entries(fields: Column) -> Column:
    kept = F.filter(F.map_entries(fields), lambda e: e["value"].isNotNull())
    return F.transform(kept, lambda e: F.struct(e["key"].alias("key"), _without_marks(e["value"]).alias("value")))


def _form_ok(body: Column) -> Column:
    return ~F.exists(F.split(body, "&"), lambda p: ~p.contains("="))


def malformed_flag(body: Column, content_type: Column) -> Column:
    """True when a body is present but is not one JSON object (JSON
    content) or has a pair without '=' (form content)."""
    return F.when(body.isNull(), F.lit(False)).when(_is_form(content_type), ~_form_ok(body)).otherwise(~_json_ok(body))


def _form_pairs(body: Column) -> Column:
    return F.transform(
        F.split(body, "&"),
        lambda p: F.struct(
            percent_decode(F.substring_index(p, "=", 1), True).alias("key"),
            percent_decode(F.regexp_extract(p, "^[^=]*=(.*)$", 1), True).alias("value"),
        ),
    )


_JSON_KINDS = [("STRING", "string"), ("BOOLEAN", "boolean"), ("ARRAY", "array"), ("OBJECT", "object")]


def json_kind(schema: Column) -> Column:
    """'string', 'number', 'boolean', 'array' or 'object' from a variant schema name."""
    out = F.when(F.lit(False), F.lit(None).cast("string"))
    for prefix, kind in _JSON_KINDS:
        out = out.when(schema.startswith(prefix), F.lit(kind))
    return out.otherwise(F.lit("number"))


def _unique_or_last(entries: Column) -> Column:
    """A map from key/value entries; the fold that keeps the last of
    repeated keys runs only when a key actually repeats."""
    keys = F.transform(entries, lambda e: e["key"])
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), F.map_from_entries(entries)).otherwise(
        last_value_map(entries)
    )


def computed_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns that are costly to compute.  As the output of a generator they are
    not computed again by each expression or filter that reads them."""
    one = df.withColumn("__once", F.explode(F.array(F.struct(*(c.alias(n) for n, c in columns.items())))))
    return one.withColumns({n: F.col(f"__once.{n}") for n in columns}).drop("__once")


def with_payload(df: DataFrame, types: bool = True) -> DataFrame:
    """Add ``payload`` (field -> text), ``malformed`` and, optionally,
    ``types`` (field -> JSON type) decoded from ``body`` and ``content_type``.

    A body is parsed once: the map comes straight from the parsed fields, and the
    fold that resolves repeated keys runs only for bodies that repeat a key."""
    body, form = F.col("body"), _is_form(F.col("content_type"))
    df = computed_once(df, {"__parsed": F.when(~form, _parsed(_keep_number_text(body)))})
    entries = F.when(form, _form_pairs(body)).otherwise(_json_entries(_only_object(F.col("__parsed"))))
    if types:
        kinds = F.map_filter(
            F.transform_values(
                F.from_json(body, "map<string,variant>"),
                lambda k, v: F.when(~F.is_variant_null(v), json_kind(F.schema_of_variant(v))),
            ),
            lambda k, v: v.isNotNull(),
        )
        type_entries = F.when(
            form, F.transform(_form_pairs(body), lambda e: F.struct(e["key"].alias("key"), F.lit("string").alias("value")))
        ).otherwise(F.map_entries(kinds))
    parts = {"__entries": F.when(~form | _form_ok(body), entries)}
    if types:
        parts["__types"] = type_entries
    df = computed_once(df, parts)
    malformed = body.isNotNull() & F.col("__entries").isNull()
    empty = F.create_map().cast("map<string,string>")
    as_map = lambda c: F.when(body.isNull(), empty).when(~malformed, _unique_or_last(F.col(c)))
    columns = {"payload": as_map("__entries"), "malformed": malformed}
    if types:
        columns["types"] = as_map("__types")
    return computed_once(df, columns).drop("__parsed", *parts)


def decode_body(body: Column, content_type: Column) -> tuple[Column, Column]:
    """(payload, malformed) as column expressions, for small inputs and
    checks; bulk decoding goes through ``with_payload``."""
    malformed = malformed_flag(body, content_type)
    pairs = F.when(_is_form(content_type), _form_pairs(body)).otherwise(_json_entries(json_object(body)))
    empty = F.create_map().cast("map<string,string>")
    payload = F.when(body.isNull(), empty).when(~malformed, _unique_or_last(pairs))
    return payload, malformed


def distinct_log(log: DataFrame, routes: Iterable[str] | None = None, columns: list[str] | None = None) -> DataFrame:
    """One row per distinct seq, optionally only for some routes and columns.

    Rows equal in seq are copies of one delivery, so a plain ``distinct``
    over the needed columns (a hash aggregation) removes the repeats.  The
    route filter is applied first, so it reaches the Parquet scan."""
    if routes is not None:
        log = log.where(F.col("route").isin(list(routes)))
    if columns is not None:
        log = log.select(*columns)
    return log.distinct()


def decode(log: DataFrame, types: bool = True) -> DataFrame:
    """Decode bodies and path parameters of (already distinct) log rows."""
    df = with_payload(log, types)
    cols = ["seq", "received_at", "user_id", "route",
            percent_decode(F.col("path_param"), False).alias("path_param"), "query_string", "payload", "malformed"]
    if types:
        cols.append("types")
    return df.select(*cols)


def requests(log: DataFrame, routes: Iterable[str] | None = None, types: bool = True) -> DataFrame:
    """Distinct, decoded requests of the given routes."""
    return decode(distinct_log(log, routes), types)


def decode_requests(log: DataFrame) -> DataFrame:
    """Every distinct request with its decoded payload."""
    return requests(log).select(
        "seq", "received_at", "user_id", "route", "path_param", "payload", "malformed"
    )


def query_param(query_string: Column, name: str) -> Column:
    """The (last) value of one query-string parameter, percent-decoded."""
    pairs = F.split(F.coalesce(query_string, F.lit("")), "&")
    hits = F.filter(pairs, lambda p: F.substring_index(p, "=", 1) == name)
    last = F.element_at(hits, -1)
    return F.when(F.size(hits) > 0, percent_decode(F.regexp_extract(last, "^[^=]*=(.*)$", 1), True))


def decode_requests_job(spark, root: str) -> DataFrame:
    from stallworks.sources.tables import Tables

    return decode_requests(Tables(spark, root).request_log)
