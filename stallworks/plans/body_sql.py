"""DuckDB expressions that read request bodies the way ``sources.requests``
does; used to state the expected results of request jobs in SQL."""


def field(name: str) -> str:
    """The text of a body field: JSON value as text, or the form value."""
    return (
        "(CASE WHEN coalesce(content_type, '') LIKE 'application/x-www-form-urlencoded%' "
        f"THEN CASE WHEN regexp_matches(body, '(^|&){name}=') "
        f"THEN url_decode(replace(regexp_extract(body, '(^|&){name}=([^&]*)', 2), '+', ' ')) END "
        f"ELSE CASE WHEN json_valid(body) AND json_type(json_extract(body, '$.{name}')) <> 'NULL' "
        f"THEN json_extract_string(body, '$.{name}') END END)"
    )


def present(name: str) -> str:
    return f"({field(name)} IS NOT NULL)"


MALFORMED = (
    "(body IS NOT NULL AND CASE WHEN coalesce(content_type, '') LIKE 'application/x-www-form-urlencoded%' "
    "THEN list_contains(list_transform(string_split(body, '&'), lambda p: contains(p, '=')), false) "
    "ELSE NOT CASE WHEN json_valid(body) THEN json_type(body::JSON) = 'OBJECT' ELSE false END END)"
)


def leading_int(expr: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({expr}, '^[\\s]*([+-]?[0-9]+)', 1), '') AS BIGINT)"
