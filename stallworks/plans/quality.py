"""Data-quality audits of the stored tables.

``audit_constraints`` lists every broken key, reference, uniqueness,
length and value rule as one row per violation; ``check_references``
counts, per parent reference, the child rows whose parent exists and the
orphans, and keeps the orphan rows themselves.  A NULL passes every rule.
Value rules of one table share a scan.  References are checked per parent:
the columns of all tables that point to it are joined with its keys at
once, and the counts first shrink to one row per referenced value, so a
stall that a third of all rows point to costs no more than any other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallworks.functions.rules import AGREEMENT_STATUSES, AGREEMENT_TYPES, DISCOUNT_TYPES, GRADES, GROUP_TYPES, INSPECTION_STATUSES, ORDER_STATUSES, ROLES
from stallworks.operators.batches import materialize
from stallworks.schemas import key_of
from stallworks.sources.tables import SnapshotStore, Tables

AUDITED = [
    "stalls", "accounts", "products", "addon_options", "cart_items", "order_headers", "agreements",
    "promo_codes", "feedback", "complaints", "inspections", "hygiene_grades",
]

# (child table, column, parent table) for every stored parent reference.
REFERENCES = [
    ("products", "stall_id", "stalls"),
    ("agreements", "stall_id", "stalls"),
    ("feedback", "stall_id", "stalls"),
    ("inspections", "stall_id", "stalls"),
    ("hygiene_grades", "stall_id", "stalls"),
    ("accounts", "stall_id", "stalls"),
    ("addon_options", "product_id", "products"),
    ("cart_items", "product_id", "products"),
    ("hygiene_grades", "inspection_id", "inspections"),
]

OPTION_OF_LINE = "addons.option_id"  # the options chosen in a cart line
AUDITED_REFERENCES = [
    *REFERENCES, ("complaints", "stall_id", "stalls"), ("cart_items", OPTION_OF_LINE, "addon_options"),
]

# Character limits of text columns (code points), and where a table allows more.
LENGTH_LIMITS = {"name": 100, "description": 500, "image_path": 300, "remarks": 500, "comment": 1000}
OWN_LIMITS = {("agreements", "name"): 150, ("complaints", "description"): 1000}


def _violations(df: DataFrame, table: str, column: str, rule: str, where: Column) -> DataFrame:
    key = key_of(table)
    return df.where(F.coalesce(where, F.lit(False))).select(
        F.lit(table).alias("table_name"), F.col(key).cast("string").alias("key_value"),
        F.lit(column).alias("column_name"), F.lit(rule).alias("rule"),
    )


def _row_violations(df: DataFrame, table: str, rules: list[tuple[str, str, Column]]) -> DataFrame:
    """All row-level rules of one table in a single scan."""
    hits = F.array_compact(F.array(*[
        F.when(F.coalesce(broken, F.lit(False)), F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule")))
        for c, r, broken in rules
    ]))
    flagged = df.select(F.col(key_of(table)).cast("string").alias("key_value"), hits.alias("hits"))
    return flagged.where(F.size("hits") > 0).select(
        F.lit(table).alias("table_name"), "key_value", F.explode("hits").alias("h")
    ).select("table_name", "key_value", "h.column_name", "h.rule")


def row_checks() -> list[tuple[str, str, Column]]:
    """Value rules of the stored tables: (table, column, broken)."""
    return [
        ("feedback", "rating", ~F.col("rating").between(1, 5)),
        ("inspections", "score", ~F.col("score").between(0, 100)),
        ("hygiene_grades", "grade", ~F.col("grade").isin(GRADES)),
        ("agreements", "expiry_date", F.col("expiry_date") <= F.col("start_date")),
        ("promo_codes", "discount_value", (F.col("discount_value") <= 0)
         | ((F.col("discount_type") == "percent") & (F.col("discount_value") > 100))),
        ("promo_codes", "usage_limit", F.col("usage_limit") < 1),
        ("promo_codes", "times_used", F.col("times_used") < 0),
        ("promo_codes", "discount_type", ~F.col("discount_type").isin(DISCOUNT_TYPES)),
        ("accounts", "role", ~F.col("role").isin(ROLES)),
        ("agreements", "status", ~F.col("status").isin(AGREEMENT_STATUSES)),
        ("agreements", "agreement_type", ~F.col("agreement_type").isin(AGREEMENT_TYPES)),
        ("inspections", "status", ~F.col("status").isin(INSPECTION_STATUSES)),
        ("order_headers", "status", ~F.col("status").isin(ORDER_STATUSES)),
        ("addon_options", "group_type", ~F.col("group_type").isin(GROUP_TYPES)),
    ]


def _by_parent(references: list[tuple[str, str, str]]) -> dict[str, list[tuple[str, str]]]:
    out: dict[str, list[tuple[str, str]]] = {}
    for child, column, parent in references:
        out.setdefault(parent, []).append((child, column))
    return out


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _parent_keys(t: Tables, parent: str) -> DataFrame:
    return getattr(t, parent).select(F.col(key_of(parent)).alias("ref")).distinct()


def reference_violations(t: Tables) -> DataFrame:
    """The rows whose parent is missing, as audit rows: one join per parent table."""
    def pointing(child: str, column: str) -> DataFrame:
        rows = getattr(t, child)
        ref = F.explode(column) if column == OPTION_OF_LINE else F.col(column)
        return rows.select(
            F.lit(child).alias("table_name"), F.col(key_of(child)).cast("string").alias("key_value"),
            F.lit(column).alias("column_name"), F.lit("reference").alias("rule"), ref.alias("ref"),
        ).where("ref IS NOT NULL")

    return _union([
        _union([pointing(*child) for child in children]).join(_parent_keys(t, parent), "ref", "left_anti").drop("ref")
        for parent, children in _by_parent(AUDITED_REFERENCES).items()
    ])


def audit_constraints(t: Tables) -> DataFrame:
    parts: list[DataFrame] = []
    for table in AUDITED:
        df = getattr(t, table)
        key = key_of(table)
        dup = df.groupBy(key).count().where(F.col("count") > 1)
        parts.append(_violations(dup, table, key, "key", F.lit(True)))
    parts.append(reference_violations(t))
    codes = t.promo_codes.groupBy("code").count().where(F.col("count") > 1).select("code")
    parts.append(_violations(t.promo_codes.join(codes, "code", "left_semi"), "promo_codes", "code", "unique", F.lit(True)))
    emails = t.accounts.withColumn("lower_email", F.lower("email"))
    shared = emails.groupBy("lower_email").agg(F.countDistinct("user_id").alias("n")).where(F.col("n") > 1)
    parts.append(_violations(emails.join(shared, "lower_email", "left_semi"), "accounts", "email", "unique", F.lit(True)))
    row_rules: dict[str, list[tuple[str, str, Column]]] = {table: [] for table in AUDITED}
    for table in AUDITED:
        cols = getattr(t, table).columns
        for column, limit in LENGTH_LIMITS.items():
            if column in cols:
                lim = OWN_LIMITS.get((table, column), limit)
                row_rules[table].append((column, "length", F.char_length(column) > lim))
    for table, column, broken in row_checks():
        row_rules[table].append((column, "check", broken))
    for table, rules in row_rules.items():
        if rules:
            parts.append(_row_violations(getattr(t, table), table, rules))
    return _union(parts).distinct()


def audit_constraints_job(spark: SparkSession, root: str) -> DataFrame:
    return audit_constraints(Tables(spark, root))


def referenced_values(t: Tables) -> DataFrame:
    """Each value of a reference column, how many rows hold it, and whether its parent exists.

    A NULL reference counts as one whose parent exists."""
    def values(child: str, column: str) -> DataFrame:
        counted = getattr(t, child).groupBy(F.col(column).alias("ref")).agg(F.count(F.lit(1)).alias("n"))
        return counted.select(F.lit(child).alias("child_table"), F.lit(column).alias("column_name"), "ref", "n")

    exists = (F.col("ref").isNull() | F.col("hit").isNotNull()).alias("parent_exists")
    return _union([
        _union([values(*child) for child in children])
        .join(_parent_keys(t, parent).withColumn("hit", F.lit(True)), "ref", "left")
        .select("child_table", "column_name", "ref", "n", exists)
        for parent, children in _by_parent(REFERENCES).items()
    ])


def reference_counts(values: DataFrame) -> DataFrame:
    """Passing and orphaned rows of each reference; an empty table has no row yet."""
    total = lambda which: F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0))
    found = values.groupBy("child_table", "column_name").agg(
        total(F.col("parent_exists")).alias("passing"), total(~F.col("parent_exists")).alias("orphaned")
    )
    every = values.sparkSession.createDataFrame([r[:2] for r in REFERENCES], "child_table string, column_name string")
    return every.join(found, ["child_table", "column_name"], "left").fillna(0, ["passing", "orphaned"])


def orphan_rows(t: Tables, values: DataFrame) -> dict[str, DataFrame]:
    """The child rows without a parent, per reference."""
    lost = values.where(~F.col("parent_exists"))
    out = {}
    for child, column, _ in REFERENCES:
        mine = lost.where((F.col("child_table") == child) & (F.col("column_name") == column)).select(F.col("ref").alias(column))
        rows = getattr(t, child)
        out[f"{child}__{column}"] = rows.join(mine, column, "left_semi").select(*rows.columns)
    return out


def check_references(t: Tables) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Passing and orphaned counts per reference, and the orphan rows."""
    values = referenced_values(t)
    return reference_counts(values), orphan_rows(t, values)


def check_references_job(spark: SparkSession, root: str) -> DataFrame:
    """Counts per reference; the orphan rows are published beside them."""
    t = Tables(spark, root)
    values = materialize(spark, referenced_values(t))
    store = SnapshotStore.for_job(spark, "check_references")
    new = store.publish({**orphan_rows(t, values), "counts": reference_counts(values)})
    return store.read("counts", new.path)


CHECK_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}' AS child_table, '{column}' AS column_name, "
    f"count(*) FILTER (WHERE c.{column} IS NULL OR p.k IS NOT NULL) AS passing, "
    f"count(*) FILTER (WHERE c.{column} IS NOT NULL AND p.k IS NULL) AS orphaned "
    f"FROM {child} c LEFT JOIN (SELECT DISTINCT {key_of(parent)} AS k FROM {parent}) p ON p.k = c.{column}"
    for child, column, parent in REFERENCES
)


def _audit_sql() -> str:
    parts = []
    for table in AUDITED:
        key = key_of(table)
        parts.append(f"SELECT '{table}', CAST({key} AS VARCHAR), '{key}', 'key' FROM {table} GROUP BY {key} HAVING count(*) > 1")
    for child, column, parent in [*REFERENCES, ("complaints", "stall_id", "stalls")]:
        pk = key_of(parent)
        parts.append(
            f"SELECT '{child}', CAST({key_of(child)} AS VARCHAR), '{column}', 'reference' FROM {child} c "
            f"WHERE {column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pk} = c.{column})"
        )
    parts.append(
        "SELECT 'cart_items', CAST(cart_item_id AS VARCHAR), 'addons.option_id', 'reference' FROM "
        "(SELECT cart_item_id, unnest(addons).option_id AS option_id FROM cart_items) c "
        "WHERE option_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM addon_options o WHERE o.option_id = c.option_id)"
    )
    parts.append(
        "SELECT 'promo_codes', CAST(promo_id AS VARCHAR), 'code', 'unique' FROM promo_codes "
        "WHERE code IN (SELECT code FROM promo_codes GROUP BY code HAVING count(*) > 1)"
    )
    parts.append(
        "SELECT 'accounts', CAST(user_id AS VARCHAR), 'email', 'unique' FROM accounts "
        "WHERE lower(email) IN (SELECT lower(email) FROM accounts GROUP BY 1 HAVING count(DISTINCT user_id) > 1)"
    )
    columns = {
        "stalls": ["name", "image_path"], "accounts": ["name"], "products": ["name", "description", "image_path"],
        "agreements": ["name"], "feedback": ["comment"], "complaints": ["description"], "inspections": ["remarks"],
    }
    for table, cols in columns.items():
        for c in cols:
            lim = OWN_LIMITS.get((table, c), LENGTH_LIMITS[c])
            parts.append(f"SELECT '{table}', CAST({key_of(table)} AS VARCHAR), '{c}', 'length' FROM {table} WHERE length({c}) > {lim}")
    checks = [
        ("feedback", "rating", "rating NOT BETWEEN 1 AND 5"),
        ("inspections", "score", "score NOT BETWEEN 0 AND 100"),
        ("hygiene_grades", "grade", "grade NOT IN ('A', 'B', 'C', 'D')"),
        ("agreements", "expiry_date", "expiry_date <= start_date"),
        ("promo_codes", "discount_value", "discount_value <= 0 OR (discount_type = 'percent' AND discount_value > 100)"),
        ("promo_codes", "usage_limit", "usage_limit < 1"),
        ("promo_codes", "times_used", "times_used < 0"),
        ("promo_codes", "discount_type", "discount_type NOT IN ('percent', 'fixed')"),
        ("accounts", "role", "role NOT IN ('customer', 'vendor', 'admin')"),
        ("agreements", "status", "status NOT IN ('Active', 'Terminated')"),
        ("agreements", "agreement_type", "agreement_type NOT IN ('Rental', 'Store Licence', 'Food Safety', 'Fire Safety', 'Other')"),
        ("inspections", "status", "status NOT IN ('Scheduled', 'Completed', 'Cancelled')"),
        ("order_headers", "status", "status NOT IN ('paid', 'refunded')"),
        ("addon_options", "group_type", "group_type NOT IN ('radio', 'checkbox')"),
    ]
    for table, c, cond in checks:
        parts.append(f"SELECT '{table}', CAST({key_of(table)} AS VARCHAR), '{c}', 'check' FROM {table} WHERE coalesce({cond}, false)")
    body = "\nUNION\n".join(parts)
    return f"SELECT DISTINCT * FROM (\n{body}\n) v(table_name, key_value, column_name, rule)"


AUDIT_CONSTRAINTS_SQL = _audit_sql()
