"""The stored tables as the normalised tables of the application's database.

Centres and option groups, stored with each stall and option, become tables of
their own, and so do the lists inside carts and orders.  Rows that the database
would refuse are set aside with the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallworks.operators.batches import materialize
from stallworks.plans.quality import LENGTH_LIMITS, OWN_LIMITS, row_checks
from stallworks.sources.tables import SnapshotStore, Tables

# Each table after its parents: its id, and the parents that its columns name.
PARENTS = {
    "centers": ("center_id", {}),
    "stalls": ("stall_id", {"center_id": "centers"}),
    "accounts": ("user_id", {"stall_id": "stalls"}),
    "products": ("product_id", {"stall_id": "stalls"}),
    "addon_groups": ("group_id", {"product_id": "products"}),
    "addon_options": ("option_id", {"group_id": "addon_groups"}),
    "cart_items": ("cart_item_id", {"product_id": "products"}),
    "cart_item_addons": ("cart_item_addon_id", {"cart_item_id": "cart_items", "option_id": "addon_options"}),
    "order_headers": ("order_id", {}),
    "order_items": ("order_item_id", {"order_id": "order_headers"}),
    "agreements": ("agreement_id", {"stall_id": "stalls"}),
    "feedback": ("feedback_id", {"stall_id": "stalls"}),
    "complaints": ("complaint_id", {"stall_id": "stalls"}),
    "inspections": ("inspection_id", {"stall_id": "stalls"}),
    "hygiene_grades": ("grade_id", {"stall_id": "stalls", "inspection_id": "inspections"}),
    "promo_codes": ("promo_id", {}),
}
# Text that only one row of a table may hold, as compared.
UNIQUE = {"promo_codes": "code", "accounts": "lower(email)"}


def _first_row_per(df: DataFrame, key: str, order: str, columns: dict[str, str]) -> DataFrame:
    """One row per ``key`` with the (renamed) columns of its lowest ``order``."""
    values = F.struct(order, *[F.col(c).alias(new) for c, new in columns.items()])
    first = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(values).alias("v"))
    return first.select(key, *[f"v.{new}" for new in columns.values()])


def normalised(t: Tables) -> dict[str, DataFrame]:
    """The sixteen tables, before any row is refused."""
    centers = {f"center_{c}": c for c in ("name", "location", "description", "image_path")}
    groups = {"product_id": "product_id", "group_title": "title", "group_type": "group_type",
              "is_required": "is_required", "group_sort_order": "sort_order"}
    return {
        "centers": _first_row_per(t.stalls, "center_id", "stall_id", centers),
        "stalls": t.stalls.drop(*centers),
        "addon_groups": _first_row_per(t.addon_options, "group_id", "option_id", groups),
        "addon_options": t.addon_options.select("option_id", "group_id", "label", "price", "sort_order"),
        "cart_items": t.cart_items.drop("addons"),
        "cart_item_addons": t.cart_items.select("cart_item_id", F.inline("addons")),
        "order_headers": t.order_headers.drop("lines"),
        "order_items": t.order_headers.select("order_id", F.inline("lines")),
        **{name: getattr(t, name) for name in (
            "accounts", "products", "agreements", "feedback", "complaints", "inspections", "hygiene_grades", "promo_codes")},
    }


def _broken_rules(table: str, columns: list[str]) -> list[tuple[str, Column]]:
    limits = {c: OWN_LIMITS.get((table, c), n) for c, n in LENGTH_LIMITS.items() if c in columns}
    stored_as = "addon_options" if table == "addon_groups" else table
    return [(f"{c} too long", F.char_length(c) > n) for c, n in limits.items()] + [
        (f"bad {c}", broken) for of, c, broken in row_checks() if of == stored_as and c in columns]


def with_refusals(df: DataFrame, table: str, loaded: dict[str, DataFrame]) -> DataFrame:
    """Add ``refused``, the first reason to refuse a row, or NULL; ``loaded`` has
    the accepted rows of the table's parents."""
    key, parents = PARENTS[table]
    columns = df.columns
    repeated = df.groupBy(key).count().where("count > 1").select(key, F.lit(True).alias("repeated"))
    reasons = [(f"no {key}", F.col(key).isNull()), (f"repeated {key}", F.col("repeated"))]
    out = df.join(repeated, key, "left")
    if table in UNIQUE:
        text = F.expr(UNIQUE[table])
        owners = df.groupBy(text.alias("text")).agg(F.min(key).alias("owner"))
        out = out.withColumn("text", text).join(owners, "text", "left")
        reasons.append((f"{UNIQUE[table]} taken", F.col(key) > F.col("owner")))
    reasons += _broken_rules(table, columns)
    for column, parent in parents.items():
        found = f"found_{column}"
        ids = loaded[parent].select(F.col(PARENTS[parent][0]).alias(column), F.lit(True).alias(found))
        out = out.join(ids, column, "left")
        reasons.append((f"no {column} in {parent}", F.col(column).isNotNull() & F.col(found).isNull()))
    return out.select(*columns, F.coalesce(*[F.when(broken, reason) for reason, broken in reasons]).alias("refused"))


def build_database_load(spark: SparkSession, t: Tables) -> DataFrame:
    """Publish the tables ready to load, and the refused rows of each beside it;
    returns how many rows went where."""
    tables, loaded, frames = normalised(t), {}, {}
    for name in PARENTS:
        judged = materialize(spark, with_refusals(tables[name], name, loaded))
        loaded[name] = judged.where("refused is null").drop("refused")
        frames |= {name: loaded[name], f"{name}_refused": judged.where("refused is not null")}
    rows = SnapshotStore.for_job(spark, "build_database_load").publish(frames).rows
    return spark.createDataFrame(
        [(name, rows[name], rows[f"{name}_refused"]) for name in PARENTS],
        "table_name string, rows_loaded bigint, rows_refused bigint")


def build_database_load_job(spark: SparkSession, root: str) -> DataFrame:
    return build_database_load(spark, Tables(spark, root))
