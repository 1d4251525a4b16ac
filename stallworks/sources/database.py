"""Copying the stored tables into the relational database the application
serves from, and reading tables back, through JDBC.

Tables are written parents first, each replacing the database table of
the same name.  The nested lists are written as child tables
(``cart_items.addons`` -> ``cart_item_addons``, ``order_headers.lines`` ->
``order_items``), each child row carrying its parent key.  Row counts are
read back from the database after the writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallworks.sources.tables import Tables

EXPORT_ORDER = [
    "stalls", "accounts", "products", "addon_options", "promo_codes", "agreements", "feedback", "inspections",
    "hygiene_grades", "cart_items", "order_headers",
]


def child_tables(t: Tables) -> dict[str, DataFrame]:
    """The nested lists as child tables keyed by their parent."""
    return {
        "cart_item_addons": t.cart_items.select("cart_item_id", F.inline("addons")),
        "order_items": t.order_headers.select("order_id", F.inline("lines")),
    }


def flat_tables(t: Tables) -> list[tuple[str, DataFrame]]:
    """Every table in write order, nested columns moved to child tables."""
    out = []
    for name in EXPORT_ORDER:
        df = getattr(t, name)
        if name == "cart_items":
            df = df.drop("addons")
        if name == "order_headers":
            df = df.drop("lines")
        out.append((name, df))
    out.extend(child_tables(t).items())
    return out


def read_table_jdbc(spark: SparkSession, url: str, table: str, key: str, lower: int, upper: int,
                    partitions: int, properties: dict[str, str]) -> DataFrame:
    """Read a database table in parallel, split into ranges of its key."""
    return spark.read.jdbc(url, table, column=key, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties)


def export_to_database(spark: SparkSession, root: str, url: str, properties: dict[str, str],
                       write_partitions: int = 8) -> DataFrame:
    """Replace every database table with the stored one; report the rows
    the database holds afterwards."""
    t = Tables(spark, root)
    counts = []
    for name, df in flat_tables(t):
        (df.repartition(write_partitions).write.mode("overwrite")
         .option("truncate", "true").option("batchsize", 10000)
         .jdbc(url, name, properties=properties))
        back = spark.read.jdbc(url, f"(SELECT COUNT(*) AS n FROM {name}) c", properties=properties).first()[0]
        counts.append((name, int(back)))
    return spark.createDataFrame(counts, "table_name string, rows bigint")
