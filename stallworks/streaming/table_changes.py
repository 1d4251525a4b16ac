"""Requests that change the stored tables, applied as they stream in.

Each micro-batch runs the batch workflows against the tables that the batch before
it left, and writes nothing but the rows it changed and one outcome per request.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallworks.operators.batches import materialize, max_key
from stallworks.plans import table_changes as TC
from stallworks.plans.compliance import COMPLETE_ROUTE, completions_next, decide_completions
from stallworks.schemas import COMPLAINTS
from stallworks.sources.tables import Tables
from stallworks.streaming.sinks import ChangedTable, KeyedLedger, run_to_end, table_stream

WRITE_ROUTES = [
    "POST /api/products", "PUT /api/products/:id", "DELETE /api/products/:id",
    "POST /api/vendors/menu", "PUT /api/vendors/menu/:id", "DELETE /api/vendors/menu/:id",
    "POST /api/vendors/agreements", "PUT /api/vendors/agreements/:id", "DELETE /api/vendors/agreements/:id",
    "POST /api/promos", "PUT /api/promos/:id", "DELETE /api/promos/:id",
    "POST /api/auth/signup", "PUT /api/auth/me", "DELETE /api/auth/me",
    "POST /api/feedback", "PUT /api/feedback/:id", "DELETE /api/feedback/:id",
    "POST /api/complaints", "PUT /api/complaints/:id",
    "POST /api/inspections", "PUT /api/inspections/:id", "DELETE /api/inspections/:id", COMPLETE_ROUTE,
    "POST /api/hygiene-grades", "PUT /api/hygiene-grades/:id", "DELETE /api/hygiene-grades/:id",
]


KEYS = {
    "products": "product_id", "agreements": "agreement_id", "promo_codes": "promo_id", "accounts": "user_id", "feedback": "feedback_id",
    "inspections": "inspection_id", "hygiene_grades": "grade_id", "complaints": "complaint_id",
}


def changed_tables(spark: SparkSession, source_root: str, home: str) -> dict[str, ChangedTable]:
    """The tables that the stream keeps; complaints begin with none."""
    t = Tables(spark, source_root)
    stored = lambda name: spark.createDataFrame([], COMPLAINTS) if name == "complaints" else getattr(t, name)
    return {name: ChangedTable(spark, f"{home}/tables/{name}", key, stored(name)) for name, key in KEYS.items()}


def stream_changes(spark: SparkSession, source_root: str, home: str, files_per_trigger: int | None = None, log: str = "request_log") -> DataFrame:
    """Write requests for every stored table applied as they stream in; returns one
    outcome per request so far, rejects included.

    Requests that an earlier batch has applied are skipped, so repeated deliveries
    and repeated batches change nothing.  New rows are numbered by their request
    above the largest stored id."""
    t = Tables(spark, source_root)
    tables = changed_tables(spark, source_root, home)
    base = {name: max_key(table.stored, KEYS[name]) for name, table in tables.items()}
    seen = KeyedLedger(spark, f"{home}/outcomes", "seq")

    def handle(df: DataFrame, bid: int) -> None:
        log = materialize(spark, seen.unseen(bid, df.where(F.col("route").isin(WRITE_ROUTES))))
        now = {name: table.before(bid) for name, table in tables.items()}
        outcomes, changed = [], {name: [] for name in tables}

        def decided(name: str, d: DataFrame) -> DataFrame:
            d = materialize(spark, d)
            outcomes.append(d.select(*TC.OUTCOME, F.lit(name).alias("table_name")))
            changed[name].append(d.select("id"))
            return d

        d = decided("products", TC.decide_product_changes(log, now["accounts"], t.stalls, now["products"], t.cart_items, base["products"]))
        now["products"] = TC.product_changes_next(d, now["products"])
        d = decided("products", TC.decide_menu_changes(log, now["accounts"], now["products"], t.cart_items, base["products"]))
        now["products"] = TC.menu_changes_next(d, now["products"])
        d = decided("agreements", TC.decide_agreement_changes(log, now["accounts"], now["agreements"], base["agreements"]))
        now["agreements"] = TC.agreement_changes_next(d, now["agreements"])
        d = decided("promo_codes", TC.decide_promo_changes(log, now["promo_codes"], base["promo_codes"]))
        now["promo_codes"] = TC.promo_changes_next(d, now["promo_codes"])
        d = decided("accounts", TC.decide_user_changes(log, now["accounts"], base["accounts"]))
        now["accounts"] = TC.user_changes_next(d, now["accounts"])
        d = decided("feedback", TC.decide_feedback_changes(log, t.stalls, now["feedback"], base["feedback"]))
        now["feedback"] = TC.feedback_changes_next(d, now["feedback"])
        d = decided("complaints", TC.decide_complaint_changes(log, t.stalls, now["complaints"]))
        now["complaints"] = TC.complaints_table(d, now["complaints"])

        d = decided("inspections", TC.decide_inspection_changes(log, t.stalls, now["inspections"], base["inspections"]))
        gone = d.where("op = 'delete'").select(F.col("id").alias("inspection_id"))  # its grades stay, without it
        changed["hygiene_grades"].append(now["hygiene_grades"].join(gone, "inspection_id", "left_semi").select("grade_id"))
        now["inspections"], now["hygiene_grades"] = TC.inspection_changes_next(d, now["inspections"], now["hygiene_grades"])
        ok = F.col("outcome") == "ok"
        d = decided("inspections", decide_completions(log, now["inspections"]).withColumn("id", F.when(ok, F.col("inspection_id"))))
        changed["hygiene_grades"].append(d.where(ok).select(F.lit(base["hygiene_grades"]) + F.col("seq")))
        now["inspections"], now["hygiene_grades"] = completions_next(d, now["inspections"], now["hygiene_grades"], base["hygiene_grades"])
        d = decided("hygiene_grades", TC.decide_grade_changes(log, t.stalls, now["inspections"], now["hygiene_grades"], base["hygiene_grades"]))
        now["hygiene_grades"] = TC.grade_changes_next(d, now["hygiene_grades"])

        for name, table in tables.items():
            table.write(bid, now[name], reduce(DataFrame.union, changed[name]).toDF(KEYS[name]))
        seen.append_new(bid, reduce(DataFrame.unionByName, outcomes))

    run_to_end(table_stream(spark, source_root, log, files_per_trigger), handle, f"{home}/checkpoint")
    return seen.read().select("seq", "table_name", "outcome", "id")
