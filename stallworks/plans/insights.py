"""How stalls, dishes and customers fare over time.

Each report first shrinks the order lines to one row per stall and day (or
month), or per customer and month, and joins only those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stallworks.plans.reports import REVENUE, paid_lines
from stallworks.sources.tables import Tables


def grade_impact(
    stalls: DataFrame, hygiene_grades: DataFrame, order_headers: DataFrame, feedback: DataFrame, complaints: DataFrame
) -> DataFrame:
    """Sales, reviews and complaints of each stall under the grade it then held.

    A day without a grade in force counts as 'none'; of several grades in force
    the one that started last holds, then the one with the lowest id."""
    day = F.to_date("created_at").alias("day")
    sold = paid_lines(order_headers, ["quantity", "item_total", "stall_id"]).select(
        "stall_id", day, "quantity", "item_total", F.lit("line").alias("kind"))
    reviews = feedback.select("stall_id", day, F.col("rating").alias("quantity"), F.lit("review").alias("kind"))
    voiced = complaints.select("stall_id", day, F.lit("complaint").alias("kind"))
    events = sold.unionByName(reviews, True).unionByName(voiced, True)
    line, review = F.col("kind") == "line", F.col("kind") == "review"
    daily = events.groupBy("stall_id", "day").agg(
        F.sum(F.when(line, F.col("quantity"))).alias("units"),
        F.sum("item_total").alias("revenue"),
        F.count_if(review).alias("reviews"),
        F.sum(F.when(review, F.col("quantity"))).alias("ratings"),
        F.count(F.when(review, F.col("quantity"))).alias("rated"),
        F.count_if(F.col("kind") == "complaint").alias("complaints"),
    ).join(stalls.select("stall_id"), "stall_id", "left_semi")

    latest_first = (-F.unix_date("valid_from")).alias("rank")
    held = hygiene_grades.groupBy("stall_id").agg(
        F.sort_array(F.collect_list(F.struct(latest_first, "grade_id", "grade", "valid_from", "valid_to"))).alias("held"))
    in_force = F.filter("held", lambda g: (g["valid_from"] <= F.col("day")) & (F.col("day") < g["valid_to"]))
    grade = F.coalesce(F.get(in_force, F.lit(0))["grade"], F.lit("none"))
    graded = daily.join(held, "stall_id", "left").withColumn("grade", grade)
    return graded.groupBy("stall_id", "grade").agg(
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(REVENUE).alias("revenue"),
        F.sum("reviews").alias("reviews"),
        F.try_divide(F.sum("ratings"), F.sum("rated")).cast("double").alias("mean_rating"),
        F.sum("complaints").alias("complaints"),
    )


def grade_impact_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return grade_impact(t.stalls, t.hygiene_grades, t.order_headers, t.feedback, t.complaints)


GRADE_IMPACT_SQL = """
WITH e AS (
  SELECT l.stall_id, CAST(created_at AS DATE) AS day, l.quantity AS units, l.item_total AS revenue, NULL AS rating,
         0 AS review, 0 AS complaint
  FROM (SELECT created_at, unnest(lines) AS l FROM order_headers WHERE status = 'paid')
  UNION ALL SELECT stall_id, CAST(created_at AS DATE), 0, 0, rating, 1, 0 FROM feedback
  UNION ALL SELECT stall_id, CAST(created_at AS DATE), 0, 0, NULL, 0, 1 FROM complaints
), g AS (
  SELECT e.*, coalesce((SELECT h.grade FROM hygiene_grades h
                        WHERE h.stall_id = e.stall_id AND h.valid_from <= e.day AND e.day < h.valid_to
                        ORDER BY h.valid_from DESC, h.grade_id LIMIT 1), 'none') AS grade
  FROM e WHERE stall_id IN (SELECT stall_id FROM stalls)
)
SELECT stall_id, grade, CAST(sum(units) AS BIGINT) AS units, CAST(sum(revenue) AS DECIMAL(20,2)) AS revenue,
       CAST(sum(review) AS BIGINT) AS reviews, avg(rating) AS mean_rating, CAST(sum(complaint) AS BIGINT) AS complaints
FROM g GROUP BY stall_id, grade
"""


def rent_coverage(stalls: DataFrame, order_headers: DataFrame, agreements: DataFrame) -> DataFrame:
    """Item revenue of each stall and month against the rent owed on its first day,
    from the month of the first paid order to that of the last."""
    month = F.trunc("created_at", "MM").alias("month")
    first, last = order_headers.where("status = 'paid'").agg(F.min(month), F.max(month)).first()
    earned = paid_lines(order_headers, ["item_total", "stall_id"]).groupBy("stall_id", month).agg(
        F.sum("item_total").alias("revenue"))
    begins = F.add_months(F.trunc(F.date_sub("start_date", 1), "MM"), 1)  # the first month that opens under it
    begins = F.greatest(begins, F.lit(first).cast("date"))
    ends = F.least(F.trunc("expiry_date", "MM"), F.lit(last).cast("date"))
    rents = agreements.where("agreement_type = 'Rental' and status = 'Active' and monthly_rent is not null")
    months = F.when(begins <= ends, F.sequence(begins, ends, F.expr("interval 1 month")))
    owed = rents.select("stall_id", F.explode(months).alias("month"), F.col("monthly_rent").alias("rent"))
    both = earned.unionByName(owed.where(F.lit(first is not None)), True).groupBy("stall_id", "month").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast(REVENUE).alias(c) for c in ("revenue", "rent")])
    known = both.where("revenue > 0 or rent > 0").join(stalls.select("stall_id"), "stall_id", "left_semi")
    return known.withColumn("coverage", F.try_divide(F.col("revenue").cast("double"), F.col("rent").cast("double")))


def rent_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rent_coverage(t.stalls, t.order_headers, t.agreements)


RENT_COVERAGE_SQL = """
WITH p AS (SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, lines FROM order_headers WHERE status = 'paid'),
m AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM p),
e AS (SELECT l.stall_id, month, sum(l.item_total) AS revenue FROM (SELECT month, unnest(lines) AS l FROM p) GROUP BY ALL),
r AS (
  SELECT a.stall_id, m.month, sum(a.monthly_rent) AS rent
  FROM agreements a JOIN m ON m.month BETWEEN a.start_date AND a.expiry_date
  WHERE a.agreement_type = 'Rental' AND a.status = 'Active' GROUP BY ALL
), j AS (
  SELECT stall_id, month, coalesce(revenue, 0) AS revenue, coalesce(rent, 0) AS rent
  FROM e FULL JOIN r USING (stall_id, month)
)
SELECT stall_id, month, CAST(revenue AS DECIMAL(20,2)) AS revenue, CAST(rent AS DECIMAL(20,2)) AS rent,
       CASE WHEN rent > 0 THEN CAST(revenue AS DOUBLE) / CAST(rent AS DOUBLE) END AS coverage
FROM j WHERE (revenue > 0 OR rent > 0) AND stall_id IN (SELECT stall_id FROM stalls)
"""


def dish_pairs(order_headers: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products most often bought in the same order as each product.

    An order holds all its products, so its pairs are listed within the row; a
    product paired with itself counts the orders that hold it."""
    ids = F.array_distinct(F.array_compact(F.col("lines")["product_id"]))
    held = order_headers.where("status = 'paid'").select(ids.alias("ids"))
    pairs = held.select("ids", F.explode("ids").alias("product_id")).select(
        "product_id", F.explode("ids").alias("companion_id"))
    counts = pairs.groupBy("product_id", "companion_id").agg(F.count(F.lit(1)).alias("orders_together"))
    itself = F.col("product_id") == F.col("companion_id")
    of_product = Window.partitionBy("product_id")
    ranked = counts.select(
        "*",
        F.max(F.when(itself, F.col("orders_together"))).over(of_product).alias("orders"),
        F.row_number().over(of_product.orderBy(itself, F.desc("orders_together"), "companion_id")).alias("rank"),
    )
    return ranked.where(~itself & (F.col("rank") <= k)).select(
        "product_id", "companion_id", "rank", "orders_together", "orders",
        (F.col("orders_together") / F.col("orders")).alias("share"))


def dish_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    return dish_pairs(Tables(spark, root).order_headers)


DISH_PAIRS_SQL = """
WITH l AS (
  SELECT DISTINCT order_id, l.product_id FROM (SELECT order_id, unnest(lines) AS l FROM order_headers WHERE status = 'paid')
  WHERE l.product_id IS NOT NULL
), n AS (SELECT product_id, count(*) AS orders FROM l GROUP BY 1),
p AS (
  SELECT a.product_id, b.product_id AS companion_id, count(*) AS orders_together
  FROM l a JOIN l b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY 1, 2
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY product_id ORDER BY orders_together DESC, companion_id) AS INTEGER) AS rank FROM p
)
SELECT product_id, companion_id, rank, orders_together, orders, orders_together / orders AS share
FROM r JOIN n USING (product_id) WHERE rank <= 5
"""


def customer_cohorts(order_headers: DataFrame) -> DataFrame:
    """Customers by the month of their first paid order: how many order again in
    each later month, and what they spend."""
    monthly = order_headers.where("status = 'paid'").groupBy("user_id", F.trunc("created_at", "MM").alias("month")).agg(
        F.sum("total").alias("spent"))
    joined = monthly.withColumn("cohort", F.min("month").over(Window.partitionBy("user_id")))
    since = F.months_between("month", "cohort").cast("int").alias("months_since")
    cells = joined.groupBy("cohort", since).agg(
        F.count(F.lit(1)).alias("active"), F.sum("spent").cast(REVENUE).alias("spent"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active"))).over(Window.partitionBy("cohort"))
    return cells.withColumn("customers", size).select(
        "cohort", "months_since", "customers", "active", (F.col("active") / F.col("customers")).alias("retention"), "spent")


def customer_cohorts_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_cohorts(Tables(spark, root).order_headers)


CUSTOMER_COHORTS_SQL = """
WITH o AS (
  SELECT user_id, total, date_trunc('month', created_at) AS month,
         min(date_trunc('month', created_at)) OVER (PARTITION BY user_id) AS cohort
  FROM order_headers WHERE status = 'paid'
), s AS (SELECT cohort, count(DISTINCT user_id) AS customers FROM o GROUP BY 1)
SELECT CAST(cohort AS DATE) AS cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since, customers,
       count(DISTINCT user_id) AS active, count(DISTINCT user_id) / customers AS retention,
       CAST(sum(total) AS DECIMAL(20,2)) AS spent
FROM o JOIN s USING (cohort) GROUP BY cohort, month, customers
"""
