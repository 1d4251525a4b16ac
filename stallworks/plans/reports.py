"""Sales, rating and traffic reports over orders, reviews and the request log.

Order lines are nested in ``order_headers.lines``; reports explode them
next to the scan (``inline``), so the status filter and the column
selection reach Parquet.  Distinct counts are written as two grouping
steps (first by the distinct key, then by the report key), so map-side
partial aggregation also absorbs a hot stall or user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stallworks.functions.rules import AS_OF, DELIVERY_FEE, MIN_ORDER
from stallworks.operators.ranking import rank_within
from stallworks.plans.compliance import agreement_counts, latest_grades
from stallworks.plans.engagement import stall_ratings
from stallworks.sources.requests import distinct_log, malformed_flag
from stallworks.sources.tables import Tables

REVENUE = "decimal(20,2)"


LINE_FIELDS = ["quantity", "item_total", "product_id", "stall_id"]


def paid_lines(order_headers: DataFrame, fields: list[str] = LINE_FIELDS) -> DataFrame:
    """One row per line of a paid order, with the order's columns and only
    the named line fields (the others are pruned from the Parquet read)."""
    paid = order_headers.where(F.col("status") == "paid")
    zipped = F.arrays_zip(*[F.col("lines")[f].alias(f) for f in fields])
    return paid.select("order_id", "user_id", "created_at", F.explode(zipped).alias("l")).select(
        "order_id", "user_id", "created_at", *[F.col("l")[f].alias(f) for f in fields]
    )


def stall_sales(order_headers: DataFrame) -> DataFrame:
    """Orders, units and revenue per stall.  An order holds all its lines, so it
    is counted at the first line of each stall, without grouping by order."""
    ids = F.col("lines")["stall_id"]
    fields = F.arrays_zip(ids.alias("stall_id"), *[F.col("lines")[f].alias(f) for f in ("quantity", "item_total")])
    lines = order_headers.where("status = 'paid'").select(ids.alias("ids"), F.posexplode(fields).alias("pos", "l"))
    first = F.array_position("ids", F.col("l.stall_id")) == F.col("pos") + 1
    sold = lines.select("l.*", first.alias("first")).where(F.col("stall_id").isNotNull())
    return sold.groupBy("stall_id").agg(
        F.count_if("first").alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("item_total").cast(REVENUE).alias("revenue"),
    )


def stall_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return stall_sales(Tables(spark, root).order_headers)


STALL_SALES_SQL = """
WITH l AS (SELECT o.order_id, unnest(o.lines, recursive := true) FROM order_headers o WHERE o.status = 'paid')
SELECT stall_id, count(DISTINCT order_id) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(item_total) AS DECIMAL(20,2)) AS revenue
FROM l WHERE stall_id IS NOT NULL GROUP BY stall_id
"""


def top_dishes(order_headers: DataFrame, k: int = 5) -> DataFrame:
    lines = paid_lines(order_headers).where(F.col("stall_id").isNotNull() & F.col("product_id").isNotNull())
    per = lines.groupBy("stall_id", "product_id").agg(
        F.sum("quantity").cast("bigint").alias("units"), F.sum("item_total").cast(REVENUE).alias("revenue")
    )
    w = Window.partitionBy("stall_id").orderBy(F.col("units").desc(), F.col("revenue").desc(), "product_id")
    ranked = per.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("stall_id", "product_id", "rank", "units", "revenue")


def top_dishes_job(spark: SparkSession, root: str) -> DataFrame:
    return top_dishes(Tables(spark, root).order_headers)


TOP_DISHES_SQL = """
WITH l AS (SELECT o.order_id, unnest(o.lines, recursive := true) FROM order_headers o WHERE o.status = 'paid'),
p AS (
  SELECT stall_id, product_id, CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(item_total) AS DECIMAL(20,2)) AS revenue
  FROM l WHERE stall_id IS NOT NULL AND product_id IS NOT NULL GROUP BY stall_id, product_id
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY stall_id ORDER BY units DESC, revenue DESC, product_id) AS INTEGER) AS rank FROM p
)
SELECT stall_id, product_id, rank, units, revenue FROM r WHERE rank <= 5
"""


def order_history(order_headers: DataFrame, user_ids: DataFrame | None = None) -> DataFrame:
    df = order_headers
    if user_ids is not None:
        keys = user_ids.select(F.col(user_ids.columns[0]).alias("user_id"))
        df = df.join(keys, "user_id", "left_semi")
    df = df.select(
        "order_id", "user_id", "subtotal", "total", "payment_method", "fulfillment", "status", "created_at",
        F.size("lines").alias("line_count"),
    )
    return rank_within(df, ["user_id"], [F.col("order_id").desc()])


def order_history_job(spark: SparkSession, root: str) -> DataFrame:
    return order_history(Tables(spark, root).order_headers)


ORDER_HISTORY_SQL = """
SELECT order_id, user_id, subtotal, total, payment_method, fulfillment, status, created_at,
       CAST(len(lines) AS INTEGER) AS line_count,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY order_id DESC) AS INTEGER) AS rank
FROM order_headers
"""


def order_consistency_check(order_headers: DataFrame) -> DataFrame:
    """Lines against subtotal, and total against the fee rules, per order."""
    line_sum = F.aggregate(
        "lines", F.lit(0).cast(REVENUE), lambda acc, l: (acc + F.coalesce(l["item_total"], F.lit(0))).cast(REVENUE)
    )
    sub = F.col("subtotal")
    deliv = F.coalesce(F.col("fulfillment") == "delivery", F.lit(False))
    extra = F.lit(DELIVERY_FEE).cast("decimal(10,2)") + F.greatest(
        F.lit(MIN_ORDER).cast("decimal(10,2)") - sub, F.lit(0).cast("decimal(10,2)")
    )
    expected = F.when(deliv, sub + extra).otherwise(sub).cast("decimal(10,2)")
    return order_headers.select(
        "order_id",
        line_sum.alias("line_sum"),
        expected.alias("expected_total"),
        (line_sum == sub).alias("subtotal_ok"),
        (F.col("total") == expected).alias("total_ok"),
    )


def order_consistency_check_job(spark: SparkSession, root: str) -> DataFrame:
    return order_consistency_check(Tables(spark, root).order_headers)


ORDER_CONSISTENCY_CHECK_SQL = """
WITH o AS (
  SELECT order_id, subtotal, total, fulfillment,
         CAST(coalesce(list_sum(list_transform(lines, lambda l: coalesce(l.item_total, 0))), 0) AS DECIMAL(20,2)) AS line_sum
  FROM order_headers
)
SELECT order_id, line_sum,
       CAST(CASE WHEN fulfillment = 'delivery' THEN subtotal + 5.00 + greatest(12.00 - subtotal, 0) ELSE subtotal END AS DECIMAL(10,2)) AS expected_total,
       line_sum = subtotal AS subtotal_ok,
       total = CAST(CASE WHEN fulfillment = 'delivery' THEN subtotal + 5.00 + greatest(12.00 - subtotal, 0) ELSE subtotal END AS DECIMAL(10,2)) AS total_ok
FROM o
"""


def center_daily_sales(order_headers: DataFrame, stalls: DataFrame) -> DataFrame:
    lines = paid_lines(order_headers, ["quantity", "item_total", "stall_id"]).join(stalls.select("stall_id", "center_id"), "stall_id")
    per_order = lines.groupBy("center_id", F.to_date("created_at").alias("day"), "order_id").agg(
        F.sum("quantity").alias("u"), F.sum("item_total").alias("r")
    )
    return per_order.groupBy("center_id", "day").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("u").cast("bigint").alias("units"),
        F.sum("r").cast(REVENUE).alias("revenue"),
    )


def center_daily_sales_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return center_daily_sales(t.order_headers, t.stalls)


CENTER_DAILY_SALES_SQL = """
WITH l AS (SELECT o.order_id, o.created_at, unnest(o.lines, recursive := true) FROM order_headers o WHERE o.status = 'paid')
SELECT s.center_id, CAST(l.created_at AS DATE) AS day, count(DISTINCT l.order_id) AS orders,
       CAST(sum(l.quantity) AS BIGINT) AS units, CAST(sum(l.item_total) AS DECIMAL(20,2)) AS revenue
FROM l JOIN stalls s ON s.stall_id = l.stall_id GROUP BY 1, 2
"""


def _month(c: Column) -> Column:
    return F.trunc(F.to_date(c), "MM")


def stall_monthly_trend(order_headers: DataFrame, feedback: DataFrame) -> DataFrame:
    lines = paid_lines(order_headers, ["quantity", "item_total", "stall_id"]).where(F.col("stall_id").isNotNull())
    sales = lines.groupBy("stall_id", _month(F.col("created_at")).alias("month")).agg(
        F.sum("item_total").cast(REVENUE).alias("revenue"), F.sum("quantity").cast("bigint").alias("units")
    )
    reviews = feedback.groupBy("stall_id", _month(F.col("created_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("mean_rating")
    )
    j = sales.join(reviews, ["stall_id", "month"], "full_outer")
    return j.select(
        "stall_id", "month",
        F.coalesce("revenue", F.lit(0).cast(REVENUE)).alias("revenue"),
        F.coalesce("units", F.lit(0).cast("bigint")).alias("units"),
        F.coalesce("reviews", F.lit(0).cast("bigint")).alias("reviews"),
        "mean_rating",
    )


def stall_monthly_trend_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return stall_monthly_trend(t.order_headers, t.feedback)


STALL_MONTHLY_TREND_SQL = """
WITH l AS (SELECT o.created_at, unnest(o.lines, recursive := true) FROM order_headers o WHERE o.status = 'paid'),
s AS (
  SELECT stall_id, CAST(date_trunc('month', created_at) AS DATE) AS month,
         CAST(sum(item_total) AS DECIMAL(20,2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS units
  FROM l WHERE stall_id IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT stall_id, CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS reviews, avg(rating) AS mean_rating
  FROM feedback GROUP BY 1, 2
)
SELECT coalesce(s.stall_id, r.stall_id) AS stall_id, coalesce(s.month, r.month) AS month,
       coalesce(s.revenue, 0) AS revenue, coalesce(s.units, 0) AS units, coalesce(r.reviews, 0) AS reviews, r.mean_rating
FROM s FULL OUTER JOIN r ON s.stall_id = r.stall_id AND s.month = r.month
"""


def repeat_customers(order_headers: DataFrame) -> DataFrame:
    lines = paid_lines(order_headers, ["stall_id"]).where(F.col("stall_id").isNotNull())
    per_order = lines.select("stall_id", "user_id", "order_id").distinct()
    per_user = per_order.groupBy("stall_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    g = per_user.groupBy("stall_id").agg(
        F.count(F.lit(1)).alias("customers"), F.count(F.when(F.col("n") >= 2, 1)).alias("repeat_customers")
    )
    return g.select(
        "stall_id", "customers", "repeat_customers",
        (F.col("repeat_customers") / F.col("customers")).cast("double").alias("repeat_share"),
    )


def repeat_customers_job(spark: SparkSession, root: str) -> DataFrame:
    return repeat_customers(Tables(spark, root).order_headers)


REPEAT_CUSTOMERS_SQL = """
WITH l AS (SELECT o.order_id, o.user_id, unnest(o.lines, recursive := true) FROM order_headers o WHERE o.status = 'paid'),
u AS (SELECT stall_id, user_id, count(DISTINCT order_id) AS n FROM l WHERE stall_id IS NOT NULL GROUP BY 1, 2)
SELECT stall_id, count(*) AS customers, count(*) FILTER (WHERE n >= 2) AS repeat_customers,
       (count(*) FILTER (WHERE n >= 2))::DOUBLE / count(*) AS repeat_share
FROM u GROUP BY stall_id
"""


def stall_scorecard(stalls: DataFrame, order_headers: DataFrame, feedback: DataFrame, grades: DataFrame,
                    agreements: DataFrame, as_of: str = AS_OF) -> DataFrame:
    zero = F.lit(0).cast("bigint")
    j = (
        stalls.select("stall_id", "center_id", F.col("name").alias("stall_name"))
        .join(stall_sales(order_headers), "stall_id", "left")
        .join(stall_ratings(feedback, stalls), "stall_id", "left")
        .join(latest_grades(grades).select("stall_id", F.col("grade").alias("current_grade")), "stall_id", "left")
        .join(agreement_counts(agreements, as_of), "stall_id", "left")
    )
    return j.select(
        "stall_id", "center_id", "stall_name",
        F.coalesce("orders", zero).alias("orders"),
        F.coalesce("units", zero).alias("units"),
        F.coalesce("revenue", F.lit(0).cast(REVENUE)).alias("revenue"),
        F.coalesce("reviews", zero).alias("reviews"),
        "mean_rating", "current_grade",
        F.coalesce("expiring_soon", zero).alias("expiring_soon"),
        F.coalesce("expired", zero).alias("expired"),
    )


STALL_SCORECARD_SQL = """
WITH l AS (SELECT o.order_id, unnest(o.lines, recursive := true) FROM order_headers o WHERE o.status = 'paid'),
sales AS (
  SELECT stall_id, count(DISTINCT order_id) AS orders, sum(quantity) AS units, sum(item_total) AS revenue
  FROM l WHERE stall_id IS NOT NULL GROUP BY stall_id
), rv AS (SELECT stall_id, count(*) AS reviews, avg(rating) AS mean_rating FROM feedback GROUP BY stall_id),
cur AS (SELECT stall_id, arg_max(grade, (valid_from, -grade_id)) AS current_grade FROM hygiene_grades GROUP BY stall_id),
ag AS (
  SELECT stall_id,
         count(*) FILTER (WHERE status <> 'Terminated' AND expiry_date >= DATE '2026-07-01'
                          AND expiry_date - DATE '2026-07-01' <= 30) AS expiring_soon,
         count(*) FILTER (WHERE status <> 'Terminated' AND expiry_date < DATE '2026-07-01') AS expired
  FROM agreements GROUP BY stall_id
)
SELECT s.stall_id, s.center_id, s.name AS stall_name, coalesce(sales.orders, 0) AS orders,
       CAST(coalesce(sales.units, 0) AS BIGINT) AS units, CAST(coalesce(sales.revenue, 0) AS DECIMAL(20,2)) AS revenue,
       coalesce(rv.reviews, 0) AS reviews, rv.mean_rating, cur.current_grade,
       coalesce(ag.expiring_soon, 0) AS expiring_soon, coalesce(ag.expired, 0) AS expired
FROM stalls s LEFT JOIN sales ON sales.stall_id = s.stall_id LEFT JOIN rv ON rv.stall_id = s.stall_id
LEFT JOIN cur ON cur.stall_id = s.stall_id LEFT JOIN ag ON ag.stall_id = s.stall_id
"""


def stall_scorecard_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return stall_scorecard(t.stalls, t.order_headers, t.feedback, t.hygiene_grades, t.agreements)


def request_outcome_summary(log: DataFrame) -> DataFrame:
    """Per route and day: rows, distinct requests, repeats, malformed bodies, anonymous calls."""
    short = log.select(
        "seq", "route", F.to_date("received_at").alias("day"), F.col("user_id").isNull().alias("anonymous"),
        malformed_flag(F.col("body"), F.col("content_type")).alias("malformed"),
    )
    per_seq = short.groupBy(*short.columns).agg(F.count(F.lit(1)).alias("copies"))
    g = per_seq.groupBy("route", "day").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("requests"),
        F.count_if("malformed").alias("malformed"),
        F.count_if("anonymous").alias("anonymous"),
    )
    return g.select("route", "day", "rows", "requests", (F.col("rows") - F.col("requests")).alias("repeats"),
                    "malformed", "anonymous")


REQUEST_OUTCOME_SUMMARY_SQL = """
WITH d AS (
  SELECT seq, route, received_at, user_id, body, content_type, count(*) AS copies
  FROM request_log GROUP BY ALL
), m AS (
  SELECT *, (body IS NOT NULL AND CASE WHEN coalesce(content_type, '') LIKE 'application/x-www-form-urlencoded%'
              THEN list_contains(list_transform(string_split(body, '&'), lambda p: contains(p, '=')), false)
              ELSE NOT CASE WHEN json_valid(body) THEN json_type(body::JSON) = 'OBJECT' ELSE false END END) AS bad
  FROM d
)
SELECT route, CAST(received_at AS DATE) AS day, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS requests,
       CAST(sum(copies) - count(*) AS BIGINT) AS repeats, count(*) FILTER (WHERE bad) AS malformed,
       count(*) FILTER (WHERE user_id IS NULL) AS anonymous
FROM m GROUP BY 1, 2
"""


def request_outcome_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return request_outcome_summary(Tables(spark, root).request_log)


ADD_ROUTE, QUOTE_ROUTE, CHECKOUT_ROUTE = "POST /api/cart", "GET /api/orders/quote", "POST /api/orders"


def cart_conversion(log: DataFrame) -> DataFrame:
    r = distinct_log(log, [ADD_ROUTE, QUOTE_ROUTE, CHECKOUT_ROUTE], ["seq", "user_id", "route"]).where(F.col("user_id").isNotNull())
    is_add, is_quote, is_co = (F.col("route") == x for x in (ADD_ROUTE, QUOTE_ROUTE, CHECKOUT_ROUTE))
    g = r.groupBy("user_id").agg(
        F.count(F.when(is_add, 1)).alias("adds"),
        F.count(F.when(is_quote, 1)).alias("quotes"),
        F.count(F.when(is_co, 1)).alias("checkouts"),
        F.min(F.when(is_add, F.col("seq"))).alias("first_add"),
        F.max(F.when(is_co, F.col("seq"))).alias("last_checkout"),
    )
    conv = F.coalesce(F.col("last_checkout") > F.col("first_add"), F.lit(False))
    return g.select("user_id", "adds", "quotes", "checkouts", "first_add", "last_checkout", conv.alias("converted"))


def cart_conversion_job(spark: SparkSession, root: str) -> DataFrame:
    return cart_conversion(Tables(spark, root).request_log)


CART_CONVERSION_SQL = """
WITH r AS (
  SELECT DISTINCT seq, user_id, route FROM request_log
  WHERE user_id IS NOT NULL AND route IN ('POST /api/cart', 'GET /api/orders/quote', 'POST /api/orders')
), g AS (
  SELECT user_id, count(*) FILTER (WHERE route = 'POST /api/cart') AS adds,
         count(*) FILTER (WHERE route = 'GET /api/orders/quote') AS quotes,
         count(*) FILTER (WHERE route = 'POST /api/orders') AS checkouts,
         min(seq) FILTER (WHERE route = 'POST /api/cart') AS first_add,
         max(seq) FILTER (WHERE route = 'POST /api/orders') AS last_checkout
  FROM r GROUP BY user_id
)
SELECT *, coalesce(last_checkout > first_add, false) AS converted FROM g
"""

# Width, in seq numbers, of the blocks late_arrivals scans in parallel.
LATE_BLOCK = 1 << 20
LATE_SECONDS = 60


def late_arrivals(log: DataFrame, block: int = LATE_BLOCK) -> DataFrame:
    """Requests received more than a minute before some earlier-numbered one.

    The running maximum of received_at in seq order is computed per block
    of seq numbers (parallel windows), plus the maximum over all earlier
    blocks, taken from a table of one row per block.
    """
    r = distinct_log(log, None, ["seq", "route", "received_at"]).select("seq", "route", "received_at", F.floor(F.col("seq") / block).alias("blk"))
    per_block = r.groupBy("blk").agg(F.max("received_at").alias("bmax"))
    earlier = Window.orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_block.select("blk", F.max("bmax").over(earlier).alias("before"))
    inside = Window.partitionBy("blk").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    j = r.withColumn("inblk", F.max("received_at").over(inside)).join(prefix, "blk")
    ahead = F.greatest(F.col("inblk"), F.col("before"))
    out = j.select("seq", "route", "received_at", ahead.alias("ahead_max"))
    lag = F.col("ahead_max") - F.col("received_at")  # free of the session's time zone
    return out.where(lag > F.expr(f"interval {LATE_SECONDS} seconds")).select(
        "seq", "route", "received_at", "ahead_max", F.floor(lag.cast("decimal(20,6)")).cast("bigint").alias("lag_seconds")
    )


def late_arrivals_job(spark: SparkSession, root: str) -> DataFrame:
    return late_arrivals(Tables(spark, root).request_log)


LATE_ARRIVALS_SQL = """
WITH r AS (SELECT DISTINCT seq, route, received_at FROM request_log),
w AS (SELECT *, max(received_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead_max FROM r)
SELECT seq, route, received_at, ahead_max,
       CAST(floor((epoch_us(ahead_max) - epoch_us(received_at)) / 1000000) AS BIGINT) AS lag_seconds
FROM w WHERE epoch_us(ahead_max) - epoch_us(received_at) > 60000000
"""

# Size of the distinct-count sketches as a power of two: groups of a few thousand
# values are counted exactly, larger ones with a standard error of under 1%.
SKETCH_BITS = 14


def approx_distinct(df: DataFrame, keys: list[str], col: str) -> DataFrame:
    """Distinct ``col`` per group from one sketch each, in a single pass."""
    return df.groupBy(*keys).agg(F.hll_sketch_estimate(F.hll_sketch_agg(col, SKETCH_BITS)).alias("n"))


def approx_distinct_customers(order_headers: DataFrame) -> DataFrame:
    """Distinct customers per stall and month, within 5% (exact up to 100)."""
    lines = paid_lines(order_headers, ["stall_id"]).where(F.col("stall_id").isNotNull()).select(
        "stall_id", _month(F.col("created_at")).alias("month"), "user_id"
    )
    out = approx_distinct(lines, ["stall_id", "month"], "user_id")
    return out.select("stall_id", "month", F.col("n").alias("customers_est"))


def approx_distinct_customers_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_customers(Tables(spark, root).order_headers)


# Quantile sketch accuracy: rank error about 1 / QUANTILE_ACCURACY of the rows.
QUANTILE_ACCURACY = 2000


def approx_order_total_quantiles(order_headers: DataFrame) -> DataFrame:
    paid = order_headers.where(F.col("status") == "paid").select(_month(F.col("created_at")).alias("month"), "total")
    g = paid.groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("total", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"),
    )
    return g.select(
        "month", "orders", *[F.col("q")[i].cast("decimal(10,2)").alias(n) for i, n in enumerate(["p50", "p90", "p99"])]
    )


def approx_order_total_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_order_total_quantiles(Tables(spark, root).order_headers)


def approx_daily_active_users(log: DataFrame) -> DataFrame:
    """Distinct requests (exact) and distinct logged-in users (within 3%) per day."""
    r = distinct_log(log.where(F.col("user_id").isNotNull()), None, ["seq", "user_id", "received_at"]).select(
        "seq", "user_id", F.to_date("received_at").alias("day")
    )
    requests = r.groupBy("day").agg(F.count(F.lit(1)).alias("requests"))
    users = approx_distinct(r, ["day"], "user_id")
    return requests.join(users, "day").select("day", "requests", F.col("n").alias("users_est"))


def approx_daily_active_users_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_daily_active_users(Tables(spark, root).request_log)
