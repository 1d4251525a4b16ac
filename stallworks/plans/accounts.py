"""Account reads: profiles, the directory, vendors' stalls and who may
touch which cart line or menu item.

``accounts.user_id`` is a number while every other ``user_id`` is free
text, so joins turn the number into text (or read the text as a number
only where the application does), never the reverse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallworks.functions.parsing import js_trim, whole_number
from stallworks.sources.requests import distinct_log, requests
from stallworks.sources.tables import Tables

PROFILE = ["user_id", "name", "email", "role", "stall_id", "created_at"]


def user_lookup(accounts: DataFrame, ids: DataFrame, emails: DataFrame) -> DataFrame:
    """Profiles by id and by email (case and surrounding white space ignored)."""
    acc = accounts.select(*PROFILE)
    by_id = (
        ids.select(F.col(ids.columns[0]).cast("bigint").alias("pid"))
        .where("pid IS NOT NULL")
        .distinct()
        .join(acc, F.col("pid") == acc["user_id"], "left")
        .select(F.lit("id").alias("by"), F.col("pid").cast("string").alias("probe"), *PROFILE)
    )
    probes = emails.select(F.col(emails.columns[0]).alias("probe")).where("probe IS NOT NULL").distinct()
    keyed = acc.withColumn("ekey", F.lower(js_trim(F.col("email"))))
    by_email = (
        probes.withColumn("ekey", F.lower(js_trim(F.col("probe"))))
        .join(keyed, "ekey", "left")
        .select(F.lit("email").alias("by"), "probe", *PROFILE)
    )
    out = by_id.unionByName(by_email)
    return out.select("by", "probe", F.col("user_id").isNotNull().alias("found"), *PROFILE)


ACCOUNT_ROUTES = ["POST /api/auth/signup", "PUT /api/auth/me"]


def user_lookup_job(spark: SparkSession, root: str) -> DataFrame:
    """Look up every caller id in the request log and every email sent in
    sign-up and profile requests."""
    t = Tables(spark, root)
    ids = distinct_log(t.request_log, None, ["user_id"]).select(whole_number(F.col("user_id")).alias("id"))
    emails = requests(t.request_log, ACCOUNT_ROUTES).select(F.element_at("payload", F.lit("email")).alias("e"))
    return user_lookup(t.accounts, ids, emails)


USER_LOOKUP_SQL = """
WITH ids AS (
  SELECT DISTINCT CAST(user_id AS BIGINT) AS pid FROM request_log WHERE regexp_full_match(user_id, '[0-9]+')
), bodies AS (
  SELECT DISTINCT seq, body, content_type FROM request_log
  WHERE route IN ('POST /api/auth/signup', 'PUT /api/auth/me') AND body IS NOT NULL
), emails AS (
  SELECT DISTINCT CASE WHEN coalesce(content_type, '') LIKE 'application/x-www-form-urlencoded%'
              THEN CASE WHEN regexp_matches(body, '(^|&)email=')
                        THEN url_decode(replace(regexp_extract(body, '(^|&)email=([^&]*)', 2), '+', ' ')) END
              ELSE CASE WHEN json_valid(body) THEN json_extract_string(body, '$.email') END END AS probe
  FROM bodies
)
SELECT 'id' AS "by", CAST(i.pid AS VARCHAR) AS probe, a.user_id IS NOT NULL AS found,
       a.user_id, a.name, a.email, a.role, a.stall_id, a.created_at
FROM ids i LEFT JOIN accounts a ON a.user_id = i.pid
UNION ALL
SELECT 'email', e.probe, a.user_id IS NOT NULL, a.user_id, a.name, a.email, a.role, a.stall_id, a.created_at
FROM emails e LEFT JOIN accounts a ON lower(trim(a.email)) = lower(trim(e.probe))
WHERE e.probe IS NOT NULL
"""


def user_directory(accounts: DataFrame) -> DataFrame:
    """All accounts by id, each row carrying the account count."""
    total = accounts.count()
    return accounts.select(*PROFILE, F.lit(total).cast("bigint").alias("total_users")).orderBy("user_id")


def user_directory_job(spark: SparkSession, root: str) -> DataFrame:
    return user_directory(Tables(spark, root).accounts)


USER_DIRECTORY_SQL = """
SELECT user_id, name, email, role, stall_id, created_at, count(*) OVER () AS total_users FROM accounts
"""


def vendor_scope(accounts: DataFrame, stalls: DataFrame) -> DataFrame:
    """Each account with the stall it may manage, or why it may not."""
    known = stalls.select(F.col("stall_id").alias("known_stall")).distinct()
    j = accounts.select("user_id", "role", "stall_id").join(
        known, F.col("stall_id") == F.col("known_stall"), "left"
    )
    status = (
        F.when(F.col("role").isNull() | (F.col("role") != "vendor"), "not_vendor")
        .when(F.col("known_stall").isNull(), "no_stall")
        .otherwise("ok")
    )
    return j.select("user_id", status.alias("status"), F.when(status == "ok", F.col("stall_id")).alias("stall_id"))


def vendor_scope_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return vendor_scope(t.accounts, t.stalls)


VENDOR_SCOPE_SQL = """
SELECT a.user_id,
       CASE WHEN a.role IS DISTINCT FROM 'vendor' THEN 'not_vendor'
            WHEN s.stall_id IS NULL THEN 'no_stall' ELSE 'ok' END AS status,
       CASE WHEN a.role = 'vendor' AND s.stall_id IS NOT NULL THEN a.stall_id END AS stall_id
FROM accounts a LEFT JOIN (SELECT DISTINCT stall_id FROM stalls) s ON s.stall_id = a.stall_id
"""


def vendor_menu(scope: DataFrame, products: DataFrame) -> DataFrame:
    """Each ok vendor's stall products, newest product id first."""
    from pyspark.sql import Window

    ok = scope.where(F.col("status") == "ok").select("user_id", "stall_id")
    j = ok.join(products.select("product_id", "stall_id", "name", "base_price", "likes"), "stall_id")
    w = Window.partitionBy("user_id").orderBy(F.col("product_id").desc())
    return j.select("user_id", "product_id", F.row_number().over(w).alias("rank"), "name", "base_price", "likes")


def vendor_menu_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return vendor_menu(vendor_scope(t.accounts, t.stalls), t.products)


VENDOR_MENU_SQL = """
SELECT a.user_id, p.product_id,
       CAST(row_number() OVER (PARTITION BY a.user_id ORDER BY p.product_id DESC) AS INTEGER) AS rank,
       p.name, p.base_price, p.likes
FROM accounts a JOIN products p ON p.stall_id = a.stall_id
WHERE a.role = 'vendor' AND a.stall_id IN (SELECT stall_id FROM stalls)
"""

CART_LINE_ROUTES = ["PUT /api/cart/:cartItemId", "DELETE /api/cart/:cartItemId"]
MENU_ITEM_ROUTES = ["PUT /api/vendors/menu/:id", "DELETE /api/vendors/menu/:id"]


def caller_stalls(accounts: DataFrame) -> DataFrame:
    """Vendor accounts with a stall, keyed by the id as request text reads it."""
    return accounts.where((F.col("role") == "vendor") & F.col("stall_id").isNotNull()).select(
        F.col("user_id").alias("caller_id"), F.col("stall_id").alias("caller_stall")
    )


def authorize_requests(log: DataFrame, accounts: DataFrame, cart_items: DataFrame, products: DataFrame) -> DataFrame:
    """Allowed, forbidden, not found or unauthenticated, per cart-line and menu-item request."""
    req = distinct_log(log, CART_LINE_ROUTES + MENU_ITEM_ROUTES, ["seq", "route", "user_id", "path_param"]).select(
        "seq", "route", "user_id", whole_number(F.col("path_param")).alias("target_id")
    )
    is_cart = F.col("route").isin(CART_LINE_ROUTES)
    lines = cart_items.select(F.col("cart_item_id").alias("line_id"), F.col("user_id").alias("owner"))
    cart = req.where(is_cart).join(lines, F.col("target_id") == F.col("line_id"), "left")
    cart_decision = (
        F.when(F.col("user_id").isNull(), "unauthenticated")
        .when(F.col("line_id").isNull(), "not_found")
        .when(F.col("owner") != F.col("user_id"), "forbidden")
        .otherwise("allowed")
    )
    menu = (
        req.where(~is_cart)
        .withColumn("caller_num", whole_number(F.col("user_id")))
        .join(caller_stalls(accounts), F.col("caller_num") == F.col("caller_id"), "left")
        .join(
            products.select(F.col("product_id").alias("pid"), F.col("stall_id").alias("pstall")),
            F.col("target_id") == F.col("pid"),
            "left",
        )
    )
    menu_decision = (
        F.when(F.col("caller_id").isNull(), "forbidden")
        .when(F.col("pid").isNull() | (F.col("pstall") != F.col("caller_stall")), "not_found")
        .otherwise("allowed")
    )
    cols = ["seq", "route", "target_id"]
    return cart.select(*cols, cart_decision.alias("decision")).unionByName(
        menu.select(*cols, menu_decision.alias("decision"))
    )


def authorize_requests_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return authorize_requests(t.request_log, t.accounts, t.cart_items, t.products)


AUTHORIZE_REQUESTS_SQL = """
WITH req AS (
  SELECT DISTINCT seq, route, user_id,
         CASE WHEN regexp_full_match(path_param, '[0-9]+') THEN TRY_CAST(path_param AS BIGINT) END AS target_id
  FROM request_log
  WHERE route IN ('PUT /api/cart/:cartItemId', 'DELETE /api/cart/:cartItemId',
                  'PUT /api/vendors/menu/:id', 'DELETE /api/vendors/menu/:id')
)
SELECT r.seq, r.route, r.target_id,
       CASE WHEN r.user_id IS NULL THEN 'unauthenticated'
            WHEN c.cart_item_id IS NULL THEN 'not_found'
            WHEN c.user_id <> r.user_id THEN 'forbidden' ELSE 'allowed' END AS decision
FROM req r LEFT JOIN cart_items c ON c.cart_item_id = r.target_id
WHERE r.route LIKE '% /api/cart/%'
UNION ALL
SELECT r.seq, r.route, r.target_id,
       CASE WHEN a.user_id IS NULL THEN 'forbidden'
            WHEN p.product_id IS NULL OR p.stall_id <> a.stall_id THEN 'not_found' ELSE 'allowed' END
FROM req r
LEFT JOIN accounts a ON a.role = 'vendor' AND a.stall_id IS NOT NULL
     AND regexp_full_match(r.user_id, '[0-9]+') AND a.user_id = TRY_CAST(r.user_id AS BIGINT)
LEFT JOIN products p ON p.product_id = r.target_id
WHERE r.route LIKE '% /api/vendors/menu/%'
"""
