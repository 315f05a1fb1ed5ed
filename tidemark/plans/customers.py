"""What the shop's customers do: overview per user, funnel, retention, reminders, and which ads their orders follow."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.lists import ids_or_skip
from tidemark.operators.joins import interval_join_with_late
from tidemark.operators.running import running
from tidemark.plans.ads import AD_CLICKS_SQL, ORDER_TOPIC, TOPIC_ORDER_DECODE_SQL, ad_clicks
from tidemark.session import run_folder, use_utc
from tidemark.sources.tables import load_table
from tidemark.sources.topic import decode_orders, landed_once
from tidemark.sources.visits import DATE_FORMAT, NO_ID, NULL_TEXT, action_timestamp

HOUR_MICROS = 3_600_000_000


def customer_overview_report(visits: DataFrame, clicks: DataFrame, orders: DataFrame) -> DataFrame:
    """Visits, ad clicks, orders, order amount and last sign of life per user of any source.

    Every source brings rows of the same shape with its own count, so one
    grouped sum replaces joins of the sources and none can multiply another.
    """
    counts = ["visits", "ad_clicks", "orders"]

    def of(rows: DataFrame, kind: str, user: Column, seen: Column, amount: Column = F.lit(None)) -> DataFrame:
        ones = [F.lit(int(name == kind)).alias(name) for name in counts]
        return rows.select(user.alias("user_id"), *ones, amount.cast("decimal(10, 2)").alias("amount"), seen.alias("seen"))

    signs = of(visits, "visits", F.col("user_id").cast("string"), action_timestamp())
    signs = signs.unionByName(of(clicks, "ad_clicks", F.col("user_id"), F.col("event_time")))
    signs = signs.unionByName(of(orders.where("user_id is not null"), "orders", F.col("user_id"), F.col("order_time"), F.col("amount")))
    amount = F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(20, 2)")
    return signs.groupBy("user_id").agg(*[F.sum(c).alias(c) for c in counts], amount.alias("order_amount"), F.max("seen").alias("last_seen"))


def purchase_funnel_report(visits: DataFrame) -> DataFrame:
    """Sessions per day of their beginning that clicked, ordered after their first click, and paid after that order."""
    timed = visits.withColumn("at", action_timestamp()).where("at is not null")
    click, order, pay = F.col("click_category_id") != NO_ID, F.col("order_category_ids") != NULL_TEXT, F.col("pay_category_ids") != NULL_TEXT
    sessions = timed.groupBy("session_id").agg(
        F.min("at").alias("began"), F.min(F.when(click, F.col("at"))).alias("clicked"), F.max(F.when(pay, F.col("at"))).alias("last_payment")
    )
    firsts = timed.where(order).select("session_id", "at").join(sessions.select("session_id", "clicked"), "session_id").where("at >= clicked")
    firsts = firsts.groupBy("session_id").agg(F.min("at").alias("ordered"))
    steps = sessions.join(firsts, "session_id", "left").groupBy(F.to_date("began").alias("day"))
    return steps.agg(
        F.count("*").alias("sessions"), F.count("clicked").alias("clicked"), F.count("ordered").alias("ordered"),
        F.count_if(F.col("last_payment") >= F.col("ordered")).alias("paid"),
    )


def user_retention_report(visits: DataFrame) -> DataFrame:
    """How many users of each first day are active on each later day.

    A user's days are gathered in one set, which holds no more than the calendar does.
    """
    day = F.to_date(F.try_to_timestamp("action_date", F.lit(DATE_FORMAT)))
    users = visits.select("user_id", day.alias("day")).where("day is not null").groupBy("user_id").agg(F.collect_set("day").alias("days"))
    dated = users.select(F.array_min("days").alias("cohort_day"), F.explode("days").alias("day"))
    active = dated.groupBy("cohort_day", F.datediff("day", "cohort_day").alias("day_number")).agg(F.count("*").alias("active_users"))
    sizes = active.where("day_number = 0").select("cohort_day", F.col("active_users").alias("cohort_users"))
    rate = F.col("active_users") / F.col("cohort_users")
    return active.join(sizes, "cohort_day").select("cohort_day", "day_number", "cohort_users", "active_users", rate.alias("rate"))


def clicked_never_ordered_report(visits: DataFrame) -> DataFrame:
    """Categories that a user clicked but neither ordered nor paid for, with the clicks and the last one's time."""
    clicked = visits.where(F.col("click_category_id") != NO_ID).groupBy("user_id", F.col("click_category_id").alias("category_id"))
    clicked = clicked.agg(F.count("*").alias("clicks"), F.max("action_time").alias("last_click"))
    listed = F.concat(*[F.coalesce(ids_or_skip(F.col(c)), F.array()) for c in ("order_category_ids", "pay_category_ids")])
    bought = visits.select("user_id", F.explode(listed).alias("category_id"))
    return clicked.join(bought, ["user_id", "category_id"], "left_anti")


def session_summary_report(visits: DataFrame) -> DataFrame:
    """One row per session: its time span, first and last page, and its actions of each kind."""
    timed = visits.withColumn("at", action_timestamp()).where("at is not null")
    step = F.struct("at", "page_id")
    kinds = {
        "searches": F.col("search_keyword") != NULL_TEXT, "clicks": F.col("click_category_id") != NO_ID,
        "orders": F.col("order_category_ids") != NULL_TEXT, "payments": F.col("pay_category_ids") != NULL_TEXT,
    }
    spans = timed.groupBy("session_id").agg(
        F.min(step).alias("first"), F.max(step).alias("last"), F.count("*").alias("views"), *[F.count_if(test).alias(name) for name, test in kinds.items()]
    )
    return spans.select(
        "session_id", F.col("first.at").alias("started"), F.col("last.at").alias("ended"), (F.unix_seconds("last.at") - F.unix_seconds("first.at")).alias("seconds"),
        "views", F.col("first.page_id").alias("landing_page"), F.col("last.page_id").alias("exit_page"), *kinds,
    )


def reconcile_payments_report(visits: DataFrame) -> DataFrame:
    """Per user and product how often it was ordered and paid for: settled, unpaid, or paid without an order."""
    parts = [
        visits.select("user_id", F.explode(ids_or_skip(F.col(column))).alias("product_id"), F.lit(ordered).alias("ordered"), F.lit(1 - ordered).alias("paid"))
        for column, ordered in (("order_product_ids", 1), ("pay_product_ids", 0))
    ]
    times = parts[0].unionByName(parts[1]).groupBy("user_id", "product_id").agg(F.sum("ordered").alias("times_ordered"), F.sum("paid").alias("times_paid"))
    status = F.when(F.col("times_paid") == 0, "unpaid").when(F.col("times_ordered") == 0, "unordered").otherwise("settled")
    return times.withColumn("status", status)


def attribute_orders(clicks: DataFrame, orders: DataFrame, within_s: int = 86_400) -> DataFrame:
    """Orders and revenue per ad, an order counting for the last ad its user clicked within ``within_s`` seconds before.

    Orders without such a click count for no ad (NULL).  Clicks and orders
    are put in one order of time per user and the last click is carried along,
    so a user with many of both never has them all joined with each other.
    """
    at = F.unix_micros(F.col("event_time"))
    # of clicks at the same time the smallest ad id wins
    click = F.struct(at.alias("at"), (-F.col("ad_id")).alias("ad"))
    steps = clicks.select("user_id", at.alias("at"), F.lit(0).alias("is_order"), click.alias("click"), F.lit(None).cast("decimal(10, 2)").alias("amount"))
    placed = orders.where("order_time is not null")
    ordered = placed.select("user_id", F.unix_micros("order_time").alias("at"), F.lit(1).alias("is_order"), F.lit(None).cast(steps.schema["click"].dataType).alias("click"), "amount")
    known = steps.unionByName(ordered.where("user_id is not null"))
    carried = running(known, ["user_id"], ["at", "is_order"], {"last": ("max", F.col("click"))}, F.floor(F.col("at") / HOUR_MICROS)).where("is_order = 1")
    ad = F.when(F.col("last.at") >= F.col("at") - within_s * 1_000_000, -F.col("last.ad"))
    credited = carried.select(ad.alias("ad_id"), "amount").unionByName(ordered.where("user_id is null").select(F.lit(None).cast("int").alias("ad_id"), "amount"))
    revenue = F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(20, 2)")
    return credited.groupBy("ad_id").agg(F.count("*").alias("orders"), revenue.alias("revenue"))


def clicks_with_orders(clicks: DataFrame, orders: DataFrame, within_s: int = 3600, delay_s: int = 3) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Ad clicks with the user's orders of the following hour, and the late clicks and late orders, which aren't joined."""

    def arriving(rows: DataFrame, topic: str) -> Column:
        return F.struct("broker_time", F.lit(topic).alias("topic"), "partition", "offset").alias("arrival")

    came = clicks.select("user_id", "ad_id", F.col("event_time").alias("click_time"), arriving(clicks, "ad-clicks"))
    placed = orders.where("order_time is not null").select("user_id", "order_id", "order_time", arriving(orders, ORDER_TOPIC))
    hour = F.floor(F.unix_micros("_a.broker_time") / HOUR_MICROS)
    pairs, late_clicks, late_orders = interval_join_with_late(came, placed, "user_id", "click_time", "order_time", 0, within_s, "arrival", delay_s, bucket=hour)
    return pairs.drop("arrival"), late_clicks.drop("arrival"), late_orders.drop("arrival")


def _visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return load_table(spark, tables_dir, "visit_actions")


def _clicks_and_orders(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    records = load_table(spark, tables_dir, "topic_records")
    return ad_clicks(records), decode_orders(landed_once(records, ORDER_TOPIC))[0]


def run_customer_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_overview_report(_visits(spark, tables_dir), *_clicks_and_orders(spark, tables_dir))


def run_purchase_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchase_funnel_report(_visits(spark, tables_dir))


def run_visit_session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return session_summary_report(_visits(spark, tables_dir))


def run_order_payment_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile_payments_report(_visits(spark, tables_dir))


def run_user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_retention_report(_visits(spark, tables_dir))


def run_clicked_never_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clicked_never_ordered_report(_visits(spark, tables_dir))


def run_ad_order_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attribute_orders(*_clicks_and_orders(spark, tables_dir))


def run_ad_order_interval_join_late(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs and late records in one table; the late ones of either side are also written apart."""
    found = clicks_with_orders(*_clicks_and_orders(spark, tables_dir))
    folder = run_folder(spark, "ad_order_interval_join_late")
    columns = "kind string, user_id string, ad_id int, click_time timestamp, order_id long, order_time timestamp"
    rows = spark.createDataFrame([], columns)
    for kind, part in zip(("pair", "late_click", "late_order"), found):
        if kind != "pair":
            part.write.parquet(f"{folder}/{kind}s")
            part = spark.read.schema(part.schema).parquet(f"{folder}/{kind}s")
        rows = rows.unionByName(part.withColumn("kind", F.lit(kind)), allowMissingColumns=True)
    return rows


# ---------------------------------------------------------------- the same results as DuckDB SQL

CUSTOMER_OVERVIEW_SQL = f"""
WITH c AS ({AD_CLICKS_SQL}), o AS ({TOPIC_ORDER_DECODE_SQL}),
v AS (SELECT CAST(user_id AS VARCHAR) AS user_id, COUNT(*) AS n, MAX(try_strptime(action_time, '%Y-%m-%d %H:%M:%S')) AS seen FROM visit_actions GROUP BY 1),
k AS (SELECT user_id, COUNT(*) AS n, MAX(event_time) AS seen FROM c GROUP BY 1),
b AS (SELECT user_id, COUNT(*) AS n, SUM(amount) AS amount, MAX(order_time) AS seen FROM o WHERE user_id IS NOT NULL GROUP BY 1),
u AS (SELECT user_id FROM v UNION SELECT user_id FROM k UNION SELECT user_id FROM b)
SELECT u.user_id, COALESCE(v.n, 0) AS visits, COALESCE(k.n, 0) AS ad_clicks, COALESCE(b.n, 0) AS orders,
       CAST(COALESCE(b.amount, 0) AS DECIMAL(20, 2)) AS order_amount, GREATEST(v.seen, k.seen, b.seen) AS last_seen
FROM u LEFT JOIN v ON v.user_id = u.user_id LEFT JOIN k ON k.user_id = u.user_id LEFT JOIN b ON b.user_id = u.user_id
"""

PURCHASE_FUNNEL_SQL = """
WITH v AS (
  SELECT session_id, try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS t, click_category_id <> -1 AS click,
         order_category_ids <> 'null' AS ordering, pay_category_ids <> 'null' AS paying
  FROM visit_actions WHERE try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
s AS (SELECT session_id, MIN(t) AS began, MIN(t) FILTER (WHERE click) AS c FROM v GROUP BY 1),
o AS (SELECT v.session_id, MIN(t) AS o FROM v JOIN s ON s.session_id = v.session_id WHERE ordering AND t >= c GROUP BY 1),
p AS (SELECT v.session_id, MIN(t) AS p FROM v JOIN o ON o.session_id = v.session_id WHERE paying AND t >= o GROUP BY 1)
SELECT CAST(began AS DATE) AS day, COUNT(*) AS sessions, COUNT(c) AS clicked, COUNT(o) AS ordered, COUNT(p) AS paid
FROM s LEFT JOIN o ON o.session_id = s.session_id LEFT JOIN p ON p.session_id = s.session_id GROUP BY 1
"""

USER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT user_id, TRY_CAST(action_date AS DATE) AS day FROM visit_actions WHERE TRY_CAST(action_date AS DATE) IS NOT NULL),
f AS (SELECT user_id, MIN(day) AS cohort_day FROM a GROUP BY 1),
n AS (SELECT cohort_day, COUNT(*) AS cohort_users FROM f GROUP BY 1)
SELECT f.cohort_day, CAST(day - f.cohort_day AS INTEGER) AS day_number, cohort_users, COUNT(*) AS active_users, COUNT(*) / cohort_users AS rate
FROM a JOIN f ON a.user_id = f.user_id JOIN n ON n.cohort_day = f.cohort_day GROUP BY 1, 2, 3
"""

CLICKED_NEVER_ORDERED_SQL = """
WITH b AS (
  SELECT user_id, TRY_CAST(trim(unnest(string_split(order_category_ids || ',' || pay_category_ids, ','))) AS BIGINT) AS category_id
  FROM visit_actions)
SELECT user_id, click_category_id AS category_id, COUNT(*) AS clicks, MAX(action_time) AS last_click
FROM visit_actions v WHERE click_category_id <> -1
  AND NOT EXISTS (SELECT 1 FROM b WHERE b.user_id = v.user_id AND b.category_id = v.click_category_id)
GROUP BY 1, 2
"""

AD_ORDER_ATTRIBUTION_SQL = f"""
WITH c AS ({AD_CLICKS_SQL}), o AS ({TOPIC_ORDER_DECODE_SQL}),
m AS (
  SELECT o."partition", o."offset", o.amount, c.ad_id
  FROM o LEFT JOIN c ON c.user_id = o.user_id AND c.event_time BETWEEN o.order_time - INTERVAL 24 HOUR AND o.order_time
  WHERE o.order_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY o."partition", o."offset" ORDER BY c.event_time DESC NULLS LAST, c.ad_id) = 1)
SELECT ad_id, COUNT(*) AS orders, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(20, 2)) AS revenue FROM m GROUP BY 1
"""

AD_ORDER_INTERVAL_JOIN_LATE_SQL = f"""
WITH c AS ({AD_CLICKS_SQL}), o AS ({TOPIC_ORDER_DECODE_SQL}),
e AS (
  SELECT 'ad-clicks' AS topic, "partition", "offset", broker_time, user_id, ad_id, NULL AS order_id, event_time AS click_time, NULL AS order_time FROM c
  UNION ALL SELECT 'orders', "partition", "offset", broker_time, user_id, NULL, order_id, NULL, order_time FROM o WHERE order_time IS NOT NULL),
w AS (SELECT *, MAX(click_time) OVER arrived AS mc, MAX(order_time) OVER arrived AS mo FROM e
      WINDOW arrived AS (ORDER BY broker_time, topic, "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
l AS (SELECT *, mc IS NOT NULL AND mo IS NOT NULL AND COALESCE(click_time, order_time) < LEAST(mc, mo) - INTERVAL 3 SECOND AS late FROM w)
SELECT 'pair' AS kind, a.user_id, a.ad_id, a.click_time, b.order_id, b.order_time
FROM l a JOIN l b ON a.user_id = b.user_id AND b.order_time BETWEEN a.click_time AND a.click_time + INTERVAL 1 HOUR
WHERE NOT a.late AND NOT b.late
UNION ALL
SELECT CASE WHEN topic = 'orders' THEN 'late_order' ELSE 'late_click' END, user_id, ad_id, click_time, order_id, order_time FROM l WHERE late
"""

VISIT_SESSION_SUMMARY_SQL = """
WITH v AS (SELECT *, try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS t FROM visit_actions)
SELECT session_id, MIN(t) AS started, MAX(t) AS ended, CAST(epoch(MAX(t)) - epoch(MIN(t)) AS BIGINT) AS seconds, COUNT(*) AS views,
       FIRST(page_id ORDER BY t, page_id) AS landing_page, FIRST(page_id ORDER BY t DESC, page_id DESC) AS exit_page,
       COUNT(*) FILTER (WHERE search_keyword <> 'null') AS searches, COUNT(*) FILTER (WHERE click_category_id <> -1) AS clicks,
       COUNT(*) FILTER (WHERE order_category_ids <> 'null') AS orders, COUNT(*) FILTER (WHERE pay_category_ids <> 'null') AS payments
FROM v WHERE t IS NOT NULL GROUP BY session_id
"""

ORDER_PAYMENT_RECONCILE_SQL = """
WITH i AS (
  SELECT user_id, TRY_CAST(trim(unnest(string_split(order_product_ids, ','))) AS BIGINT) AS product_id, 1 AS o, 0 AS p FROM visit_actions
  UNION ALL SELECT user_id, TRY_CAST(trim(unnest(string_split(pay_product_ids, ','))) AS BIGINT), 0, 1 FROM visit_actions)
SELECT user_id, product_id, CAST(SUM(o) AS BIGINT) AS times_ordered, CAST(SUM(p) AS BIGINT) AS times_paid,
       CASE WHEN SUM(p) = 0 THEN 'unpaid' WHEN SUM(o) = 0 THEN 'unordered' ELSE 'settled' END AS status
FROM i WHERE product_id IS NOT NULL GROUP BY 1, 2
"""
