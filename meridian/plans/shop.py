"""Order, line, buyer and product reports over the shop tables.

Money stays exact: prices and discounts are DECIMAL, and net amounts are decimal
products summed into DECIMAL(38, s). Lines are aggregated per order (or per product)
before they meet the dimension tables, so joins see one row per order or product and
a hot product or buyer cannot overload a join task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions.common import exact_sum, micros, net_price, norm_lower, norm_upper, utc_day, utc_month, utc_ts
from meridian.operators.ordered import asof_latest, running_totals, top_k
from meridian.plans.inputs import buyer_regions, distinct_events, distinct_lines, distinct_orders, in_year
from meridian.sources.tables import read_table

# ---------------------------------------------------------------- revenue_by_region


def revenue_by_region(spark: SparkSession, tables: str, year: int = 1997) -> DataFrame:
    """Line count and exact net revenue per buyer region, for orders placed in ``year``."""
    orders = distinct_orders(spark, tables, in_year("order_ts", year)).select("order_id", "buyer_id")
    per_order = (distinct_lines(spark, tables).groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum(net_price()).alias("net")))
    joined = per_order.join(orders, "order_id").join(buyer_regions(spark, tables), "buyer_id")
    return joined.groupBy("region_name").agg(F.sum("n").alias("n_lines"), exact_sum(F.col("net")).alias("revenue"))


REVENUE_BY_REGION_SQL = """
WITH o AS (SELECT DISTINCT order_id, buyer_id FROM shop_orders
           WHERE year(order_ts AT TIME ZONE 'UTC') = 1997),
     l AS (SELECT DISTINCT * FROM order_lines)
SELECT t.region_name, count(*)::BIGINT AS n_lines,
       sum(l.extended_price * (1 - coalesce(l.discount, 0)))::DECIMAL(38,4) AS revenue
FROM l JOIN o USING (order_id) JOIN buyers b ON o.buyer_id = b.buyer_id
JOIN territories t ON b.territory_id = t.territory_id
GROUP BY t.region_name
"""

# ---------------------------------------------------------------- sales_cube_status_priority


def sales_cube_status_priority(spark: SparkSession, tables: str) -> DataFrame:
    """Order counts and value over the cube of normalized status and priority."""
    o = distinct_orders(spark, tables).select(norm_upper("order_status").alias("status"),
                                              norm_lower("priority").alias("priority"), "total_price")
    return (o.cube("status", "priority")
            .agg(F.grouping_id().cast("int").alias("grouping_id"), F.count(F.lit(1)).alias("n_orders"),
                 exact_sum(F.col("total_price"), 38, 2).alias("value")))


SALES_CUBE_STATUS_PRIORITY_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders)
SELECT upper(trim(order_status)) AS status, lower(trim(priority)) AS priority,
       GROUPING(upper(trim(order_status)), lower(trim(priority)))::INTEGER AS grouping_id,
       count(*)::BIGINT AS n_orders, sum(total_price)::DECIMAL(38,2) AS value
FROM o GROUP BY CUBE (upper(trim(order_status)), lower(trim(priority)))
"""

# ---------------------------------------------------------------- distinct_buyers_per_month


def distinct_buyers_per_month(spark: SparkSession, tables: str) -> DataFrame:
    """Orders and exact distinct buyers per UTC calendar month."""
    o = distinct_orders(spark, tables).withColumn("month", utc_month("order_ts"))
    return o.groupBy("month").agg(F.count(F.lit(1)).alias("n_orders"), F.count_distinct("buyer_id").alias("n_buyers"))


DISTINCT_BUYERS_PER_MONTH_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders)
SELECT date_trunc('month', order_ts AT TIME ZONE 'UTC')::DATE AS month, count(*)::BIGINT AS n_orders,
       count(DISTINCT buyer_id)::BIGINT AS n_buyers
FROM o GROUP BY 1
"""

# ---------------------------------------------------------------- spend per buyer


def _order_net(spark: SparkSession, tables: str) -> DataFrame:
    """order_id → n_lines, net over its distinct lines."""
    return (distinct_lines(spark, tables).groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.sum(net_price()).alias("net")))


def _buyer_spend(spark: SparkSession, tables: str) -> DataFrame:
    orders = distinct_orders(spark, tables).select("order_id", "buyer_id").where(F.col("buyer_id").isNotNull())
    return (_order_net(spark, tables).join(orders, "order_id").groupBy("buyer_id")
            .agg(exact_sum(F.col("net")).alias("spend")))


def top_buyers_per_territory(spark: SparkSession, tables: str, k: int = 3) -> DataFrame:
    """The ``k`` buyers with the highest net spend in each territory."""
    buyers = read_table(spark, tables, "buyers").select("buyer_id", "territory_id")
    terr = read_table(spark, tables, "territories").select("territory_id")
    spend = _buyer_spend(spark, tables).join(buyers, "buyer_id").join(terr, "territory_id")
    ranked = top_k(spend, ["territory_id"], [F.col("spend").desc(), F.col("buyer_id")], k)
    return ranked.select("territory_id", F.col("rank").cast("int"), "buyer_id", "spend")


TOP_BUYERS_PER_TERRITORY_SQL = """
WITH o AS (SELECT DISTINCT order_id, buyer_id FROM shop_orders WHERE buyer_id IS NOT NULL),
     l AS (SELECT DISTINCT * FROM order_lines),
     s AS (SELECT o.buyer_id, sum(l.extended_price * (1 - coalesce(l.discount, 0)))::DECIMAL(38,4) AS spend
           FROM l JOIN o USING (order_id) GROUP BY o.buyer_id),
     r AS (SELECT b.territory_id, s.buyer_id, s.spend,
                  row_number() OVER (PARTITION BY b.territory_id ORDER BY s.spend DESC, s.buyer_id) AS rank
           FROM s JOIN buyers b USING (buyer_id) JOIN territories t ON b.territory_id = t.territory_id)
SELECT territory_id, rank::INTEGER AS rank, buyer_id, spend FROM r WHERE rank <= 3
"""

# ---------------------------------------------------------------- buyer_running_spend


def buyer_running_spend(spark: SparkSession, tables: str) -> DataFrame:
    """Each order's position in its buyer's history and the buyer's running order value."""
    o = distinct_orders(spark, tables).where(F.col("buyer_id").isNotNull()).select(
        "buyer_id", "order_id", "order_ts", "total_price")
    r = running_totals(o, ["buyer_id"], ["order_ts", "order_id"], "total_price", bucket_seconds=30 * 86_400)
    return r.select("buyer_id", "order_id", "order_ts", "seq",
                    F.col("running_total").cast("decimal(38,2)").alias("running_total"))


BUYER_RUNNING_SPEND_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE buyer_id IS NOT NULL)
SELECT buyer_id, order_id, order_ts,
       row_number() OVER w::INTEGER AS seq,
       (sum(total_price) OVER w)::DECIMAL(38,2) AS running_total
FROM o WINDOW w AS (PARTITION BY buyer_id ORDER BY order_ts, order_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

# ---------------------------------------------------------------- buyer_order_gaps


def buyer_order_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Seconds since the same buyer's previous order (by time, then order id)."""
    o = distinct_orders(spark, tables).where(F.col("buyer_id").isNotNull()).select("buyer_id", "order_id", "order_ts")
    prev = asof_latest(o, o, by=["buyer_id"], on=["order_ts", "order_id"], payload=["order_id", "order_ts"],
                       inclusive=False, bucket_seconds=30 * 86_400, match="prev")
    gap = F.floor((micros("order_ts") - micros(F.col("prev.order_ts"))) / F.lit(1_000_000)).cast("long")
    return prev.select("buyer_id", "order_id", F.col("prev.order_id").alias("prev_order_id"), gap.alias("gap_seconds"))


BUYER_ORDER_GAPS_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE buyer_id IS NOT NULL),
     p AS (SELECT buyer_id, order_id, order_ts,
                  lag(order_id) OVER w AS prev_order_id, lag(order_ts) OVER w AS prev_ts
           FROM o WINDOW w AS (PARTITION BY buyer_id ORDER BY order_ts, order_id))
SELECT buyer_id, order_id, prev_order_id,
       floor((epoch_us(order_ts) - epoch_us(prev_ts)) / 1000000)::BIGINT AS gap_seconds
FROM p
"""

# ---------------------------------------------------------------- buyer_cohort_sets


def buyer_cohort_sets(spark: SparkSession, tables: str, first: int = 1997, second: int = 1998) -> DataFrame:
    """Buyers active in ``first``, ``second`` or both years, by set operations."""
    o = read_table(spark, tables, "shop_orders").where(F.col("buyer_id").isNotNull())
    a = o.where(in_year("order_ts", first)).select("buyer_id")
    b = o.where(in_year("order_ts", second)).select("buyer_id")
    both = a.intersect(b).withColumn("cohort", F.lit("both"))
    only_a = a.subtract(b).withColumn("cohort", F.lit(f"only_{first}"))
    only_b = b.subtract(a).withColumn("cohort", F.lit(f"only_{second}"))
    return both.unionByName(only_a).unionByName(only_b)


BUYER_COHORT_SETS_SQL = """
WITH a AS (SELECT buyer_id FROM shop_orders WHERE buyer_id IS NOT NULL AND year(order_ts AT TIME ZONE 'UTC') = 1997),
     b AS (SELECT buyer_id FROM shop_orders WHERE buyer_id IS NOT NULL AND year(order_ts AT TIME ZONE 'UTC') = 1998)
SELECT buyer_id, 'both' AS cohort FROM (SELECT buyer_id FROM a INTERSECT SELECT buyer_id FROM b)
UNION ALL SELECT buyer_id, 'only_1997' FROM (SELECT buyer_id FROM a EXCEPT SELECT buyer_id FROM b)
UNION ALL SELECT buyer_id, 'only_1998' FROM (SELECT buyer_id FROM b EXCEPT SELECT buyer_id FROM a)
"""

# ---------------------------------------------------------------- monthly_cohort_retention


def _month_index(col: str) -> F.Column:
    return F.year(col) * 12 + F.month(col)


def monthly_cohort_retention(spark: SparkSession, tables: str) -> DataFrame:
    """Share of each first-order-month cohort that ordered again k months later."""
    active = (read_table(spark, tables, "shop_orders").where(F.col("buyer_id").isNotNull())
              .select("buyer_id", utc_month("order_ts").alias("month")).distinct())
    first = active.groupBy("buyer_id").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    k = (_month_index("month") - _month_index("cohort_month")).cast("int")
    counts = (active.join(first, "buyer_id").groupBy("cohort_month", k.alias("k"))
              .agg(F.count(F.lit(1)).alias("active")))
    return (counts.join(sizes, "cohort_month")
            .select("cohort_month", "k", "cohort_size", "active",
                    (F.col("active") / F.col("cohort_size")).alias("share")))


MONTHLY_COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT buyer_id, date_trunc('month', order_ts AT TIME ZONE 'UTC')::DATE AS month
           FROM shop_orders WHERE buyer_id IS NOT NULL),
     f AS (SELECT buyer_id, min(month) AS cohort_month FROM a GROUP BY buyer_id),
     s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY cohort_month),
     c AS (SELECT f.cohort_month,
                  ((year(a.month) * 12 + month(a.month)) - (year(f.cohort_month) * 12 + month(f.cohort_month)))::INTEGER AS k,
                  count(*) AS active
           FROM a JOIN f USING (buyer_id) GROUP BY 1, 2)
SELECT c.cohort_month, c.k, s.cohort_size::BIGINT AS cohort_size, c.active::BIGINT AS active,
       c.active / s.cohort_size AS share
FROM c JOIN s USING (cohort_month)
"""

# ---------------------------------------------------------------- brand_sales / product_revenue


def _product_totals(spark: SparkSession, tables: str) -> DataFrame:
    """product_id → n_lines, units, net over distinct lines (partial aggregation absorbs a hot product)."""
    return (distinct_lines(spark, tables).groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("quantity").cast("long").alias("units"),
                 F.sum(net_price()).alias("net")))


def brand_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Net revenue and units per normalized brand and category."""
    products = read_table(spark, tables, "products").select("product_id", norm_lower("brand").alias("brand"), "category")
    j = _product_totals(spark, tables).join(products, "product_id")
    return j.groupBy("brand", "category").agg(F.sum("n_lines").alias("n_lines"), F.sum("units").alias("units"),
                                              exact_sum(F.col("net")).alias("revenue"))


BRAND_SALES_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines)
SELECT lower(trim(p.brand)) AS brand, p.category, count(*)::BIGINT AS n_lines, sum(l.quantity)::BIGINT AS units,
       sum(l.extended_price * (1 - coalesce(l.discount, 0)))::DECIMAL(38,4) AS revenue
FROM l JOIN products p USING (product_id) GROUP BY 1, 2
"""


def product_revenue(spark: SparkSession, tables: str) -> DataFrame:
    """Lines, units and net revenue per product that has lines."""
    products = read_table(spark, tables, "products").select("product_id", "product_name")
    j = _product_totals(spark, tables).join(products, "product_id")
    return j.select("product_id", "product_name", "n_lines", "units", F.col("net").cast("decimal(38,4)").alias("revenue"))


PRODUCT_REVENUE_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines)
SELECT p.product_id, p.product_name, count(*)::BIGINT AS n_lines, sum(l.quantity)::BIGINT AS units,
       sum(l.extended_price * (1 - coalesce(l.discount, 0)))::DECIMAL(38,4) AS revenue
FROM l JOIN products p USING (product_id) GROUP BY 1, 2
"""

# ---------------------------------------------------------------- pricing_summary_by_status


def pricing_summary_by_status(spark: SparkSession, tables: str, cutoff=(2000, 12, 2)) -> DataFrame:
    """Quantity, price, discount and charge totals per return flag and line status for
    lines shipped before ``cutoff`` (UTC)."""
    raw = read_table(spark, tables, "order_lines").where(
        F.col("ship_ts").isNotNull() & (F.col("ship_ts") < utc_ts(*cutoff)))
    lines = raw.repartition("order_id").dropDuplicates(["order_id", "line_no"])
    disc = F.coalesce(F.col("discount"), F.lit(0).cast("decimal(4,2)"))
    net = net_price()
    return lines.groupBy("return_flag", "line_status").agg(
        F.sum("quantity").cast("long").alias("sum_qty"),
        exact_sum(F.col("extended_price"), 38, 2).alias("sum_base"),
        exact_sum(net, 38, 4).alias("sum_disc"),
        exact_sum(net * (F.lit(1) + F.col("tax")), 38, 6).alias("sum_charge"),
        F.avg(F.col("quantity").cast("double")).alias("avg_qty"),
        (F.sum("extended_price").cast("double") / F.count(F.lit(1))).alias("avg_price"),
        (F.sum(disc).cast("double") / F.count(F.lit(1))).alias("avg_disc"),
        F.count(F.lit(1)).alias("n_lines"))


PRICING_SUMMARY_BY_STATUS_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines
           WHERE ship_ts IS NOT NULL AND ship_ts < TIMESTAMPTZ '2000-12-02 00:00:00+00')
SELECT return_flag, line_status, sum(quantity)::BIGINT AS sum_qty,
       sum(extended_price)::DECIMAL(38,2) AS sum_base,
       sum(extended_price * (1 - coalesce(discount, 0)))::DECIMAL(38,4) AS sum_disc,
       sum(extended_price * (1 - coalesce(discount, 0)) * (1 + tax))::DECIMAL(38,6) AS sum_charge,
       avg(quantity)::DOUBLE AS avg_qty, avg(extended_price)::DOUBLE AS avg_price,
       avg(coalesce(discount, 0))::DOUBLE AS avg_disc, count(*)::BIGINT AS n_lines
FROM l GROUP BY 1, 2
"""

# ---------------------------------------------------------------- line_pricing


def line_pricing(spark: SparkSession, tables: str) -> DataFrame:
    """Per distinct line: exact net, tax and gross, unit price and days to ship."""
    lines = distinct_lines(spark, tables)
    orders = distinct_orders(spark, tables).select("order_id", "order_ts")
    j = lines.join(orders, "order_id", "left")
    net = net_price()
    tax_amount = net * F.col("tax")
    unit = F.when(F.col("quantity") != 0,
                  F.round(F.col("extended_price") / F.col("quantity").cast("decimal(10,0)"), 2))
    ship_date = utc_day("ship_ts")
    return j.select(
        "order_id", "line_no", net.cast("decimal(20,4)").alias("net"),
        tax_amount.cast("decimal(25,6)").alias("tax_amount"),
        (net + tax_amount).cast("decimal(26,6)").alias("gross"),
        unit.cast("decimal(16,2)").alias("unit_price"), ship_date.alias("ship_date"),
        F.datediff(ship_date, utc_day("order_ts")).cast("int").alias("days_to_ship"))


LINE_PRICING_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines), o AS (SELECT DISTINCT order_id, order_ts FROM shop_orders)
SELECT l.order_id, l.line_no,
       (l.extended_price * (1 - coalesce(l.discount, 0)))::DECIMAL(20,4) AS net,
       (l.extended_price * (1 - coalesce(l.discount, 0)) * l.tax)::DECIMAL(25,6) AS tax_amount,
       (l.extended_price * (1 - coalesce(l.discount, 0)) * (1 + l.tax))::DECIMAL(26,6) AS gross,
       CASE WHEN l.quantity <> 0 THEN round(l.extended_price / l.quantity::DECIMAL(10,0), 2) END::DECIMAL(16,2) AS unit_price,
       (l.ship_ts AT TIME ZONE 'UTC')::DATE AS ship_date,
       ((l.ship_ts AT TIME ZONE 'UTC')::DATE - (o.order_ts AT TIME ZONE 'UTC')::DATE)::INTEGER AS days_to_ship
FROM l LEFT JOIN o USING (order_id)
"""

# ---------------------------------------------------------------- referential checks


def orders_without_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Orders no line refers to."""
    line_orders = read_table(spark, tables, "order_lines").select("order_id")
    return (distinct_orders(spark, tables).join(line_orders, "order_id", "left_anti")
            .select("order_id", "buyer_id", "order_ts"))


ORDERS_WITHOUT_LINES_SQL = """
SELECT DISTINCT order_id, buyer_id, order_ts FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = o.order_id)
"""


def dangling_line_refs(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct lines whose order or product does not exist."""
    lines = distinct_lines(spark, tables).select("order_id", "line_no", "product_id")
    order_ids = read_table(spark, tables, "shop_orders").select("order_id").distinct().withColumn("_o", F.lit(True))
    product_ids = read_table(spark, tables, "products").select("product_id").withColumn("_p", F.lit(True))
    j = lines.join(order_ids, "order_id", "left").join(product_ids, "product_id", "left")
    out = j.select("order_id", "line_no", "product_id", F.col("_o").isNull().alias("missing_order"),
                   F.col("_p").isNull().alias("missing_product"))
    return out.where(F.col("missing_order") | F.col("missing_product"))


DANGLING_LINE_REFS_SQL = """
WITH l AS (SELECT DISTINCT order_id, line_no, product_id FROM order_lines),
     f AS (SELECT l.*, NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = l.order_id) AS missing_order,
                  NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id) AS missing_product FROM l)
SELECT * FROM f WHERE missing_order OR missing_product
"""


def buyers_without_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Buyers who never placed an order."""
    buyer_ids = read_table(spark, tables, "shop_orders").select("buyer_id").where(F.col("buyer_id").isNotNull())
    return (read_table(spark, tables, "buyers").join(buyer_ids, "buyer_id", "left_anti")
            .select("buyer_id", F.trim("buyer_name").alias("buyer_name")))


BUYERS_WITHOUT_ORDERS_SQL = """
SELECT buyer_id, trim(buyer_name) AS buyer_name FROM buyers b
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.buyer_id = b.buyer_id)
"""

# ---------------------------------------------------------------- order_reconciliation


def order_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Stated order totals against the net of their lines, as a full outer match."""
    orders = distinct_orders(spark, tables).select("order_id", F.col("total_price").alias("stated_total"))
    per_order = _order_net(spark, tables)
    j = orders.withColumn("_o", F.lit(True)).join(per_order, "order_id", "full_outer")
    lines_net = F.col("net").cast("decimal(38,4)")
    return j.select("order_id", F.col("_o").isNotNull().alias("has_order"),
                    F.coalesce(F.col("n_lines"), F.lit(0)).cast("long").alias("n_lines"),
                    lines_net.alias("lines_net"), "stated_total",
                    (F.col("stated_total") - lines_net).cast("decimal(38,4)").alias("diff"))


ORDER_RECONCILIATION_SQL = """
WITH o AS (SELECT DISTINCT order_id, total_price FROM shop_orders),
     l AS (SELECT order_id, count(*) AS n_lines,
                  sum(extended_price * (1 - coalesce(discount, 0)))::DECIMAL(38,4) AS lines_net
           FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_id)
SELECT coalesce(o.order_id, l.order_id) AS order_id, o.order_id IS NOT NULL AS has_order,
       coalesce(l.n_lines, 0)::BIGINT AS n_lines, l.lines_net, o.total_price AS stated_total,
       (o.total_price - l.lines_net)::DECIMAL(38,4) AS diff
FROM o FULL OUTER JOIN l ON o.order_id = l.order_id
"""

# ---------------------------------------------------------------- sales_rollup_region_category


def sales_rollup_region_category(spark: SparkSession, tables: str) -> DataFrame:
    """Net revenue and line counts over the rollup (region, category)."""
    lines = distinct_lines(spark, tables)
    products = read_table(spark, tables, "products").select("product_id", "category")
    # Lines collapse to (order, category) before meeting orders and buyers.
    per_oc = (lines.join(products, "product_id").groupBy("order_id", "category")
              .agg(F.count(F.lit(1)).alias("n"), F.sum(net_price()).alias("net")))
    orders = distinct_orders(spark, tables).select("order_id", "buyer_id")
    j = per_oc.join(orders, "order_id").join(buyer_regions(spark, tables), "buyer_id")
    return (j.rollup("region_name", "category")
            .agg((F.grouping("region_name") + F.grouping("category")).cast("int").alias("level"),
                 F.sum("n").alias("n_lines"), exact_sum(F.col("net")).alias("revenue")))


SALES_ROLLUP_REGION_CATEGORY_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines), o AS (SELECT DISTINCT order_id, buyer_id FROM shop_orders)
SELECT t.region_name, p.category, (GROUPING(t.region_name) + GROUPING(p.category))::INTEGER AS level,
       count(*)::BIGINT AS n_lines,
       sum(l.extended_price * (1 - coalesce(l.discount, 0)))::DECIMAL(38,4) AS revenue
FROM l JOIN o USING (order_id) JOIN buyers b ON o.buyer_id = b.buyer_id
JOIN territories t ON b.territory_id = t.territory_id JOIN products p ON l.product_id = p.product_id
GROUP BY ROLLUP (t.region_name, p.category)
"""

# ---------------------------------------------------------------- order_value_quantiles


def order_value_quantiles(spark: SparkSession, tables: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of order value per region (Greenwald-Khanna sketches
    merged across partitions; rank error at most n / ``accuracy``)."""
    o = distinct_orders(spark, tables).select("buyer_id", "total_price").join(buyer_regions(spark, tables), "buyer_id")
    q = F.percentile_approx("total_price", [0.5, 0.9, 0.99], accuracy)
    agg = o.groupBy("region_name").agg(F.count(F.lit(1)).alias("n_orders"), q.alias("q"))
    return agg.select("region_name", "n_orders", *[F.col("q")[i].cast("decimal(14,2)").alias(n)
                                                   for i, n in enumerate(["p50", "p90", "p99"])])

# ---------------------------------------------------------------- segment_balance_summary


def segment_balance_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Buyer counts and balance statistics by normalized segment and region."""
    buyers = read_table(spark, tables, "buyers")
    terr = read_table(spark, tables, "territories").select("territory_id", "region_name")
    j = buyers.join(terr, "territory_id", "left").withColumn("segment", norm_lower("segment"))
    return j.groupBy("segment", "region_name").agg(
        F.count(F.lit(1)).alias("n_buyers"), F.count(F.when(F.col("balance") < 0, 1)).alias("n_negative"),
        exact_sum(F.col("balance"), 38, 2).alias("total_balance"),
        F.count(F.when(F.col("balance").isNull(), 1)).alias("n_missing_balance"))


SEGMENT_BALANCE_SUMMARY_SQL = """
SELECT lower(trim(b.segment)) AS segment, t.region_name, count(*)::BIGINT AS n_buyers,
       count(*) FILTER (WHERE b.balance < 0)::BIGINT AS n_negative,
       sum(b.balance)::DECIMAL(38,2) AS total_balance,
       count(*) FILTER (WHERE b.balance IS NULL)::BIGINT AS n_missing_balance
FROM buyers b LEFT JOIN territories t ON b.territory_id = t.territory_id GROUP BY 1, 2
"""

# ---------------------------------------------------------------- shipping_delay_stats


def shipping_delay_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Days from order to shipment per order month and priority, counting early shipments."""
    lines = distinct_lines(spark, tables).where(F.col("ship_ts").isNotNull()).select("order_id", "ship_ts")
    orders = distinct_orders(spark, tables).select("order_id", "order_ts", norm_lower("priority").alias("priority"))
    j = lines.join(orders, "order_id")
    delay = F.floor((micros("ship_ts") - micros("order_ts")) / F.lit(86_400_000_000)).cast("int")
    j = j.select(utc_month("order_ts").alias("month"), "priority", delay.alias("delay"))
    return j.groupBy("month", "priority").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count(F.when(F.col("delay") < 0, 1)).alias("n_early"),
        F.avg(F.col("delay").cast("double")).alias("avg_delay"), F.max("delay").alias("max_delay"))


SHIPPING_DELAY_STATS_SQL = """
WITH l AS (SELECT DISTINCT order_id, line_no, ship_ts FROM order_lines WHERE ship_ts IS NOT NULL),
     o AS (SELECT DISTINCT order_id, order_ts, priority FROM shop_orders),
     j AS (SELECT date_trunc('month', o.order_ts AT TIME ZONE 'UTC')::DATE AS month, lower(trim(o.priority)) AS priority,
                  floor((epoch_us(l.ship_ts) - epoch_us(o.order_ts)) / 86400000000)::INTEGER AS delay
           FROM l JOIN o USING (order_id))
SELECT month, priority, count(*)::BIGINT AS n_lines, count(*) FILTER (WHERE delay < 0)::BIGINT AS n_early,
       avg(delay)::DOUBLE AS avg_delay, max(delay)::INTEGER AS max_delay
FROM j GROUP BY 1, 2
"""

# ---------------------------------------------------------------- buyer_profile


def buyer_profile(spark: SparkSession, tables: str) -> DataFrame:
    """One row per buyer: region, segment, orders, spend and click-stream activity."""
    buyers = read_table(spark, tables, "buyers").select("buyer_id", "territory_id", norm_lower("segment").alias("segment"))
    terr = read_table(spark, tables, "territories").select("territory_id", "region_name")
    orders = distinct_orders(spark, tables).where(F.col("buyer_id").isNotNull()).select("order_id", "buyer_id", "order_ts")
    per_order = _order_net(spark, tables).select("order_id", "net")
    ord_stats = (orders.join(per_order, "order_id", "left").groupBy("buyer_id")
                 .agg(F.count(F.lit(1)).alias("n_orders"), F.sum("net").alias("spend"),
                      F.min("order_ts").alias("first_order_ts"), F.max("order_ts").alias("last_order_ts")))
    ev_stats = (distinct_events(spark, tables, "user_id", "event_ts", "etype", where=F.col("user_id").isNotNull()).groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("n_events"),
                     F.count(F.when(F.col("etype") == "purchase", 1)).alias("n_purchases"),
                     F.max("event_ts").alias("last_event_ts"))
                .withColumnRenamed("user_id", "buyer_id"))
    j = (buyers.join(terr, "territory_id", "left").join(ord_stats, "buyer_id", "left")
         .join(ev_stats, "buyer_id", "left"))
    zero = F.lit(0).cast("long")
    return j.select("buyer_id", "region_name", "segment", F.coalesce("n_orders", zero).alias("n_orders"),
                    F.coalesce(F.col("spend"), F.lit(0)).cast("decimal(38,4)").alias("spend"),
                    "first_order_ts", "last_order_ts", F.coalesce("n_events", zero).alias("n_events"),
                    F.coalesce("n_purchases", zero).alias("n_purchases"), "last_event_ts")


BUYER_PROFILE_SQL = """
WITH o AS (SELECT DISTINCT order_id, buyer_id, order_ts FROM shop_orders WHERE buyer_id IS NOT NULL),
     n AS (SELECT order_id, sum(extended_price * (1 - coalesce(discount, 0))) AS net
           FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_id),
     os AS (SELECT buyer_id, count(*) AS n_orders, sum(net) AS spend, min(order_ts) AS first_order_ts,
                   max(order_ts) AS last_order_ts FROM o LEFT JOIN n USING (order_id) GROUP BY buyer_id),
     e AS (SELECT DISTINCT * FROM app_events WHERE user_id IS NOT NULL),
     es AS (SELECT user_id AS buyer_id, count(*) AS n_events,
                   count(*) FILTER (WHERE lower(trim(event_type)) = 'purchase') AS n_purchases,
                   max(event_ts) AS last_event_ts FROM e GROUP BY user_id)
SELECT b.buyer_id, t.region_name, lower(trim(b.segment)) AS segment, coalesce(os.n_orders, 0)::BIGINT AS n_orders,
       coalesce(os.spend, 0)::DECIMAL(38,4) AS spend, os.first_order_ts, os.last_order_ts,
       coalesce(es.n_events, 0)::BIGINT AS n_events, coalesce(es.n_purchases, 0)::BIGINT AS n_purchases,
       es.last_event_ts
FROM buyers b LEFT JOIN territories t ON b.territory_id = t.territory_id
LEFT JOIN os ON os.buyer_id = b.buyer_id LEFT JOIN es ON es.buyer_id = b.buyer_id
"""
