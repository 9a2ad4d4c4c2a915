"""What comes next, learned from past orders: products for each buyer, demand, returning buyers.

Each job also shows its method's worth: the same steps are applied to orders that end earlier, and
the rest is held back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.functions.common import utc_month
from meridian.operators.ordered import number_all, top_k
from meridian.plans.inputs import distinct_lines, distinct_orders
from meridian.session import materialize, new_work_dir
from meridian.sources.tables import read_table

# ---------------------------------------------------------------- recommend_products

#: Followers kept of each product, and the orders' worth of belief in plain popularity.
FOLLOWERS, PRIOR = 50, 20.0
#: Rows that a task gets when candidates are gathered.
TASK_ROWS = 2_000_000


def purchases(spark: SparkSession, tables: str) -> DataFrame:
    """buyer_id, order_id, product_id of distinct purchases, and whether they are of the buyer's latest order."""
    orders = distinct_orders(spark, tables, F.col("buyer_id").isNotNull()).select("order_id", "buyer_id", "order_ts")
    products = read_table(spark, tables, "products").select("product_id")
    bought = distinct_lines(spark, tables).select("order_id", "product_id").join(products, "product_id", "left_semi").join(orders, "order_id")
    bought = materialize(bought.distinct(), f"{new_work_dir(spark, 'purchases')}/bought")
    last = bought.groupBy("buyer_id").agg(F.max(F.struct("order_ts", "order_id"))["order_id"].alias("last"))
    return bought.join(last, "buyer_id").select("buyer_id", "order_id", "product_id", (F.col("order_id") == F.col("last")).alias("latest"))


def recommend(bought: DataFrame, k: int = 10, followers: int = FOLLOWERS, prior: float = PRIOR) -> DataFrame:
    """buyer_id, rank and product_id of the ``k`` products that suit each buyer best, of those not bought yet.

    ``bought`` has distinct (buyer_id, order_id, product_id). Two products are alike as often as orders hold
    both. A product's score for a buyer is its chance to be in an order with a product that the buyer
    has, averaged over those, where each chance is drawn towards the product's popularity as if
    ``prior`` more orders had been seen. A product that was never ordered along with the buyer's own scores
    by popularity alone, so the most popular ones not bought yet complete the candidates. Pairs are
    formed within orders only, whose size is bounded, not within all that a buyer has."""
    spark = bought.sparkSession
    work = new_work_dir(spark, "recommend")
    owned = materialize(bought.select("buyer_id", "product_id").distinct(), f"{work}/owned")
    popular = number_all(owned.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_buyers")), [F.col("n_buyers").desc(), F.col("product_id")], f"{work}/popular")
    total = popular.agg(F.sum("n_buyers")).first()[0] or 1

    orders = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_orders"))
    one, other = bought.select("order_id", "product_id"), bought.select("order_id", F.col("product_id").alias("follower"))
    pairs = one.join(other, "order_id").where("product_id != follower").groupBy("product_id", "follower").agg(F.count(F.lit(1)).alias("n"))
    strongest = top_k(pairs, ["product_id"], [F.col("n").desc(), F.col("follower")], followers).drop("rank")
    known = F.col("n_orders") + F.lit(prior)
    chances = materialize(strongest.join(orders, "product_id").select("product_id", "follower", (F.col("n") / known).alias("chance")), f"{work}/chances")
    trust = owned.join(orders, "product_id").groupBy("buyer_id").agg(F.avg(F.lit(prior) / known).alias("trust"), F.count(F.lit(1)).alias("n_owned"))
    trust = materialize(trust, f"{work}/trust")

    alike = owned.join(chances.join(popular, F.col("follower") == popular["product_id"]).select(chances["product_id"], "follower", "chance", "n_buyers"), "product_id")
    alike = alike.select("buyer_id", F.col("follower").alias("product_id"), "chance", "n_buyers", F.lit(False).alias("has"))
    # Of the n + k most popular products, a buyer of n has at most n.
    places = trust.select("buyer_id", F.explode(F.sequence(F.lit(1), (F.col("n_owned") + k).cast("int"))).alias("place"))
    general = places.join(popular, "place").select("buyer_id", "product_id", F.lit(0.0).alias("chance"), "n_buyers", F.lit(False).alias("has"))
    own = owned.select("buyer_id", "product_id", F.lit(0.0).alias("chance"), F.lit(0).cast("long").alias("n_buyers"), F.lit(True).alias("has"))
    # All that concerns a buyer meets in one task, and there are as many tasks as keep each one small.
    tasks = max(spark.sparkContext.defaultParallelism, owned.count() * (followers + 2) // TASK_ROWS)
    candidates = (alike.unionByName(general).unionByName(own).repartition(tasks, "buyer_id").groupBy("buyer_id", "product_id")
                  .agg(F.sum("chance").alias("alike"), F.max("n_buyers").alias("n_buyers"), F.bool_or("has").alias("has")))
    scored = (candidates.where("NOT has").join(trust, "buyer_id")
              .select("buyer_id", "product_id", (F.col("alike") / F.col("n_owned") + F.col("trust") * F.col("n_buyers") / F.lit(total)).alias("score")))
    return top_k(scored, ["buyer_id"], [F.col("score").desc(), F.col("product_id")], k).select("buyer_id", "rank", "product_id")


def recommend_products(spark: SparkSession, tables: str) -> DataFrame:
    """Ten products for each buyer, learned from all orders but each buyer's latest."""
    return recommend(purchases(spark, tables).where("NOT latest"))


# ---------------------------------------------------------------- forecast_category_demand


def monthly_units(spark: SparkSession, tables: str) -> DataFrame:
    """Units of each category in every month from the first to the last with any line."""
    orders = distinct_orders(spark, tables).select("order_id", utc_month("order_ts").alias("month"))
    products = read_table(spark, tables, "products").select("product_id", "category")
    lines = distinct_lines(spark, tables).select("order_id", "product_id", "quantity")
    sold = lines.join(orders, "order_id").join(products, "product_id").groupBy("category", "month").agg(F.sum("quantity").alias("sold"))
    sold = materialize(sold, f"{new_work_dir(spark, 'monthly_units')}/sold")
    span = sold.agg(F.min("month").alias("lo"), F.max("month").alias("hi")).where("lo IS NOT NULL")
    months = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    grid = sold.select("category").distinct().crossJoin(F.broadcast(months))  # a row for each month of each category
    return grid.join(sold, ["category", "month"], "left").select("category", "month", F.coalesce("sold", F.lit(0)).alias("units"))


def seasonal_forecast(units: DataFrame, horizon: int = 6, belief: float = 4.0) -> DataFrame:
    """category, month and forecast_units of the ``horizon`` months after the last one in ``units``.

    The level is the mean of a category's last twelve months. It is multiplied by the month's season: how
    that month of the year compared with the twelve months before it, over all categories and years, drawn
    towards 1 as if ``belief`` more years without a season had been seen. A category without units has none."""
    year = Window.partitionBy("category").orderBy("month").rowsBetween(-12, -1)
    past = units.withColumn("usual", F.avg("units").over(year)).withColumn("seen", F.count("units").over(year))
    seasons = (past.where("seen = 12").groupBy("month").agg(F.sum("units").alias("units"), F.sum("usual").alias("usual")).where("usual > 0")
               .groupBy(F.month("month").alias("of_year")).agg(((F.sum(F.col("units") / F.col("usual")) + belief) / (F.count(F.lit(1)) + belief)).alias("season")))
    last = units.agg(F.max("month").alias("last"))
    recent = units.join(F.broadcast(last), F.col("month") > F.add_months("last", -12)).groupBy("category", "last").agg(F.avg("units").alias("level"))
    ahead = recent.select("category", "level", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("i"), "last")
    ahead = ahead.select("category", "level", F.add_months("last", F.col("i")).alias("month")).withColumn("of_year", F.month("month"))
    return ahead.join(seasons, "of_year", "left").select("category", "month", (F.col("level") * F.coalesce("season", F.lit(1.0))).alias("forecast_units"))


def forecast_category_demand(spark: SparkSession, tables: str, horizon: int = 6) -> DataFrame:
    """Forecast units of each category for the last ``horizon`` months, learned from those before, with the
    actual units, and for the next ``horizon`` months, learned from all. Where nothing was known, 0."""
    units = materialize(monthly_units(spark, tables), f"{new_work_dir(spark, 'forecast')}/units")
    last = units.agg(F.max("month").alias("last"))
    split = units.join(F.broadcast(last), F.lit(True))
    held_out = split.where(F.col("month") > F.add_months("last", -horizon)).select("category", "month", F.col("units").alias("actual_units"))
    known = split.where(F.col("month") <= F.add_months("last", -horizon)).select("category", "month", "units")
    tested = held_out.join(seasonal_forecast(known, horizon), ["category", "month"], "left")
    ahead = seasonal_forecast(units, horizon).withColumn("actual_units", F.lit(None).cast("long"))
    return tested.unionByName(ahead).select("category", "month", F.coalesce("forecast_units", F.lit(0.0)).alias("forecast_units"), "actual_units")


# ---------------------------------------------------------------- predict_repeat_buyers


def chance_to_return(orders: DataFrame, until: str, days: int = 180) -> DataFrame:
    """buyer_id and chance: how likely each buyer of ``orders`` orders again within ``days`` after the
    instant in column ``until``.

    Buyers are grouped by how many orders they had ``days`` earlier and how long ago the last one was; a
    group's chance is the share of it that did order in the ``days`` since, drawn towards the share of all
    with the same number of orders, and that towards the share of all buyers."""
    def described(rows: DataFrame, at) -> DataFrame:
        ago = (F.unix_micros(at) - F.unix_micros(F.max("order_ts"))) / F.lit(86_400_000_000 * days)
        n = F.count(F.lit(1))
        return rows.groupBy("buyer_id", until).agg(F.when(n <= 12, n).otherwise(F.floor(F.log2(n) * 4)).alias("n"), F.least(F.floor(ago * 2), F.lit(6)).alias("ago"))

    start = F.col(until) - F.make_dt_interval(days=F.lit(days))
    before = described(orders.where(F.col("order_ts") < start), F.col(until) - F.make_dt_interval(days=F.lit(days)))
    again = orders.where(F.col("order_ts") >= start).select(F.col("buyer_id").alias("again")).distinct()
    known = before.join(again, F.col("buyer_id") == F.col("again"), "left").groupBy("n", "ago").agg(
        F.count(F.lit(1)).alias("buyers"), F.count("again").alias("returned"))
    every, same = Window.partitionBy(F.lit(1)), Window.partitionBy("n")  # over a row for each group
    share = lambda returned, buyers, towards, weight: (returned + towards * weight) / (buyers + F.lit(weight))
    base = share(F.sum("returned").over(every), F.sum("buyers").over(every), F.lit(0.5), 1.0)
    groups = known.withColumn("base", base).withColumn("by_n", share(F.sum("returned").over(same), F.sum("buyers").over(same), F.col("base"), 5.0))
    groups = groups.withColumn("chance", share(F.col("returned"), F.col("buyers"), F.col("by_n"), 50.0))
    now = described(orders, F.col(until))
    by_n = groups.groupBy("n").agg(F.first("by_n").alias("by_n"))
    base = groups.agg(F.first("base").alias("base"))
    joined = now.join(groups.select("n", "ago", "chance"), ["n", "ago"], "left").join(by_n, "n", "left").join(F.broadcast(base), F.lit(True), "left")
    return joined.select("buyer_id", F.coalesce("chance", "by_n", "base", F.lit(0.5)).alias("chance"))


def predict_repeat_buyers(spark: SparkSession, tables: str, days: int = 180) -> DataFrame:
    """Each buyer's chance of an order in the ``days`` after the latest order of all, and the same for the
    last ``days``, learned from orders before them, with what came true."""
    orders = distinct_orders(spark, tables, F.col("buyer_id").isNotNull()).select("order_id", "buyer_id", "order_ts")
    orders = materialize(orders, f"{new_work_dir(spark, 'repeat_buyers')}/orders")
    end = orders.agg(F.max("order_ts").alias("end"))
    orders = orders.join(F.broadcast(end), F.lit(True)).withColumn("start", F.col("end") - F.make_dt_interval(days=F.lit(days)))
    ahead = chance_to_return(orders, "end", days)
    tested = chance_to_return(orders.where("order_ts < start"), "start", days).select(F.col("buyer_id").alias("tested"), F.col("chance").alias("tested_chance"))
    again = orders.groupBy(F.col("buyer_id").alias("buyer")).agg(F.bool_or(F.col("order_ts") >= F.col("start")).alias("again"))
    joined = ahead.join(tested, F.col("buyer_id") == F.col("tested"), "left").join(again, F.col("buyer_id") == F.col("buyer"))
    return joined.select("buyer_id", "chance", "tested_chance", F.when(F.col("tested").isNotNull(), F.col("again")).alias("ordered_again"))
