"""Table maintenance jobs: validated loads with quarantine, format export, slowly
changing history, erasure requests, quality monitoring and compaction.

Tables are Parquet folders. A job that rewrites part of a table writes the new
partitions to a staging folder first and then replaces just those partitions with
Spark's dynamic partition overwrite, so untouched partitions are never rewritten and a
table is never read and overwritten by the same job.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions.common import net_price, norm_lower, norm_upper, utc_day, utc_month
from meridian.plans.inputs import distinct_orders
from meridian.session import materialize, new_work_dir
from meridian.sources.tables import SCHEMAS, read_table

CLEAN_ORDERS_SCHEMA = ("order_id BIGINT, buyer_id BIGINT, order_status STRING, priority STRING, "
                       "total_price DECIMAL(14,2), order_ts TIMESTAMP, order_month DATE")
CLEAN_LINES_SCHEMA = ("order_id BIGINT, line_no INT, product_id BIGINT, quantity INT, extended_price DECIMAL(14,2), "
                      "discount DECIMAL(4,2), tax DECIMAL(4,2), return_flag STRING, line_status STRING, "
                      "ship_ts TIMESTAMP, net_price DECIMAL(20,4), ship_before_order BOOLEAN, ship_month DATE")
ORDER_STATUSES = ["F", "O", "P"]


def _cols(schema: str) -> list[str]:
    """Column names of a DDL schema string (commas inside type parentheses ignored)."""
    return [c.strip().split(" ")[0] for c in re.split(r",(?![^()]*\))", schema)]


def replace_partitions(spark: SparkSession, df: DataFrame, path: str, partition_cols: list[str],
                       staging: str | None) -> None:
    """Write ``df`` into table ``path``, replacing only the partitions it contains.

    When ``df`` is derived from ``path`` itself, pass a ``staging`` folder: the rows are
    written there first, so the table is never read and overwritten by the same job."""
    if staging is not None:
        df.write.mode("overwrite").parquet(staging)
        df = spark.read.parquet(staging).select(*df.columns)
    prev = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        # One task per partition value, so each replaced partition gets one file. The number of tasks is given, as
        # few rows would otherwise go to a single task, which writes one folder after the other.
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        df.repartition(tasks, *partition_cols).write.mode("overwrite").partitionBy(*partition_cols).parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", prev)

# ---------------------------------------------------------------- load_orders


def write_partitioned(df: DataFrame, path: str, col: str) -> None:
    """Write ``df`` in a folder for each value of ``col``. Rows are dealt by it first, a large value to
    several tasks, so that a folder gets few files, not one from each task."""
    df.hint("rebalance", col).write.mode("overwrite").partitionBy(col).parquet(path)


def clean_orders(spark: SparkSession, tables: str, work: str) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) orders, judged once and kept in ``work``: copies dropped, codes normalized; rejected rows carry
    the first failing reason among null_buyer, unknown_buyer, bad_status."""
    o = distinct_orders(spark, tables).withColumns({
        "order_status": norm_upper("order_status"), "priority": norm_lower("priority")})
    buyers = read_table(spark, tables, "buyers").select("buyer_id").withColumn("_known", F.lit(True))
    j = o.join(buyers, "buyer_id", "left")
    reason = (F.when(F.col("buyer_id").isNull(), "null_buyer").when(F.col("_known").isNull(), "unknown_buyer")
              .when(~F.coalesce(F.col("order_status").isin(ORDER_STATUSES), F.lit(False)), "bad_status"))
    j = materialize(j.withColumn("reason", reason), f"{work}/{uuid.uuid4().hex}")
    accepted = j.where(F.col("reason").isNull()).withColumn("order_month", utc_month("order_ts"))
    rejected = j.where(F.col("reason").isNotNull()).select(*SCHEMAS_COLS["shop_orders"], "reason")
    return accepted.select(*_cols(CLEAN_ORDERS_SCHEMA)), rejected


SCHEMAS_COLS = {name: _cols(ddl) for name, ddl in SCHEMAS.items()}


def load_orders(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean orders table (partitioned by order_month) and its quarantine under
    ``out_dir``; return the clean table as read back. Rerunning rewrites the same table."""
    out = out_dir or new_work_dir(spark, "load_orders")
    accepted, rejected = clean_orders(spark, tables, f"{out}/judged_orders")
    write_partitioned(accepted, f"{out}/orders", "order_month")
    rejected.write.mode("overwrite").parquet(f"{out}/orders_quarantine")
    return spark.read.schema(CLEAN_ORDERS_SCHEMA).parquet(f"{out}/orders").select(*_cols(CLEAN_ORDERS_SCHEMA))


LOAD_ORDERS_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders)
SELECT o.order_id, o.buyer_id, upper(trim(o.order_status)) AS order_status, lower(trim(o.priority)) AS priority,
       o.total_price, o.order_ts, date_trunc('month', o.order_ts AT TIME ZONE 'UTC')::DATE AS order_month
FROM o JOIN buyers b ON b.buyer_id = o.buyer_id
WHERE upper(trim(o.order_status)) IN ('F', 'O', 'P')
"""

# ---------------------------------------------------------------- load_order_lines


def clean_lines(spark: SparkSession, tables: str, work: str) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) lines, judged once and kept in ``work``; reasons in order: unknown_order, unknown_product, bad_quantity."""
    lines = read_table(spark, tables, "order_lines").repartition("order_id").dropDuplicates(["order_id", "line_no"])
    orders = distinct_orders(spark, tables).select("order_id", "order_ts")
    products = read_table(spark, tables, "products").select("product_id").withColumn("_p", F.lit(True))
    j = lines.join(orders, "order_id", "left").join(products, "product_id", "left")
    reason = (F.when(F.col("order_ts").isNull(), "unknown_order").when(F.col("_p").isNull(), "unknown_product")
              .when(F.col("quantity") <= 0, "bad_quantity"))
    j = materialize(j.withColumn("reason", reason), f"{work}/{uuid.uuid4().hex}")
    accepted = j.where(F.col("reason").isNull()).withColumns({
        "discount": F.coalesce(F.col("discount"), F.lit(0).cast("decimal(4,2)")),
        "ship_before_order": F.col("ship_ts") < F.col("order_ts"),
        "ship_month": utc_month("ship_ts")})
    accepted = accepted.withColumn("net_price", net_price().cast("decimal(20,4)"))
    rejected = j.where(F.col("reason").isNotNull()).select(*SCHEMAS_COLS["order_lines"], "reason")
    return accepted.select(*_cols(CLEAN_LINES_SCHEMA)), rejected


def load_order_lines(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean lines table (partitioned by ship month) and its quarantine under
    ``out_dir``; return the clean lines as read back."""
    out = out_dir or new_work_dir(spark, "load_order_lines")
    accepted, rejected = clean_lines(spark, tables, f"{out}/judged_lines")
    write_partitioned(accepted, f"{out}/lines", "ship_month")
    rejected.write.mode("overwrite").parquet(f"{out}/lines_quarantine")
    cols = [c for c in _cols(CLEAN_LINES_SCHEMA) if c != "ship_month"]
    return spark.read.schema(CLEAN_LINES_SCHEMA).parquet(f"{out}/lines").select(*cols)


LOAD_ORDER_LINES_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines), o AS (SELECT DISTINCT order_id, order_ts FROM shop_orders)
SELECT l.order_id, l.line_no, l.product_id, l.quantity, l.extended_price, coalesce(l.discount, 0)::DECIMAL(4,2) AS discount,
       l.tax, l.return_flag, l.line_status, l.ship_ts,
       (l.extended_price * (1 - coalesce(l.discount, 0)))::DECIMAL(20,4) AS net_price,
       l.ship_ts < o.order_ts AS ship_before_order
FROM l JOIN o USING (order_id) JOIN products p ON p.product_id = l.product_id
WHERE l.quantity > 0
"""

# ---------------------------------------------------------------- export_orders_formats

EXPORT_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "dateFormat": "yyyy-MM-dd"}


def export_orders_formats(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean orders as Parquet, CSV (with header) and JSON folders partitioned
    by order_month, read each back with the declared schema and compare it with the
    source as a multiset of rows."""
    out = out_dir or new_work_dir(spark, "export_orders_formats")
    source = load_orders(spark, tables, f"{out}/clean").checkpoint()
    rows = []
    for fmt in ["parquet", "csv", "json"]:
        path = f"{out}/{fmt}"
        w = source.hint("rebalance", "order_month").write.mode("overwrite").partitionBy("order_month").options(**EXPORT_OPTIONS)
        r = spark.read.schema(CLEAN_ORDERS_SCHEMA).options(**EXPORT_OPTIONS)
        if fmt == "csv":
            w.option("header", True).csv(path)
            back = r.option("header", True).csv(path)
        else:
            getattr(w, fmt)(path)
            back = getattr(r, fmt)(path)
        back = back.select(*source.columns)
        same = back.exceptAll(source).limit(1).count() == 0 and source.exceptAll(back).limit(1).count() == 0
        stats = back.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("order_month").alias("p")).first()
        rows.append((fmt, stats["n"], stats["p"], same))
    return spark.createDataFrame(rows, "format STRING, n_rows BIGINT, n_partitions BIGINT, matches BOOLEAN")

# ---------------------------------------------------------------- buyer_history_merge

HISTORY_SCHEMA = ("buyer_id BIGINT, balance DECIMAL(12,2), segment STRING, valid_from TIMESTAMP, "
                  "valid_to TIMESTAMP, is_current BOOLEAN")


def empty_history(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], HISTORY_SCHEMA)


def merge_snapshot(history: DataFrame, snapshot: DataFrame, valid_from: datetime) -> DataFrame:
    """Type-2 merge of a full snapshot (buyer_id, balance, segment) into ``history``.

    A current version whose values changed is closed at ``valid_from`` and a new
    current version opened; a current version missing from the snapshot is closed;
    new keys open a version; everything else is kept. Merging the same snapshot again
    changes nothing."""
    ts = F.lit(valid_from)
    snap = snapshot.select("buyer_id", "balance", norm_lower("segment").alias("segment"), F.lit(True).alias("_s"))
    closed = history.where(~F.col("is_current"))
    cur = history.where(F.col("is_current")).withColumn("_h", F.lit(True))
    j = cur.alias("h").join(snap.alias("s"), "buyer_id", "full_outer")
    same = F.col("h.balance").eqNullSafe(F.col("s.balance")) & F.col("h.segment").eqNullSafe(F.col("s.segment"))
    in_h, in_s = F.col("_h").isNotNull(), F.col("_s").isNotNull()
    keep = j.where(in_h & in_s & same).select("buyer_id", "h.balance", "h.segment", "h.valid_from", "h.valid_to",
                                              "h.is_current")
    close = j.where(in_h & ~(in_s & same)).select("buyer_id", "h.balance", "h.segment", "h.valid_from",
                                                   ts.alias("valid_to"), F.lit(False).alias("is_current"))
    open_ = j.where(in_s & ~(in_h & same)).select("buyer_id", "s.balance", "s.segment", ts.alias("valid_from"),
                                                   F.lit(None).cast("timestamp").alias("valid_to"),
                                                   F.lit(True).alias("is_current"))
    return closed.unionByName(keep).unionByName(close).unionByName(open_)


def history_merge(spark: SparkSession, snapshots: Iterable[tuple[datetime, DataFrame]], out_dir: str | None = None) -> DataFrame:
    """Merge dated snapshots in order into a new history table under ``out_dir``; each
    merge writes a new version folder that the next merge reads."""
    out = out_dir or new_work_dir(spark, "history_merge")
    hist = empty_history(spark)
    for i, (valid_from, snap) in enumerate(snapshots):
        merge_snapshot(hist, snap, valid_from).write.mode("overwrite").parquet(f"{out}/v{i}")
        hist = spark.read.schema(HISTORY_SCHEMA).parquet(f"{out}/v{i}")
    return hist

# ---------------------------------------------------------------- delete_user_data

STORE_LAYOUT = {"buyers": None, "shop_orders": ("order_month", "order_ts"), "app_events": ("event_date", "event_ts")}


def build_store(spark: SparkSession, tables: str, store: str) -> None:
    """Copy the raw buyers, orders and events into a partitioned store folder."""
    for name, part in STORE_LAYOUT.items():
        df = read_table(spark, tables, name)
        if part is None:
            df.write.mode("overwrite").parquet(f"{store}/{name}")
        else:
            col, ts = part
            fn = utc_month if col == "order_month" else utc_day
            write_partitioned(df.withColumn(col, fn(ts)), f"{store}/{name}", col)


def erase_buyers(spark: SparkSession, store: str, buyer_ids: list[int], staging: str, run: int) -> list[tuple]:
    """Erase ``buyer_ids`` in a store made by :func:`build_store` in this run: their
    buyers rows and events are removed and their orders keep the row with a null
    buyer_id. Only partitions holding affected rows are rewritten. Returns erasure log
    rows (run, table_name, n_removed_or_nulled)."""
    ids = F.lit(buyer_ids)
    log = []
    b = spark.read.parquet(f"{store}/buyers")
    hit_b = F.coalesce(F.array_contains(ids, F.col("buyer_id")), F.lit(False))
    n_b = b.where(hit_b).count()
    if n_b:
        b.where(~hit_b).write.mode("overwrite").parquet(f"{staging}/buyers")
        spark.read.parquet(f"{staging}/buyers").write.mode("overwrite").parquet(f"{store}/buyers")
    log.append((run, "buyers", n_b))
    for name, key, change in [("shop_orders", "buyer_id", "null"), ("app_events", "user_id", "remove")]:
        col = STORE_LAYOUT[name][0]
        t = spark.read.parquet(f"{store}/{name}")
        hit = F.coalesce(F.array_contains(ids, F.col(key)), F.lit(False))
        touched = [r[0] for r in t.where(hit).select(col).distinct().collect()]
        n = t.where(hit).count()
        if touched:
            part = t.where(F.col(col).isin(touched))
            new = (part.withColumn(key, F.when(hit, F.lit(None).cast("bigint")).otherwise(F.col(key)))
                   if change == "null" else part.where(~hit))
            kept = {r[0] for r in new.select(col).distinct().collect()}
            replace_partitions(spark, new, f"{store}/{name}", [col], f"{staging}/{name}_{run}")
            # Partitions without rows are left as they were by an overwrite, so empty these one by one.
            for value in set(touched) - kept:
                part.drop(col).limit(0).write.mode("overwrite").parquet(f"{store}/{name}/{col}={value}")
        log.append((run, name, n))
    return log


def delete_user_data(spark: SparkSession, tables: str, buyer_ids: list[int], out_dir: str | None = None) -> DataFrame:
    """Build a store of buyers, orders and events, erase ``buyer_ids`` twice (the second
    run must change nothing), write the erasure log, and report per table the stored
    rows before and after and the rows removed or nulled."""
    out = out_dir or new_work_dir(spark, "delete_user_data")
    store, staging = f"{out}/store", f"{out}/staging"
    build_store(spark, tables, store)
    before = {n: spark.read.parquet(f"{store}/{n}").count() for n in STORE_LAYOUT}
    log = erase_buyers(spark, store, buyer_ids, staging, 1) + erase_buyers(spark, store, buyer_ids, staging, 2)
    spark.createDataFrame(log, "run INT, table_name STRING, n_removed_or_nulled BIGINT").write.mode(
        "overwrite").parquet(f"{out}/erasure_log")
    after = {n: spark.read.parquet(f"{store}/{n}").count() for n in STORE_LAYOUT}
    first = {t: n for r, t, n in log if r == 1}
    rows = [(n, before[n], after[n], first[n]) for n in STORE_LAYOUT]
    return spark.createDataFrame(rows, "table_name STRING, rows_before BIGINT, rows_after BIGINT, n_removed_or_nulled BIGINT")

# ---------------------------------------------------------------- table_quality_report

QUALITY_TABLES = ["buyers", "products", "shop_orders", "order_lines", "app_events", "web_docs", "chat_turns", "vectors"]


def table_quality_report(spark: SparkSession, tables: str, names: list[str] | None = None) -> DataFrame:
    """Per table and column: stored rows, nulls, distinct non-null values, and for the
    first column the rows that repeat a value. Each column is grouped by itself, so a task holds single values and not
    rows; long texts are told apart by their SHA-256, so that they don't travel themselves."""
    parts = []
    for name in names or QUALITY_TABLES:
        df = read_table(spark, tables, name)
        for i, c in enumerate(df.columns):
            long_text = df.schema[c].dataType.simpleString() == "string"
            value = F.when(F.length(c) > 64, F.sha2(c, 256)).otherwise(F.col(c)) if long_text else F.col(c)
            groups = df.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("n"))
            counts = groups.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("n_null"),
                                F.count("value").alias("n_distinct"))
            repeated = F.col("n_rows") - F.col("n_distinct") if i == 0 else F.lit(None).cast("long")
            parts.append(counts.select(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), "n_rows", "n_null", "n_distinct", repeated.alias("n_repeated")))
    return reduce(DataFrame.unionByName, parts)


def _quality_sql() -> str:
    selects = []
    for name in QUALITY_TABLES:
        for i, c in enumerate(_cols(SCHEMAS[name])):
            rep = f"(count(*) - count(DISTINCT {c}))::BIGINT" if i == 0 else "NULL::BIGINT"
            selects.append(f"SELECT '{name}' AS table_name, '{c}' AS column_name, count(*)::BIGINT AS n_rows, "
                           f"(count(*) - count({c}))::BIGINT AS n_null, count(DISTINCT {c})::BIGINT AS n_distinct, "
                           f"{rep} AS n_repeated FROM {name}")
    return "\nUNION ALL ".join(selects)


TABLE_QUALITY_REPORT_SQL = _quality_sql()

# ---------------------------------------------------------------- compact_event_table


def partition_stats(df: DataFrame, col: str = "event_date") -> DataFrame:
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("n_rows"),
                               F.sum(F.col("event_id").cast("decimal(38,0)")).cast("decimal(38,0)").alias("checksum"))


def compare_partitions(before: DataFrame, after: DataFrame, col: str = "event_date") -> DataFrame:
    """Rows and checksum of each partition in ``after``, and whether they equal those in ``before`` (both as
    ``partition_stats`` gives them). A partition that is only in ``before`` has no rows."""
    b, a = before.alias("b"), after.alias("a")
    same = F.col("a.n_rows").eqNullSafe(F.col("b.n_rows")) & F.col("a.checksum").eqNullSafe(F.col("b.checksum"))
    both = b.join(a, F.col(f"a.{col}").eqNullSafe(F.col(f"b.{col}")), "full_outer")
    return both.select(F.coalesce(f"a.{col}", f"b.{col}").alias(col), F.coalesce("a.n_rows", F.lit(0)).alias("n_rows"),
                       F.col("a.checksum").alias("checksum"), same.alias("equal"))


VERSIONS_SCHEMA = "version INT, folder STRING"


def add_version(spark: SparkSession, table: str, version: int, folder: str) -> None:
    """Name the subfolder that holds the rows of ``table`` from now on. This adds one small
    file, which readers see whole or not at all."""
    (spark.createDataFrame([(version, folder)], VERSIONS_SCHEMA).coalesce(1)
     .write.mode("append").parquet(f"{table}/versions"))


def current_version(spark: SparkSession, table: str) -> tuple[int, str]:
    """Number and path of the folder that holds the rows of ``table``."""
    last = spark.read.schema(VERSIONS_SCHEMA).parquet(f"{table}/versions").orderBy(F.col("version").desc()).first()
    return last["version"], f"{table}/{last['folder']}"


def compact_table(spark: SparkSession, table: str, schema: str, partition_col: str = "event_date",
                  target_rows_per_file: int = 1_000_000) -> None:
    """Rewrite a versioned table into few files per partition, of at most ``target_rows_per_file``
    rows each.

    They go to a new folder, which becomes the current version once it is complete, so readers
    see all old files or all new ones. The old folder stays for those still reading it. Large
    partitions are written by several tasks. Don't append to the table meanwhile."""
    version, path = current_version(spark, table)
    rows = spark.read.schema(schema).parquet(path)
    folder = uuid.uuid4().hex
    spread_rows = spark.sql(f"SELECT /*+ REBALANCE({partition_col}) */ * FROM {{rows}}", rows=rows)
    (spread_rows.write.option("maxRecordsPerFile", target_rows_per_file).partitionBy(partition_col)
     .parquet(f"{table}/{folder}"))
    add_version(spark, table, version + 1, folder)
