"""Per-key ordered operators (as-of lookup, running totals, sessions, top-k) that stay
balanced when one key holds a large share of the rows.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task, so a user with
a third of all events would be sorted by a single executor. These operators split each
key further by a time bucket, do the ordered work inside ``(key, bucket)``, and then
stitch buckets together through a small per-``(key, bucket)`` summary whose size grows
with the number of buckets, not with the rows of the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meridian.session import materialize

_UNBOUNDED = Window.unboundedPreceding


def time_bucket(col: str | Column, seconds: int) -> Column:
    """Bucket number of a TIMESTAMP: floor(epoch micros / bucket length)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(F.unix_micros(c) / F.lit(seconds * 1_000_000)).cast("long")


def asof_latest(left: DataFrame, right: DataFrame, by: Sequence[str], on: Sequence[str],
                payload: Sequence[str], *, tiebreak: Sequence[str] = (), inclusive: bool = True,
                bucket_seconds: int | None = 86_400, match: str = "match") -> DataFrame:
    """Attach to every left row the latest right row of the same ``by`` key.

    The right row chosen is the one with the greatest ``on`` values that are at most
    (``inclusive``) or strictly below the left row's ``on`` values, ties broken by the
    greatest ``tiebreak`` values. Its ``payload`` columns come back as struct ``match``
    (null when none qualifies). ``on[0]`` must be a TIMESTAMP; rows are split by
    ``bucket_seconds`` of it, and a left row with no candidate inside its own bucket takes
    the last right row of the latest earlier bucket.
    """
    by, on, payload, tiebreak = list(by), list(on), list(payload), list(tiebreak)
    left_cols = left.columns
    lside, rside = (1, 0) if inclusive else (0, 1)

    def bucket(df: DataFrame) -> Column:
        return time_bucket(on[0], bucket_seconds) if bucket_seconds else F.lit(0).cast("long")

    null_tb = [F.lit(None).cast(right.schema[c].dataType).alias(f"_tb{i}") for i, c in enumerate(tiebreak)]
    lrows = left.select(*[F.col(c).alias(f"_by{i}") for i, c in enumerate(by)],
                        *[F.col(c).alias(f"_on{i}") for i, c in enumerate(on)],
                        bucket(left).alias("_bk"), F.lit(lside).alias("_side"), *null_tb,
                        F.struct(*[F.col(c) for c in left_cols]).alias("_l"),
                        F.lit(None).cast(right.select(F.struct(*payload)).schema[0].dataType).alias("_r"))
    rrows = right.select(*[F.col(c).alias(f"_by{i}") for i, c in enumerate(by)],
                         *[F.col(c).alias(f"_on{i}") for i, c in enumerate(on)],
                         bucket(right).alias("_bk"), F.lit(rside).alias("_side"),
                         *[F.col(c).alias(f"_tb{i}") for i, c in enumerate(tiebreak)],
                         F.lit(None).cast(lrows.schema["_l"].dataType).alias("_l"),
                         F.struct(*payload).alias("_r"))
    byc = [f"_by{i}" for i in range(len(by))]
    order = [f"_on{i}" for i in range(len(on))] + ["_side"] + [f"_tb{i}" for i in range(len(tiebreak))]
    w = Window.partitionBy(*byc, "_bk").orderBy(*order).rowsBetween(_UNBOUNDED, Window.currentRow)
    both = lrows.unionByName(rrows)
    inner = (both.withColumn("_m", F.last("_r", ignorenulls=True).over(w))
             .where(F.col("_side") == lside).select(*byc, "_bk", "_l", "_m"))
    if not bucket_seconds:
        return inner.select("_l.*", F.col("_m").alias(match))

    # Last right row of every (key, bucket), ordered like the window above.
    rank_key = F.struct(*[F.col(f"_on{i}") for i in range(len(on))],
                        *[F.col(f"_tb{i}") for i in range(len(tiebreak))])
    last_per_bucket = (rrows.groupBy(*byc, "_bk").agg(F.max_by("_r", rank_key).alias("_r"))
                       .withColumn("_side", F.lit(1)))
    wanted = lrows.select(*byc, "_bk").distinct().withColumn("_side", F.lit(0)).withColumn(
        "_r", F.lit(None).cast(rrows.schema["_r"].dataType))
    wc = Window.partitionBy(*byc).orderBy("_bk", "_side").rowsBetween(_UNBOUNDED, Window.currentRow)
    carry = (wanted.unionByName(last_per_bucket)
             .withColumn("_c", F.last("_r", ignorenulls=True).over(wc))
             .where(F.col("_side") == 0).select(*byc, "_bk", "_c"))
    cond = [inner[c].eqNullSafe(carry[c]) for c in byc + ["_bk"]]
    joined = inner.join(carry, cond, "left")
    return joined.select("_l.*", F.coalesce(inner["_m"], carry["_c"]).alias(match))


def running_totals(df: DataFrame, by: Sequence[str], order: Sequence[str], value: str, *,
                   bucket_seconds: int = 30 * 86_400, seq: str = "seq",
                   total: str = "running_total") -> DataFrame:
    """Per key, the row's 1-based position and the running sum of ``value`` in ``order``.

    ``order`` must be a total order within a key and start with a TIMESTAMP column.
    Positions and sums are computed inside ``(key, bucket)``; each bucket then adds the
    count and sum of all earlier buckets of its key.
    """
    by, order = list(by), list(order)
    d = df.withColumn("_bk", time_bucket(order[0], bucket_seconds))
    w = Window.partitionBy(*by, "_bk").orderBy(*order).rowsBetween(_UNBOUNDED, Window.currentRow)
    local = d.withColumn("_n", F.row_number().over(w)).withColumn("_s", F.sum(value).over(w))
    per_bucket = d.groupBy(*by, "_bk").agg(F.count(F.lit(1)).alias("_bn"), F.sum(value).alias("_bs"))
    wb = Window.partitionBy(*by).orderBy("_bk").rowsBetween(_UNBOUNDED, -1)
    offsets = per_bucket.select(*by, "_bk", F.coalesce(F.sum("_bn").over(wb), F.lit(0)).alias("_on"),
                                F.sum("_bs").over(wb).alias("_os"))
    out = local.join(offsets, by + ["_bk"], "inner")
    value_type = df.schema[value].dataType
    return (out.withColumn(seq, (F.col("_n") + F.col("_on")).cast("int"))
            .withColumn(total, (F.col("_s") + F.coalesce(F.col("_os"), F.lit(0).cast(value_type))))
            .drop("_bk", "_n", "_s", "_on", "_os"))


def sessionize(df: DataFrame, by: str, ts: str, gap_seconds: int, sums: dict[str, Column] | None = None,
               *, bucket_seconds: int = 3_600) -> DataFrame:
    """Split each key's rows into sessions: a new session starts when the gap to the
    previous row exceeds ``gap_seconds`` (a gap of exactly ``gap_seconds`` continues it).

    Returns one row per session: ``by``, ``session_start``, ``session_end`` (first and
    last ``ts``), ``n_events`` and the sum of every column expression in ``sums``.
    Sessions are first found inside ``(key, bucket)``; only the first and last session of
    each bucket can touch another bucket, so only those (two rows per bucket) are merged
    across buckets per key.
    """
    sums = sums or {}
    gap_us = gap_seconds * 1_000_000
    d = df.select(F.col(by), F.col(ts).alias("_ts"), *[c.alias(n) for n, c in sums.items()])
    d = d.withColumn("_bk", time_bucket("_ts", bucket_seconds))
    w = Window.partitionBy(by, "_bk").orderBy("_ts")
    d = d.withColumn("_new", F.coalesce(
        (F.unix_micros("_ts") - F.unix_micros(F.lag("_ts").over(w))) > F.lit(gap_us), F.lit(True)).cast("int"))
    d = d.withColumn("_sid", F.sum("_new").over(w.rowsBetween(_UNBOUNDED, Window.currentRow)))
    aggs = [F.min("_ts").alias("session_start"), F.max("_ts").alias("session_end"),
            F.count(F.lit(1)).alias("n_events")] + [F.sum(n).alias(n) for n in sums]
    local = d.groupBy(by, "_bk", "_sid").agg(*aggs)
    local = local.withColumn("_last", F.max("_sid").over(Window.partitionBy(by, "_bk")))
    edge = (F.col("_sid") == 1) | (F.col("_sid") == F.col("_last"))
    keep = [by, "session_start", "session_end", "n_events", *sums]
    interior = local.where(~edge).select(*keep)
    boundary = local.where(edge)
    wb = Window.partitionBy(by).orderBy("session_start")
    boundary = boundary.withColumn("_new", F.coalesce(
        (F.unix_micros("session_start") - F.unix_micros(F.lag("session_end").over(wb))) > F.lit(gap_us),
        F.lit(True)).cast("int"))
    boundary = boundary.withColumn("_gid", F.sum("_new").over(wb.rowsBetween(_UNBOUNDED, Window.currentRow)))
    merged = boundary.groupBy(by, "_gid").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("n_events").alias("n_events"), *[F.sum(n).alias(n) for n in sums]).select(*keep)
    return interior.unionByName(merged)


def top_k(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order`` (which must be a total order),
    numbered from 1. The rank filter lets the optimizer keep only ``k`` rows per group
    in each partition before the shuffle (a partial group limit)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def number_stretches(df: DataFrame, by: Sequence[str], order: Sequence[str], gap_seconds: int, closes: Column | None = None,
                     *, bucket_seconds: int = 3_600, number: str = "stretch") -> DataFrame:
    """Every row of ``df`` with the ``number`` of its stretch, which rises along ``order`` within its key.

    A stretch begins at a key's first row, after a gap of more than ``gap_seconds``, and after a row for
    which ``closes`` holds. ``order`` must be a total order within a key and start with a TIMESTAMP column;
    keys are never null. Rows are numbered inside ``(key, bucket)``; a row for each bucket tells whether
    its first row goes on from the bucket before, and how many stretches began earlier.
    """
    by, order = list(by), list(order)
    far = lambda before, at: F.unix_micros(at) - F.unix_micros(before) > F.lit(gap_seconds * 1_000_000)
    d = df.withColumn("_bk", time_bucket(order[0], bucket_seconds)).withColumn("_shut", F.coalesce(closes, F.lit(False)) if closes is not None else F.lit(False))
    w = Window.partitionBy(*by, "_bk").orderBy(*order)
    opens = F.lag("_shut").over(w) | far(F.lag(order[0]).over(w), F.col(order[0]))
    d = d.withColumn("_opens", F.coalesce(opens, F.lit(False)).cast("long"))
    d = d.withColumn("_n", F.sum("_opens").over(w.rowsBetween(_UNBOUNDED, Window.currentRow)))

    buckets = d.groupBy(*by, "_bk").agg(F.min(order[0]).alias("_first"), F.sum("_opens").alias("_inside"),
                                        F.max_by(F.struct(F.col(order[0]).alias("ts"), "_shut"), F.struct(*order)).alias("_last"))
    wb = Window.partitionBy(*by).orderBy("_bk")
    before = F.lag("_last").over(wb)
    buckets = buckets.withColumn("_new", F.coalesce(before["_shut"] | far(before["ts"], F.col("_first")), F.lit(True)).cast("long"))
    earlier = F.sum("_new").over(wb.rowsBetween(_UNBOUNDED, Window.currentRow)) + F.coalesce(
        F.sum("_inside").over(wb.rowsBetween(_UNBOUNDED, -1)), F.lit(0))
    numbered = d.join(buckets.select(*by, "_bk", earlier.alias("_earlier")), [*by, "_bk"])
    return numbered.select(*df.columns, (F.col("_n") + F.col("_earlier")).alias(number))


def next_row(df: DataFrame, by: Sequence[str], order: Sequence[str], payload: Sequence[str], *, bucket_seconds: int = 3_600,
             name: str = "next") -> DataFrame:
    """Every row of ``df`` with the ``payload`` columns of the row that follows in ``order`` within its key,
    as struct ``name`` (null for a key's last row).

    ``order`` must be a total order within a key and start with a TIMESTAMP column; keys are never null.
    The last row of each ``(key, bucket)`` takes the first row of the next bucket that has one.
    """
    by, order = list(by), list(order)
    d = df.withColumn("_bk", time_bucket(order[0], bucket_seconds))
    following = F.lead(F.struct(*payload)).over(Window.partitionBy(*by, "_bk").orderBy(*order))
    first = d.groupBy(*by, "_bk").agg(F.min_by(F.struct(*payload), F.struct(*order)).alias("_first"))
    later = first.select(*by, "_bk", F.lead("_first").over(Window.partitionBy(*by).orderBy("_bk")).alias("_later"))
    joined = d.withColumn("_following", following).join(later, [*by, "_bk"])
    return joined.select(*df.columns, F.coalesce("_following", "_later").alias(name))


def earlier_max(df: DataFrame, order: Sequence[str], value: str, *, bucket_seconds: int = 60, name: str = "earlier_max") -> DataFrame:
    """Every row of ``df`` with the largest ``value`` of all rows before it in ``order``, as ``name`` (null
    where there is none).

    ``order`` starts with a TIMESTAMP column, nulls first. Rows are compared inside buckets of it; the rows of
    a bucket share the maximum of all earlier buckets, for which one row a bucket is enough.
    """
    order = list(order)
    d = df.withColumn("_bk", F.coalesce(time_bucket(order[0], bucket_seconds), F.lit(-(1 << 62))))
    inside = F.max(value).over(Window.partitionBy("_bk").orderBy(*order).rowsBetween(_UNBOUNDED, -1))
    tops = d.groupBy("_bk").agg(F.max(value).alias("_top"))
    before = tops.select("_bk", F.max("_top").over(Window.orderBy("_bk").rowsBetween(_UNBOUNDED, -1)).alias("_before"))
    return d.withColumn("_inside", inside).join(before, "_bk").select(*df.columns, F.greatest("_inside", "_before").alias(name))


def count_before(df: DataFrame, by: Sequence[str], ts: str, asks: Column, counts: Column, span: str, *, name: str = "n_before") -> DataFrame:
    """The rows of ``df`` for which ``asks`` holds, each with the number of its key's rows for which ``counts``
    holds in the ``span`` up to its ``ts``, both ends included, as ``name``. Rows of ``df`` are distinct.

    Time is cut into buckets as long as the span, so it covers the start of a row's own bucket and the end of the
    one before. A running sum in each ``(key, bucket)`` tells both parts, and the work doesn't grow with the
    pairs of rows.
    """
    by, at = list(by), F.unix_micros(ts)
    length = F.unix_micros(F.timestamp_micros(F.lit(0)) + F.expr(f"INTERVAL {span}"))
    mark = lambda when, side: F.struct(when.alias("at"), F.lit(side).alias("side"))
    # At the same time, the start of a span comes before what is counted, and its end after it.
    marks = F.filter(F.array(F.when(counts, mark(at, 1)), F.when(asks, mark(at - length, 0)), F.when(asks, mark(at, 2))), lambda m: m.isNotNull())
    d = df.select(*df.columns, F.explode(marks).alias("_m")).select(*df.columns, "_m.*").withColumn("_bk", F.floor(F.col("at") / length))
    one, bucket = (F.col("side") == 1).cast("long"), Window.partitionBy(*by, "_bk")
    d = d.withColumn("_upto", F.sum(one).over(bucket.orderBy("at", "side").rowsBetween(_UNBOUNDED, Window.currentRow))).withColumn("_all", F.sum(one).over(bucket))
    part = F.when(F.col("side") == 2, F.col("_upto")).otherwise(F.col("_all") - F.col("_upto"))
    return d.where("side != 1").groupBy(*df.columns).agg(F.sum(part).alias(name))


def number_all(df: DataFrame, order: Sequence[Column], path: str, number: str = "place") -> DataFrame:
    """Every row of ``df`` with its ``number`` from 1 in ``order`` (a total order) over the whole table, which
    is written to the new folder ``path``. Rows are sorted by ranges, one for each task; only the ranges'
    sizes, a row for each, are summed up in one task and sent to all."""
    dealt = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    rows = materialize(dealt, path)
    part = F.shiftright("_at", 33)  # the partition; below it, rows count from 0
    sizes = rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    earlier = F.sum("_size").over(Window.orderBy("_part").rowsBetween(_UNBOUNDED, -1))
    sizes = sizes.select("_part", F.coalesce(earlier, F.lit(0)).alias("_earlier"))
    return rows.join(F.broadcast(sizes), part == F.col("_part")).select(
        *df.columns, (F.col("_at").bitwiseAND((1 << 33) - 1) + F.col("_earlier") + 1).alias(number))
