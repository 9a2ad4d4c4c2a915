"""Chat transcript jobs over ``chat_turns``.

Conversations are small groups (tens of turns), so per-conversation ordering uses a
window over ``conv_id`` and assembly collects one conversation's turns; both are
bounded by the length of a single conversation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.functions.common import micros
from meridian.functions.text import strip_ws
from meridian.plans.inputs import distinct_turns
from meridian.session import new_work_dir

ROLES = ["system", "user", "assistant"]
ISSUES = ["bad_role", "blank", "gap", "no_assistant", "repeat_role", "system_not_first"]


def transcripts(spark: SparkSession, tables: str) -> DataFrame:
    """One row per conversation: ordered turns, turn count, sorted issue codes, valid."""
    t = distinct_turns(spark, tables)
    w = Window.partitionBy("conv_id").orderBy("turn")
    t = t.withColumns({
        "_pos": F.row_number().over(w),
        "_repeat": F.coalesce(F.col("role") == F.lag("role").over(w), F.lit(False)),
    })
    flags = {
        "bad_role": ~F.col("role").isin(ROLES),
        "blank": F.col("body").isNull() | (strip_ws("body") == ""),
        "repeat_role": F.col("_repeat"),
        "system_not_first": (F.col("role") == "system") & (F.col("_pos") > 1),
    }
    g = t.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("turn", "role", "body"))).alias("turns"),
        F.count(F.lit(1)).cast("int").alias("n_turns"), F.min("turn").alias("_min"), F.max("turn").alias("_max"),
        F.max((F.col("role") == "assistant").cast("int")).alias("_assistant"),
        *[F.max(c.cast("int")).alias(f"_{k}") for k, c in flags.items()])
    cond = {
        "bad_role": F.col("_bad_role") == 1, "blank": F.col("_blank") == 1,
        "gap": (F.col("_min") != 0) | (F.col("_max") != F.col("n_turns") - 1),
        "no_assistant": F.col("_assistant") == 0, "repeat_role": F.col("_repeat_role") == 1,
        "system_not_first": F.col("_system_not_first") == 1,
    }
    issues = F.filter(F.array(*[F.when(cond[k], F.lit(k)) for k in ISSUES]), lambda x: x.isNotNull())
    return g.select("conv_id", "turns", "n_turns", issues.alias("issues"), (F.size(issues) == 0).alias("valid"))


def assemble_transcripts(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Assembles and validates every conversation; writes valid transcripts to
    ``out_dir``/valid and invalid ones with their issues to ``out_dir``/quarantine,
    and returns both as read back."""
    out = out_dir or new_work_dir(spark, "assemble_transcripts")
    t = transcripts(spark, tables).checkpoint()
    t.where("valid").write.mode("overwrite").parquet(f"{out}/valid")
    t.where("NOT valid").write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/valid").unionByName(spark.read.parquet(f"{out}/quarantine"))


ASSEMBLE_TRANSCRIPTS_SQL = """
WITH t AS (SELECT conv_id, turn, lower(trim(role)) AS role, body, sent_ts FROM (SELECT DISTINCT * FROM chat_turns)),
     f AS (SELECT *, row_number() OVER w AS pos, coalesce(role = lag(role) OVER w, false) AS rep
           FROM t WINDOW w AS (PARTITION BY conv_id ORDER BY turn)),
     g AS (SELECT conv_id, list({'turn': turn, 'role': role, 'body': body} ORDER BY turn) AS turns,
                  count(*)::INTEGER AS n_turns,
                  bool_or(role NOT IN ('system', 'user', 'assistant')) AS bad_role,
                  bool_or(body IS NULL OR regexp_replace(body, '^\\s+|\\s+$', '', 'g') = '') AS blank,
                  min(turn) <> 0 OR max(turn) <> count(*) - 1 AS gap,
                  NOT bool_or(role = 'assistant') AS no_assistant, bool_or(rep) AS repeat_role,
                  bool_or(role = 'system' AND pos > 1) AS system_not_first
           FROM f GROUP BY conv_id),
     i AS (SELECT conv_id, turns, n_turns,
                  list_filter(['bad_role', 'blank', 'gap', 'no_assistant', 'repeat_role', 'system_not_first'],
                              lambda x, k: [bad_role, blank, gap, no_assistant, repeat_role, system_not_first][k]) AS issues
           FROM g)
SELECT conv_id, turns, n_turns, issues, len(issues) = 0 AS valid FROM i
"""


def conversation_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Turns, lengths and assistant reply times per conversation day and role. A
    conversation's day is the UTC date of its earliest turn."""
    t = distinct_turns(spark, tables)
    w = Window.partitionBy("conv_id").orderBy("turn")
    prev = F.lag("sent_ts").over(w)
    t = t.withColumns({
        "day": utc_day_of(F.min("sent_ts").over(Window.partitionBy("conv_id"))),
        "reply_us": F.when(F.col("role") == "assistant", micros("sent_ts") - micros(prev)),
    })
    return t.groupBy("day", "role").agg(
        F.count_distinct("conv_id").alias("n_convs"), F.count(F.lit(1)).alias("n_turns"),
        F.avg(F.coalesce(F.length("body"), F.lit(0)).cast("double")).alias("avg_chars"),
        # Exact integer sum of microseconds, divided once.
        (F.try_divide(F.sum("reply_us").cast("double"), F.count("reply_us")) / F.lit(1e6)).alias("avg_reply_s"))


def utc_day_of(col) -> F.Column:
    return F.to_date(col)


CONVERSATION_STATS_SQL = """
WITH t AS (SELECT conv_id, turn, lower(trim(role)) AS role, body, sent_ts FROM (SELECT DISTINCT * FROM chat_turns)),
     f AS (SELECT *, (min(sent_ts) OVER (PARTITION BY conv_id) AT TIME ZONE 'UTC')::DATE AS day,
                  CASE WHEN role = 'assistant'
                       THEN epoch_us(sent_ts) - epoch_us(lag(sent_ts) OVER (PARTITION BY conv_id ORDER BY turn)) END AS reply_us
           FROM t)
SELECT day, role, count(DISTINCT conv_id)::BIGINT AS n_convs, count(*)::BIGINT AS n_turns,
       avg(coalesce(length(body), 0))::DOUBLE AS avg_chars,
       (sum(reply_us)::DOUBLE / count(reply_us) / 1e6)::DOUBLE AS avg_reply_s
FROM f GROUP BY 1, 2
"""
