"""Repair of conversations whose turns were lost, emptied, cut, repeated or given a wrong role.

A sound conversation has an optional system turn and then pairs of a user and an assistant turn.
Turns may be kept, given another role, deleted or inserted, each at a cost; sought is the cheapest
series of edits. An item says: the turns so far can be edited to leave the pattern in some state.
Edits deduce items from items, and an agenda pops the lightest first, so each is final when popped
(Knuth 1977). Weights are compared by cost, then by turns covered, then by the edits' initials;
every edit raises the first or the second, and no series of equal cost over the same turns begins
another, so adding an edit keeps their order.

A conversation is cut into blocks of bounded size. A block's chart has the lightest edits from each
state to each other; charts of neighbours are joined by the same deduction until a conversation has
one. So however long a conversation is, no task holds it, but for its hash, which has to read the
turns one after the other and does so as a stream.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meridian.llm.manifest import in_order
from meridian.session import materialize, new_work_dir

#: The place within a file's order is cut at each 2^8 turns; as many charts are joined at once.
BLOCK_BITS = 8

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: What may follow in each state: at the start, after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
COMPLETE = (START, ASSISTANT)
BLANKS = " \t\n\x0b\f\r"

#: Edits from a state: where they lead, their cost, and their script: a letter for each edit (Keep,
#: Rerole, Delete, Insert), each followed by the initial of the role it gives, or a dot.
Edge = tuple[int, int, str, tuple]


def _given_role(state: int, letter: str, cost: int) -> list[Edge]:
    return [(to, cost, letter + role, ()) for role, to in FOLLOWS[state].items() if role != "s"]


INSERTS = {state: _given_role(state, "I", INSERT) for state in FOLLOWS}


@functools.cache
def turn_edits(symbol: str) -> dict[int, list[Edge]]:
    """Edits of one turn. ``symbol`` is its role's initial (o: another role), upper-case if it is truncated,
    or x if it must go."""
    edits = {state: [(state, DELETE, "D.", ())] for state in FOLLOWS}
    if symbol != "x":
        extra = TRUNCATED if symbol.isupper() else 0
        for state, follows in FOLLOWS.items():
            edits[state] += _given_role(state, "R", REROLE + extra)
            if symbol.lower() in follows:
                edits[state].append((follows[symbol.lower()], extra, "K.", ()))
    return edits


def lightest(steps: list[dict[int, list[Edge]]], start: int, inserts: dict[int, list[Edge]]) -> list[Edge]:
    """The lightest edits through all ``steps`` from ``start`` to each state."""
    agenda: list[tuple] = [(0, 0, "", start, ())]
    final: set[tuple[int, int]] = set()
    goals: list[Edge] = []
    while agenda and len(goals) < len(FOLLOWS):
        cost, done, script, state, blocks = heapq.heappop(agenda)
        if (done, state) in final:
            continue
        final.add((done, state))
        if done == len(steps):
            goals.append((state, cost, script, blocks))
        following = [(0, inserts.get(state, []))] + ([(1, steps[done].get(state, []))] if done < len(steps) else [])
        for covered, edges in following:
            for to, price, more, inner in edges:
                if (done + covered, to) not in final:
                    heapq.heappush(agenda, (cost + price, done + covered, script + more, to, blocks + inner))
    return goals


@functools.lru_cache(maxsize=50_000)
def block_chart(symbols: str) -> dict[int, list[Edge]]:
    """The lightest edits of neighbouring turns from each state to each other."""
    return {start: lightest([turn_edits(s) for s in symbols], start, INSERTS) for start in FOLLOWS}


_CHART = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()),
                             ("blocks", pa.list_(pa.struct([("place", pa.int64()), ("script", pa.string())])))]))
_CHART_SQL = "array<struct<start: int, end: int, cost: long, blocks: array<struct<place: long, script: string>>>>"


def _written(chart: dict[int, list[Edge]]) -> list[dict]:
    return [{"start": start, "end": end, "cost": cost, "blocks": [{"place": p, "script": s} for p, s in blocks]}
            for start, edges in chart.items() for end, cost, _, blocks in edges]


def _chart_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        charts = [_written({start: [(end, cost, script, ((place, script),)) for end, cost, script, _ in edges] for start, edges in block_chart(symbols).items()})
                  for place, symbols in zip(batch.column("place").to_pylist(), batch.column("symbols").to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("_conv"), batch.column("place"), pa.array(charts, _CHART)], names=["_conv", "place", "chart"])


def _join_charts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        joined = []
        for charts in batch.column("charts").to_pylist():
            steps: list[dict[int, list[Edge]]] = []
            for row in charts:
                steps.append({start: [] for start in FOLLOWS})
                for e in row["chart"]:
                    blocks = tuple((b["place"], b["script"]) for b in e["blocks"])
                    steps[-1][e["start"]].append((e["end"], e["cost"], "".join(s for _, s in blocks), blocks))
            joined.append(charts[0]["chart"] if len(charts) == 1 else _written({start: lightest(steps, start, {}) for start in FOLLOWS}))
        yield pa.RecordBatch.from_arrays([batch.column("_conv"), batch.column("place"), pa.array(joined, _CHART)], names=["_conv", "place", "chart"])


def _hash_turns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each conversation, whose turns come one after the other."""
    current, digest = None, None
    for batch in batches:
        done: list[tuple] = []
        for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("_conv", "role", "text")), strict=True):
            if digest is None or conv != current:
                if digest is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = conv, hashlib.sha256(f"{role}:{text}".encode())
            else:
                digest.update(f"\n{role}:{text}".encode())
        yield _hashes(done, batch.schema.field("_conv").type)
    if digest is not None:
        yield _hashes([(current, digest.hexdigest())], batch.schema.field("_conv").type)


def _hashes(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], kind), pa.array([r[1] for r in rows], pa.string())], names=["_conv", "repaired_sha256"])


def _with(left: DataFrame, right: DataFrame) -> DataFrame:
    """``left`` with the columns that ``right`` has for the same conversation (null is one, too)."""
    return left.join(right.withColumnRenamed("_conv", "_conv2"), F.col("_conv").eqNullSafe(F.col("_conv2")), "left").drop("_conv2")


def _judged(turns: DataFrame) -> DataFrame:
    """_conv, _place, _turn, role's initial and fault (null: none) of each turn."""
    first = turns.groupBy("_conv", "_role", "_same").agg(F.min("_place").alias("_first")).select("_first")
    fault = (F.when(F.col("_end") == "", "blank").when(F.col("_first").isNull(), "duplicate")
             .when(~F.col("_end").isin(*".!?"), "truncated"))
    return (turns.select("_conv", "_place", "_turn", F.rpad(F.col("_role"), 1, " ").alias("initial"), "_end")
            .join(first, F.col("_place") == F.col("_first"), "left").select("_conv", "_place", "_turn", "initial", fault.alias("fault")))


def _blocks(judged: DataFrame) -> DataFrame:
    """Neighbouring turns of a conversation, at most 2^BLOCK_BITS, as symbols, with counts of their faults."""
    kept = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    symbol = F.when(F.col("fault") == "truncated", F.upper(kept)).when(F.col("fault").isNotNull(), "x").otherwise(kept)
    in_place = lambda c: F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_place", c.alias("v")))), lambda t: t["v"]), "")
    return judged.groupBy("_conv", F.shiftright("_place", BLOCK_BITS).alias("_block")).agg(
        F.min("_place").alias("place"), in_place(symbol).alias("symbols"), in_place(F.col("initial")).alias("initials"),
        *(F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated"))).drop("_block")


def _fault_counts(judged: DataFrame, blocks: DataFrame) -> DataFrame:
    """Faults of each conversation, pairs of neighbours whose roles can't follow each other, and missing turns."""
    before = F.lag(F.right("initials", F.lit(1))).over(Window.partitionBy("_conv").orderBy("place"))
    line = F.concat(F.coalesce(before, F.lit("")), "initials")
    pairs = F.transform(F.sequence(F.lit(1), F.length("line")), lambda i: F.col("line").substr(i, F.lit(2)))
    odd = F.size(F.filter(pairs, lambda p: (F.length(p) == 2) & ~p.isin("su", "ua", "au"))).cast("long")
    counts = (blocks.select("_conv", "blank", "duplicate", "truncated", line.alias("line")).withColumn("illegal", odd)
              .groupBy("_conv").agg(*(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal"))))
    gaps = judged.groupBy("_conv").agg((F.max("_turn") - F.min("_turn") + 1 - F.count_distinct("_turn")).cast("long").alias("gaps"))
    return _with(counts, gaps.fillna(0, ["gaps"]))


def _best_edits(blocks: DataFrame, work: str) -> DataFrame:
    """_conv, cost, edits (a script for each block)."""
    kind = blocks.schema["_conv"].dataType.simpleString()
    charts = blocks.select("_conv", "place", "symbols").mapInArrow(_chart_blocks, f"_conv {kind}, place long, chart {_CHART_SQL}")
    most = blocks.groupBy("_conv").count().agg(F.max("count")).first()[0] or 1
    turn = 0
    while most > 1:
        charts = materialize(charts, f"{work}/charts{turn}")
        group = F.shiftright(F.row_number().over(Window.partitionBy("_conv").orderBy("place")) - 1, BLOCK_BITS)
        numbered = charts.select("_conv", "place").withColumn("group", group).select(F.col("_conv").alias("_conv2"), F.col("place").alias("_at"), "group")
        grouped = (charts.join(numbered, F.col("place") == F.col("_at")).groupBy("_conv", "group")
                   .agg(F.min("place").alias("place"), F.array_sort(F.collect_list(F.struct("place", "chart"))).alias("charts")))
        charts = grouped.select("_conv", "place", "charts").mapInArrow(_join_charts, f"_conv {kind}, place long, chart {_CHART_SQL}")
        most, turn = -(-most >> BLOCK_BITS) if most > 1 << BLOCK_BITS else 1, turn + 1
    whole = F.filter("chart", lambda e: (e["start"] == START) & e["end"].isin(*COMPLETE))
    best = F.array_min(F.transform(whole, lambda e: F.struct(e["cost"].alias("cost"), F.array_join(e["blocks"]["script"], "").alias("script"), e["blocks"].alias("edits"))))
    return charts.select("_conv", best.alias("best")).select("_conv", "best.cost", "best.edits")


def _edited(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """_conv, _place, _nth, role, text: the turns after their edits, in this order."""
    blocks = edits.select(F.explode("edits").alias("b")).select("b.*")
    each = blocks.select("place", F.posexplode(F.regexp_extract_all("script", F.lit("(?:I.)*[KRD].(?:(?:I.)*$)?"), 0)).alias("i", "one"))
    each = each.where("one != 'D.'").select((F.col("place") + F.col("i")).alias("_at"), "one")
    steps = turns.select("_conv", "_place", "_role", "_text").join(each, F.col("_place") == F.col("_at")).select(
        "_conv", "_place", "_role", "_text", F.posexplode(F.regexp_extract_all("one", F.lit(".."), 0)).alias("_nth", "edit"))
    role = F.when(F.col("edit") == "K.", F.col("_role")).when(F.endswith("edit", F.lit("u")), "user").otherwise("assistant")
    return steps.where("edit != 'D.'").select("_conv", "_place", "_nth", role.alias("role"),
                                              F.when(F.startswith("edit", F.lit("I")), "").otherwise(F.col("_text")).alias("text"))


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """The repaired turns, and a report on each conversation.

    Turns stand in order of their number, null first, then of role and a hash of the text; null roles and
    texts count as one blank. A turn's fault is the first of: blank, duplicate (role and text were there
    before), truncated (doesn't end in . ! or ?).

    Repaired turns: id, _place, _nth (their order), role, text. Report: id, gaps (missing numbers), blank,
    duplicate, truncated, illegal (neighbours whose roles can't follow each other), cost, audit (initials
    of the cheapest edits, the first in ASCII order if some tie) and repaired_sha256 (of lines role:text).
    ``conversations`` names ids that get a report even without turns."""
    work = new_work_dir(turns.sparkSession, "turn_repair")
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in (role_col, text_col))
    rows = turns.select(F.col(id_col).alias("_conv"), F.col(turn_col).alias("_turn"), role.alias("_role"),
                        F.sha2(text, 256).alias("_same"), F.right(F.rtrim(text, F.lit(BLANKS)), F.lit(1)).alias("_end"), text.alias("_text"))
    rows = in_order(rows, ["_conv", "_turn", "_role", "_same"], f"{work}/turns")
    judged = materialize(_judged(rows), f"{work}/judged")
    blocks = materialize(_blocks(judged), f"{work}/blocks")
    best = materialize(_best_edits(blocks, work), f"{work}/edits")
    repaired = _edited(rows, best)
    kind = rows.schema["_conv"].dataType.simpleString()
    hashes = (repaired.repartition("_conv").sortWithinPartitions("_conv", "_place", "_nth").select("_conv", "role", "text")
              .mapInArrow(_hash_turns, f"_conv {kind}, repaired_sha256 string"))

    audit = F.regexp_replace(F.array_join("edits.script", ""), "(.).", "$1")
    report = _with(_with(best.select("_conv", "cost", audit.alias("audit")), _fault_counts(judged, blocks)), hashes)
    if conversations is not None:
        report = _with(conversations.select(F.col(id_col).alias("_conv")).distinct(), report)
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    report = report.fillna(0, counts).fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
    return repaired.withColumnRenamed("_conv", id_col), report.select(F.col("_conv").alias(id_col), *counts, "audit", "repaired_sha256")
