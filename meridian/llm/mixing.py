"""Sampling documents so that sources, languages and topics have target shares of all tokens.

Iterative proportional fitting: the tokens of each cell (source, language, topic) are scaled
to the target of each margin in turn, until all margins hold. What a cell was scaled by is its
weight, and documents are drawn as often as it says: by chance below 1, repeatedly above. So the
sample has the target shares, documents within a cell keep their mix, and a cell's weight has no
bearing on how many documents of other cells are kept.

Everything runs as DataFrame expressions. The cells are aggregated from all documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meridian.session import materialize, new_work_dir

#: Words that tell a topic; a text has that of the first one in it.
TOPICS = {
    "law": ("license", "licensed", "copyright", "warranty", "court"),
    "technology": ("software", "api", "key", "server", "secret"),
    "contact": ("mail", "phone", "www", "http", "https"),
}
MARGINS = ("source", "lang", "topic")
#: Target shares are the present ones to this power, made to add up to 1: large parts shrink, small ones grow.
EVENNESS = 0.8
#: The largest share by which a margin may miss its target, the rounds between two written tables, and the
#: most cells that one task scales and that are sent to every task.
TOLERANCE, ROUNDS, SENT_CELLS = 1e-6, 4, 100_000


def topic(text: Column) -> Column:
    words = {w: name for name, ws in TOPICS.items() for w in ws}
    first = F.lower(F.regexp_extract(text, rf"(?i)\b({'|'.join(sorted(words))})\b", 1))
    return F.coalesce(F.element_at(F.create_map(*(F.lit(x) for pair in words.items() for x in pair)), first), F.lit("general"))


def n_tokens(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def even_targets(cells: DataFrame, margin: str, evenness: float = EVENNESS) -> DataFrame:
    """margin, share: a target for each value that occurs."""
    powers = cells.groupBy(margin).agg(F.sum("tokens").alias("t")).where("t > 0").select(margin, F.pow("t", F.lit(evenness)).alias("p"))
    return powers.select(margin, (F.col("p") / float(powers.agg(F.sum("p")).first()[0] or 1)).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = TOLERANCE) -> DataFrame:
    """``cells`` (the margins, tokens) with scaled, their tokens as shares that meet all ``targets``
    (margin value, share). Values without a target, and cells without tokens, get 0. Where no scaling
    meets all targets, it ends when a round changes nothing, with the last margin met."""
    work = new_work_dir(cells.sparkSession, "rake")
    start = cells.withColumn("scaled", F.col("tokens").cast("double"))
    for margin, target in targets.items():
        start = start.join(target.select(margin, F.col("share").alias(f"{margin}_share")), margin, "left")
    now = materialize(start, f"{work}/0")
    one_task = now.count() <= SENT_CELLS  # so few cells need no shuffle
    turn, before = 0, None
    while True:
        turn, step = turn + 1, now.coalesce(1) if one_task else now
        for _ in range(ROUNDS):
            step = step.withColumn("old", F.col("scaled"))
            for margin in targets:
                total = F.sum("scaled").over(Window.partitionBy(margin))
                step = step.withColumn("scaled", F.coalesce(F.try_divide(F.col("scaled") * F.col(f"{margin}_share"), total), F.lit(0.0)))
        now = materialize(step, f"{work}/{turn}")
        change = now.agg(F.sum(F.abs(F.col("scaled") - F.col("old")))).first()[0] or 0.0
        if change < tolerance or (before is not None and change >= before * (1 - 1e-9)):
            return now.select(*cells.columns, "scaled")
        before, now = change, now.drop("old")


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", targets: dict[str, DataFrame] | None = None,
                  seed: int = 0, share: float = 1.0, tolerance: float = 1e-4, topic_of: Column | None = None) -> DataFrame:
    """``docs`` with _topic, _tokens, _weight (by which a token counts in the target mix, 1 on average),
    _chance, _drawn and _copies (how often the sample holds the document, 0 if it isn't drawn). Columns of
    ``docs`` with these names are replaced.

    The copies hold ``share`` times the tokens of ``docs`` and have the target shares, both as expected;
    the weights' shares miss them by at most ``tolerance``. A document's copies are its weight times ``share``,
    rounded up or down by chance; _chance is that of at least one. A draw depends on id and ``seed`` alone (on
    the text, without id). A topic is what ``topic_of`` says (by default, what the words in ``TOPICS`` tell). Null sources,
    languages and topics are values like others. Texts without tokens are drawn
    like the rest of their cell, or never, if the cell has none."""
    work = new_work_dir(docs.sparkSession, "mixing")
    draw = F.pmod(F.xxhash64(F.lit(seed), id_col, F.when(F.col(id_col).isNull(), F.col(text_col))), F.lit(1 << 52)) / float(1 << 52)
    # The documents' own columns go by number meanwhile, so that none is taken for one of these.
    keyed = docs.select(*[docs[c].alias(f"c{i}") for i, c in enumerate(docs.columns)], F.coalesce("source", F.lit("")).alias("source"),
                        F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce(topic(F.col(text_col)) if topic_of is None else topic_of, F.lit("")).alias("topic"),
                        n_tokens(F.col(text_col)).alias("tokens"), draw.alias("draw"))
    cells = materialize(keyed.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")), f"{work}/cells")
    scaled = rake(cells, {m: even_targets(cells, m) for m in MARGINS} | (targets or {}), tolerance)
    total = float(scaled.agg(F.sum("tokens")).first()[0] or 0)
    weight = F.when(F.col("tokens") > 0, F.col("scaled") / F.col("tokens") * total).otherwise(0.0)
    weights = materialize(scaled.select(*MARGINS, weight.alias("weight")), f"{work}/weights")
    small = weights.count() <= SENT_CELLS
    times = F.col("weight") * float(share)
    added = {"_topic": F.col("topic"), "_tokens": F.col("tokens"), "_weight": F.col("weight"), "_chance": F.least(times, F.lit(1.0)),
             "_drawn": F.col("draw") < times, "_copies": F.greatest(F.ceil(times - F.col("draw")), F.lit(0)).cast("long")}
    own = [F.col(f"c{i}").alias(c) for i, c in enumerate(docs.columns) if c.lower() not in added]
    return keyed.join(F.broadcast(weights) if small else weights, list(MARGINS)).select(*own, *[c.alias(name) for name, c in added.items()])
