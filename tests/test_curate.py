"""The curation job against its stages computed one by one."""

import json
import os

from meridian.plans import curate, text
from tests.conftest import duck, rows_of, sql_rows


def test_curate_matches_stages(spark, sf001, tmp_path):
    got = {r[0]: r[1:] for r in rows_of(curate.curate_web_docs(spark, sf001, str(tmp_path)))}
    keep = {r[0] for r in sql_rows(sf001, text.DOCS_EXACT_DEDUP_SQL)[1]}
    followers = {r[0] for r in rows_of(text.near_duplicate_clusters(spark, sf001)) if r[0] != r[1]}
    clean = {r[0]: r[1] for r in sql_rows(sf001, text.STRIP_REPEATED_LINES_SQL)[1]}
    contaminated = {r[0] for r in sql_rows(sf001, text.EVAL_CONTAMINATION_SQL)[1]}
    docs = duck(sf001).execute("SELECT doc_id, source, split_part(lower(trim(lang)), '-', 1) FROM web_docs").fetchall()
    expected = {}
    cand = [(d, s, lg) for d, s, lg in docs if d in keep and d not in followers]
    df = spark.createDataFrame([(d, clean[d]) for d, _, _ in cand], "doc_id long, body string")
    passing = {r[0] for r in text.quality_signals(df).where("passes").select("doc_id").collect()}
    for d, s, lg in cand:
        if d in passing and d not in contaminated:
            expected[d] = (s, lg)
    assert set(got) == set(expected)
    for d, (s, lg, body) in got.items():
        assert (s, lg) == expected[d]
        assert "@" not in body or "<EMAIL>" in body or "@" in clean[d]
    counts = [json.loads(line) for f in os.listdir(os.path.join(tmp_path, "stage_counts")) if f.endswith(".json")
              for line in open(os.path.join(tmp_path, "stage_counts", f))]
    counts.sort(key=lambda c: curate.STAGES.index(c["stage"]))
    assert [c["stage"] for c in counts] == curate.STAGES
    assert counts[-1]["kept"] == len(got)
    dropped = spark.read.parquet(os.path.join(tmp_path, "dropped"))
    assert dropped.count() + len(got) == len(docs)
