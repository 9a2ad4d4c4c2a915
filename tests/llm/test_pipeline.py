"""The whole pipeline over the small tables, stage by stage, and on odd rows."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from meridian.llm.queries import table

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_each_stage_takes_effect(spark, folder, request):
    tables = request.getfixturevalue(folder)
    docs = table(spark, tables, "documents")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, tables).checkpoint()
        counts.append(docs.count())
        columns = columns + ["copies"] if name == "mix" else columns
        assert docs.columns == columns or name == corpus_pipeline.STAGES[-1][0]
    assert counts[0] > counts[1] > counts[2] >= counts[3] > counts[4] == counts[5] > 0
    assert docs.where("NOT exact").count() == 0
    assert docs.where("copies >= 1").count() == counts[5]


def test_empty_table(spark, sf001):
    docs = table(spark, sf001, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf001)
        assert docs.count() == 0
