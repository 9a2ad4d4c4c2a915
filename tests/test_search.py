"""Search against scoring every document, and how little of the index it needs."""

from __future__ import annotations

import re

import pytest

from meridian.plans.search import SEARCH_DOCS_SQL, search, search_docs, write_index
from tests.conftest import assert_matches_sql, rows_of


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_scoring_every_document(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_matches_sql(search_docs(spark, tables), tables, SEARCH_DOCS_SQL)


def test_index_serves_later_searches(spark, tmp_path):
    docs = [(i, f"the common words {'rare' if i % 40 == 0 else ''} w{i}") for i in range(200)] + [(900, None), (901, " ... "), (902, "Élan RARE the")]
    write_index(spark.createDataFrame(docs, "doc_id long, body string"), f"{tmp_path}/index")
    ask = lambda *rows: rows_of(search(spark.createDataFrame(rows, "item_id long, body string"), f"{tmp_path}/index", k=3).select("item_id", "rank", "doc_id"))
    assert ask((1, "The rare"), (2, None), (3, "unheard"), (4, "élan")) == [(1, 1, 902), (1, 2, 0), (1, 3, 40), (4, 1, 902)]
    assert [r[2] for r in ask((5, "the the the"))] == [902, 0 + 1, 2]


def test_pairs_are_scored_in_small_tasks(spark, tmp_path, monkeypatch):
    docs = spark.createDataFrame([(i, f"common word{i % 5} word{i % 3}") for i in range(60)], "doc_id LONG, body STRING")
    asked = spark.createDataFrame([(1, "common word1"), (2, "word2 common")], "item_id LONG, body STRING")
    write_index(docs, f"{tmp_path}/index")
    want = rows_of(search(asked, f"{tmp_path}/index"))
    monkeypatch.setattr("meridian.plans.search.TASK_ROWS", 5)
    got = search(asked, f"{tmp_path}/index")
    assert re.search(r"hashpartitioning\(doc_id#\d+L, 35\)", got._jdf.queryExecution().executedPlan().toString())  # 2 * (60 + 28) words found
    assert rows_of(got) == want and len(want) == 20
