"""Corpus jobs against DuckDB SQL and, for redaction, a Python regex reference."""

import re

import pytest

from meridian.plans import text
from tests.conftest import assert_matches_sql, duck, rows_of

CASES = [
    (text.docs_exact_dedup, text.DOCS_EXACT_DEDUP_SQL),
    (text.near_duplicate_pairs, text.NEAR_DUPLICATE_PAIRS_SQL),
    (text.strip_repeated_lines, text.STRIP_REPEATED_LINES_SQL),
    (text.doc_quality_signals, text.DOC_QUALITY_SIGNALS_SQL),
    (text.quality_filter_eval, text.QUALITY_FILTER_EVAL_SQL),
    (text.eval_contamination, text.EVAL_CONTAMINATION_SQL),
    (text.word_frequencies, text.WORD_FREQUENCIES_SQL),
    (text.tfidf_top_terms, text.TFIDF_TOP_TERMS_SQL),
    (text.docs_by_source_lang, text.DOCS_BY_SOURCE_LANG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_matches_sql(job(spark, tables), tables, sql)


def _py_redact(body):
    b1, ns = re.subn(text.SECRET_PATTERN, "<SECRET>", body)
    b2, ne = re.subn(text.EMAIL_PATTERN, "<EMAIL>", b1)
    b3, np_ = re.subn(text.PHONE_PATTERN, "<PHONE>", b2)
    return b3, ns, ne, np_


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_redaction_matches_python_regex(spark, request, which):
    tables = request.getfixturevalue(which)
    got = {r[0]: r[1:] for r in rows_of(text.redact_personal_data(spark, tables))}
    docs = duck(tables).execute("SELECT doc_id, body FROM web_docs WHERE body IS NOT NULL").fetchall()
    assert len(got) == len(docs)
    for doc_id, body in docs:
        assert got[doc_id] == _py_redact(body)
        assert _py_redact(got[doc_id][0])[0] == got[doc_id][0]


def test_redaction_inline_cases(spark):
    # Made-up contact details and token for the test.
    body = ("mail a.b-c@x-y.example.org or +44 20 7946 0958, not +1 23 45; "
            "key tk_" + "a1" * 16 + " and user@host")
    df = spark.createDataFrame([(1, body)], "doc_id long, body string")
    out, ns, ne, np_ = text.redact("body")
    r = df.select(out, ns, ne, np_).first()
    assert r[0] == "mail <EMAIL> or <PHONE>, not +1 23 45; key <SECRET> and user@host"
    assert tuple(r[1:]) == (1, 1, 1)


def test_redaction_of_a_longer_token(spark):
    """The first 32 characters of a token go, what follows stays. The token is made up for the test."""
    out, ns, *_ = text.redact("body")
    r = spark.createDataFrame([("tk_" + "a1" * 16 + "b2 end",), ("tk_" + "a1" * 15 + "a",)], "body string").select(out, ns).collect()
    assert [tuple(x) for x in r] == [("<SECRET>b2 end", 1), ("tk_" + "a1" * 15 + "a", 0)]


def test_near_duplicate_clusters_law(spark, sf001):
    clusters = {r[0]: (r[1], r[2]) for r in rows_of(text.near_duplicate_clusters(spark, sf001))}
    pairs = rows_of(text.near_duplicate_pairs(spark, sf001))
    linked = {d for p in pairs for d in p[:2]}
    assert set(clusters) == linked
    for a, b, _ in pairs:
        assert clusters[a][0] == clusters[b][0]
    for d, (c, size) in clusters.items():
        assert c <= d
        assert size == sum(1 for x in clusters.values() if x[0] == c)
