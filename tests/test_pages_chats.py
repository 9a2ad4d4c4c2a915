"""Page and chat jobs: DuckDB SQL where it can state the result, inline cases otherwise."""

import os

import pytest

from meridian.plans import chats
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_transcripts_match_sql(spark, request, which, tmp_path):
    tables = request.getfixturevalue(which)
    assert_matches_sql(chats.assemble_transcripts(spark, tables, str(tmp_path)), tables, chats.ASSEMBLE_TRANSCRIPTS_SQL)
    valid = spark.read.parquet(os.path.join(tmp_path, "valid"))
    assert valid.where("NOT valid").count() == 0


def _page_df(spark, html, url="https://Example.test:443/a/b/?utm_source=x&id=1#frag"):
    return spark.createDataFrame([(1, url, html)], "page_id long, url string, html string")


HTML = ("<html><head><title> My &amp; \n Title </title><style>p{x}</style>"
        "<script>var a = '<p>no</p>';</script></head><body><nav><a href='/'>Home</a> | "
        "<a href=\"rel/x?q=1\">  Rel\n link </a></nav><h1>Head&eacute;</h1><!-- hidden -->"
        "<p>First   para<br>second line<p>unclosed para</p><footer>Foot</footer></body></html>")
