"""Basket analysis against DuckDB SQL, plus the downward-closure law of itemsets."""

import pytest

from meridian.plans import baskets
from tests.conftest import assert_matches_sql, rows_of

CASES = [
    (baskets.product_pair_counts, baskets.PRODUCT_PAIR_COUNTS_SQL),
    (baskets.frequent_itemsets, baskets.FREQUENT_ITEMSETS_SQL),
    (baskets.association_rules, baskets.ASSOCIATION_RULES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_matches_sql(job(spark, tables), tables, sql)


def test_itemset_subsets_are_frequent(spark, sf001):
    sets = {r[0]: r[2] for r in rows_of(baskets.frequent_itemsets(spark, sf001, min_support=0.002))}
    for items, n in sets.items():
        for drop in range(len(items)):
            sub = items[:drop] + items[drop + 1:]
            if sub:
                assert sets[sub] >= n
