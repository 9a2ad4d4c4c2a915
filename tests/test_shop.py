"""Shop reports against DuckDB SQL stating the same result, on the regular and odd tables."""

import bisect
import math

import pytest

from meridian.plans import shop
from tests.conftest import assert_matches_sql, duck, rows_of

CASES = [
    (shop.revenue_by_region, shop.REVENUE_BY_REGION_SQL),
    (shop.sales_cube_status_priority, shop.SALES_CUBE_STATUS_PRIORITY_SQL),
    (shop.distinct_buyers_per_month, shop.DISTINCT_BUYERS_PER_MONTH_SQL),
    (shop.top_buyers_per_territory, shop.TOP_BUYERS_PER_TERRITORY_SQL),
    (shop.buyer_running_spend, shop.BUYER_RUNNING_SPEND_SQL),
    (shop.buyer_order_gaps, shop.BUYER_ORDER_GAPS_SQL),
    (shop.buyer_cohort_sets, shop.BUYER_COHORT_SETS_SQL),
    (shop.monthly_cohort_retention, shop.MONTHLY_COHORT_RETENTION_SQL),
    (shop.brand_sales, shop.BRAND_SALES_SQL),
    (shop.product_revenue, shop.PRODUCT_REVENUE_SQL),
    (shop.pricing_summary_by_status, shop.PRICING_SUMMARY_BY_STATUS_SQL),
    (shop.line_pricing, shop.LINE_PRICING_SQL),
    (shop.orders_without_lines, shop.ORDERS_WITHOUT_LINES_SQL),
    (shop.dangling_line_refs, shop.DANGLING_LINE_REFS_SQL),
    (shop.buyers_without_orders, shop.BUYERS_WITHOUT_ORDERS_SQL),
    (shop.order_reconciliation, shop.ORDER_RECONCILIATION_SQL),
    (shop.sales_rollup_region_category, shop.SALES_ROLLUP_REGION_CATEGORY_SQL),
    (shop.segment_balance_summary, shop.SEGMENT_BALANCE_SUMMARY_SQL),
    (shop.shipping_delay_stats, shop.SHIPPING_DELAY_STATS_SQL),
    (shop.buyer_profile, shop.BUYER_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_matches_sql(job(spark, tables), tables, sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_order_value_quantiles_are_near_the_exact_rank(spark, request, which):
    tables = request.getfixturevalue(which)
    values: dict[str, list] = {}
    for region, value in duck(tables).execute("""
            SELECT region_name, total_price FROM (SELECT DISTINCT order_id, buyer_id, total_price FROM shop_orders)
            JOIN (SELECT DISTINCT buyer_id, territory_id FROM buyers) USING (buyer_id)
            JOIN (SELECT DISTINCT territory_id, region_name FROM territories) USING (territory_id) ORDER BY 2""").fetchall():
        values.setdefault(region, []).append(value)
    got = rows_of(shop.order_value_quantiles(spark, tables))
    assert {r[0]: r[1] for r in got} == {region: len(v) for region, v in values.items()}
    for region, n, *found in got:
        held = [v for v in values[region] if v is not None]
        for q, value in zip((0.5, 0.9, 0.99), found):
            first, last = bisect.bisect_left(held, value) + 1, bisect.bisect_right(held, value)
            assert first <= last, "a value of the region"
            assert first - 0.01 * n <= math.ceil(q * len(held)) <= last + 0.01 * n, (region, q)
