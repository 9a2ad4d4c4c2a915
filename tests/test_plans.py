"""Properties of the physical plans that matter at scale: filters reach the scan, top-k
limits rows before the shuffle, and line de-duplication shares its shuffle with joins."""

import re

from meridian.plans import events, shop


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _shuffles(plan: str) -> int:
    return len(re.findall(r"Exchange hashpartitioning", plan))


def test_year_filter_reaches_scan(spark, sf001):
    plan = _plan(shop.revenue_by_region(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(order_ts", plan)


def test_events_are_filtered_before_copies_are_dropped(spark, sf001):
    plan = _plan(events.purchase_last_click(spark, sf001))
    assert plan.count("IsNotNull(user_id)") == plan.count("PushedFilters")
    assert "SortAggregate" not in _plan(events.user_sessions(spark, sf001))


def test_top_k_limits_before_shuffle(spark, sf001):
    assert "WindowGroupLimit" in _plan(events.top_pages_daily(spark, sf001))


def test_lines_dedupe_reuses_order_partitioning(spark, sf001):
    plan = _plan(shop.line_pricing(spark, sf001))
    assert _shuffles(plan) <= 2
