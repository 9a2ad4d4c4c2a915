"""Event ingestion and compaction on a small feed, made up for the test."""

import datetime as dt
import os

from meridian.plans.maintenance import compact_table
from meridian.sources.tables import SCHEMAS
from meridian.streaming.events import (INGESTED_SCHEMA, hourly_backfill, ingest_events, read_hourly, read_ingested, views_before_purchases,
                                       window_counts_watermark)
from tests.conftest import rows_of

NOON = dt.datetime(2024, 1, 2, 12, tzinfo=dt.timezone.utc)


def _event(i, arrived, behind=0, kind=" View"):
    at = NOON + dt.timedelta(hours=arrived)
    return (i, at - dt.timedelta(hours=behind), at, 1, kind, None, "{}")


def test_late_events_and_readers_survive_compaction(spark, tmp_path):
    feed, out, table = f"{tmp_path}/feed", f"{tmp_path}/out", f"{tmp_path}/out/events"

    def arrive(*events):
        spark.createDataFrame(events, SCHEMAS["app_events"]).coalesce(1).write.mode("append").parquet(feed)
        ingest_events(spark, feed, out, f"{tmp_path}/progress")

    ids = lambda: [r[0] for r in rows_of(read_ingested(spark, out).select("event_id"))]
    arrive(_event(1, 0), _event(2, 5), _event(2, 5), _event(3, 5, kind="other"))
    arrive(_event(4, 1, behind=30), _event(1, 0), _event(5, 6))  # 4 arrives hours after later rows, 1 again
    assert ids() == [1, 2, 4, 5]
    before = read_ingested(spark, out)
    rows = rows_of(before)
    compact_table(spark, table, INGESTED_SCHEMA)
    compact_table(spark, table, INGESTED_SCHEMA, target_rows_per_file=1)
    assert rows_of(read_ingested(spark, out)) == rows == rows_of(before)
    arrive(_event(6, 7), _event(5, 6))
    assert ids() == [1, 2, 4, 5, 6]


def test_late_events_never_count_however_the_feed_is_cut(spark, tmp_path):
    """3 and 6 are late within their own batch, 8 is late after a restart, 2 and 7 come twice."""
    events = [_event(1, 0), _event(2, 3), _event(3, 3.01, behind=2.5), _event(4, 3.02, behind=0.9), _event(2, 3),
              _event(5, 9), _event(6, 9.001, behind=1.01), _event(7, 9.002, behind=1), _event(7, 9.002, behind=1),
              _event(8, 9.5, behind=7), _event(9, 9.6, behind=0.2), _event(10, 20)]
    late = {3, 6, 8}
    expected = {}
    for event in {e[0]: e for e in events}.values():
        if event[0] not in late | {10}:  # the last window stays open
            start = event[1].replace(minute=event[1].minute // 10 * 10, second=0, microsecond=0, tzinfo=None)
            expected[start] = expected.get(start, 0) + 1
    for cuts in ([0, 12], [0, 5, 9, 12], [0, 2, 3, 7, 8, 11, 12]):
        place = f"{tmp_path}/{len(cuts)}"
        for begin, end in zip(cuts, cuts[1:]):
            spark.createDataFrame(events[begin:end], SCHEMAS["app_events"]).coalesce(1).write.mode("append").parquet(f"{place}/feed")
            window_counts_watermark(spark, f"{place}/feed", f"{place}/out", f"{place}/progress")
        counts = spark.read.schema("window_start TIMESTAMP, event_type STRING, n_events BIGINT").parquet(f"{place}/out/counts")
        assert {r[0]: r[2] for r in rows_of(counts)} == expected, cuts


def test_purchases_wait_for_late_views_across_restarts(spark, tmp_path):
    """Purchase 2 comes before its view 3, which comes twice; a restart later, 5 has the views 4 and 3 behind it."""
    feed, out = f"{tmp_path}/feed", f"{tmp_path}/out"

    def arrive(*events):
        spark.createDataFrame(events, SCHEMAS["app_events"]).coalesce(1).write.mode("append").parquet(feed)
        views_before_purchases(spark, feed, out, f"{tmp_path}/progress")
        return rows_of(spark.read.parquet(out).select("purchase_id", "n_views"))

    assert arrive(_event(1, 0), _event(2, 1, kind="purchase ")) == []
    assert arrive(_event(3, 1.4, behind=0.6), _event(3, 1.4, behind=0.6), _event(4, 1.5)) == []
    assert arrive(_event(5, 1.7, kind="purchase"), _event(6, 3.5, kind="error")) == [(2, 2)]
    assert arrive(_event(3, 1.4, behind=0.6), _event(7, 4, kind="click")) == [(2, 2), (5, 2)]
    assert arrive(_event(2, 1, kind="purchase "), _event(8, 9)) == [(2, 2), (5, 2)]


def test_a_date_gets_one_file_from_a_small_batch(spark, tmp_path):
    events = [_event(i, i / 20) for i in range(400)]
    spark.createDataFrame(events, SCHEMAS["app_events"]).coalesce(1).write.parquet(f"{tmp_path}/feed")
    ingest_events(spark, f"{tmp_path}/feed", f"{tmp_path}/out", f"{tmp_path}/progress")
    files = read_ingested(spark, f"{tmp_path}/out").inputFiles()
    assert len(files) == len({os.path.dirname(f) for f in files}) == 2


def test_touched_hours_are_written_by_several_tasks(spark, tmp_path):
    events = [_event(i, i / 20) for i in range(400)]
    spark.createDataFrame(events, SCHEMAS["app_events"]).coalesce(1).write.parquet(f"{tmp_path}/feed")
    hourly_backfill(spark, f"{tmp_path}/feed", f"{tmp_path}/store", f"{tmp_path}/progress")
    counts = read_hourly(spark, f"{tmp_path}/store")
    assert sum(r["n_events"] for r in counts.collect()) == 400
    files = counts.inputFiles()
    assert len(files) == 20
    assert len({os.path.basename(f).split("-")[1] for f in files}) > 1  # the task's number
