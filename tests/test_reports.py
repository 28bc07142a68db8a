"""Lookup, catalog, access and event reports against their reference SQL."""

import pytest

from lakeloader.plans import catalog, cluster_events, cluster_events_sql

from .compare import assert_same


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_left_out_rows(spark, scale):
    from lakeloader.plans import member_reference_sql, members

    from .conftest import data_dir

    d = data_dir(scale)
    assert_same(members.unusable_member_changes(spark, d), d, member_reference_sql.UNUSABLE_MEMBER_CHANGES_SQL)
    assert_same(cluster_events.skipped_event_pages(spark, d), d, cluster_events_sql.SKIPPED_EVENT_PAGES_SQL)
    assert_same(cluster_events.event_poll_summary(spark, d), d, cluster_events_sql.EVENT_POLL_SUMMARY_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_event_feed_ids(spark, scale):
    from .conftest import data_dir

    d = data_dir(scale)
    feed = cluster_events.cluster_event_feed(spark, d).select(
        "cluster_id", "event_ts", "type", "event_time_text", "first_poll_id"
    )
    assert_same(feed, d, cluster_events_sql.CLUSTER_EVENT_IDS_SQL)
