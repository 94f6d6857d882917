"""Jobs on folders given as URLs, as a cluster's shared storage is."""

from __future__ import annotations

import pytest

from retailstar.plans import jobs
from retailstar.streaming import activity


@pytest.mark.parametrize("scheme", ["file://", "file:"])
def test_results_are_those_of_a_plain_path(spark, small_dir, tmp_path, scheme):
    url, work = scheme + small_dir, f"{scheme}{tmp_path}"
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(jobs.total_sales(spark, url)) == rows(jobs.total_sales(spark, small_dir))
    for name, job in (("orders", activity.order_stream_daily_sales), ("sessions", activity.session_activity_stream)):
        assert rows(job(spark, url, f"{work}/{name}")) == rows(job(spark, small_dir, f"{tmp_path}/plain-{name}"))


def test_the_audit_runs_with_urls_throughout(spark, small_dir, tmp_path):
    report = jobs.source_quality_audit(spark, f"file://{small_dir}", f"file://{tmp_path}/audit")
    plain = jobs.source_quality_audit(spark, small_dir, f"{tmp_path}/plain")
    assert sorted(map(str, report.collect())) == sorted(map(str, plain.collect()))
