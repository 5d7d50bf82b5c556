"""Every job with reference SQL gives the same rows as DuckDB on the small tables."""

import pytest

from compare import diff, duck_connection, rows_of_duck, rows_of_spark
from pricetide.plans import history_jobs, file_jobs
from pricetide.plans.reference_sql import reference_sql

JOBS = {
    "event_quarantine": history_jobs.event_quarantine,
    "reject_reason_summary": history_jobs.reject_reason_summary_job,
    "normalize_events": history_jobs.normalize_events,
    "latest_revision": history_jobs.latest_revision,
    "stored_version_count": history_jobs.stored_version_count,
    "metrics_refresh": history_jobs.metrics_refresh,
    "source_summary": history_jobs.source_summary,
    "inflation_report": history_jobs.inflation_report,
    "top_yoy_per_series": history_jobs.top_yoy_per_series,
    "end_to_end_top_yoy": history_jobs.end_to_end_top_yoy,
    "top_yoy_one_series": history_jobs.top_yoy_one_series,
    "top_yoy_bars": history_jobs.top_yoy_bars,
    "index_series": history_jobs.index_series,
    "yoy_series": history_jobs.yoy_series,
    "catalog_coverage": history_jobs.catalog_coverage,
    "series_catalog_lookup": history_jobs.series_catalog_lookup,
    "source_detect": file_jobs.source_detect,
    "raw_archive_load": history_jobs.raw_archive_load,
    "source_divergence": history_jobs.source_divergence,
    "pct_change_lag_n": history_jobs.pct_change_lag_n,
}


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_matches_reference_sql(spark, data_dir, name):
    table_dir = f"{data_dir}/sf0.001"
    df = JOBS[name](spark, table_dir)
    cols = df.columns
    got = rows_of_spark(df, cols)
    want = rows_of_duck(duck_connection(table_dir), reference_sql()[name], cols)
    assert got == want, diff(got, want)
