"""Each job with a SQL statement of its result agrees with DuckDB on real and odd tables."""

import pytest

from loglens.plans import dashboard, detection, ingest, metrics
from tests.helpers import assert_same_rows, duck, duck_rows, spark_rows

CASES = [
    ("path_sections", metrics.path_sections, metrics.PATH_SECTIONS_SQL),
    ("popular_pages", metrics.popular_pages, metrics.POPULAR_PAGES_SQL),
    ("request_latency_pairs", metrics.request_latency_pairs, metrics.REQUEST_LATENCY_PAIRS_SQL),
    ("latency_metrics", metrics.latency_metrics, metrics.LATENCY_METRICS_SQL),
    ("latency_metrics_window_start", metrics.latency_metrics_window_start, metrics.LATENCY_METRICS_WINDOW_START_SQL),
    ("stream_latency_metrics", metrics.stream_latency_metrics, metrics.STREAM_LATENCY_METRICS_SQL),
    ("latency_by_section", metrics.latency_by_section, metrics.LATENCY_BY_SECTION_SQL),
    ("route_by_tag", ingest.route_by_tag, ingest.ROUTE_BY_TAG_SQL),
    ("parse_access_lines", ingest.parse_access_lines, ingest.PARSE_ACCESS_LINES_SQL),
    ("parse_client_lines", ingest.parse_client_lines, ingest.PARSE_CLIENT_LINES_SQL),
    ("relay_envelopes", ingest.relay_envelopes, ingest.RELAY_ENVELOPES_SQL),
    ("risk_scores", detection.risk_scores, detection.RISK_SCORES_SQL),
    ("read_result_store", dashboard.read_result_store, dashboard.READ_RESULT_STORE_SQL),
    ("malicious_series", dashboard.malicious_series, dashboard.MALICIOUS_SERIES_SQL),
    ("popular_series", dashboard.popular_series, dashboard.POPULAR_SERIES_SQL),
    ("latency_series", dashboard.latency_series, dashboard.LATENCY_SERIES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    got = spark_rows(job(spark, folder))
    want = duck_rows(duck(folder), sql)
    assert_same_rows(got, want)
