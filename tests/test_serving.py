"""Serving jobs against DuckDB statements of the same results."""

import pytest

from tests.conftest import data_dir
from tests.oracle import assert_same
from tidewire.plans import serving
from tidewire.plans import serving_sql as sql

CASES = [
    ("parse_bronze", sql.PARSE_BRONZE_SQL, False),
    ("silver_news", sql.SILVER_NEWS_SQL, False),
    ("gold_news", sql.GOLD_NEWS_SQL, False),
    ("latest_news_page", sql.LATEST_NEWS_PAGE_SQL, True),
    ("bronze_counts", sql.BRONZE_COUNTS_SQL, False),
    ("check_unique", sql.CHECK_UNIQUE_SQL, False),
    ("check_not_null", sql.CHECK_NOT_NULL_SQL, False),
    ("filter_important", sql.FILTER_IMPORTANT_SQL, False),
    ("unenriched", sql.UNENRICHED_SQL, False),
    ("enriched_articles", sql.ENRICHED_ARTICLES_SQL, False),
    ("articles_with_scores", sql.ARTICLES_WITH_SCORES_SQL, False),
    ("match_term", sql.MATCH_TERM_SQL, False),
    ("headline_counts", sql.HEADLINE_COUNTS_SQL, False),
    ("articles_by_source", sql.ARTICLES_BY_SOURCE_SQL, False),
    ("articles_by_hour", sql.ARTICLES_BY_HOUR_SQL, True),
    ("articles_by_category", sql.ARTICLES_BY_CATEGORY_SQL, False),
    ("importance_distribution", sql.IMPORTANCE_DISTRIBUTION_SQL, True),
    ("enrichment_backlog", sql.ENRICHMENT_BACKLOG_SQL, False),
    ("recent_runs", sql.RECENT_RUNS_SQL, True),
    ("run_series", sql.RUN_SERIES_SQL, True),
    ("last_run", sql.LAST_RUN_SQL, False),
    ("ops_summary", sql.OPS_SUMMARY_SQL, False),
    ("ops_page", sql.OPS_PAGE_SQL, False),
    ("alerts_page", sql.ALERTS_PAGE_SQL, True),
    ("alert_display_rows", sql.ALERT_DISPLAY_ROWS_SQL, True),
    ("search_page", sql.SEARCH_PAGE_SQL, True),
    ("statistics_page", sql.STATISTICS_PAGE_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,statement,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, scale, name, statement, ordered):
    root = data_dir(scale)
    assert_same(getattr(serving, name)(spark, root), root, statement, ordered)


def test_approximate_distinct_within_five_percent(spark):
    root = data_dir("sf0.1")
    exact = serving.bronze_counts(spark, root).first()
    approx = serving.bronze_counts_approx(spark, root).first()
    assert approx.total == exact.total
    assert abs(approx.distinct_articles - exact.distinct_articles) <= 0.05 * exact.distinct_articles


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_backlog_plus_enriched_articles_is_silver(spark, scale):
    root = data_dir(scale)
    silver_rows = serving.silver_news(spark, root).count()
    backlog = serving.enrichment_backlog(spark, root).first().n
    enriched_in_silver = serving.enriched_articles(spark, root).count()
    assert backlog + enriched_in_silver == silver_rows
    assert serving.unenriched(spark, root).count() == backlog
    assert serving.articles_with_scores(spark, root).count() == silver_rows
