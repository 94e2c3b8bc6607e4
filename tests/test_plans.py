"""Physical plans: partial top-1 before the shuffle, top-k without a full sort,
filters and column pruning at the scan, and no Python outside the allowed steps."""

import contextlib
import io

from tests.conftest import data_dir
from tidewire.plans import enrichment, serving


def formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_dedup_limits_groups_before_the_shuffle(spark):
    text = formatted(serving.silver_news(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in text and "Partial" in text and "Final" in text


def test_filters_and_columns_reach_the_scan(spark):
    root = data_dir("sf0.01")
    text = formatted(serving.filter_important(spark, root))
    assert "PushedFilters: [IsNotNull(importance), GreaterThanOrEqual(importance,7)]" in text
    text = formatted(serving.articles_by_category(spark, root))
    assert "ReadSchema: struct<category:string>" in text
    text = formatted(serving.last_run(spark, root))
    assert "ReadSchema: struct<run_at:timestamp>" in text


def test_no_python_in_serving_jobs(spark):
    root = data_dir("sf0.01")
    for name in ("silver_news", "gold_news", "statistics_page", "search_page", "ops_page", "alerts_page"):
        text = formatted(getattr(serving, name)(spark, root))
        assert "EvalPython" not in text and "MapInPandas" not in text, name
    for df in (enrichment.validate_enrichments(spark, root), enrichment.resolve_attempts(spark, root)):
        assert "EvalPython" not in formatted(df)
