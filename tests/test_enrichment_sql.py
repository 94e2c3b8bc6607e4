"""Enrichment and feed jobs against DuckDB statements of the same results."""

import pytest

from tests.conftest import data_dir
from tests.oracle import assert_same
from tidewire.plans import enrichment
from tidewire.plans import enrichment_sql as sql


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,statement", [(enrichment.validate_enrichments, sql.VALIDATE_ENRICHMENTS_SQL),
                                           (enrichment.resolve_attempts, sql.RESOLVE_ATTEMPTS_SQL),
                                           (enrichment.enrich_batch, sql.ENRICH_BATCH_SQL),
                                           (enrichment.upsert_enrichments, sql.UPSERT_ENRICHMENTS_SQL),
                                           (enrichment.infer_with_failover, sql.INFER_WITH_FAILOVER_SQL)],
                         ids=["validate_enrichments", "resolve_attempts", "enrich_batch", "upsert_enrichments",
                              "infer_with_failover"])
def test_attempt_log_matches_duckdb(spark, scale, job, statement):
    root = data_dir(scale)
    assert_same(job(spark, root), root, statement)
