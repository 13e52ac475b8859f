import pytest

from tests.helpers import assert_same_rows
from vaultweave.plans import history_queries as Q

CASES = [
    (Q.mapping_valid_at, Q.VALID_MAPPINGS_SQL),
    (Q.current_version_counts, Q.CURRENT_VERSION_COUNTS_SQL),
    (Q.history_integrity_report, Q.HISTORY_HEALTH_SQL),
    (Q.mapping_changes_between_dates, Q.MAPPING_CHANGES_SQL),
    (Q.purge_inverted_mappings, Q.PURGED_HISTORY_SQL),
    (Q.mapping_hash_diff, Q.STAGED_HASH_SQL),
    (Q.check_single_source, Q.SINGLE_SOURCE_SQL),
    (Q.pending_staged_in_scope, Q.PENDING_FIRST_TABLE_SQL),
    (Q.staged_key_violations, Q.STAGED_VIOLATIONS_SQL),
    (Q.quarantined_staged_rows, Q.QUARANTINED_STAGED_SQL),
    (Q.classify_mapping_changes, Q.MAPPING_CLASSES_SQL),
    (Q.mapping_column_changes, Q.COLUMN_CHANGES_SQL),
    (Q.sync_mappings, Q.NEXT_HISTORY_SQL),
    (Q.sync_mappings_scoped, Q.NEXT_HISTORY_SCOPED_SQL),
    (Q.scd2_merge_delta, Q.MERGE_CHANGE_SET_SQL),
    (Q.mark_staged_applied, Q.MARKED_STAGED_SQL),
    (Q.merge_load_report, Q.MERGE_REPORT_SQL),
    (Q.close_missing_mappings, Q.CLOSED_MISSING_SQL),
]


NEEDS_SINGLE_SOURCE = {Q.classify_mapping_changes, Q.mapping_column_changes, Q.sync_mappings, Q.sync_mappings_scoped,
                       Q.scd2_merge_delta, Q.mark_staged_applied, Q.merge_load_report}


def _single_source(base_dir) -> bool:
    from tests.helpers import duck
    return duck(base_dir).execute("SELECT count(DISTINCT coalesce(schema_stg, '<null>')) = 1 "
                                  "AND count(schema_stg) = count(*) FROM s2t_staged").fetchone()[0]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, base_dir, query, sql):
    if query in NEEDS_SINGLE_SOURCE and not _single_source(base_dir):
        with pytest.raises(ValueError, match="too many sources|source is null"):
            query(spark, base_dir).collect()
        pytest.skip("this data has nothing for it")
    assert_same_rows(query(spark, base_dir), sql, base_dir)
