"""Check that each job with a SQL equivalent matches its reference query's rows and column types."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cellmill.jobs import (
    audits,
    audits_sql,
    bulk,
    bulk_sql,
    imports,
    imports_sql,
    planning,
    planning_sql,
    reads,
    reads_sql,
    records,
    records_sql,
    streams,
    streams_sql,
    upkeep,
    upkeep_sql,
    wiki,
    wiki_sql,
)
from tests.helpers import assert_matches_sql

EXPECTED_SQL_BY_JOB = {
    imports.import_default_tsv: imports_sql.CATALOG_TABLE,
    imports.import_single_char_separators: imports_sql.PAIRS_TABLE,
    imports.import_multi_char_separators: imports_sql.NOTES_TABLE,
    imports.import_key_in_middle: imports_sql.HOLDINGS_TABLE,
    imports.import_labelled_revisions: imports_sql.DUMP_TABLE_BY_POSITION,
    imports.import_custom_mapper: imports_sql.DUMP_TABLE_BY_LABEL,
    imports.import_raw_bytes: imports_sql.LEGACY_TABLE_IN_HEX,
    imports.import_custom_source: imports_sql.QUEUE_TABLE,
    imports.import_large_files: imports_sql.UPLOAD_TABLE,
    imports.import_split_text_files: imports_sql.EXTRACTS_TABLE,
    imports.import_upsert_existing: imports_sql.LIBRARY_WITH_CATALOG,
    imports.import_strict: imports_sql.STRICT_OUTCOMES,
    imports.import_resume_after_stop: imports_sql.NOTES_VERSIONS,
    imports.replay_rejects: imports_sql.CATALOG_TABLE_AFTER_REPLAY,
    imports.import_configured_feeds: imports_sql.CONFIGURED_TABLES,
    imports.merge_feeds_wide: imports_sql.MERGED_ROWS,
    bulk.import_bulk_output: bulk_sql.CATALOG_BULK_CELLS,
    bulk.bulk_output_inventory: bulk_sql.BULK_INVENTORY,
    bulk.bulk_load_into_table: bulk_sql.BULK_LOADED_ROWS,
    records.read_records_with_offsets: records_sql.RECORDS_WITH_OFFSETS,
    records.split_record_fields: records_sql.QUEUE_FIELDS,
    records.validate_records: records_sql.QUEUE_VALIDATION_RESULTS,
    records.records_to_mutations: records_sql.QUEUE_MUTATIONS,
    records.records_to_wide_rows: records_sql.CATALOG_WIDE_ROWS,
    records.strip_field_labels: records_sql.STRIPPED_FIELDS,
    audits.check_feed_options: audits_sql.FEED_VALIDATION_RESULTS,
    audits.import_counters: audits_sql.FEED_COUNTERS,
    audits.reject_log: audits_sql.REJECTED_RECORDS,
    audits.field_count_drift: audits_sql.DAILY_FIELD_COUNTS,
    audits.redelivered_files: audits_sql.REDELIVERED_FILES,
    audits.load_change_preview: audits_sql.CATALOG_CHANGES,
    audits.duplicate_key_conflicts: audits_sql.NOTES_CONFLICTS,
    audits.load_reconciliation: audits_sql.CATALOG_RECONCILIATION,
    reads.table_scan_ordered: reads_sql.NUMBERED_CELLS,
    reads.table_scan_rows: reads_sql.ROW_CHUNKS,
    reads.table_row_count: reads_sql.ROW_COUNTS,
    reads.table_get_rows: reads_sql.REQUESTED_ROWS,
    reads.get_most_requested_rows: reads_sql.MOST_REQUESTED_ROWS,
    reads.table_get_as_of: reads_sql.CELLS_AS_OF_REQUESTS,
    reads.table_range_scans: reads_sql.RANGE_SUMMARIES,
    reads.cell_version_history: reads_sql.VALUE_VALIDITY_PERIODS,
    upkeep.table_batch_put: upkeep_sql.ORDER_CELLS,
    upkeep.table_copy: upkeep_sql.LIBRARY_CELLS,
    upkeep.table_export_restore: upkeep_sql.LIBRARY_CELLS,
    upkeep.export_delimited_text: upkeep_sql.NOTES_AS_TEXT,
    upkeep.table_compact_versions: upkeep_sql.RETAINED_VERSIONS,
    upkeep.table_load_history: upkeep_sql.LOAD_HISTORY,
    upkeep.undo_last_load: upkeep_sql.UNDONE_CELLS,
    upkeep.table_rekey_rows: upkeep_sql.REKEYED_VERSIONS,
    upkeep.table_drop_and_purge: upkeep_sql.VERSIONS_AROUND_PURGE,
    upkeep.replica_diff: upkeep_sql.REPLICA_DIFFERENCES,
    upkeep.replica_region_digests: upkeep_sql.KEY_RANGE_SYNC_STATUS,
    upkeep.replica_catch_up: upkeep_sql.CAUGHT_UP_REPLICA,
    upkeep.build_secondary_index: upkeep_sql.AUTHOR_INDEX,
    planning.column_profile: planning_sql.COLUMN_PROFILES,
    planning.largest_rows: planning_sql.LARGEST_ROWS,
    planning.row_key_variants: planning_sql.KEY_VARIANTS,
    planning.separator_collision_audit: planning_sql.SEPARATOR_COLLISIONS,
    planning.plan_region_splits: planning_sql.BALANCED_REGIONS,
    planning.region_write_load: planning_sql.DAILY_REGION_LOAD,
    wiki.revision_label_audit: wiki_sql.MISPLACED_LABELS,
    wiki.revision_typed_table: wiki_sql.TYPED_REVISIONS,
    wiki.revision_link_changes: wiki_sql.LINK_CHANGES,
    wiki.page_current_state: wiki_sql.CURRENT_PAGES,
    wiki.page_backlink_table: wiki_sql.BACKLINKS,
    wiki.page_link_rank: wiki_sql.PAGE_RANKS,
    wiki.page_link_components: wiki_sql.PAGE_COMPONENTS,
    wiki.category_ancestors: wiki_sql.CATEGORY_ANCESTORS,
    streams.stream_import_folder: streams_sql.TAGGED_TABLE,
    streams.stream_upsert_records: streams_sql.LIBRARY_WITH_QUEUE,
    streams.stream_replicate_table: streams_sql.REPLICATED_STANDBY,
    streams.stream_bad_record_rates: streams_sql.HOURLY_BAD_RECORDS,
    streams.stream_cut_uploads: streams_sql.CLOSED_UPLOAD_RECORDS,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Run the selected jobs concurrently, since each is too small to use all cores on its own."""

    def compare(job):
        assert_matches_sql(job(spark, data_dir), EXPECTED_SQL_BY_JOB[job], data_dir)

    selected_jobs = dict.fromkeys(
        item.callspec.params["job"]
        for item in request.session.items
        if item.path == request.path
    )
    pool = ThreadPoolExecutor(5)
    yield {job: pool.submit(compare, job) for job in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", EXPECTED_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(comparisons, job):
    comparisons[job].result()
