"""Check jobs with no SQL equivalent against brute force, error bounds or held-out labels."""

import gzip
import math
import random
import re
import time
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
import pytest

from cellmill.jobs import (
    audits,
    audits_sql,
    imports,
    imports_sql,
    planning,
    planning_sql,
    predictions,
    predictions_sql,
)
from cellmill.learning.layouts import propose_options
from cellmill.sources.datasets import dataset_path
from tests.helpers import (
    reference_split_records,
    make_df,
    sort_rows,
    reference_split_lines,
    run_duckdb_query,
    rows_of,
)
from tests.odd_data import FEEDS, write_datasets


@pytest.fixture(scope="module", params=["larger", "odd", "empty"])
def folder(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def predicted(spark, folder):
    """Yield a function that returns an ML job's rows. As the slowest jobs, they run concurrently."""
    jobs = (
        predictions.learn_file_feed,
        predictions.route_unnamed_files,
        predictions.learn_minor_edits,
        predictions.infer_import_options,
    )
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = {
            job: pool.submit(lambda job=job: rows_of(job(spark, folder)))
            for job in jobs
        }
        yield lambda job: futures[job].result()


def fetch_sorted_rows(sql, folder):
    return sort_rows(run_duckdb_query(sql, folder).fetchall())


def assert_near_quantile(sorted_values, value, quantile, tolerance):
    assert bisect_left(sorted_values, value) < bisect_right(sorted_values, value)
    assert (
        bisect_left(sorted_values, value) / len(sorted_values) <= quantile + tolerance
    )
    assert (
        bisect_right(sorted_values, value) / len(sorted_values) >= quantile - tolerance
    )


def test_import_line_files_matches_reference(spark, folder):
    files = pd.read_parquet(dataset_path(folder, "byte_files")).sort_values(
        ["ts", "blob_id"]
    )
    expected = {}
    for _, _, name, ts, payload in files[files.kind == "lines"].itertuples(index=False):
        data = (
            gzip.decompress(payload or b"") if name.endswith(".gz") else payload or b""
        )
        for line in re.split("\r\n|\r|\n", data.decode("utf-8-sig")):
            key, *values = line.split("$")
            if len(values) == 1 and len(key.encode()) <= 32767:
                expected[key] = (key, "cf", "cq", ts, values[0])
    assert rows_of(imports.import_line_files(spark, folder)) == sorted(
        expected.values()
    )


def test_locate_bad_lines_reports_line_numbers_and_offsets(spark, folder):
    files = pd.read_parquet(dataset_path(folder, "byte_files"))
    expected = []
    for blob_id, _, name, _, payload in files[files.kind == "lines"].itertuples(
        index=False
    ):
        data = (
            gzip.decompress(payload or b"") if name.endswith(".gz") else payload or b""
        )
        for line_no, start_offset, line in reference_split_lines(data):
            key, *values = line.split("$")
            reasons = {
                "No delimiter": not values,
                "Excessive columns": len(values) > 1,
                "Row key too long": len(key.encode()) > 32767,
            }
            if any(reasons.values()):
                expected.append(
                    (
                        blob_id,
                        line_no,
                        start_offset,
                        max(reasons, key=reasons.get),
                        line,
                    )
                )
    assert rows_of(imports.locate_bad_lines(spark, folder)) == sorted(expected)


def test_all_cells_share_one_import_timestamp(spark, folder):
    start_ms = int(time.time() * 1000)
    actual = rows_of(imports.stamp_import_time(spark, folder))
    timestamps = {ts for _, ts, _ in actual}
    assert len(timestamps) <= 1 and all(
        start_ms <= ts <= time.time() * 1000 for ts in timestamps
    )
    expected = fetch_sorted_rows(imports_sql.PAIRS_IGNORING_TIMESTAMPS, folder)
    assert [(key, value) for key, _, value in actual] == expected


def test_samples_are_correctly_sized_unbiased_and_deterministic(spark, folder):
    groups = defaultdict(list)
    for record in fetch_sorted_rows(audits_sql.RECORD_VALIDATION_RESULTS, folder):
        groups[record[2:4]].append(record)
    sample = rows_of(audits.sample_feed_records(spark, folder))
    assert sample == rows_of(audits.sample_feed_records(spark, folder))
    sample_sizes = Counter(record[2:4] for record in set(sample))
    assert sample_sizes == {key: min(20, len(group)) for key, group in groups.items()}
    positions = [
        (groups[record[2:4]].index(record), len(groups[record[2:4]]))
        for record in sample
    ]
    in_first_half = [position < size / 2 for position, size in positions if size > 100]
    assert abs(sum(in_first_half) - len(in_first_half) / 2) <= 2.5 * math.sqrt(
        len(in_first_half)
    )


def test_approx_row_counts_are_within_tolerance(spark, folder):
    actual = rows_of(planning.approx_row_counts(spark, folder))
    for estimated, exact in zip(
        actual, fetch_sorted_rows(planning_sql.FAMILY_COUNTS, folder), strict=True
    ):
        assert estimated[:2] == exact[:2]
        assert estimated[2:] == pytest.approx(exact[2:], rel=0.03)


def test_approx_value_sizes_are_within_tolerance(spark, folder):
    sizes = dict(fetch_sorted_rows(planning_sql.FAMILY_VALUE_SIZES, folder))
    actual = rows_of(planning.approx_value_sizes(spark, folder))
    assert [row[:2] for row in actual] == [
        (family, pct) for family in sizes for pct in (50, 90, 99)
    ]
    for family, pct, size, count, max_size in actual:
        assert (count, max_size) == (len(sizes[family]), sizes[family][-1])
        assert_near_quantile(sizes[family], size, pct / 100, 0.002)


def test_approx_split_points_are_within_tolerance(spark, folder):
    keys = [key for (key,) in fetch_sorted_rows(planning_sql.CATALOG_KEYS, folder)]
    actual = rows_of(planning.approx_split_points(spark, folder))
    assert [split_no for split_no, _ in actual] == (list(range(1, 16)) if keys else [])
    for split_no, key in actual:
        assert_near_quantile(keys, key, split_no / 16, 0.01)


def test_approx_hot_keys_are_within_tolerance(spark, folder):
    counts = Counter(
        key for (key,) in fetch_sorted_rows(planning_sql.QUEUE_KEYS, folder)
    )
    actual = dict(rows_of(planning.approx_hot_keys(spark, folder)))
    assert {
        key for key, count in counts.items() if count >= 0.01 * counts.total()
    } <= set(actual)
    for key, estimate in actual.items():
        assert abs(estimate - counts[key]) <= 0.005 * counts.total() <= counts[key]


def test_feeds_are_predicted_for_all_non_training_files(predicted, folder, larger_dir):
    files = fetch_sorted_rows(predictions_sql.NON_EMPTY_FILES, folder)
    train_labels = {
        file_id: feed
        for file_id, feed, labelled, _ in files
        if labelled and file_id % 5
    }
    actual = predicted(predictions.learn_file_feed)
    assert [row[:2] for row in actual] == [
        file[:2] for file in files if file[0] not in train_labels
    ]
    assert {prediction for _, _, prediction in actual} <= set(train_labels.values())
    if folder == larger_dir:
        held_out = {file_id for file_id, _, labelled, _ in files if labelled} - set(
            train_labels
        )
        correct = [
            label == prediction
            for file_id, label, prediction in actual
            if file_id in held_out
        ]
        assert sum(correct) / len(correct) >= 0.85


def test_unlabelled_files_are_validated_against_predicted_feed(
    predicted, folder, larger_dir
):
    layouts = {
        feed: layout
        for feed, *layout in fetch_sorted_rows(predictions_sql.FEED_LAYOUTS, folder)
    }
    files = fetch_sorted_rows(predictions_sql.NON_EMPTY_FILES, folder)
    unlabelled = {
        file_id: content for file_id, _, labelled, content in files if not labelled
    }
    actual = predicted(predictions.route_unnamed_files)
    assert [row[0] for row in actual] == list(unlabelled)
    for file_id, feed, record_count, bad_count, *_ in actual:
        record_sep, field_sep, _, key_index, width = layouts[feed]
        records = reference_split_records(
            unlabelled[file_id].encode(), record_sep.encode()
        )
        parsed = [record.split(field_sep.encode()) for _, record in records]
        valid = [
            row
            for row in parsed
            if max(1, key_index) < len(row) <= width and len(row[key_index]) <= 32767
        ]
        assert (record_count, bad_count) == (len(records), len(records) - len(valid))
    if folder == larger_dir:
        assert sum(row[3] for row in actual) < 0.25 * sum(row[2] for row in actual)


def test_unlabelled_files_are_listed_even_without_a_prediction(spark, tmp_path):
    files = [(1, None, "a", None, 0, "k\tv"), (2, "unknown", "b", None, 0, "k.v#")]
    folder = write_datasets(str(tmp_path), {"feeds": FEEDS, "drop_files": files})
    actual = rows_of(predictions.route_unnamed_files(spark, folder))
    assert [row[:3] for row in actual] == [(1, None, None), (2, None, None)]


def test_minor_edits_are_scored_for_all_non_training_revisions(
    predicted, folder, larger_dir
):
    actual = predicted(predictions.learn_minor_edits)
    assert [row[:2] for row in actual] == fetch_sorted_rows(
        predictions_sql.REVISIONS_TO_SCORE, folder
    )
    assert all(0 <= score <= 1 for _, _, score in actual)
    if folder == larger_dir:
        labelled = pd.DataFrame(actual, columns=["rev_id", "minor", "score"]).dropna()
        ranks = labelled.score.rank()[labelled.minor.astype(bool)]
        area_under_roc = (ranks.mean() - (len(ranks) + 1) / 2) / (
            len(labelled) - len(ranks)
        )
        assert area_under_roc >= 0.8


def test_inferred_options_match_configured_options(predicted, folder, larger_dir):
    files = fetch_sorted_rows(predictions_sql.NON_EMPTY_FILES, folder)
    actual = predicted(predictions.infer_import_options)
    assert [row[0] for row in actual] == [file[0] for file in files]
    if folder == larger_dir:
        configured = {
            row[0]: row[1:5]
            for row in fetch_sorted_rows(predictions_sql.FEED_LAYOUTS, folder)
        }
        # The scoring was tuned on files with odd IDs, so evaluate it only on even IDs.
        held_out = defaultdict(list)
        for proposal, (file_id, feed, _, _) in zip(actual, files):
            if feed in configured and file_id % 2 == 0:
                held_out[feed].append(proposal[1:5])
        correct = [
            layout == configured[feed]
            for feed, layouts in held_out.items()
            for layout in layouts
        ]
        assert sum(correct) / len(correct) >= 0.9
        for feed, layouts in held_out.items():
            separator_matches = [
                layout[:2] == configured[feed][:2] for layout in layouts
            ]
            assert (
                len(layouts) < 30 or sum(separator_matches) / len(layouts) >= 0.88
            ), feed


@pytest.mark.parametrize("line_count", [6, 40])
def test_tab_separator_is_inferred_from_mostly_free_text(spark, line_count):
    rng = random.Random(line_count)

    def generate_text():
        endings = rng.choices(["", "", ",", ";", "."], k=rng.randint(30, 200))
        return " ".join(f"word{ending}" for ending in endings) + " end."

    content = "".join(
        f"key-{n}\t{1990 + n}\t{generate_text()}\n" for n in range(line_count)
    )
    proposed = propose_options(
        make_df(spark, [(1, content)], "file_id long, content string")
    )
    assert rows_of(proposed, "record_sep", "field_sep", "agreement") == [
        ("\n", "\t", 1.0)
    ]
