"""End-to-end pipeline tests on synthetic documents with injected data quality issues."""

import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cellmill.runtime.workspace import materialize_to_parquet
from tests.helpers import make_arrow_table, rows_of
from tests.llm import corpus
from tests.llm.corpus import DOCUMENTS_SCHEMA, random_text


def write_corpus(spark, corpus_dir, rows, benchmark_rows):
    corpus.with_conflicting_columns(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    pq.write_table(
        make_arrow_table(benchmark_rows, "item_id long, text string"),
        f"{corpus_dir}/benchmark.parquet",
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    rng = random.Random(9)
    clean_rows = [
        (n, random_text(rng, 200), "aa", ["a", "b", None][n % 3]) for n in range(60)
    ]
    question = random_text(rng, 15)
    bad_rows = [
        (100, None, None, None),
        (101, "", "aa", "a"),
        (102, "1 2 3", "aa", "a"),
        (103, clean_rows[0][1], "aa", "b"),
        (104, clean_rows[1][1].upper().replace(" ", "\n"), None, "b"),
        (None, clean_rows[2][1], "aa", "b"),
        clean_rows[3],
        (105, f"{random_text(rng, 30_000)} {question}", "aa", "b"),
    ]
    return write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), clean_rows + bad_rows, [(1, question)]
    )


def test_each_stage_processes_previous_stage_output(spark, planted_dir, tmp_path):
    docs = spark.read.parquet(f"{planted_dir}/documents.parquet")
    input_dtypes, ids_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize_to_parquet(
            stage(spark, docs, planted_dir), str(tmp_path / name)
        )
        ids_by_stage[name] = [doc_id for (doc_id,) in rows_of(docs, "doc_id")]
    assert ids_by_stage["language_id"] == [
        None,
        *sorted([*range(60), 3]),
        103,
        104,
        105,
    ]
    assert ids_by_stage["near_dedup"] == [*range(60), 105]
    assert ids_by_stage["decontamination"] == [*range(60)]
    source_counts = [
        sum(doc_id % 3 == source for doc_id in ids_by_stage["source_mix"])
        for source in range(3)
    ]
    assert source_counts == [10, 20, 30]
    assert ids_by_stage["sharding"] == ids_by_stage["source_mix"]
    output_columns = ("doc_id", "text", "shard", "slot")
    assert rows_of(corpus_pipeline.run(spark, planted_dir), *output_columns) == rows_of(
        docs, *output_columns
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
