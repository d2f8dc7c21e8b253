"""Tests for mixed-language identification on synthetic languages and held-out sample documents."""

import random
import zlib

import numpy as np
import pytest

from cellmill import CellmillError
from cellmill.llm import jobs
from cellmill.llm.language_id import (
    estimate_proportions,
    fit_languages,
    identify_languages,
    keep_identified,
)
from tests.helpers import make_df, rows_of
from tests.llm import corpus
from tests.llm.corpus import CONFLICTING_COLUMNS, TEXTS_SCHEMA, random_text

ALPHABETS = {"aa": "aeinorst", "bb": "aeikluzü", "cc": "語言文字中國"}
LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (random_text(rng, 300, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for _ in range(12)
    ]
    edge_cases = [
        (None, "aa"),
        ("", "bb"),
        ("no label", None),
        ("123 !", "digits"),
        rows[0],
    ]
    return fit_languages(
        corpus.with_conflicting_columns(spark, rows + edge_cases, LABELLED_SCHEMA)
    )


def test_fit_ignores_labels_without_alphabetic_text(model):
    assert model.languages == ("aa", "bb", "cc")
    assert model.likelihoods.sum(axis=1) == pytest.approx(1, abs=1e-4)


def test_expectation_maximisation_matches_grid_search():
    likelihoods = np.random.default_rng(2).dirichlet(np.full(40, 0.3), 2)
    weights = 500 * np.array([0.3, 0.7]) @ likelihoods
    grid = np.linspace(0.01, 0.99, 99)
    best = max(
        grid, key=lambda share: np.log([share, 1 - share] @ likelihoods) @ weights
    )
    assert estimate_proportions(likelihoods, weights)[0] == pytest.approx(
        best, abs=0.01
    )


def test_identifies_languages_and_proportions_in_mixed_text(spark, model):
    rng = random.Random(3)
    mixtures = [{"bb": 1}, {"aa": 0.7, "bb": 0.3}, {"cc": 0.5, "bb": 0.4, "aa": 0.1}]
    rows = [
        (
            doc_id,
            " ".join(
                random_text(rng, int(900 * share), ALPHABETS[lang])
                for lang, share in mixture.items()
            ),
        )
        for doc_id, mixture in enumerate(mixtures)
    ]
    for row in identify_languages(make_df(spark, rows, TEXTS_SCHEMA), model).collect():
        expected = mixtures[row.doc_id]
        assert dict(row.languages) == pytest.approx(expected, abs=0.04)
        assert row.lang_pred == max(expected, key=expected.get)
        assert row.score == pytest.approx(max(expected.values()), abs=0.04)


def test_penalty_controls_secondary_language_detection(spark, model):
    rng = random.Random(4)
    docs = make_df(
        spark,
        [(1, f"{random_text(rng, 300)} {random_text(rng, 5, ALPHABETS['bb'])}")],
        TEXTS_SCHEMA,
    )
    assert len(identify_languages(docs, model, penalty=0.5).first().languages) == 2
    assert len(identify_languages(docs, model, penalty=20).first().languages) == 1


def test_long_text_is_not_truncated(spark, model):
    rng = random.Random(5)
    text = f"{random_text(rng, 20_000)} {random_text(rng, 40_000, ALPHABETS['bb']).upper()}"
    assert (
        identify_languages(make_df(spark, [(1, text)], TEXTS_SCHEMA), model)
        .first()
        .lang_pred
        == "bb"
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [*corpus.edge_case_texts(), (1, "12 + 3 ½ 😀"), (2, "ж")]
    result = identify_languages(
        corpus.with_conflicting_columns(spark, rows, TEXTS_SCHEMA, "score"), model
    )
    assert result.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "lang_pred",
        "score",
        "languages",
    ]
    actual = result.collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert (row.lang_pred in ALPHABETS) == any(map(str.isalpha, row.text or ""))
        assert 0 < row.score <= 1 or (row.lang_pred, row.score) == ("und", 0)


def test_drops_texts_without_dominant_language(spark, model):
    rng = random.Random(6)
    multilingual_text = " ".join(
        random_text(rng, 200, alphabet) for alphabet in ALPHABETS.values()
    )
    rows = [
        (1, None),
        (2, "404"),
        (3, multilingual_text),
        *[(None, random_text(rng, 30))] * 2,
    ]
    docs = corpus.with_conflicting_columns(spark, rows, TEXTS_SCHEMA, "score")
    filtered_df = keep_identified(docs, model)
    assert filtered_df.columns == docs.columns
    assert rows_of(filtered_df, "doc_id", "text") == rows[3:]


def test_empty_model_identifies_no_languages(spark):
    model = fit_languages(make_df(spark, [], LABELLED_SCHEMA))
    assert (
        identify_languages(make_df(spark, [(1, "a")], TEXTS_SCHEMA), model)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_languages(make_df(spark, [], TEXTS_SCHEMA), model).collect() == []
    assert rows_of(
        keep_identified(make_df(spark, [(1, "a"), (2, "3")], TEXTS_SCHEMA), model)
    ) == [(1, "a")]


def test_exceeding_max_languages_raises(spark):
    with pytest.raises(CellmillError, match="at most 2"):
        fit_languages(
            make_df(spark, [("x", lang) for lang in "abc"], LABELLED_SCHEMA),
            max_languages=2,
        )


def test_job_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = dict(corpus.read_sample_rows(sample_dir, "documents", "doc_id", "lang"))
    actual = jobs.language_id(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in actual} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in actual if row.held_out])
        > 0.98
    )
