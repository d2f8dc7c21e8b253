"""Identify the languages in a document and estimate their proportions.

Each language is modelled as a distribution over character trigrams, and each document as a mixture
of languages (Lui, Lau and Baldwin, 2014). Expectation-maximisation estimates the proportions. A
language is added to the mixture only if it improves the log likelihood by more than a penalty.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, size

from cellmill.llm.documents import pack_rows, text_or_empty, with_text_results
from cellmill.runtime.session import collect_settings

UNDETERMINED = "und"
RESULT_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"

_NGRAM_SIZE = 3
_BUCKET_BITS = 16
_SMOOTHING_WEIGHT = 0.01
_MAX_ITERATIONS = 100
_TOLERANCE = 0.002
_SPACE = np.uint32(ord(" "))


@dataclass(frozen=True)
class LanguageModel:
    """Per-language priors (fraction of training documents) and trigram bucket likelihoods."""

    languages: tuple[str, ...]
    priors: np.ndarray
    likelihoods: np.ndarray


def fit_languages(docs: DataFrame, max_languages: int = 256) -> LanguageModel:
    """Fit a model on the full ``text`` of every row with a non-null ``lang``.

    Trigrams are hashed into 65,536 buckets, so the model uses 256 KB per language regardless of
    corpus size. Raises an error if there are more than ``max_languages`` labels. Labels whose texts
    contain no letters are excluded, and rows are not deduplicated.
    """
    labelled = docs.select(
        col("lang").cast("string"), text_or_empty().cast("binary").alias("text")
    )
    labelled = labelled.filter(isnotnull("lang"))
    doc_counts = dict(collect_settings(labelled.groupBy("lang").count(), max_languages))
    lang_to_index = {lang: index for index, lang in enumerate(sorted(doc_counts))}
    shape = (len(lang_to_index), 2**_BUCKET_BITS)
    letter_mask_bc = docs.sparkSession.sparkContext.broadcast(_build_letter_mask())

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = np.zeros(shape, np.int64)
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                np.add.at(
                    partial_counts[lang_to_index[lang]],
                    _hash_trigrams(text.as_py(), letter_mask_bc.value),
                    1,
                )
        flat_indices = np.flatnonzero(partial_counts)
        yield pa.record_batch(
            {"cell": flat_indices, "uses": partial_counts.flat[flat_indices]}
        )

    totals = (
        labelled.mapInArrow(count_trigrams, "cell long, uses long")
        .groupBy("cell")
        .sum("uses")
    )
    flat_indices, nonzero_counts = (
        column.to_numpy() for column in totals.toArrow().columns
    )
    counts = np.zeros(shape)
    counts.flat[flat_indices] = nonzero_counts
    languages = tuple(
        lang for lang, index in lang_to_index.items() if counts[index].any()
    )
    class_counts = np.array([doc_counts[lang] for lang in languages], float)
    return LanguageModel(
        languages,
        class_counts / max(1, class_counts.sum()),
        _smooth(counts[counts.any(axis=1)]),
    )


def _smooth(counts: np.ndarray) -> np.ndarray:
    """Interpolate with a shared background distribution so unseen trigrams favour no language."""
    frequencies = counts / counts.sum(axis=1, keepdims=True)
    background = (frequencies.sum(axis=0) + 1 / counts.shape[1]) / (
        len(frequencies) + 1
    )
    return (
        (1 - _SMOOTHING_WEIGHT) * frequencies + _SMOOTHING_WEIGHT * background
    ).astype(np.float32)


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 2.0
) -> DataFrame:
    """Add ``languages`` with their shares, the primary language as ``lang_pred``, and ``score``.

    Predictions use only the text, without truncation. Each additional language incurs a log
    likelihood penalty of ``penalty`` times the log of the text length. ``score``, from 0 to 1, is
    the primary language's share times the probability that no excluded language is the true one.

    Returns ``und``, score 0 and no languages if the text is null, empty or has no letters, or if
    the model has no languages. Ties go to the language that sorts first. Rows are scored
    independently, so IDs may be null or duplicated. Empty input produces empty output.
    """
    languages, priors = model.languages, model.priors
    lookups_bc = docs.sparkSession.sparkContext.broadcast(
        (_build_letter_mask(), model.likelihoods)
    )

    def identify(text: bytes) -> tuple:
        letter_mask, likelihoods = lookups_bc.value
        trigrams, counts = np.unique(
            _hash_trigrams(text, letter_mask), return_counts=True
        )
        if not len(trigrams) or not languages:
            return UNDETERMINED, 0.0, []
        # Each character appears in three trigrams, so scale the counts to avoid overcounting.
        evidence = (
            likelihoods.take(trigrams, axis=1).astype(float),
            counts / _NGRAM_SIZE,
        )
        shares, confidence = infer_mixture(*evidence, priors, penalty)
        ranked = np.argsort(-shares, kind="stable")
        detected = [
            (languages[index], float(shares[index]))
            for index in ranked
            if shares[index]
        ]
        return detected[0][0], min(1.0, detected[0][1] * confidence), detected

    return with_text_results(docs, identify, RESULT_SCHEMA)


def keep_identified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Keep rows, unchanged, that have a detected language with a score of at least ``min_score``.

    Texts without letters are always dropped. If the model has no languages, the remaining rows
    cannot be scored and are all kept.
    """
    if not model.languages:
        return docs.filter(text_or_empty().rlike(r"\p{L}"))
    scored = identify_languages(pack_rows(docs, [], text=text_or_empty()), model)
    return scored.filter((size("languages") > 0) & (col("score") >= min_score)).select(
        "row.*"
    )


def infer_mixture(
    likelihoods: np.ndarray, weights: np.ndarray, priors: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Return each language's share (zero if not selected) and the confidence in the selected set.

    ``likelihoods`` has one row per language and one column per trigram in the text. Greedy forward
    selection starts with the best single language. The others are tried in descending order of
    their share in the full mixture, until one fails to improve the penalised log likelihood.
    """
    monolingual_scores = np.log(likelihoods) @ weights + np.log(priors)
    selected = [int(monolingual_scores.argmax())]
    log_prior = np.log(priors[selected[0]])
    best_score = monolingual_scores[selected[0]]
    proportions = np.ones(1)
    cost = penalty * np.log(2 + weights.sum())
    for candidate in np.argsort(
        -estimate_proportions(likelihoods, weights), kind="stable"
    ):
        if candidate in selected:
            continue
        trial_likelihoods = likelihoods[[*selected, candidate]]
        trial_proportions = estimate_proportions(trial_likelihoods, weights)
        trial_score = (
            np.log(trial_proportions @ trial_likelihoods) @ weights
            + log_prior
            - cost * len(selected)
        )
        if trial_score <= best_score:
            break
        selected.append(candidate)
        best_score = trial_score
        proportions = trial_proportions
    shares = np.zeros(len(priors))
    shares[selected] = proportions
    return shares, float(
        1 / (1 + np.exp(monolingual_scores[shares == 0] - best_score).sum())
    )


def estimate_proportions(likelihoods: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Estimate the maximum-likelihood mixing proportions by expectation-maximisation."""
    weights = weights / weights.sum()
    proportions = np.full(len(likelihoods), 1 / len(likelihoods))
    for _ in range(_MAX_ITERATIONS):
        previous = proportions
        proportions = previous * (likelihoods @ (weights / (previous @ likelihoods)))
        if np.abs(proportions - previous).max() < _TOLERANCE:
            break
    return proportions


def _build_letter_mask() -> np.ndarray:
    """Return a boolean array, indexed by Unicode code point, that is true for letters."""
    return np.char.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))


def _hash_trigrams(text: bytes, letter_mask: np.ndarray) -> np.ndarray:
    """Hash trigrams into buckets after lowercasing and delimiting words with single spaces."""
    padded = f" {text.decode(errors='replace').lower()} "
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    is_letter = letter_mask.take(code_points)
    keep_mask = is_letter.copy()
    keep_mask[1:] |= is_letter[:-1]
    keep_mask[0] = True
    code_points = np.where(is_letter, code_points, _SPACE)[keep_mask]
    partial_hashes = (
        code_points[:-2] * np.uint32(0x01000193) + code_points[1:-1]
    ) * np.uint32(0x85EBCA6B)
    return ((partial_hashes + code_points[2:]) * np.uint32(0x9E3779B1)) >> np.uint32(
        32 - _BUCKET_BITS
    )
