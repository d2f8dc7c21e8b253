"""Detect licence names and notices in documents, including notices that have been edited.

All licence texts are compiled into one suffix automaton. Each document is scanned once, regardless
of the number of licences, to find the longest match ending at each word. Long matches that occur in
the same order in both the document and a template are chained into a span of that template.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from cellmill.llm.documents import with_text_results
from cellmill.llm.license_texts import PHRASES, TEMPLATES
from cellmill.llm.suffix_automaton import SuffixAutomaton
from cellmill.llm.words import tokenize_normalized

RESULT_SCHEMA = """
    n_words bigint,
    mentions array<struct<label: string, start: bigint>>,
    notices array<struct<
        label: string, start: bigint, end: bigint,
        template_start: int, template_end: int, coverage: double
    >>
"""


class MatchChain(NamedTuple):
    """A sequence of matches, with its text and template offsets and the number of words covered."""

    start: int
    end: int
    template_start: int
    template_end: int
    covered: int


def scan_licenses(
    docs: DataFrame,
    phrases: Sequence[tuple[str, str]] = PHRASES,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_match: int = 4,
    max_gap: int = 12,
    min_coverage: float = 0.7,
) -> DataFrame:
    """Add ``n_words``, ``mentions`` and ``notices`` to every row, in one pass without a shuffle.

    Positions are 0-based word offsets; case and punctuation are ignored. A mention is a full match
    of one of the ``phrases``. A notice is a chain of matches covering at least ``min_coverage`` of
    one of the ``templates``. Each match must span at least ``min_match`` words or the whole
    template, and start at most ``max_gap`` words after the previous match.

    Texts are not truncated; null and empty texts have no words and no findings. Ties between chains
    go to the one that ends first. Rows are scanned independently, so IDs may be null or duplicated.
    Empty input produces empty output.
    """
    scanner = LicenseScanner(phrases, templates, min_match, max_gap, min_coverage)
    return with_text_results(docs, scanner.scan, RESULT_SCHEMA)


class LicenseScanner:
    """Matches text against licence phrases and templates using a single suffix automaton."""

    def __init__(
        self,
        phrases: Sequence[tuple[str, str]],
        templates: Sequence[tuple[str, str]],
        min_match: int,
        max_gap: int,
        min_coverage: float,
    ):
        sequences = [
            tokenize_normalized(text.encode()) for _, text in (*phrases, *templates)
        ]
        if not all(sequences):
            raise ValueError("every phrase and template needs a word")
        self._automaton = SuffixAutomaton(sequences)
        self._labels = [label for label, _ in (*phrases, *templates)]
        self._lengths = [len(words) for words in sequences]
        self._phrase_count = len(phrases)
        self._shortest = min([min_match, *self._lengths])
        self._min_match = min_match
        self._max_gap = max_gap
        self._min_coverage = min_coverage

    def scan(self, text: bytes) -> tuple[int, list[tuple], list[tuple]]:
        """Return the word count, mentions and notices, with both lists sorted by start offset."""
        words = tokenize_normalized(text)
        mentions = []
        matches: dict[int, dict[tuple[int, int], MatchChain]] = defaultdict(dict)
        for end, max_length, state in self._automaton.matching_statistics(words):
            if max_length < self._shortest:
                continue
            for pattern_id, pattern_end, length in self._automaton.places(
                state, max_length, self._shortest
            ):
                is_full_match = length == self._lengths[pattern_id]
                start = end - length
                if pattern_id < self._phrase_count:
                    if is_full_match:
                        mentions.append((self._labels[pattern_id], start))
                elif is_full_match or length >= self._min_match:
                    # Extending a match overwrites its entry, so only maximal matches remain.
                    match = MatchChain(
                        start, end, pattern_end - length, pattern_end, length
                    )
                    matches[pattern_id][start, match.template_start] = match
        notices = [
            (
                self._labels[pattern_id],
                *chain[:4],
                chain.covered / self._lengths[pattern_id],
            )
            for pattern_id, template_matches in matches.items()
            for chain in find_best_chains(
                list(template_matches.values()), self._max_gap
            )
            if chain.covered >= self._min_coverage * self._lengths[pattern_id]
        ]
        return len(words), _sort_by_start(mentions), _sort_by_start(notices)


def find_best_chains(matches: list[MatchChain], max_gap: int) -> list[MatchChain]:
    """Chain one template's matches and return the highest-coverage chain for each start offset."""
    chains: list[MatchChain] = []
    for match in sorted(matches, key=lambda match: match.end):
        best = match
        for previous in reversed(chains):
            if match.start - previous.end > max_gap:
                break
            extension = min(
                match.end - previous.end, match.template_end - previous.template_end
            )
            if extension <= 0 or match.template_start - previous.template_end > max_gap:
                continue
            covered = previous.covered + min(extension, match.covered)
            if covered > best.covered:
                best = MatchChain(
                    previous.start,
                    match.end,
                    previous.template_start,
                    match.template_end,
                    covered,
                )
        chains.append(best)
    by_start: dict[int, MatchChain] = {}
    for chain in sorted(chains, key=lambda chain: -chain.covered):
        by_start.setdefault(chain.start, chain)
    return list(by_start.values())


def _sort_by_start(findings: list[tuple]) -> list[tuple]:
    return sorted(findings, key=lambda finding: (finding[1], finding[0]))
