"""License detection using conditional compression.

A block of text that matches a license template compresses better when zstandard uses that template as a dictionary.
Each block around a trigger keyword is compressed once as a baseline and once with each template as a raw dictionary,
and the templates are ranked by bytes saved. Compression cannot distinguish version 2 from version 3, so each
candidate is then verified with a word-level diff.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher
from functools import cached_property
from typing import NamedTuple

import zstandard
from pyspark.sql import DataFrame

from wattledger.llm.batches import add_computed_columns, merge_spans, text_or_empty
from wattledger.llm.license_templates import (
    TRIGGER_KEYWORDS,
    DISTINGUISHING_WORDS,
    FAMILIES,
    TEMPLATES,
    LicenseTemplate,
)

_WORD = re.compile(r"[0-9]+(?:\.[0-9]+)*|[^\W\d_]+")
_CONTEXT_CHARS = 320
_MIN_SAVINGS_RATIO = 0.15
_NEGATING_WORDS = frozenset(("never", "not"))
_NEGATION_WINDOW = 3

_FINDING_SCHEMA = (
    "license: string, family: string, start: int, end: int, saved_bytes: int, similarity: double, "
    "missing_words: array<string>, added_words: array<string>"
)


class LicenseFinding(NamedTuple):
    """A verified license match, with its span in code points and its word-level diff against the template."""

    license: str
    family: str
    start: int
    end: int
    saved_bytes: int
    similarity: float
    missing_words: list[str]
    added_words: list[str]


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_similarity: float = 0.85,
    text_column: str = "text",
) -> DataFrame:
    """Add ``findings`` in text order, their distinct ``licenses``, and the strictest ``license_family`` or null.

    A finding must have a word similarity of at least ``min_similarity`` to a template, must not differ in a version
    number or distinguishing word, and must not follow a negation. When findings overlap, the one with the most
    matching text is kept, with ties broken by license name.

    Texts are never truncated, and null or empty texts have no findings. All rows are preserved, including duplicates
    and nulls, so empty input gives empty output. The three output columns are overwritten if they already exist.
    """
    scanner = LicenseScanner(templates, min_similarity)

    def summarize_licenses(
        text: str,
    ) -> tuple[list[str], str | None, list[LicenseFinding]]:
        findings = scanner.scan(text)
        strictest_family = max(
            (finding.family for finding in findings), key=FAMILIES.index, default=None
        )
        return (
            sorted({finding.license for finding in findings}),
            strictest_family,
            findings,
        )

    return add_computed_columns(
        documents,
        text_or_empty(text_column),
        lambda texts: [summarize_licenses(text) for text in texts.to_pylist()],
        f"licenses array<string>, license_family string, findings array<struct<{_FINDING_SCHEMA}>>",
    )


@dataclass(frozen=True)
class LicenseScanner:
    """Matches license templates against a single text at a time."""

    templates: Sequence[LicenseTemplate] = TEMPLATES
    min_similarity: float = 0.85

    def __post_init__(self):
        for template, words in zip(self.templates, self._wordings):
            if template.family not in FAMILIES or not words:
                raise ValueError(
                    f"The template of {template.license} needs words, and a family of {FAMILIES}."
                )

    def scan(self, text: str) -> list[LicenseFinding]:
        """Return the non-overlapping findings in a text, sorted by start offset."""
        candidates = [
            finding
            for start, end in self._blocks(text)
            for finding in self._scan_block(text, start, end)
        ]
        candidates.sort(
            key=lambda finding: (
                -(finding.end - finding.start) * finding.similarity**2,
                finding,
            )
        )
        selected = []
        covered = bytearray(len(text) if candidates else 0)
        for finding in candidates:
            if covered.find(1, finding.start, finding.end) < 0:
                covered[finding.start : finding.end] = b"\1" * (
                    finding.end - finding.start
                )
                selected.append(finding)
        return sorted(selected, key=lambda finding: finding.start)

    def rank_templates(self, words: Sequence[str]) -> list[tuple[int, int]]:
        """Return (bytes saved, template index) pairs for a block, in descending order of bytes saved."""
        # Pad the block because zstandard does not search for matches in the last bytes of its input.
        block = _words_to_bytes(words) + b"." * 16
        baseline_size, *conditional_sizes = (
            len(compressor.compress(block)) for compressor in self._compressors
        )
        return sorted(
            ((baseline_size - size, i) for i, size in enumerate(conditional_sizes)),
            reverse=True,
        )

    @cached_property
    def _wordings(self) -> list[list[str]]:
        return [
            [word.lower() for word in _WORD.findall(template.text)]
            for template in self.templates
        ]

    @cached_property
    def _cues(self) -> set[bytes]:
        """The trigger keywords, plus the longest word of each template that contains none of them."""
        texts = (template.text.lower() for template in self.templates)
        unmatched = (
            words
            for text, words in zip(texts, self._wordings)
            if not any(kw in text for kw in TRIGGER_KEYWORDS)
        )
        return {
            kw.encode("ascii", "replace")
            for kw in (*TRIGGER_KEYWORDS, *(max(words, key=len) for words in unmatched))
        }

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        """A baseline compressor whose dictionary matches nothing, followed by one compressor per template."""
        parameters = zstandard.ZstdCompressionParameters(
            window_log=15,
            hash_log=12,
            chain_log=12,
            search_log=4,
            min_match=4,
            strategy=zstandard.STRATEGY_LAZY2,
        )
        return [
            zstandard.ZstdCompressor(
                dict_data=zstandard.ZstdCompressionDict(
                    content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
                ),
                compression_params=parameters,
            )
            for content in (
                bytes(16),
                *(
                    bytes(8) + _words_to_bytes(words) + bytes(8)
                    for words in self._wordings
                ),
            )
        ]

    def _blocks(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield spans around keywords, splitting long ones into blocks that overlap by more than a template length."""
        lowered = text.encode("ascii", "replace").lower()
        context_spans = []
        for keyword in self._cues:
            position = lowered.find(keyword)
            while position >= 0:
                context_spans.append(
                    (max(position - _CONTEXT_CHARS, 0), position + _CONTEXT_CHARS)
                )
                position = lowered.find(keyword, position + len(keyword))
        for start, end in merge_spans(context_spans):
            overlap = 2 * max(
                (_CONTEXT_CHARS, *(len(template.text) for template in self.templates))
            )
            for block_start in range(start, max(end - overlap, start + 1), overlap):
                yield block_start, min(block_start + 2 * overlap, end)

    def _scan_block(self, text: str, start: int, end: int) -> Iterator[LicenseFinding]:
        tokens = list(_WORD.finditer(text, start, end))
        words = [token[0].lower() for token in tokens]
        for saved_bytes, template_index in self.rank_templates(words):
            if saved_bytes <= 0:
                return
            template = self.templates[template_index]
            template_words = self._wordings[template_index]
            if saved_bytes >= _MIN_SAVINGS_RATIO * sum(map(len, template_words)) - 2:
                for first, last, *differences in self._restatements(
                    template, template_words, words
                ):
                    span = (tokens[first].start(), tokens[last].end())
                    yield LicenseFinding(
                        template.license,
                        template.family,
                        *span,
                        saved_bytes,
                        *differences,
                    )

    def _restatements(
        self, template: LicenseTemplate, template_words: list[str], words: list[str]
    ) -> Iterator[tuple]:
        """Yield (first index, last index, similarity, missing words, added words) for each fuzzy match in a block."""
        matcher = SequenceMatcher(None, template_words, words, autojunk=False)
        pending_ranges = [(0, len(words))]
        key_terms = DISTINGUISHING_WORDS.union(_WORD.findall(template.license.lower()))
        margin = 1 + len(template_words) // 5
        while pending_ranges:
            low, high = pending_ranges.pop()
            seed = matcher.find_longest_match(0, len(template_words), low, high)
            if seed.size < min(4, (len(template_words) + 1) // 2):
                continue
            left = max(seed.b - seed.a - margin, low)
            right = min(seed.b - seed.a + len(template_words) + margin, high)
            first, last, missing, added = _diff_words(
                template_words, words, left, right
            )
            similarity = 1 - (len(missing) + len(added)) / (
                len(template_words) + last - first + 1
            )
            is_altered = not key_terms.isdisjoint(missing + added) or any(
                word[0].isdigit() for word in missing
            )
            is_negated = not _NEGATING_WORDS.isdisjoint(
                words[max(first - _NEGATION_WINDOW, 0) : first]
            )
            if (
                similarity >= self.min_similarity
                and not is_altered
                and not (is_negated and template_words[0] == "under")
            ):
                yield first, last, similarity, missing, added
            pending_ranges += [(low, seed.b), (seed.b + seed.size, high)]


def _diff_words(
    template_words: list[str], words: list[str], left: int, right: int
) -> tuple[int, int, list[str], list[str]]:
    """Return the first and last matching word indices in a range, and the words missing or added versus a template."""
    runs = SequenceMatcher(
        None, template_words, words[left:right], autojunk=False
    ).get_matching_blocks()
    alignment = {
        run.a + offset: left + run.b + offset
        for run in runs
        for offset in range(run.size)
    }
    matched_indices = set(alignment.values())
    first = min(matched_indices)
    last = max(matched_indices)
    missing = [word for i, word in enumerate(template_words) if i not in alignment]
    return (
        first,
        last,
        missing,
        [words[i] for i in range(first, last) if i not in matched_indices],
    )


def _words_to_bytes(words: Sequence[str]) -> bytes:
    return f" {' '.join(words)} ".encode()
