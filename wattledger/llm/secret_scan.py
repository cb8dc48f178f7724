"""Detect and mask credentials, with all rules compiled into one automaton.

A single reverse pass over the bytes finds every position where a match of any rule starts, at a cost
independent of the number of rules. Forward scans then run from those positions only, to find where
each match ends.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.columns import column
from wattledger.llm.automaton import (
    SEPARATOR,
    Automaton,
    compile_anchored,
    compile_match_starts,
)
from wattledger.llm.batches import (
    add_computed_columns,
    flatten_to_bytes,
    merge_spans,
    split_around_spans,
    unique_column_name,
    text_or_empty,
)


@dataclass(frozen=True)
class SecretRule:
    """A detection rule. The secret is the longest match of ``pattern`` immediately after a match of ``context``.

    A rule's matches are leftmost and non-overlapping. Secrets shorter than ``min_length`` bytes are dropped.
    Prefer ``min_length`` to a counted quantifier, which multiplies the number of automaton states.
    """

    kind: str
    pattern: str
    min_length: int = 1
    context: str = ""


BASE_RULES = (
    SecretRule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        6,
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The published formats of widely used credentials.
FORMAT_RULES = (
    SecretRule("github", r"(gh[oprsu]|github_pat)_[A-Za-z0-9_]+", 40),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 15),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]+", 24),
    SecretRule("google", r"AIza[A-Za-z0-9_-]+", 39),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*", 30),
    SecretRule("bearer", r"[A-Za-z0-9+/_.=-]+", 20, r"Bearer +"),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\r\n\\]*(-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    text_column: str = "text",
    with_context: bool = False,
) -> DataFrame:
    """Add a ``secrets`` column with each secret's ``kind``, ``start`` and exclusive ``end``, in code points.

    A span covers only the secret or, with ``with_context``, the full rule match, such as ``token=`` and the value.
    Spans are sorted by start, with ties broken by rule order; spans of different kinds may overlap.
    Texts are never truncated, and a null or empty text has no secrets. All rows are preserved, including
    duplicates and nulls, and empty input gives empty output. An existing ``secrets`` column is replaced.
    """
    scanner = _compile_scanner(tuple(rules))
    return add_computed_columns(
        documents,
        text_or_empty(text_column),
        lambda texts: [(secrets,) for secrets in scanner.scan(texts, with_context)],
        "secrets array<struct<kind: string, start: int, end: int>>",
    )


def mask_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    mask: str = "[SECRET]",
    text_column: str = "text",
) -> DataFrame:
    """Merge the spans that :func:`find_secrets` reports and replace each merged span with ``mask``.

    All rows and columns are preserved. Null texts and texts without secrets are unchanged.
    """
    scanner = _compile_scanner(tuple(rules))

    def mask_chunk(texts: pa.Array) -> list[tuple[str | None]]:
        merged = (
            merge_spans([(start, end) for _, start, end in secrets])
            for secrets in scanner.scan(texts)
        )
        return [
            (mask.join(split_around_spans(text.as_py(), spans)) if spans else None,)
            for text, spans in zip(texts, merged)
        ]

    masked_column = unique_column_name(documents, "_masked")
    scanned = add_computed_columns(
        documents, text_or_empty(text_column), mask_chunk, f"{masked_column} string"
    )
    return scanned.withColumn(
        text_column, F.coalesce(masked_column, column(text_column))
    ).drop(masked_column)


@dataclass(frozen=True)
class _Scanner:
    """The compiled rules. Their size does not depend on the data."""

    rules: Sequence[SecretRule]
    combined: Automaton
    contexts: Sequence[Automaton]
    patterns: Sequence[Automaton]

    def scan(
        self, texts: pa.Array, with_context: bool = False
    ) -> list[list[tuple[str, int, int]]]:
        data, offsets = flatten_to_bytes(texts)
        data = np.insert(data, offsets[1:], SEPARATOR)
        offsets = offsets + np.arange(len(offsets))
        states = self.combined.states_after(data[::-1])[::-1]
        starts = np.flatnonzero((self.combined.accepts != 0)[states])
        rule_masks = self.combined.accepts[states[starts]]
        buffer = data.tobytes()
        spans = sorted(
            (context_start if with_context else start, rule_idx, end)
            for rule_idx in range(len(self.rules))
            for context_start, start, end in self._matches(
                rule_idx, buffer, starts[rule_masks >> rule_idx & 1 == 1]
            )
        )

        results: list[list[tuple[str, int, int]]] = [[] for _ in range(len(texts))]
        continuation_bytes = np.flatnonzero(data & 0xC0 == 0x80)
        for start, rule_idx, end in spans:
            row = np.searchsorted(offsets, start, "right") - 1
            byte_offsets = np.array([offsets[row], start, end])
            text_start, start, end = (
                byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)
            ).tolist()
            results[row].append(
                (self.rules[rule_idx].kind, start - text_start, end - text_start)
            )
        return results

    def _matches(
        self, rule_idx: int, text: bytes, starts: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        index = 0
        while index < len(starts):
            context_start = int(starts[index])
            for start in sorted(
                self.contexts[rule_idx].match_ends(text, context_start), reverse=True
            ):
                if end := max(
                    self.patterns[rule_idx].match_ends(text, start), default=0
                ):
                    break
            if end - start >= self.rules[rule_idx].min_length:
                yield context_start, start, end
            index = np.searchsorted(starts, end)


@lru_cache(maxsize=8)
def _compile_scanner(rules: tuple[SecretRule, ...]) -> _Scanner:
    patterns = [compile_anchored(rule.pattern) for rule in rules]
    for rule, pattern in zip(rules, patterns):
        if pattern.accepts[0]:
            raise ValueError(f"The pattern of rule {rule.kind} matches the empty text.")
    combined = compile_match_starts(
        [_wrap_in_group(rule.context) + _wrap_in_group(rule.pattern) for rule in rules]
    )
    return _Scanner(
        rules, combined, [compile_anchored(rule.context) for rule in rules], patterns
    )


def _wrap_in_group(pattern: str) -> str:
    """Wrap the pattern in a non-capturing group for concatenation, scoping any leading ``(?i)`` to that group."""
    return f"(?i:{pattern[4:]})" if pattern.startswith("(?i)") else f"(?:{pattern})"
