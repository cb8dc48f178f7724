"""Normalization of free-text labels, so that spelling variants compare equal."""

from __future__ import annotations

import hashlib
import re
import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches Unicode's White_Space property. Python's \s also matches four separator control characters.
_WHITE_SPACE = re.compile(r"[^\S\x1c-\x1f]+")


def normalize_label(label: Column | str) -> Column:
    """Strip accents from a label, lowercase it, and collapse and trim whitespace.

    Spark has no Unicode decomposition, so this runs as an Arrow UDF. Apply it to distinct
    labels, not to every row. The nested functions are serialized with the task, so executors do
    not need this package installed.
    """

    def normalize(text: str) -> str:
        base_chars = (
            c
            for c in unicodedata.normalize("NFD", text)
            if not unicodedata.category(c).startswith("M")
        )
        return _WHITE_SPACE.sub(" ", "".join(base_chars).lower()).strip(" ")

    def normalize_batch(labels: pa.Array) -> pa.Array:
        return pa.array(
            [None if text is None else normalize(text) for text in labels.to_pylist()],
            pa.string(),
        )

    return F.arrow_udf(normalize_batch, "string")(label)


def single_edit_digests(label: Column | str) -> Column:
    """Return a digest for each split of a non-null label into a prefix, at most one skipped character and a suffix.

    Each result concatenates the 128-bit digests of the prefix and suffix. These are computed incrementally,
    so the cost is linear in the label length. Apply it to distinct labels, not to every row.
    """

    def hash_prefixes(text: str) -> list[bytes]:
        hasher = hashlib.blake2s(digest_size=16)
        digests = [hasher.digest()]
        for character in text:
            hasher.update(character.encode())
            digests.append(hasher.digest())
        return digests

    def hash_splits(text: str) -> list[bytes]:
        prefix_digests = hash_prefixes(text)
        suffix_digests = hash_prefixes(text[::-1])[::-1]
        return [
            prefix + suffix
            for gap in (0, 1)
            for prefix, suffix in zip(prefix_digests, suffix_digests[gap:])
        ]

    def hash_batch(labels: pa.Array) -> pa.Array:
        return pa.array(
            map(hash_splits, labels.to_pylist()),
            pa.list_(pa.binary()),
            size=len(labels),
        )

    return F.arrow_udf(hash_batch, "array<binary>")(label)
