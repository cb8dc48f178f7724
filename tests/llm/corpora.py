"""Helpers for building small synthetic text corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [None, "", " \t\n", "one", "\0", "🧪 é İ ▁ 漢字", "x" * 3000]

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()
_COMMON_WORDS = "the of and to in a is that".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate seeded random text in which about a third of the words are stop words."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 0.33
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_changes: int) -> str:
    """Replace ``n_changes`` randomly chosen words in the text."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = f"other{rng.randrange(10**6)}"
    return " ".join(words)


def corpus(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text`` with three partitions."""
    table = pa.Table.from_struct_array(
        pa.array(list(rows), pa.struct({"doc_id": pa.int64(), "text": pa.string()}))
    )
    return spark.createDataFrame(table).repartition(3)


def read_sample_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read all rows of a sample table as dicts."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()
