"""Parquet-backed streaming state, partitioned by run date.

A duplicate can arrive at any time, so a stream that detects duplicates can never expire a key.
Spark's built-in state store would grow without bound, and all duplicates of a key would be shuffled
to one task. This store keeps no state in memory, receives pre-aggregated rows, and is read only for
the dates in a batch.

Each date's entries are stored in a few segments. A batch writes a new segment to a free slot, then
commits a small manifest listing the active segments. A replayed batch starts from the previous
batch's manifest, which makes replays idempotent.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import asdict, dataclass, field
from datetime import date
from itertools import count
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattledger.operators.run_dates import dates_in
from wattledger.schema import RUN_DATE
from wattledger.sources.lake import DatePartitionedFolder, overwrite_partitions
from wattledger.sources.literals import create_literal_df
from wattledger.sources.storage import Folder

_SLOT = "_slot"
_SOURCE_FILE = "_source_file"


def source_file(stream_df: DataFrame) -> Column:
    """Return a column with each row's source file path, or null if the stream is not file-based."""
    try:
        return stream_df.metadataColumn("_metadata")["file_path"].alias(_SOURCE_FILE)
    except AnalysisException:
        return F.lit(None).cast("string").alias(_SOURCE_FILE)


def witnesses_in(batch_df: DataFrame) -> dict[date, str | None]:
    """Map each run date in a batch to one of its :func:`source_file` paths."""
    return dict(
        batch_df.dropna(subset=RUN_DATE)
        .groupBy(RUN_DATE)
        .agg(F.min(_SOURCE_FILE))
        .collect()
    )


@dataclass
class DateState:
    """State for one run date.

    Attributes:
        witness: Path of one source file, used to detect that the snapshot was overwritten.
        segments: Active segments as (slot, batch count) pairs.
        totals: Running counters by name.
    """

    witness: str | None = None
    segments: list[tuple[int, int]] = field(default_factory=list)
    totals: dict[str, int] = field(default_factory=dict)


class StateStore:
    """Persistent state for one stream.

    Snapshots are overwritten in full, so a date's state is reset when its tracked source file no longer exists.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.folder = Folder(spark, path)
        self.schema = schema

    @contextmanager
    def batch(
        self, batch_id: int, source_files: Mapping[date, str | None]
    ) -> Iterator[StateTransaction]:
        """Open a transaction on the given dates for one batch, committing only if the block succeeds."""
        states = self._accounts(before=batch_id)
        used_slots = {
            slot
            for day in source_files
            for slot, _ in states.get(day, DateState()).segments
        }
        for day, file_path in source_files.items():
            if day not in states or not self._is_current(states[day]):
                states[day] = DateState(file_path)
        yield StateTransaction(
            self,
            {day: states[day] for day in source_files},
            next(n for n in count() if n not in used_slots),
        )
        manifest = {
            "batch": batch_id,
            "accounts": {str(day): asdict(state) for day, state in states.items()},
        }
        self._manifest(batch_id).write_text(json.dumps(manifest))

    def known_witnesses(
        self, batch_id: int, dates: Iterable[date]
    ) -> dict[date, str | None]:
        """Return the tracked source file of each given date whose state from earlier batches is still valid."""
        states = self._accounts(before=batch_id)
        return {
            day: states[day].witness
            for day in dates
            if day in states and self._is_current(states[day])
        }

    def clear_withdrawn(self, results: DatePartitionedFolder) -> None:
        """Clear the results of dates whose rows were deleted and not replaced, since no batch reports them."""
        current_dates = {
            day for day, state in self._accounts().items() if self._is_current(state)
        }
        if stale_dates := set(results.dates()) - current_dates:
            results.write_empty(dates_in(results.read(stale_dates)))

    def read(self, segments: Iterable[tuple[date, int]]) -> DataFrame:
        """Read the entries in the given (date, slot) partitions."""
        spark = self.folder.spark
        paths = [
            f"{self.folder.path}/{RUN_DATE}={day}/{_SLOT}={slot}"
            for day, slot in segments
        ]
        if not paths:
            return create_literal_df(spark, [], self.schema)
        return (
            spark.read.option("basePath", self.folder.path)
            .schema(self.schema)
            .parquet(*paths)
            .drop(_SLOT)
        )

    def _is_current(self, state: DateState) -> bool:
        return (
            state.witness is None
            or Folder(self.folder.spark, unquote(state.witness)).exists()
        )

    def _manifest(self, batch_id: int) -> Folder:
        """Return the batch's manifest file. Two files alternate, so one stays intact if the job fails mid-write."""
        return self.folder / f"_manifest-{batch_id % 2}.json"

    def _accounts(self, before: int | None = None) -> dict[date, DateState]:
        latest = {"batch": -1, "accounts": {}}
        for manifest_index in (0, 1):
            with suppress(json.JSONDecodeError):
                manifest = json.loads(self._manifest(manifest_index).read_text())
                if manifest["batch"] > latest["batch"] and (
                    before is None or manifest["batch"] < before
                ):
                    latest = manifest
        return {
            date.fromisoformat(day): DateState(**state)
            for day, state in latest["accounts"].items()
        }


@dataclass(frozen=True)
class StateTransaction:
    """A state update for the dates in one batch. Call either ``append`` or ``replace``, at most once."""

    ledger: StateStore
    accounts: dict[date, DateState]
    slot: int

    def entries(self) -> DataFrame:
        """Read all entries for this transaction's dates."""
        return self.ledger.read(
            (day, slot)
            for day, state in self.accounts.items()
            for slot, _ in state.segments
        )

    def append(self, df: DataFrame) -> None:
        """Append entries as a new segment.

        Segments that cover no more batches than the new one are compacted into it, so n batches
        leave at most log2(n) + 1 segments.
        """
        segments_to_compact = []
        n_batches = dict.fromkeys(self.accounts, 1)
        for day, state in self.accounts.items():
            while state.segments and state.segments[-1][1] <= n_batches[day]:
                slot, segment_batches = state.segments.pop()
                segments_to_compact.append((day, slot))
                n_batches[day] += segment_batches
        entries_df = df.unionByName(self.ledger.read(segments_to_compact))
        observation = Observation()
        entries_df = entries_df.withColumn(_SLOT, F.lit(self.slot)).observe(
            observation, F.collect_set(RUN_DATE).alias("dates")
        )
        overwrite_partitions(entries_df, self.ledger.folder.path, RUN_DATE, _SLOT)
        for day in observation.get["dates"]:
            self.accounts[day].segments.append((self.slot, n_batches[day]))

    def replace(self, df: DataFrame) -> None:
        """Overwrite all entries for this transaction's dates. ``df`` may be derived from the existing entries."""
        for state in self.accounts.values():
            state.segments = []
        self.append(df)
