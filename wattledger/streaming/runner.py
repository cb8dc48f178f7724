"""Run streaming queries over the currently available files."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.concurrency import map_concurrently
from wattledger.operators.run_dates import dates_in
from wattledger.schema import RUN_DATE
from wattledger.settings import get_parallelism, unless_set
from wattledger.sources.scratch import scratch_scope
from wattledger.sources.storage import Folder


def process_available(
    stream_df: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``process_batch`` with each new micro-batch since the checkpoint and its batch ID, then stop.

    An interrupted batch is replayed with the same ID, so ``process_batch`` must be idempotent.
    A batch's scratch tables are released when it ends.
    """

    def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.foreachBatch(process_in_scratch_scope)
    with unless_set(
        stream_df.sparkSession, _get_stream_defaults(stream_df.sparkSession)
    ):
        writer.trigger(availableNow=True).start(
            checkpointLocation=checkpoint
        ).awaitTermination()


def process_changed_dates(
    stream_df: DataFrame,
    folder: Folder,
    checkpoint: str,
    reprocess: Callable[[list[date]], None],
    one_batch: bool = False,
) -> None:
    """Call ``reprocess`` with the run dates in ``folder`` whose files changed. It must re-read them in full.

    The set of available files is fixed before the first batch. Reprocessing a date therefore covers
    all of its files, and the date is skipped if it appears in a later batch of the same run.

    Empty files appear in no batch. To detect them, each partition's size is recorded when it is
    reprocessed, and the run ends by reprocessing the dates whose size has changed since.

    If the stream delivers all new files in ``one_batch``, sizes are compared up front instead. Resized
    partitions are reprocessed with that batch but filtered out of its scan, so the batch only has to
    identify partitions that were overwritten at the same size.
    """
    sizes_folder = Folder(folder.spark, f"{checkpoint}-extents")
    processed_dates = set()

    def get_partition_size(day: date) -> str:
        return (folder / f"{RUN_DATE}={day}").extent()

    def reprocess_once(dates: Iterable[date]) -> None:
        sizes = {
            day: get_partition_size(day) for day in dates if day not in processed_dates
        }
        if sizes:
            reprocess(list(sizes))
            processed_dates.update(sizes)
            map_concurrently(
                folder.spark,
                lambda day: (sizes_folder / str(day)).write_text(sizes[day]),
                sizes,
            )

    def find_resized_dates() -> list[date]:
        remaining_dates = (
            day
            for day in map(date.fromisoformat, folder.partition_values(RUN_DATE))
            if day not in processed_dates
        )
        return [
            day
            for day in remaining_dates
            if get_partition_size(day) != (sizes_folder / str(day)).read_text()
        ]

    resized_dates = find_resized_dates() if one_batch else []

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # Without coalesce, Spark would launch a task for every 32 small files just to get their dates.
        reprocess_once(
            sorted(
                resized_dates
                + dates_in(batch_df.coalesce(get_parallelism(folder.spark)))
            )
        )

    process_available(
        stream_df.select(RUN_DATE).filter(~F.col(RUN_DATE).isin(resized_dates)),
        checkpoint,
        process_batch,
    )
    with scratch_scope(folder.spark):
        reprocess_once(resized_dates if one_batch else find_resized_dates())


def _get_stream_defaults(spark: SparkSession) -> dict[str, str]:
    # Spark would otherwise launch one task per file in a batch just to look up its size.
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_parallelism(spark)
        )
    }
