"""Incremental category KPIs over a stream of declarations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.operators.kpi import category_kpis, category_sums
from wattledger.schema import CATEGORY, MEASURE_COLUMNS, RUN_DATE
from wattledger.sources.lake import DatePartitionedFolder
from wattledger.streaming.ledger import StateStore, source_file, witnesses_in
from wattledger.streaming.runner import process_available


def track_category_kpis(
    declarations: DataFrame, path: str, checkpoint: str
) -> DataFrame:
    """Update and return the category KPIs at ``path`` from a stream of declarations.

    The state store holds one row of unrounded sums per date and category, so only totals are rounded.
    Late-arriving rows are never dropped. If a date's partition is overwritten, its sums are recomputed.
    """
    spark = declarations.sparkSession
    keys = (RUN_DATE, CATEGORY)
    template_df = category_sums(declarations)
    kpi_table = DatePartitionedFolder(spark, path, category_kpis(template_df).schema)
    state_store = StateStore(spark, f"{checkpoint}/sums", template_df.schema)
    sum_exprs = [F.sum(name).alias(name) for name in template_df.drop(*keys).columns]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with state_store.batch(batch_id, witnesses_in(batch_df)) as transaction:
            partial_sums_df = category_sums(
                batch_df.dropna(subset=RUN_DATE)
            ).unionByName(transaction.entries())
            transaction.replace(partial_sums_df.groupBy(*keys).agg(*sum_exprs))
            kpi_table.replace(
                category_kpis(transaction.entries()), transaction.accounts
            )

    input_df = declarations.select(*keys, *MEASURE_COLUMNS, source_file(declarations))
    process_available(input_df, f"{checkpoint}/summed-files", process_batch)
    state_store.clear_withdrawn(kpi_table)
    return kpi_table.read()
