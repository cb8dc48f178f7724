"""Tests for the physical plan properties that determine how the jobs perform at scale."""

from __future__ import annotations

import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.builders import DAY_1, DAY_2, HEADER, write_delivery
from wattledger.operators.joins import Lookup
from wattledger.operators.run_dates import filter_run_dates
from wattledger.queries.catalog import all_queries
from wattledger.settings import (
    MAX_GROUP_ROWS,
    get_max_group_rows,
    get_shuffle_partitions,
    unless_set,
)
from wattledger.sources import scratch, tables
from wattledger.sources.csv_files import CsvFiles
from wattledger.sources.landing import LandingZone

# Expected shuffle count for each query that builds a single lazy plan.
EXPECTED_SHUFFLES = {
    "csv_file_audit": 0,
    "csv_header_check": 0,
    "csv_missing_markers": 1,
    "kpi_by_category": 1,
    "kpi_summary": 2,
    "top_by_intensity": 2,
    "kpi_hierarchy_rollup": 2,
    "kpi_valid_vs_raw": 2,
    "usable_row_funnel": 1,
    "monthly_evolution": 2,
    "quality_gate": 2,
    "quality_rule_failures": 2,
    "column_profile": 2,
    "surface_elasticity": 1,
    "approx_intensity_quantiles": 1,
}


@pytest.fixture
def plan_of(spark, sample_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": 2000})
    return (
        lambda name: all_queries()[name](spark, sample_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_plan_has_single_scan_expected_shuffles_and_no_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert plan.count("FileScan") == 1
    assert plan.count("ENSURE_REQUIREMENTS") == EXPECTED_SHUFFLES[name]
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_kpi_query_prunes_columns_and_pushes_down_filters(plan_of):
    plan = plan_of("kpi_by_category")
    assert re.search(r"ReadSchema: struct<(.*)>", plan)[1].count(":") == 5
    assert (
        "GreaterThan(surface_declaree,0.0)" in plan
        and "GreaterThanOrEqual(consommation_declaree,0.0)" in plan
    )


def test_quality_gate_uses_partial_aggregation_and_prunes_comment_column(plan_of):
    plan = plan_of("quality_gate")
    assert (
        "partial_count" in plan and "Window" not in plan and "commentaire" not in plan
    )


@pytest.mark.parametrize("name", ["top_by_intensity", "latest_top_consumers"])
def test_top_k_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .*, 5, Partial", plan_of(name))


@pytest.mark.parametrize(
    "name",
    ["csv_file_audit", "csv_missing_markers", "csv_infer_types", "csv_type_errors"],
)
def test_csv_file_is_split_into_records_once(plan_of, name):
    assert plan_of(name).count("regexp_extract_all(CASE WHEN StartsWith(csv_text") == 1


def test_run_date_filter_prunes_files_of_other_deliveries(spark, tmp_path, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    landing = LandingZone(spark, str(tmp_path))
    deliveries: dict[date, int] = {DAY_1: 1, DAY_2: 1}
    for day in deliveries:
        write_delivery(landing, day, {"a.csv": HEADER, "b.csv": HEADER})
    texts_df = filter_run_dates(landing.read(deliveries), [DAY_2])
    assert len(texts_df.collect()) == 2
    scan = texts_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numFiles").value() == 2


@pytest.mark.parametrize(
    ("name", "most_scans"), [("row_validity", 3), ("intensity_outliers", 4)]
)
def test_scan_count_is_bounded_on_large_data(
    spark, sample_dir, as_if_large, monkeypatch, name, most_scans
):
    df = tables.declarations(spark, sample_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(
        tables, "declarations", lambda *_: df.mapInArrow(count_rows, df.schema)
    )
    all_queries()[name](spark, sample_dir).write.format("noop").mode("overwrite").save()
    assert rows_read.value <= most_scans * df.count()


def test_large_file_shuffles_only_records_spanning_split_boundaries(
    spark, tmp_path, settings
):
    settings({"spark.sql.adaptive.enabled": "false"})
    (tmp_path / "a.csv").write_text("a\n" + '1\n"two\nlines"\n' * 10)
    texts_df = CsvFiles(
        spark, [str(tmp_path)], whole_file_bytes=1, lines_per_piece=4
    ).texts()
    plan = texts_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ENSURE_REQUIREMENTS") == 1 and re.search(
        r"partial_collect_list\(struct\(chunk.*fragment", plan
    )


def test_unmatched_rows_bypass_large_lookup_join(spark, as_if_large):
    df = spark.range(20_000)
    lookup = Lookup.compute(
        df.filter("id % 20 = 0").withColumn("found", F.lit(True)), ["id"]
    )
    assert 1_000 <= lookup.candidates(df).count() < 1_500
    assert lookup.join_rare(df, "left").agg(F.count("*"), F.count("found")).first() == (
        20_000,
        1_000,
    )


def test_small_subset_of_large_lookup_is_broadcast(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    feature = F.when(F.col("id") < 5, "bin").otherwise("text").alias("feature")
    lookup = Lookup.compute(spark.range(1000).select(feature, "id"), ["feature", "id"])
    assert [lookup.part("feature", name).is_small for name in ("bin", "text")] == [
        True,
        False,
    ]


def test_shared_folder_setting_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={scratch.SHARED_FOLDER_SETTING: "hdfs:///scratch"}, sparkContext=context
    )
    assert scratch.get_shared_folder(configured_session).path == "hdfs:///scratch"


def test_config_defaults_are_scoped_and_do_not_override_explicit_values(spark):
    with unless_set(spark, {MAX_GROUP_ROWS: "5", "spark.sql.shuffle.partitions": "3"}):
        assert (get_max_group_rows(spark), get_shuffle_partitions(spark)) == (5, 8)
    assert (get_max_group_rows(spark), get_shuffle_partitions(spark)) == (100_000, 8)


def test_scratch_tables_use_shared_folder_and_scope_deletes_only_its_own(spark):
    def get_table_dir(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    unscoped_dir = get_table_dir(scratch.materialize(spark.range(3)))
    with scratch.scratch_scope(spark):
        scoped_dir = get_table_dir(scratch.materialize(spark.range(3)))
        assert scoped_dir.exists()
    assert unscoped_dir.exists() and not scoped_dir.exists()
    assert unscoped_dir.is_relative_to(
        scratch.get_shared_folder(spark).path.removeprefix("file:")
    )
