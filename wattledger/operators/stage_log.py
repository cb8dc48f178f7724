"""Run metrics derived from the task attempt log: durations, retries, failures and unfinished work."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.aggregates import sum_or_zero, sum_where, top_label
from wattledger.functions.columns import first_matching_label, concat_matching_labels
from wattledger.functions.dates import seconds_between
from wattledger.operators.run_dates import join_per_date
from wattledger.schema import RUN_DATE, STAGES
from wattledger.sources.scratch import in_bounded_tasks

TRY_KEY = ("task_id", "try_number")

# One initial attempt plus three retries per task.
MAX_TRIES = 4


def stage_metrics(
    log_df: DataFrame, verdicts_df: DataFrame, warn_threshold: float = 0.97
) -> DataFrame:
    """Return task, attempt and row counts, duration and ``alerts`` per run and stage.

    A task's row count comes from its last successful attempt. The alerts are ``unfinished``, ``no_rows`` and,
    for the validate stage, ``low_quality`` if the date's valid ratio in ``verdicts_df`` is below ``warn_threshold``.
    """
    tasks_df = (
        log_df.dropDuplicates(TRY_KEY)
        .groupBy(RUN_DATE, "stage", "task_id")
        .agg(
            F.count("*").alias("n_tries"),
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.bool_or(_succeeded()).alias("finished"),
            F.max_by("n_rows", F.when(_succeeded(), F.col("try_number"))).alias(
                "n_rows"
            ),
        )
    )
    stages_df = tasks_df.groupBy(RUN_DATE, "stage").agg(
        F.count("*").alias("n_tasks"),
        F.sum("n_tries").alias("n_tries"),
        _elapsed_seconds().cast("double").alias("duration_s"),
        sum_or_zero("n_rows").alias("n_rows"),
        F.bool_and("finished").alias("finished"),
    )
    alert_conditions = {
        "unfinished": ~F.col("finished"),
        "low_quality": (F.col("stage") == "validate")
        & (F.col("valid_ratio") < warn_threshold),
        "no_rows": F.col("n_rows") == 0,
    }
    with_ratio_df = join_per_date(
        in_bounded_tasks(stages_df, log_df),
        verdicts_df.select(RUN_DATE, "valid_ratio"),
        "left",
    )
    return with_ratio_df.withColumn(
        "alerts", concat_matching_labels(alert_conditions)
    ).drop("finished", "valid_ratio")


def run_durations(log_df: DataFrame) -> DataFrame:
    """Return each run's duration in whole seconds from first start to last end, or null if it cannot be determined."""
    return log_df.groupBy(RUN_DATE).agg(
        F.floor(_elapsed_seconds()).cast("bigint").alias("run_duration_s")
    )


def retry_stats(log_df: DataFrame) -> DataFrame:
    """Count retried, recovered and exhausted tasks per week and stage, with time lost to failures and the top error."""
    group_cols = ["week_start", "stage"]
    with_week_df = log_df.withColumn(
        "week_start", F.date_sub(RUN_DATE, F.weekday(RUN_DATE))
    )
    seconds = seconds_between(F.col("started_at"), F.col("ended_at"))
    tasks_df = (
        with_week_df.dropDuplicates(TRY_KEY)
        .groupBy(*group_cols, "task_id")
        .agg(
            F.max("try_number").alias("last_try"),
            F.max(F.when(_failed(), F.col("try_number"))).alias("last_failure"),
            F.bool_or(_succeeded()).alias("finished"),
            F.sum(F.when(_failed() & (seconds > 0), seconds)).alias("lost_seconds"),
        )
    )
    stats_df = tasks_df.groupBy(*group_cols).agg(
        F.count("*").alias("n_tasks"),
        F.count_if(F.col("last_try") > 1).alias("retried_tasks"),
        F.count_if(F.col("finished") & F.col("last_failure").isNotNull()).alias(
            "recovered_tasks"
        ),
        F.count_if(~F.col("finished") & (F.col("last_failure") >= MAX_TRIES)).alias(
            "exhausted_tasks"
        ),
        sum_or_zero("lost_seconds").cast("double").alias("lost_seconds"),
    )
    top_errors_df = (
        with_week_df.filter(_failed() & F.col("error_text").isNotNull())
        .groupBy(*group_cols, "error_text")
        .agg(F.count_distinct(*TRY_KEY).alias("n_tries"))
        .groupBy(*group_cols)
        .agg(top_label("error_text", "n_tries").alias("top_error"))
    )
    return in_bounded_tasks(stats_df.join(top_errors_df, group_cols, "left"), log_df)


def unfinished_runs(log_df: DataFrame, snapshots_df: DataFrame) -> DataFrame:
    """Return each logged or stored run date that has an unfinished stage, with the first one as ``resume_stage``.

    A stage is finished if it has tasks in the log and all of them have succeeded.
    """
    tasks_df = (
        log_df.groupBy(RUN_DATE, "stage", "task_id")
        .agg(F.bool_or(_succeeded()).alias("finished"))
        .unionByName(snapshots_df.select(RUN_DATE), allowMissingColumns=True)
    )
    unfinished_conditions = {
        stage: ~F.bool_and(
            F.when(F.col("stage") == stage, F.col("finished"))
        ).eqNullSafe(True)
        for stage in STAGES
    }
    runs_df = (
        tasks_df.groupBy(RUN_DATE)
        .agg(first_matching_label(unfinished_conditions).alias("resume_stage"))
        .dropna()
    )
    return in_bounded_tasks(runs_df, log_df)


def failure_windows(
    log_df: DataFrame, window_duration: str = "5 minutes", alert_threshold: float = 0.2
) -> DataFrame:
    """Count attempts, failures and rows per stage and tumbling window over the start time.

    ``alert`` is true when the failure rate exceeds ``alert_threshold``.
    """
    n_tries = F.count("*")
    n_failed = F.count_if(_failed())
    return (
        log_df.dropDuplicates(TRY_KEY)
        .groupBy(
            F.window("started_at", window_duration)["start"].alias("window_start"),
            "stage",
        )
        .agg(
            n_tries.alias("n_tries"),
            n_failed.alias("n_failed"),
            sum_where(_succeeded(), "n_rows").alias("n_rows"),
            (n_failed / n_tries > alert_threshold).alias("alert"),
        )
    )


def _succeeded() -> Column:
    return F.col("try_state") == "success"


def _failed() -> Column:
    return F.col("try_state") == "failed"


def _elapsed_seconds() -> Column:
    seconds = seconds_between(F.min("started_at"), F.max("ended_at"))
    return F.when(seconds >= 0, seconds)
