"""Tests for row ordering after declarations are joined to their site baselines."""

from __future__ import annotations

from itertools import groupby

from tests.builders import DAY_1, DAY_2, DAY_3, make_distinct_declarations, table
from wattledger.models.anomalies import anomaly_scores
from wattledger.schema import SITE


def test_daily_snapshots_of_a_declaration_are_contiguous_in_scored_output(spark):
    rows = [
        row
        for day in (DAY_1, DAY_2, DAY_3)
        for row in make_distinct_declarations(40, day=day)
    ]
    sites = [row[SITE] for row in anomaly_scores(table(spark, rows)).collect()]
    assert sorted((site, len(list(group))) for site, group in groupby(sites)) == [
        (site, 3) for site in range(40)
    ]
