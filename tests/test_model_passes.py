"""Tests for column pruning in model fitting and pre-aggregation in error reports, using synthetic data."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from roadbeat.models import delay
from roadbeat.models.delay import INPUTS, LABEL, BoostingParams, DelayModel
from roadbeat.models.fitting import error_report
from roadbeat.sources.storage import stage
from tests.comparison import assert_same_rows
from tests.rows import make_df
from tests.test_physical_plans import get_final_plan


@pytest.mark.parametrize(("note", "complete"), [(1.0, 100), (None, 99), (math.nan, 99)])
def test_fit_prunes_non_feature_column_unless_it_has_missing_values(
    spark, configure, monkeypatch, note, complete
):
    def spy_laid_out(cells, original=delay.laid_out):
        calls.append(
            (
                cells.agg(F.sum(delay.WEIGHT)).first()[0],
                "note:double" in get_final_plan(cells),
            )
        )
        return original(cells)

    calls = []
    configure({"spark.sql.maxMetadataStringLength": "5000"})
    monkeypatch.setattr(delay, "laid_out", spy_laid_out)
    numeric_cols = {
        name: (F.col("id") % 5).cast("double")
        for name in (*INPUTS, LABEL)
        if name != "frc_index"
    }
    other_cols = {
        "frc": F.lit("FRC1"),
        "note": F.when(F.col("id") == 7, note).otherwise(1.0),
    }
    DelayModel.fit(
        stage(spark.range(100).withColumns(numeric_cols | other_cols), "training"),
        BoostingParams(trees=1, max_depth=1),
    )
    assert calls == [(complete, complete < 100)]


def test_error_report_aggregates_before_expanding_grouping_sets(spark):
    rows = [
        ("A", 1, 10, 13.0),
        ("A", 1, 10, 7.0),
        ("A", 2, 10, 16.0),
        ("B", 2, 10, None),
    ]
    scored = make_df(spark, "frc string, hour int, actual int, guess double", rows)
    report = error_report(scored, "actual", ["guess"], by=["frc", "hour"])
    assert "HashAggregate" in get_final_plan(report).split("Expand")[1]
    metrics = math.sqrt(18), 4.0
    by_class = [("A", None, 3, *metrics), ("B", None, 1, None, None)]
    by_hour = [(1, 2, 3.0, 3.0), (2, 2, 6.0, 6.0)]
    assert_same_rows(
        report,
        [(None, None, 4, *metrics), *by_class, *((None, *row) for row in by_hour)],
    )
    assert_same_rows(
        error_report(scored.limit(0), "actual", ["guess"]), [(0, None, None)]
    )
