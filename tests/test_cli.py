"""Tests for the CLI, run in the shared test SparkSession."""

from __future__ import annotations

import json
import os
from pathlib import Path

import pytest

from roadbeat import cli
from roadbeat.plans.catalog import all_plans
from roadbeat.sources import schemas
from tests.rows import (
    append_parquet_file,
    make_reading,
    make_record,
    make_response,
    make_segment,
)


@pytest.fixture
def run(spark, path):
    """Return a CLI runner that expands ``@name`` to a path in the test's temporary directory."""
    return lambda line: cli.main(
        [path(arg[1:]) if arg.startswith("@") else arg for arg in line.split()]
    )


def test_all_commands_and_plans_are_documented():
    assert all(handler.__doc__ for handler, _ in cli.COMMANDS.values())
    assert all(plan.__doc__ for plan in all_plans().values())
    assert all(name in cli.build_parser().format_help() for name in cli.COMMANDS)


def test_check_exits_nonzero_on_failed_response_and_quarantines_it_once(
    spark, run, path
):
    append_parquet_file(path("responses"), schemas.RESPONSES, [make_response(1)])
    assert run("check --responses @responses --quarantine @failed") == 0
    append_parquet_file(
        path("responses"), schemas.RESPONSES, [make_response(2, status_code=503)]
    )
    assert [
        run("check --responses @responses --quarantine @failed") for _ in range(2)
    ] == [1, 1]
    assert spark.read.parquet(path("failed")).count() == 1


def test_checkpoint_is_required_except_for_console_sink(run, path):
    append_parquet_file(path("log"), schemas.RECORDS, [make_record(1)])
    assert run("clean --log @log --backlog") == 0
    with pytest.raises(SystemExit):
        run("clean --log @log --sink @output --backlog")


def test_strict_publish_logs_error_and_exits_nonzero_on_invalid_body(run, path, caplog):
    append_parquet_file(
        path("responses"), schemas.RESPONSES, [make_response(1, body="<html>")]
    )
    assert (
        run("publish --responses @responses --log @log --quarantine @failed --strict")
        == 1
    )
    assert "1 responses have no valid body" in caplog.text


@pytest.mark.parametrize(
    "line",
    [
        *(
            f"{job} --log @log --sink @output"
            for job in ("ingest", "deduplicate", "quarantine", "sliding", "sessions")
        ),
        "clean --log @log --sink @output --start earliest",
        "districts --log @log --segments @segments --sink @output",
        "deviations --log @log --readings @readings --sink @output",
        "trailing --log @log --output @output",
        "alerts --readings @readings --output @output",
        "spillbacks --readings @readings --segments @segments --output @output",
    ],
    ids=lambda line: line.split()[0],
)
def test_streaming_commands_write_rows(spark, run, path, line):
    append_parquet_file(
        path("log"),
        schemas.RECORDS,
        [make_record(1, 0), make_record(2, 90), make_record(3, 90, msg_value=None)],
    )
    append_parquet_file(
        path("segments"),
        schemas.SEGMENTS,
        [make_segment(1, 1, 2, point="ahead"), make_segment(2, 0, 1, point="behind")],
    )
    polls = [(0, "ahead"), (5, "behind"), (90, "ahead")]
    append_parquet_file(
        path("readings"),
        schemas.READINGS,
        [
            make_reading(minute, minute, point=point, current_speed=5.0)
            for minute, point in polls
        ],
    )
    assert run(f"{line} --checkpoint @checkpoint --backlog") == 0
    assert spark.read.parquet(path("output")).count() > 0


def test_end_to_end_responses_to_feature_rollups(spark, run, path):
    append_parquet_file(
        path("responses"),
        schemas.RESPONSES,
        [make_response(index, 5 * index) for index in range(9)],
    )
    run(
        "publish-stream --responses @responses --log @log --topic speeds --quarantine @bad --checkpoint @a --backlog"
    )
    run(
        "features --log @log --topic speeds --sink @features --checkpoint @b --lateness 0 --backlog"
    )
    run("compact --features @features --output @compacted")
    run("roll-up --features @compacted --output @rollups")
    assert spark.read.parquet(path("rollups/grain=day")).select(
        "window_rows", "readings"
    ).collect() == [(4, 8)]


def test_end_to_end_readings_to_predictions(spark, run, path):
    append_parquet_file(
        path("readings"),
        schemas.READINGS,
        [make_reading(index, index) for index in range(5)],
    )
    Path(path("settings.json")).write_text(json.dumps({"trees": 1}) + "\n")
    run("training-table --readings @readings --output @training")
    run("train --training @training --model @model --settings @settings.json")
    run(
        "predict --model @model --training @training --sink @predictions --checkpoint @a --backlog"
    )
    run("replay --readings @readings --log @log")
    run(
        "score-messages --model @model --log @log --output @live --checkpoint @b --backlog --finish"
    )
    run("live-features --log @log --output @inputs --checkpoint @c --backlog --finish")
    for _ in range(2):
        run(
            "score-folder --model @model --inputs @inputs --sink @followed --checkpoint @d --backlog"
        )
    for output in ("predictions", "live", "followed"):
        assert [
            row.prediction
            for row in spark.read.parquet(path(output)).dropna().collect()
        ] == [60.0] * 4


def test_runs_plan_by_name(run, small_dir, path):
    assert run(f"run audits.field_quality --tables {small_dir} --sink @report") == 0
    assert os.listdir(path("report"))


def test_plan_accepts_only_supported_date_options(spark, run, small_dir, path):
    run(
        f"run models.indexed_road_classes --tables {small_dir} --sink @report --split 2001-01-01"
    )
    assert not any(row.is_known for row in spark.read.parquet(path("report")).collect())
    with pytest.raises(SystemExit):
        run(f"run audits.field_quality --tables {small_dir} --split 2001-01-01")
