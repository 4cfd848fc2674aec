"""Tests for matching readings to incident intervals, on points with few and with many incidents."""

from __future__ import annotations

from roadbeat.plans import incidents
from roadbeat.sources import tables
from tests.comparison import assert_matches_sql
from tests.rows import utc_time, append_parquet_file, make_reading, make_segment


def write_tables(data_dir: str, incidents_by_point: dict[str, int]) -> int:
    """Write 600 readings (10% duplicated) and overlapping incidents per point. Return the distinct reading count."""
    readings, incident_rows = [], []
    for segment_id, (point, count) in enumerate(incidents_by_point.items()):
        for minute in range(600):
            measures = {
                "current_travel_time": 60 + minute % 17,
                "current_speed": minute * 7.0 % 100,
            }
            readings.append(
                make_reading(
                    1000 * segment_id + minute, minute, point=point, **measures
                )
            )
        incident_rows += [
            (
                1000 * segment_id + i,
                segment_id,
                utc_time(i * 2),
                utc_time(i * 2 + 1 + i % 4),
            )
            for i in range(count)
        ]
    segments = [
        make_segment(segment_id, 0, 1, point=point)
        for segment_id, point in enumerate(incidents_by_point)
    ]
    rows_by_table = {
        tables.READINGS: readings + readings[::10],
        tables.INCIDENTS: incident_rows + incident_rows[:1],
        tables.SEGMENTS: segments,
    }
    for table in tables.ALL:
        append_parquet_file(
            table.path(data_dir), table.schema, rows_by_table.get(table, [])
        )
    return len(readings)


def test_impact_stages_each_reading_once(spark, path, staged):
    num_readings = write_tables(path("tables"), {"calm": 6})
    assert_matches_sql(
        incidents.impact(spark, path("tables")), path("tables"), incidents.IMPACT_SQL
    )
    assert sum(staged) < 1.1 * num_readings


def test_results_match_sql_with_skewed_incident_counts(spark, path):
    write_tables(path("tables"), {"calm": 6, "crowded": 280})
    assert_matches_sql(
        incidents.impact(spark, path("tables")), path("tables"), incidents.IMPACT_SQL
    )
    assert_matches_sql(
        incidents.alert_scorecard(spark, path("tables")),
        path("tables"),
        incidents.ALERT_SCORECARD_SQL,
    )
