"""Small edge-case input tables. All data is synthetic, and the malformed payloads are intentional.

Timestamps use coarse increments, so ties and gaps of exactly 5 seconds, 10 minutes or 30 minutes are common. The
data is skewed: one point has a third of the readings, and one row has many duplicates.
"""

from __future__ import annotations

import json
import math
from datetime import datetime, timedelta
from random import Random

from roadbeat.sources import tables
from tests.rows import (
    DEFAULT_FIELDS,
    utc_time,
    append_parquet_file,
    make_payload_fields,
    make_reading,
    make_segment,
)

HOUR, DAY = 60, 24 * 60
NUM_JUNCTIONS = 30

_EDGE_CASE_POINTS = [
    *(
        None,
        "",
        "  ",
        "UNKNOWN",
        "n/a",
        'dépôt "7"',
        "30.07,-44.905",
        "-0.001,0",
        "30.1,-44.9\n",
        "\t30.1,-44.9",
    ),
    *(
        "90.01,0",
        "0,180.5",
        "1e1,2",
        "3.,4",
        "89.9995,179",
        "10.0,-179.9995",
        "030.0001,-044.0002",
        "30.0011,-44.0042",
    ),
]
_EDGE_CASE_VALUES = {
    "point": _EDGE_CASE_POINTS,
    "current_speed": [None, math.nan, math.inf, -math.inf, -1.0, 0.0, 255.0],
    "free_flow_speed": [None, math.nan, math.inf, 0.0, -1.0, 60.0],
    "current_travel_time": [None, 0, -1, -(2**31), 2**31 - 1],
    "free_flow_travel_time": [None, 0, -1, 45],
    "confidence": [None, math.nan, math.inf, -0.1, 0.0, 1.0, 95.0],
    "road_closure": [None, True],
    "frc": [None, "", " frc3 ", "FRC3\t", "ürban", "Ａ", "\U0001f697"],
}
_MALFORMED_JSON = [
    *(
        None,
        "",
        " ",
        "{}",
        "[]",
        "42",
        "null",
        "<html>",
        '{"point":"a"',
        '{"point":"a"} x',
        "{'point':'a'}",
    ),
    *(
        '{"freeFlowSpeed":NaN}',
        '{"freeFlowSpeed":5,}',
        '[{"freeFlowSpeed":5}]',
        '{"x":1,"y":[],"x":"two"}',
    ),
    *(
        '{"flowSegmentData":"none"}',
        '{"flowSegmentData":[{"currentSpeed":5}]}',
        ' {"p\\u006fint" : "a"} ',
    ),
]
_MISTYPED_FIELDS = {
    "currentSpeed": "55",
    "currentTravelTime": 2.0,
    "freeFlowTravelTime": 3_000_000_000,
    "roadClosure": "true",
}
_MISTYPED_FIELDS |= {
    "confidence": {"score": 1},
    "frc": 3,
    "CurrentSpeed": 1,
    "unit": None,
}


def write_edge_case_tables(output_dir: str, seed: int = 7) -> None:
    rng = Random(seed)
    segments = _generate_segments(rng)
    polled_points = [row["point"] for row in segments[:12]]
    hubs = {0: True, 7: True, 8: None}
    rows_by_table = {
        tables.JUNCTIONS: [
            {"junction_id": junction_id, "is_hub": hubs.get(junction_id, False)}
            for junction_id in range(NUM_JUNCTIONS)
        ],
        tables.SEGMENTS: segments,
        tables.READINGS: _with_duplicates(
            rng, _generate_polls(rng, polled_points, days=(0, 1, 4, 5, 7, 9, 10, 12))
        ),
        tables.MESSAGES: _with_duplicates(
            rng,
            _generate_records(
                rng, _generate_polls(rng, polled_points, days=(14, 15, 16))
            ),
        ),
        tables.RESPONSES: _with_duplicates(
            rng,
            _generate_responses(rng, _generate_polls(rng, polled_points, days=(17,))),
        ),
        tables.ROUTES: _generate_routes(rng),
        tables.LEGS: _generate_legs(rng),
    }
    for route_id in range(1000, 1030):
        walk = _random_walk(rng, segments)
        endpoints = {
            "origin_junction": walk[0]["from_junction"],
            "destination_junction": walk[-1]["to_junction"],
        }
        rows_by_table[tables.ROUTES].append({"route_id": route_id, **endpoints})
        rows_by_table[tables.LEGS] += [
            {"route_id": route_id, "leg_no": 3000 * index, **leg}
            for index, leg in enumerate(walk)
        ]
    # Use a separate RNG so that changing these rows does not affect the other tables.
    rows_by_table[tables.INCIDENTS] = _with_duplicates(
        Random(seed), _generate_incidents(Random(seed))
    )
    for table, rows in rows_by_table.items():
        rng.shuffle(rows)
        for part in range(3):
            append_parquet_file(table.path(output_dir), table.schema, rows[part::3])
    append_parquet_file(
        tables.LEGS.path(output_dir),
        tables.LEGS.schema,
        _generate_overlapping_legs(Random(seed)),
    )


def _generate_segments(rng: Random) -> list[dict]:
    cycle_edges = [(index, (index + 1) % 6) for index in range(6)]
    corner_case_edges = [
        (1, 0),
        (2, 2),
        (0, 1),
        (3, 20),
        (20, 21),
        (21, 20),
        (4, 22),
        (22, 23),
        (23, 24),
        (24, 22),
        (24, 25),
    ]
    peripheral_edges = [(26, 27), (27, 26), (5, 99), (99, 28)]
    random_edges = [(rng.randrange(20), rng.randrange(20)) for _ in range(26)]
    rows = [
        make_segment(
            100 + index,
            *edge,
            road_name=rng.choice([None, "Long Way", "Émile Road"]),
            district=rng.choice([None, "North", "south ", "ALL", "UNKNOWN"]),
            road_class=rng.choice([None, "FRC1", "ALL"]),
            length_m=rng.choice([None, 0, -5, 100, 250, 2**31 - 1]),
            base_seconds=rng.choice([None, 0, *[30, 30, 60, 90] * 4]),
        )
        for index, edge in enumerate(
            cycle_edges
            + corner_case_edges
            + peripheral_edges
            + random_edges
            + [edge[::-1] for edge in random_edges[:8]]
        )
    ]
    rows[-1]["point"], rows[-2]["point"], rows[-3]["point"] = (
        "89.9995,-1",
        "10.0,179.9995",
        "nowhere",
    )
    return rows


def _generate_polls(
    rng: Random, points: list[str], days: tuple[int, ...]
) -> list[dict]:
    rows = []
    skewed_points = points + points[:1] * (len(points) // 2)
    for day in days:
        for point in skewed_points:
            minute = day * DAY + rng.choice(
                [7 * HOUR, 7 * HOUR, 7 * HOUR, 17 * HOUR, 23.5 * HOUR]
            )
            is_stuck = rng.random() < 0.15
            state = {"point": point, "free_flow_speed": 50.0}
            for poll in range(30):
                minute += rng.choices(
                    [0, 5 / 60, 0.5, 2.5, 5, 10, 30, 70], [3, 3, 6, 20, 14, 3, 0.5, 0.5]
                )[0]
                if poll == 0 or (not is_stuck and rng.random() < 0.5):
                    state["current_speed"] = rng.choice(
                        [5.0, 14.5, 15.0, 24.75, 30.0, 44.0, 45.0, 46.0, 50.0]
                    )
                    state["current_travel_time"] = rng.choice([30, 60, 61, 150, 300])
                    state["road_closure"] = point in points[3::3] and rng.random() < 0.1
                edge_cases = {
                    name: rng.choice(values)
                    for name, values in _EDGE_CASE_VALUES.items()
                    if rng.random() < 0.025
                }
                row = make_reading(
                    rng.getrandbits(40), minute, **{**state, **edge_cases}
                )
                row["point"] = row["point"] and row["point"] + rng.choice(
                    ["", "", "", " "]
                )
                minutes_late = rng.choices(
                    [0, 10, 45, DAY, 6 * DAY, -20], [80, 6, 6, 6, 1, 1]
                )[0]
                row["landed_at"] += timedelta(minutes=minutes_late)
                rows.append({**row, "event_time": None} if rng.random() < 0.01 else row)
    return rows


def _members(rng: Random, row: dict) -> dict:
    json_fields = {
        name: (
            json.dumps(value)
            if isinstance(value, float) and not math.isfinite(value)
            else value
        )
        for name, value in make_payload_fields(
            **{name: row[name] for name in DEFAULT_FIELDS}
        ).items()
    }
    return json_fields | {
        name: value for name, value in _MISTYPED_FIELDS.items() if rng.random() < 0.01
    }


def _generate_records(rng: Random, polls: list[dict]) -> list[dict]:
    rows, last_offsets = [], {}
    for row in polls:
        text = (
            rng.choice(_MALFORMED_JSON)
            if rng.random() < 0.06
            else json.dumps(_members(rng, row))
        )
        payload = None if text is None else text.encode()
        topic_partition = (
            rng.choices(["road_flow", "other"], [9, 1])[0],
            rng.randrange(2),
        )
        last_offsets[topic_partition] = (
            last_offsets.get(topic_partition, 0)
            + rng.choices([1, 2, 3_000_000], [100, 4, 0.5])[0]
        )
        rows.append(
            {
                "msg_key": (
                    None
                    if row["point"] is None or rng.random() < 0.03
                    else row["point"].encode()
                ),
                "msg_value": b'{"point":"\xff"}' if rng.random() < 0.005 else payload,
                "topic": topic_partition[0],
                "partition_id": topic_partition[1],
                "msg_offset": last_offsets[topic_partition],
                "event_time": row["event_time"] or row["landed_at"],
                "landed_at": row["landed_at"],
            }
        )
    return rows


def _generate_responses(rng: Random, polls: list[dict]) -> list[dict]:
    def make_body(row: dict) -> str | None:
        valid_json = json.dumps({"flowSegmentData": _members(rng, row)})
        return rng.choice(_MALFORMED_JSON) if rng.random() < 0.2 else valid_json

    return [
        {
            "response_id": row["reading_id"],
            "point": row["point"] or "",
            "status_code": rng.choices([200, 429, 500, None], [85, 5, 5, 5])[0],
            "body": make_body(row),
            "fetched_at": row["event_time"] or row["landed_at"],
        }
        for row in polls
    ]


def _generate_routes(rng: Random) -> list[dict]:
    def sample_departure_time() -> datetime:
        return utc_time(rng.choice([0, DAY]) + 7 * HOUR + 2.5 * rng.randrange(70))

    junction_ids = [*range(NUM_JUNCTIONS), *[0] * 10, 99]
    return [
        {
            "route_id": route_id,
            "origin_junction": rng.choice(junction_ids),
            "destination_junction": rng.choice(junction_ids),
            "depart_at": None if route_id % 20 == 3 else sample_departure_time(),
        }
        for route_id in range(120)
    ] + [{"route_id": 500, "origin_junction": 99, "destination_junction": 99}]


def _generate_legs(rng: Random) -> list[dict]:
    segment_ids = [*range(100, 116)] * 4 + [None, 999]
    return [
        {"route_id": route_id, "leg_no": leg_no, "segment_id": rng.choice(segment_ids)}
        for route_id in range(2, 124)
        for leg_no in rng.sample([*range(1, 12), 5000, 9000], rng.randrange(7))
    ]


def _generate_overlapping_legs(rng: Random) -> list[dict]:
    """Generate legs for routes missing from the routes table, using few segments so subpaths overlap and repeat."""
    return [
        {
            "route_id": route_id,
            "leg_no": leg_no,
            "segment_id": rng.choice([*[100, 101] * 6, 999, None]),
        }
        for route_id in range(2000, 2040)
        for leg_no in range(1, 14)
        if rng.random() < 0.95
    ]


def _generate_incidents(rng: Random) -> list[dict]:
    rows = []
    for incident_id in range(250):
        start = (
            rng.choice([0, 1, 4, 5, 7, 9, 10, 12]) * DAY
            + 7 * HOUR
            + 2.5 * rng.randrange(70)
        )
        duration = rng.choices(
            [None, -5, 0, 2.5, 20, 90, 70 * 365 * DAY], [3, 3, 3, 20, 40, 20, 2]
        )[0]
        segment_id = rng.choice([*range(100, 115), None, 999])
        timestamps = {
            "started_at": utc_time(start),
            "cleared_at": None if duration is None else utc_time(start + duration),
        }
        rows.append(
            {
                "incident_id": incident_id,
                "segment_id": segment_id,
                **timestamps,
                "kind": rng.choice([None, " CRASH"]),
            }
        )
    return rows


def _random_walk(rng: Random, segments: list[dict]) -> list[dict]:
    """Return a connected sequence of segments, unlike the independently sampled legs of the other routes."""
    walk = [rng.choice(segments)]
    while len(walk) < 4 and (
        successors := [
            row for row in segments if row["from_junction"] == walk[-1]["to_junction"]
        ]
    ):
        walk.append(rng.choice(successors))
    return walk


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    return rows + rng.sample(rows, len(rows) // 20) + rows[5:6] * 200
