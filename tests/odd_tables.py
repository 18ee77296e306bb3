"""A full set of small input tables with many edge cases. All data is synthetic."""

import csv
import io
import math
from collections.abc import Mapping
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from moundwatch.schema import PITCH_COLUMNS, PITCH_KEY

# Not exactly representable as a double, so any intermediate float cast shows up as lost precision.
HUGE_ID = 2**60 + 1

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "float": pa.float32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def _parse_ddl(ddl: str) -> dict[str, str]:
    return dict(column.split() for column in ddl.split(","))


def _maybe_missing(
    rng: Random, value: float, missing_rate: float = 0.12
) -> float | None:
    return rng.choice([None, math.nan]) if rng.random() < missing_rate else value


def _pitches(rng: Random) -> list[dict]:
    """Generate appearances around each length threshold; the last two lack tracking data and a pitcher, respectively."""
    lengths = [1, 14, 15, 20, 21, 39, 40, 64, 90, 55, 48, 45, 44, 6]
    days = [date(2024, 6, 1)] * 8 + [
        date(2024, 12, 31),
        date(2023, 6, 1),
        date(2022, 7, 1),
        date(2018, 4, 1),
    ]
    pitches = []
    for index, length in enumerate(lengths):
        for n in range(length):
            is_batted = rng.random() < 0.4
            measurements = {
                "release_speed": round(rng.gauss(94 - 0.07 * n, 1.0), 1),
                "effective_speed": round(rng.gauss(93, 2), 1),
                "release_spin_rate": float(rng.randint(2000, 2500)),
                "plate_x": rng.choice([-0.83, 0.83, 0.84, 0.1]),
                "plate_z": rng.choice([1.5, 3.5, 1.49, 2.2]),
                "launch_speed": (
                    rng.choice([80.0, 94.9, 95.0, 98.0]) if is_batted else None
                ),
                "launch_angle": (
                    rng.choice([25.0, 26.0, 30.0, 31.0]) if is_batted else None
                ),
                "estimated_woba_using_speedangle": (
                    round(rng.random(), 3) if is_batted else None
                ),
                "barrel": 1.0 if index % 2 and n == length - 1 else None,
            }
            for name in (
                "pfx_x",
                "pfx_z",
                "release_pos_x",
                "release_pos_z",
                "release_extension",
            ):
                measurements[name] = round(rng.gauss(0, 1), 2)
            pitch = {
                "game_pk": HUGE_ID + index,
                "game_date": days[index % len(days)]
                + timedelta(days=n >= 45 and index == 8),
                "pitcher": None if index == 13 else index % 3,
                "player_name": (
                    None if n == 0 and index % 2 else f' Madeup, "Ace" {index} '
                ),
                "at_bat_number": 3 * (n // 4) + 1,
                "pitch_number": 2 * (n % 4) + 1,
                "pitch_type": rng.choice(
                    ["FF", "FF", "SI", "FC", "SL", "ff", "FF ", None]
                ),
                "type": rng.choice(["S", "B", "X", "s", None]),
                "bb_type": (
                    rng.choice(["line_drive", "Line_Drive", "popup"])
                    if is_batted
                    else None
                ),
            }
            missing_rate = 1.0 if index == 12 else 0.12
            pitches.append(
                pitch
                | {
                    name: _maybe_missing(rng, value, missing_rate)
                    for name, value in measurements.items()
                }
            )
    return pitches


def _make_feed(rng: Random, pitches: list[dict]) -> list[dict]:
    """Generate a feed spanning a DST gap, with arrivals that are early, tied, at the lateness limit or days late."""
    feed = []
    for index, pitch in enumerate(pitches):
        thrown_at = datetime(2025, 3, 9, 1, 30) + timedelta(seconds=20 * index)
        delay = rng.choice([-1.5, 0, 0, 20, 40, 60, 60.000001, 900, 3 * 86400])
        feed.append(
            pitch
            | {
                "thrown_at": thrown_at,
                "received_at": thrown_at + timedelta(seconds=delay),
            }
        )
    return feed + feed[::7]


def _make_revisions(rng: Random, pitches: list[dict]) -> list[dict]:
    targets = rng.sample([pitch for pitch in pitches if pitch["pitcher"] in (1, 2)], 14)
    targets.append(dict.fromkeys(PITCH_KEY, 404))
    return [
        {name: target[name] for name in PITCH_KEY}
        | {
            "revision_id": revision_id,
            "revised_at": datetime(2025, 11, rng.randint(1, 3)),
            "pitch_type": rng.choice([None, "FF", "CU"]),
            "launch_speed": rng.choice([None, math.nan, 70.0, 104.0]),
            "barrel": rng.choice([None, None, 1.0]),
        }
        for revision_id, target in enumerate(rng.sample(targets * 3, 3 * len(targets)))
    ]


def _make_extracts(rng: Random, pitches: list[dict]) -> tuple[list[tuple], list[tuple]]:
    """Generate two CSV extracts per year with different headers; each non-empty file ends with malformed lines."""
    headers = [
        [*PITCH_COLUMNS],
        [
            "note",
            "Barrel",
            *(name for name in reversed(PITCH_COLUMNS) if name != "barrel"),
        ],
    ]
    files, lines = [], [(999, "a line of an unknown file")]
    for fetch_index, header in enumerate(headers):
        for year in (2018, 2020, 2022, 2023, 2024):
            file_id, start = len(files), date(year, 5, 2)
            fetched_at = datetime(2025, 11, 1 + fetch_index)
            files.append(
                (
                    file_id,
                    f"{file_id}.csv",
                    year,
                    start,
                    start + timedelta(29),
                    fetched_at,
                    ",".join(header),
                )
            )
            sampled = [
                pitch
                for pitch in pitches
                if pitch["game_date"].year == year and rng.random() < 0.8
            ]
            csv_lines = [
                _to_csv_line(
                    header, _apply_schema_drift(rng, pitch) if fetch_index else pitch
                )
                for pitch in sampled + sampled[:2]
            ]
            if csv_lines:
                csv_lines += [
                    None,
                    "",
                    ",".join(header),
                    csv_lines[0] + ",0",
                    csv_lines[0] + ',"',
                    csv_lines[0][:40],
                ]
                csv_lines += [
                    _to_csv_line(header, sampled[0] | invalid)
                    for invalid in ({"game_date": "2024-02-30"}, {"game_pk": "1.5"})
                ]
            lines += [(file_id, text) for text in csv_lines]
    return files, [(line_id, *line) for line_id, line in enumerate(lines)]


def _apply_schema_drift(rng: Random, pitch: dict) -> dict:
    return pitch | {
        "note": 'made up, with "quotes", ' * rng.choice([0, 1, 400]),
        "game_pk": f" {pitch['game_pk']}.0 ",
        "game_date": f"{pitch['game_date']} 00:00:00",
        "release_speed": rng.choice(
            [pitch["release_speed"], " 91.5 ", "NA", "inf", "1e999", "--"]
        ),
    }


def _to_csv_line(header: list[str], values: Mapping) -> str:
    line = io.StringIO()
    csv.writer(line, lineterminator="").writerow([values.get(name) for name in header])
    return line.getvalue()


def _make_requests() -> list[tuple]:
    known_keys = [(HUGE_ID + index, index % 3) for index in (0, 7, 7, 8, 12)]
    requests = [
        (*key, model) for key in known_keys for model in (None, "logistic", "forest")
    ]
    requests += [
        (*known_keys[1], "Forest"),
        (None, 1, None),
        (HUGE_ID + 13, None, "boosted"),
        (404, 1, "boosted"),
    ]
    return [(request_id, *request) for request_id, request in enumerate(requests)]


def _make_scores(rng: Random) -> list[tuple]:
    """Generate model scores covering ties, single-class labels, and missing validation or test rows."""
    models = {
        "smooth": (["validation", "test", "Test"], [0, 0, 1, None], rng.random),
        'tied, "old" ': (
            ["validation", "test"],
            [0, 0, 1],
            lambda: rng.choice([0.0, 0.3, 0.5, 0.7, 1.0]),
        ),
        "never_tired": (["validation", "test"], [0], rng.random),
        "always_tired": (["test"], [1], rng.random),
        "untested": (["validation"], [0, 1], rng.random),
        "unlabelled": (["test"], [None], rng.random),
    }
    return [
        (
            model,
            rng.choice(holdouts),
            game,
            game % 2,
            n,
            day,
            _maybe_missing(rng, sample_score()),
            rng.choice(labels),
        )
        for model, (holdouts, labels, sample_score) in models.items()
        for game in range(4)
        for n in sorted(rng.sample(range(25, 55), 24 if game else 3))
        for day in [date(2023 + game // 3, 12, 31) + timedelta(days=n > 45)]
    ]


def _make_events(rng: Random) -> list[tuple]:
    timestamps = [None, *(datetime(2024, 1, day) for day in range(1, 20))]
    values = [None, math.nan, math.inf, 0.0, 1.25, 7.5, -3.0]
    users = [None, 1, 1, 1, 2]
    return [
        tuple(map(rng.choice, (range(3), timestamps, users, values)))
        for _ in range(150)
    ]


def _make_tree_nodes() -> list[tuple]:
    """Build trees with a missing child, a missing root, an unknown feature and a node below a leaf."""
    nodes = [
        (1, 1, "fb_velocity_decay", -0.7371),
        (1, 2, "roll_hc_rate", 0.4371),
        (1, 3, None, 0.1),
        (1, 4, None, 0.9),
        (1, 6, None, 0.6),
        (2, 2, None, 0.8),
        (3, 1, "retired", 0.0),
        (3, 2, "pitch_count", 40.0),
        (3, 3, None, 0.7),
        (3, 4, "roll_os_velocity_slope", 0.01371),
        (3, 5, None, 0.45),
        (3, 8, None, -0.35),
        (3, 9, None, 0.05),
    ]
    return [(model, *node) for model in ("forest", "boosted") for node in nodes] + [
        ("Boosted", 1, 1, None, 9.0)
    ]
