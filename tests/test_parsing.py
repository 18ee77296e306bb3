"""Tests for parsing extract lines. All lines are synthetic, and many are deliberately malformed."""

import csv
import io
from datetime import date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from moundwatch.operators.lookups import literal_table
from moundwatch.schema import PITCH_COLUMNS
from moundwatch.sources.calendar import default_calendar, split_seasons_into_chunks
from moundwatch.sources.parsing import conform_pitches, build_file_layouts, parse_lines

HEADER = "player_name,game_pk,game_date,at_bat_number,pitch_number,batter,release_speed,events"
TEXT = st.text(st.sampled_from("ab ,\"\\#\t'é\u2028😀"), max_size=6)


def parse(spark, lines: list[str | None]) -> list:
    files_df = literal_table(
        spark, [(1, 2024, HEADER)], "file_id bigint, season int, header string"
    )
    lines_df = literal_table(
        spark,
        [(n, 1, line) for n, line in enumerate(lines)],
        "line_id int, file_id int, line string",
    )
    return sorted(
        parse_lines(
            lines_df, build_file_layouts(files_df, default_calendar(spark))
        ).collect()
    )


def line(
    name: str = "",
    day: str = "2024-06-01",
    batter: str = "",
    speed: str = "",
    events: str = "",
) -> str:
    return f"{name},1,{day},1,1,{batter},{speed},{events}"


@given(
    st.lists(
        st.tuples(TEXT, TEXT, st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])),
        min_size=60,
        max_size=80,
    )
)
def test_text_round_trips_through_csv_quoting(spark, cases):
    lines = []
    for name, events, quoting in cases:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(
            [name, 1, "2024-06-01", 1, 1, 7, 9.5, events]
        )
        lines.append(buffer.getvalue())
    actual = [
        (row.reason, row.player_name, row.batter, row.release_speed, row.events)
        for row in parse(spark, lines)
    ]
    assert actual == [
        (None, name or None, 7, 9.5, events or None) for name, events, _ in cases
    ]


def test_rejected_lines_report_first_matching_reason(spark):
    expected_reasons = {
        line(events='"' + 'long "" note, ' * 20_000 + '"'): None,
        line(day="2024-03-20"): None,
        line(day="2024-09-29T23:59:59.5Z"): None,
        line(events='"' + "," * 25_000 + '"'): None,
        line() + "," * 25_000: "malformed",
        line() + ',"x"' * 25_000: "malformed",
        line(name='a"' + "," * 25_000 + '"'): "malformed",
        line(name='"a"b' + "," * 25_000 + '"'): "malformed",
        "," * 4096: "malformed",
        None: "malformed",
        "": "malformed",
        line()[:-1]: "malformed",
        line() + ",": "malformed",
        line(events='"cut'): "malformed",
        line(events='"cut""'): "malformed",
        line(events='whole,"'): "malformed",
        line(name='"cut', day="never"): "malformed",
        HEADER: "missing_key",
        line(day="2024-02-30"): "missing_key",
        line(day="2024-6-1"): "missing_key",
        line(day="2024"): "missing_key",
        line(day="2024-06-01 soon"): "missing_key",
        line(day="2024-03-19"): "out_of_season",
        line(day="2023-06-01"): "out_of_season",
    }
    rows = parse(spark, list(expected_reasons))
    assert [row.reason for row in rows] == list(expected_reasons.values())
    assert [row.line for row in rows] == [
        text if reason else None for text, reason in expected_reasons.items()
    ]


@pytest.mark.parametrize(
    ("argument", "column", "readable", "unreadable"),
    [
        (
            "batter",
            "batter",
            {
                "12": 12,
                " 12.0 ": 12,
                "-3": -3,
                '"8"': 8,
                "9007199254740993.0": 9007199254740993,
            },
            [
                "",
                " ",
                "12.5",
                "1.05.0",
                ".0",
                "1e3",
                "NA",
                "1 2",
                "99999999999999999999",
            ],
        ),
        (
            "speed",
            "release_speed",
            {"91": 91.0, " 91.5 ": 91.5, "-.5": -0.5, "9.": 9.0, "1e2": 100.0},
            [
                "",
                " ",
                "NA",
                "nan",
                "NaN",
                "-inf",
                "Infinity",
                "1e999",
                "--",
                "91f",
                "91d",
                "0x1p3",
                "9.1.2",
            ],
        ),
    ],
)
def test_numeric_fields_are_parsed_or_set_to_null(
    spark, argument, column, readable, unreadable
):
    expected = readable | dict.fromkeys(unreadable)
    rows = parse(spark, [line(**{argument: text}) for text in expected])
    assert [(row.reason, row[column]) for row in rows] == [
        (None, value) for value in expected.values()
    ]


def test_columnar_extracts_are_conformed_to_pitch_schema(spark, caplog):
    rows = [
        ("x", datetime(2024, 6, 1, 20), 12.0, " 5.0", 91),
        ("y", None, 12.5, "NA", None),
    ]
    schema = (
        "note string, game_date timestamp_ntz, pitcher double, batter string, pfx_x int"
    )
    pitches = conform_pitches(literal_table(spark, rows, schema))
    assert pitches.dtypes == list(PITCH_COLUMNS.items())
    values = [
        tuple(row)
        for row in pitches.select("game_date", "pitcher", "batter", "pfx_x").collect()
    ]
    assert values == [(date(2024, 6, 1), 12, 5, 91.0), (None, None, None, None)]
    assert "lacks these columns: game_pk, player_name" in caplog.text


def test_last_chunk_is_clipped_to_season_end(spark):
    chunks = (
        split_seasons_into_chunks(default_calendar(spark))
        .filter("season = 2020")
        .collect()
    )
    date_ranges = [
        f"{row.chunk_start:%m-%d}..{row.chunk_end:%m-%d}" for row in sorted(chunks)
    ]
    assert date_ranges == ["07-23..08-21", "08-22..09-20", "09-21..09-27"]
