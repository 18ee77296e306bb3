"""Column names, keys and schemas of the tables shared between jobs."""

from collections.abc import Mapping

APPEARANCE_KEY = ("game_pk", "pitcher")
PITCH_ORDER_COLUMNS = ("at_bat_number", "pitch_number")
PITCH_KEY = (*APPEARANCE_KEY, *PITCH_ORDER_COLUMNS)
POSITION_COLUMN = "game_pitch_num"
ROW_KEY = (*APPEARANCE_KEY, POSITION_COLUMN)
YEAR_COLUMN = "game_year"
LABEL_COLUMN = "fatigue_label"
PROBABILITY_COLUMN = "fatigue_proba"

# The 41 retained tracking columns and their Spark types, in schema order.
PITCH_COLUMNS = {
    "game_pk": "bigint",
    "game_date": "date",
    "pitcher": "bigint",
    "player_name": "string",
    "batter": "bigint",
    "home_team": "string",
    "away_team": "string",
    "inning": "bigint",
    "inning_topbot": "string",
    "at_bat_number": "bigint",
    "pitch_number": "bigint",
    "pitch_type": "string",
    "pitch_name": "string",
    "release_speed": "double",
    "effective_speed": "double",
    "release_spin_rate": "double",
    "spin_axis": "double",
    "pfx_x": "double",
    "pfx_z": "double",
    "release_pos_x": "double",
    "release_pos_y": "double",
    "release_pos_z": "double",
    "release_extension": "double",
    "plate_x": "double",
    "plate_z": "double",
    "zone": "bigint",
    "description": "string",
    "type": "string",
    "events": "string",
    "launch_speed": "double",
    "launch_angle": "double",
    "hit_distance_sc": "double",
    "bb_type": "string",
    "barrel": "double",
    "estimated_woba_using_speedangle": "double",
    "estimated_ba_using_speedangle": "double",
    "balls": "bigint",
    "strikes": "bigint",
    "outs_when_up": "bigint",
    "home_score": "bigint",
    "away_score": "bigint",
}

# Pitch columns used to compute features and reports; the rest are pass-through columns.
USED_COLUMNS = (
    "game_pk",
    "game_date",
    "pitcher",
    "player_name",
    "at_bat_number",
    "pitch_number",
    "pitch_type",
    "release_speed",
    "effective_speed",
    "release_spin_rate",
    "pfx_x",
    "pfx_z",
    "release_pos_x",
    "release_pos_z",
    "release_extension",
    "plate_x",
    "plate_z",
    "type",
    "launch_speed",
    "launch_angle",
    "bb_type",
    "barrel",
    "estimated_woba_using_speedangle",
)

# Pitch columns that the upstream source may revise after delivery.
REVISABLE_COLUMNS = (
    "pitch_type",
    "launch_speed",
    "barrel",
    "estimated_woba_using_speedangle",
)

FEED_COLUMNS = {
    **{name: PITCH_COLUMNS[name] for name in USED_COLUMNS},
    "thrown_at": "timestamp_ntz",
    "received_at": "timestamp_ntz",
}
REVISION_COLUMNS = {
    "revision_id": "bigint",
    "revised_at": "timestamp_ntz",
    **{name: PITCH_COLUMNS[name] for name in (*PITCH_KEY, *REVISABLE_COLUMNS)},
}
LINE_COLUMNS = {"line_id": "bigint", "file_id": "bigint", "line": "string"}
SCORE_COLUMNS = {
    "model": "string",
    "holdout": "string",
    "game_pk": "bigint",
    "pitcher": "bigint",
    POSITION_COLUMN: "int",
    "game_date": "date",
    "score": "double",
    "label": "int",
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def pitch_columns_of_type(dtype: str) -> list[str]:
    """Return the pitch columns of the given Spark type, in schema order."""
    return [name for name, column_type in PITCH_COLUMNS.items() if column_type == dtype]
