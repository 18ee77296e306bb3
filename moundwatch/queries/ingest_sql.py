"""DuckDB SQL reference implementations of the ingest, audit and revision queries."""

from moundwatch.features.catalog import FEATURES
from moundwatch.queries.features_sql import (
    DISTINCT_PITCHES,
    cast_to_float_sql,
    feature_ctes,
    nan_to_null_sql,
)
from moundwatch.schema import PITCH_COLUMNS, REVISABLE_COLUMNS, pitch_columns_of_type

_COLUMNS = ", ".join(PITCH_COLUMNS)
_KEY = "game_pk, pitcher, at_bat_number, pitch_number"

_TYPED_FIELD = {
    "string": "{text}",
    "bigint": r"TRY_CAST(regexp_extract({text}, '^ *([+-]?\d+)(\.0+)? *$', 1) AS BIGINT)",
    "double": "CASE WHEN isfinite(TRY_CAST({text} AS DOUBLE)) THEN TRY_CAST({text} AS DOUBLE) END",
    "date": r"TRY_CAST(regexp_extract({text}, '^ *(\d\d\d\d-\d\d-\d\d)([ T]\d\d:\d\d.*)? *$', 1) AS DATE)",
}
_TYPED_COLUMNS = ",\n         ".join(
    _TYPED_FIELD[dtype].format(text=f"fields[list_position(names, '{name}')]")
    + f" AS {name}"
    for name, dtype in PITCH_COLUMNS.items()
)

# Splitting on quotes puts quoted text at even (1-based) indexes, so only commas at odd indexes are field delimiters.
PARSED_LINES = f"""
cut AS (
  SELECT line_id, file_id, line, season, start_date, end_date, string_split(header, ',') AS names,
         string_split(line, '"') AS pieces
  FROM extract_lines LEFT JOIN extract_files USING (file_id) LEFT JOIN seasons USING (season)),
split AS MATERIALIZED (
  SELECT *, list_transform(string_split(array_to_string(list_transform(pieces, lambda piece, i:
              CASE WHEN i % 2 = 0 THEN piece
                   WHEN piece = '' AND i > 1 AND i < len(pieces) THEN '"'
                   ELSE replace(piece, ',', chr(10)) END), ''), chr(10)), lambda field: nullif(field, '')) AS fields
  FROM cut),
typed AS MATERIALIZED (
  SELECT line_id, file_id, season, line, start_date, end_date,
         len(pieces) % 2 = 1 AND len(fields) = len(names) AS well_formed,
         {_TYPED_COLUMNS}
  FROM split),
checked AS (
  SELECT *, CASE WHEN well_formed IS NOT TRUE THEN 'malformed'
                 WHEN game_pk IS NULL OR game_date IS NULL OR at_bat_number IS NULL OR pitch_number IS NULL
                   THEN 'missing_key'
                 WHEN (game_date BETWEEN start_date AND end_date) IS NOT TRUE THEN 'out_of_season' END AS reason
  FROM typed),
accepted AS (SELECT line_id, file_id, season, {_COLUMNS} FROM checked WHERE reason IS NULL),
combined AS (
  SELECT * FROM accepted QUALIFY row_number() OVER (PARTITION BY {_KEY} ORDER BY season, file_id, line_id) = 1)"""

INGEST_SEASONS = f"WITH {PARSED_LINES} SELECT * FROM accepted"

COMBINE_SEASONS = f"WITH {PARSED_LINES} SELECT {_COLUMNS} FROM combined"

EXTRACT_REJECTS = f"WITH {PARSED_LINES} SELECT line_id, file_id, reason, line FROM checked WHERE reason IS NOT NULL"

FORCE_REFRESH_SEASONS = f"""WITH {PARSED_LINES}
SELECT season, file_id, line_id, {_COLUMNS} FROM accepted
WHERE season IN (2024, 2025) OR file_id IN (SELECT min(file_id) FROM extract_files GROUP BY season, chunk_start)
QUALIFY 1 = row_number() OVER (
  PARTITION BY season, {_KEY} ORDER BY CASE WHEN season IN (2024, 2025) THEN -file_id ELSE file_id END, line_id)"""

DUPLICATE_KEY_REPORT = f"""WITH {PARSED_LINES}
SELECT {_KEY}, count(*) AS n_copies, count(DISTINCT file_id) AS n_files, count(DISTINCT ({_COLUMNS})) AS n_versions,
       first(line_id ORDER BY season, file_id, line_id) AS kept_line_id
FROM accepted GROUP BY {_KEY} HAVING count(*) > 1"""

EXTRACT_COLUMN_AUDIT = f"""
SELECT file_id, season, CAST(len(list_intersect(wanted, names)) AS INT) AS n_kept,
       list_filter(wanted, lambda name: NOT list_contains(names, name)) AS missing_columns,
       list_filter(names, lambda name: NOT list_contains(wanted, name)) AS extra_columns,
       (SELECT count(*) FROM extract_lines l WHERE l.file_id = f.file_id) AS n_lines
FROM (SELECT *, string_split(header, ',') AS names, {list(PITCH_COLUMNS)} AS wanted FROM extract_files) f"""

_CHUNKS = """
WITH chunks AS (
  SELECT season, CAST(days // 30 + 1 AS INT) AS chunk_no, start_date + CAST(days AS INT) AS chunk_start,
         least(start_date + CAST(days + 29 AS INT), end_date) AS chunk_end
  FROM (SELECT *, unnest(generate_series(0, end_date - start_date, 30)) AS days FROM seasons))"""

DATE_CHUNKS = f"""{_CHUNKS}
SELECT season, chunk_no, chunk_start, chunk_end, count(game_pk) AS n_pitches, count(DISTINCT game_pk) AS n_games
FROM chunks LEFT JOIN ({DISTINCT_PITCHES}) ON game_date BETWEEN chunk_start AND chunk_end GROUP BY ALL"""

CHUNK_BACKFILL_PLAN = f"""{_CHUNKS}
SELECT season, chunk_start, chunk_end, count(DISTINCT file_id) AS n_files, count(line_id) AS n_lines,
       max(fetched_at) AS last_fetched_at,
       CASE WHEN count(file_id) = 0 THEN 'missing' WHEN count(line_id) = 0 THEN 'empty' ELSE 'landed' END AS status
FROM chunks LEFT JOIN extract_files USING (season, chunk_start, chunk_end) LEFT JOIN extract_lines USING (file_id)
GROUP BY ALL"""

SEASON_CALENDAR_JOIN = f"""
SELECT game_pk, game_date, (SELECT min(season) FROM seasons WHERE game_date BETWEEN start_date AND end_date) AS season,
       count(*) AS n_pitches
FROM ({DISTINCT_PITCHES}) GROUP BY game_pk, game_date"""

MISSING_VALUE_PROFILE = f"""
SELECT CAST(year(game_date) AS INT) AS game_year, column_name, count(*) AS n_rows, count(*) - count(value) AS n_missing,
       count(DISTINCT game_pk) - count(DISTINCT game_pk) FILTER (value IS NOT NULL) AS n_blank_games,
       min(value) AS min_value, max(value) AS max_value
FROM ({DISTINCT_PITCHES}) UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(pitch_columns_of_type("double"))}))
GROUP BY ALL"""

_LATEST_VALUES = ", ".join(
    f"first({name} ORDER BY revised_at DESC, revision_id DESC) FILTER ({name} IS NOT NULL) AS {name}"
    for name in REVISABLE_COLUMNS
)

CORRECTED_PITCHES = f"""
corrected AS (
  SELECT p.* REPLACE ({", ".join(f"coalesce(r.{name}, p.{name}) AS {name}" for name in REVISABLE_COLUMNS)}),
         coalesce(r.n_revisions, 0) AS n_revisions, r.last_revised_at
  FROM ({DISTINCT_PITCHES}) p
  LEFT JOIN (SELECT {_KEY}, {_LATEST_VALUES}, count(*) AS n_revisions, max(revised_at) AS last_revised_at
             FROM ({nan_to_null_sql("pitch_revisions", list(REVISABLE_COLUMNS[1:]))}) GROUP BY {_KEY}) r USING ({_KEY}))"""

APPLY_REVISIONS = (
    f"WITH {CORRECTED_PITCHES} SELECT {_COLUMNS}, n_revisions FROM corrected"
)

_MARKED_PITCHES = "SELECT *, max(n_revisions) OVER (PARTITION BY game_pk, pitcher) > 0 AS refreshed FROM corrected"

REFRESH_REVISED_FEATURES = f"""WITH {CORRECTED_PITCHES}, {feature_ctes(_MARKED_PITCHES)}
SELECT game_pk, pitcher, game_pitch_num, {cast_to_float_sql(FEATURES)}, fatigue_label, refreshed
FROM measured WHERE total_pitches >= 15 AND fatigue_label IS NOT NULL"""
