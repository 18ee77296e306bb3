"""DuckDB SQL reference implementations of the training data preparation queries."""

from moundwatch.features.catalog import FEATURES


def render_per_feature(template: str, separator: str = ", ") -> str:
    """Render `template` once per feature, substituting the feature name for `{0}`, and join the results."""
    return separator.join(template.format(name) for name in FEATURES)


ROW_KEY = "game_pk, pitcher, game_pitch_num"
BY_FEATURE = (
    f"UNPIVOT INCLUDE NULLS (value FOR feature IN ({render_per_feature('{0}')}))"
)


def imputed_feature_ctes(feature_table: str) -> str:
    """Return the `wide` (cast to double), `train` and `filled` (median-imputed) CTEs over a feature table."""
    return f"""
wide AS (
  SELECT * REPLACE ({render_per_feature("CASE WHEN NOT isnan({0}) THEN CAST({0} AS DOUBLE) END AS {0}")}),
         CAST(year(game_date) AS INT) AS game_year
  FROM {feature_table}),
train AS (SELECT * FROM wide WHERE game_year BETWEEN 2019 AND 2023),
filled AS (
  SELECT * REPLACE ({render_per_feature("coalesce({0}, median({0}) FILTER (game_year <= 2023) OVER (), 0) AS {0}")})
  FROM wide WHERE game_year BETWEEN 2019 AND 2025)"""


WIDE_ROWS = imputed_feature_ctes("feature_rows")

MATRIX_STEPS = f"""{WIDE_ROWS},
holdout AS (
  SELECT {ROW_KEY}, row_number() OVER (ORDER BY {ROW_KEY}) AS row_position,
         CASE WHEN count(*) OVER () - row_position < ceil(0.15 * count(*) OVER ()) THEN 'validation' ELSE 'fit' END
           AS subset
  FROM train),
matrix AS (
  SELECT {ROW_KEY}, coalesce(subset, 'test') AS subset, {render_per_feature("{0}")}, fatigue_label
  FROM filled LEFT JOIN holdout USING ({ROW_KEY}))"""
_WITH_MATRIX = f"WITH {MATRIX_STEPS}"

SPLIT_STATS = """
SELECT subset, count(game_pk) AS n_rows,
       count(DISTINCT (game_pk, pitcher)) FILTER (game_pk IS NOT NULL) AS n_appearances,
       count(*) FILTER (fatigue_label = 1) AS n_positive, avg(fatigue_label) AS positive_rate
FROM (VALUES ('train'), ('test'), ('unused')) AS subsets(subset)
LEFT JOIN feature_rows ON subset = CASE WHEN year(game_date) BETWEEN 2019 AND 2023 THEN 'train'
                                        WHEN year(game_date) IN (2024, 2025) THEN 'test' ELSE 'unused' END
GROUP BY ALL"""

ORDERED_HOLDOUT = f"{_WITH_MATRIX} SELECT * FROM holdout"

TRAIN_MEDIANS = f"""WITH {WIDE_ROWS}
SELECT feature, count(value) AS n_values, count(game_pk) - count(value) AS n_missing, median(value) AS median_value
FROM (SELECT unnest({list(FEATURES)}) AS feature) LEFT JOIN (FROM train {BY_FEATURE}) USING (feature)
GROUP BY ALL"""

DESIGN_MATRIX = f"{_WITH_MATRIX} SELECT * FROM matrix"

_OVER_FIT = "FILTER (subset = 'fit') OVER ()"
_STANDARDISED = render_per_feature(
    f"({{0}} - avg({{0}}) {_OVER_FIT}) / CASE WHEN min({{0}}) {_OVER_FIT} = max({{0}}) {_OVER_FIT} THEN 1"
    f" ELSE stddev_pop({{0}}) {_OVER_FIT} END AS {{0}}"
)

STANDARDIZE_FEATURES = (
    f"{_WITH_MATRIX} SELECT {ROW_KEY}, subset, {_STANDARDISED} FROM matrix"
)

CLASS_WEIGHTS = f"""{_WITH_MATRIX},
classes AS (
  SELECT fatigue_label, count(game_pk) AS n_rows
  FROM (VALUES (0), (1)) AS labels(fatigue_label) LEFT JOIN (FROM matrix WHERE subset = 'fit') USING (fatigue_label)
  GROUP BY ALL)
SELECT *, sum(n_rows) OVER () / nullif(2 * n_rows, 0) AS balanced_weight,
       CASE WHEN fatigue_label = 0 THEN 1 ELSE (sum(n_rows) OVER () - n_rows) / nullif(n_rows, 0) END AS boosted_weight
FROM classes"""

IMPUTE_APPEARANCE_MEDIAN = f"""WITH {WIDE_ROWS}
SELECT {ROW_KEY}, {render_per_feature("coalesce({0}, median({0}) OVER game) AS {0}")},
       {render_per_feature("CAST(wide.{0} IS NULL AND count(wide.{0}) OVER game > 0 AS INT)", " + ")} AS n_filled
FROM wide WINDOW game AS (PARTITION BY game_pk, pitcher)"""

FEATURE_SUMMARY = f"""WITH {WIDE_ROWS}
SELECT feature, fatigue_label, coalesce(category, 'Other') AS category, coalesce(display_name, feature) AS display_name,
       count(value) AS n_values, count(*) - count(value) AS n_missing, avg(value) AS mean_value,
       stddev_samp(value) AS std_value, min(value) AS min_value, median(value) AS median_value, max(value) AS max_value
FROM (FROM wide {BY_FEATURE}) LEFT JOIN feature_catalog USING (feature)
GROUP BY ALL"""
