"""Tests for the command-line interface and settings files."""

import pandas as pd
import pytest

from moundwatch.cli import main
from moundwatch.settings import DEFAULT_SETTINGS, load_settings
from tests.building import make_appearance, make_df

SETTINGS_TOML = """
[features]
window = 10

[training.forest]
trees = 3
min_leaf_rows = 2

[training.boosted]
trees = 3
"""


def test_features_command_overwrites_output_only_with_force(spark, tmp_path):
    row_counts = []
    for n_pitches, extra_args in ((25, []), (30, []), (22, ["--force"])):
        make_df(spark, make_appearance(n_pitches)).write.parquet(
            f"{tmp_path}/{n_pitches}"
        )
        assert (
            main(
                [
                    "features",
                    "--pitches",
                    f"{tmp_path}/{n_pitches}",
                    "--out",
                    f"{tmp_path}/out",
                    *extra_args,
                ]
            )
            == 0
        )
        row_counts.append(len(pd.read_parquet(tmp_path / "out")))
    assert row_counts == [5, 5, 2]


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    "arguments", ["run", "run --skip-ingest", "train", "rank --year 2024"]
)
def test_missing_input_logs_one_error_and_exits_nonzero(tmp_path, caplog, arguments):
    assert main([*arguments.split(), "--warehouse", str(tmp_path)]) == 1
    assert [record.levelname for record in caplog.records] == ["ERROR"]


def test_settings_file_overrides_only_specified_keys(tmp_path):
    path = tmp_path / "settings.toml"
    path.write_text('[features]\nfastball_codes = ["FF"]\n')
    assert (
        load_settings(path).features.fastball_codes == ("FF",)
        and load_settings(path).training == DEFAULT_SETTINGS.training
    )
    for invalid_setting in (
        "features.windwo = 3",
        "features.null_policy = 'drop'",
        "training.split.test_years = [2023]",
    ):
        path.write_text(invalid_setting)
        with pytest.raises(ValueError):
            load_settings(path)
