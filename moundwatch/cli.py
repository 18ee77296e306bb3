"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from moundwatch.features.sql_functions import register_pitches
from moundwatch.models.experiments import leaf_share_search
from moundwatch.models.matrix import design_matrix
from moundwatch.operators.lookups import literal_table
from moundwatch.plans.catch_up import catch_up
from moundwatch.plans.concurrency import concurrency_profile
from moundwatch.plans.ingest import combine_columnar
from moundwatch.plans.outings import (
    MAX_BASELINE_FILL_DAYS,
    fill_missing_baselines,
    pregame_readiness,
    summarize_outings,
)
from moundwatch.plans.profiles import write_profiles
from moundwatch.plans.promotion import promote_best_model, train_and_export
from moundwatch.plans.publishing import publish_features, publish_warehouse
from moundwatch.plans.rankings import write_season_ranking
from moundwatch.plans.revision_history import build_audit_trail, compare_pitch_tables
from moundwatch.plans.run import RunOptions, run_stages
from moundwatch.plans.scoring import predict_batch
from moundwatch.plans.team_totals import TeamTotals
from moundwatch.plans.training import train_and_compare
from moundwatch.plans.warehouse import Warehouse
from moundwatch.plans.workload import (
    WORKLOAD_SPANS,
    with_rolling_workload,
    daily_totals,
)
from moundwatch.schema import POSITION_COLUMN
from moundwatch.session import get_session
from moundwatch.settings import (
    DEFAULT_THRESHOLD,
    MODEL_NAMES,
    TOP_N,
    Settings,
    load_settings,
)
from moundwatch.sources.calendar import default_calendar
from moundwatch.sources.extracts import FolderExtractSource
from moundwatch.sources.table import read_parquet

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand. On missing input or invalid argument values, log a one-line error and return exit code 1."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("moundwatch").setLevel(logging.INFO)
    try:
        settings = (
            load_settings(arguments.settings) if arguments.settings else Settings()
        )
        spark = get_session()
        arguments.job(
            arguments,
            (
                Warehouse(spark, arguments.warehouse)
                if "warehouse" in arguments
                else spark
            ),
            settings,
        )
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        log.error("%s", error)
        return 1
    return 0


def _run(
    arguments: argparse.Namespace, warehouse: Warehouse, settings: Settings
) -> None:
    """Ingest CSV extracts, build the features and train, reusing whatever is finished."""
    options = RunOptions(
        years=arguments.years,
        force=arguments.force,
        skip_ingest=arguments.skip_ingest,
        skip_features=arguments.skip_features,
        skip_training=arguments.skip_training,
        season_by_season=True,
    )
    extracts = (
        FolderExtractSource(warehouse.spark, arguments.extracts)
        if arguments.extracts
        else None
    )
    result = run_stages(
        extracts, _calendar(arguments, warehouse), warehouse, options, settings
    )
    if result.training:
        result.training.summary.show(truncate=False)


def _catch_up(
    arguments: argparse.Namespace, warehouse: Warehouse, settings: Settings
) -> None:
    """Carry newly landed CSV extracts through to the stored pitches, features and scores."""
    extracts = FolderExtractSource(warehouse.spark, arguments.extracts)
    calendar = _calendar(arguments, warehouse)
    catch_up(
        extracts,
        calendar,
        warehouse,
        warehouse.models,
        arguments.model,
        settings.features,
    )


def _load(arguments: argparse.Namespace, warehouse: Warehouse, _: Settings) -> None:
    """Build the combined pitch table from Parquet files instead of CSV extracts."""
    extracts = [read_parquet(warehouse.spark, path) for path in arguments.paths]
    combine_columnar(extracts, warehouse)


def _features(
    arguments: argparse.Namespace, spark: SparkSession, settings: Settings
) -> None:
    """Turn a Parquet table of pitches into a plain Parquet table of labelled features, without a warehouse."""
    features_df = publish_features(
        spark, arguments.pitches, arguments.out, arguments.force, settings.features
    )
    log.info("%s holds %d labelled pitches", arguments.out, features_df.count())


def _publish(arguments: argparse.Namespace, warehouse: Warehouse, _: Settings) -> None:
    """Write the current tables and reports to plain folders that any Parquet or CSV reader can open."""
    log.info(
        "Published %s under %s",
        ", ".join(publish_warehouse(warehouse, arguments.out)),
        arguments.out,
    )


def _train(
    arguments: argparse.Namespace, warehouse: Warehouse, settings: Settings
) -> None:
    """Train, tune, evaluate and save the three models."""
    result = train_and_compare(
        arguments.features or warehouse.features.path, warehouse, settings.training
    )
    result.summary.show(truncate=False)


def _tune(
    arguments: argparse.Namespace, warehouse: Warehouse, settings: Settings
) -> None:
    """Compare leaf sizes of the boosted model on the validation rows."""
    matrix = design_matrix(
        _read_features(arguments, warehouse), settings.training.split
    )
    search_results_df = leaf_share_search(matrix, settings=settings.training.boosted)
    warehouse.reports.write_one_file(
        "leaf_share_search", search_results_df, "min_leaf_share"
    ).show(truncate=False)


def _promote(
    arguments: argparse.Namespace, warehouse: Warehouse, settings: Settings
) -> None:
    """Make the saved model that does best on the validation rows the default."""
    matrix = design_matrix(
        _read_features(arguments, warehouse), settings.training.split
    )
    comparison_df = promote_best_model(matrix, warehouse.models, warehouse.models)
    warehouse.reports.write_one_file("promotion", comparison_df, "model").show(
        truncate=False
    )


def _export(
    arguments: argparse.Namespace, warehouse: Warehouse, settings: Settings
) -> None:
    """Train a model and save it as an MLlib pipeline that needs none of this code."""
    model_name = arguments.model or warehouse.models.default_name()
    train_and_export(
        _read_features(arguments, warehouse),
        model_name,
        arguments.out,
        settings.training,
    )


def _profile(
    arguments: argparse.Namespace, warehouse: Warehouse, settings: Settings
) -> None:
    """Score one appearance pitch by pitch."""
    request_df = literal_table(
        warehouse.spark,
        [(1, arguments.game, arguments.pitcher, arguments.model)],
        "request_id bigint, game_pk bigint, pitcher bigint, model string",
    )
    profile_df = write_profiles(
        request_df,
        warehouse.combined.read(),
        warehouse.models,
        warehouse,
        settings.features,
    )
    n_pitches = profile_df.count()
    if not n_pitches:
        raise ValueError(
            f"Pitcher {arguments.pitcher} has no pitches in game {arguments.game}."
        )
    profile_df.drop(*request_df.columns).orderBy(POSITION_COLUMN).show(n_pitches)


def _rank(
    arguments: argparse.Namespace, warehouse: Warehouse, settings: Settings
) -> None:
    """Rank a year's appearances by late-game fatigue."""
    pitches = warehouse.combined.read()
    models = warehouse.models
    reports = warehouse.reports
    write_season_ranking(
        pitches,
        models,
        reports,
        arguments.year,
        arguments.model,
        arguments.top,
        settings.features,
    )


def _predict(arguments: argparse.Namespace, warehouse: Warehouse, _: Settings) -> None:
    """Give a batch of feature rows probabilities and decisions."""
    model = warehouse.models.load(arguments.model)
    default_threshold = (
        DEFAULT_THRESHOLD if arguments.model else warehouse.models.default_threshold()
    )
    threshold = (
        model.threshold
        if arguments.tuned
        else default_threshold if arguments.threshold is None else arguments.threshold
    )
    warehouse.predictions.overwrite(
        predict_batch(read_parquet(warehouse.spark, arguments.batch), model, threshold)
    )
    log.info("Wrote the predictions to %s", warehouse.predictions.path)


def _sql(
    arguments: argparse.Namespace, warehouse: Warehouse, settings: Settings
) -> None:
    """Run a statement that may use the flag functions and the views pitch_features and pitch_baselines."""
    register_pitches(warehouse.combined.read(), settings=settings.features)
    result_df = warehouse.spark.sql(arguments.statement)
    (
        warehouse.reports.write(arguments.report, result_df)
        if arguments.report
        else result_df
    ).show(truncate=False)


def _workload(arguments: argparse.Namespace, warehouse: Warehouse, _: Settings) -> None:
    """Report each pitcher's pitches over the last calendar days, and their days of rest."""
    warehouse.reports.write(
        "workload",
        with_rolling_workload(daily_totals(warehouse.combined.read()), arguments.spans),
    )


def _outings(
    arguments: argparse.Namespace, warehouse: Warehouse, settings: Settings
) -> None:
    """Report how ready each pitcher came into each appearance, and stand-ins for its untracked baselines."""
    outings = summarize_outings(warehouse.combined.read(), settings.features)
    warehouse.reports.write(
        "readiness",
        pregame_readiness(outings, tuple(arguments.spans), settings.features),
    )
    warehouse.reports.write(
        "borrowed_baselines", fill_missing_baselines(outings, arguments.borrow_days)
    )


def _totals(
    arguments: argparse.Namespace, warehouse: Warehouse, settings: Settings
) -> None:
    """Add Parquet tables of further games to the summary by year, team and pitch type."""
    totals = TeamTotals(warehouse.team_totals, settings.features)
    for path in arguments.paths:
        totals.add(read_parquet(warehouse.spark, path), path.rstrip("/"))
    warehouse.reports.write("team_totals", totals.read())


def _audit(arguments: argparse.Namespace, warehouse: Warehouse, _: Settings) -> None:
    """Report what each of the source's corrections changes in the stored pitches."""
    revisions = read_parquet(warehouse.spark, arguments.revisions)
    warehouse.reports.write(
        "audit_trail", build_audit_trail(revisions, warehouse.combined.read())
    )


def _diff(arguments: argparse.Namespace, warehouse: Warehouse, _: Settings) -> None:
    """Report the rows that were added and removed between two versions of a pitch table."""
    old_df, new_df = (
        read_parquet(warehouse.spark, path) for path in (arguments.old, arguments.new)
    )
    changes_df = warehouse.reports.write(
        "table_diff", compare_pitch_tables(old_df, new_df).changes()
    )
    changes_df.groupBy("change_type").count().show()


def _concurrency(
    arguments: argparse.Namespace, warehouse: Warehouse, _: Settings
) -> None:
    """Report how many appearances of a stored feed were under way together."""
    warehouse.reports.write(
        "concurrency",
        concurrency_profile(read_parquet(warehouse.spark, arguments.feed)),
    )


def _read_features(arguments: argparse.Namespace, warehouse: Warehouse) -> DataFrame:
    return read_parquet(warehouse.spark, arguments.features or warehouse.features.path)


def _calendar(arguments: argparse.Namespace, warehouse: Warehouse) -> DataFrame:
    spark = warehouse.spark
    return (
        read_parquet(spark, arguments.calendar)
        if arguments.calendar
        else default_calendar(spark)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="moundwatch", description="Pitch-by-pitch fatigue detection on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_subcommand(
        name: str, job: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__, parents=parents
        )
        subparser.add_argument(
            "--settings", help="TOML file that overrides feature and training settings"
        )
        subparser.set_defaults(job=job)
        return subparser

    warehouse, calendar, model, feature_table = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    warehouse.add_argument(
        "--warehouse", required=True, help="folder of the tables, models and reports"
    )
    calendar.add_argument(
        "--calendar",
        help="Parquet table of season, start_date and end_date (default: built in)",
    )
    model.add_argument(
        "--model",
        choices=MODEL_NAMES,
        help="default: the promoted model, or else the boosted one",
    )
    feature_table.add_argument(
        "--features", help="feature table (default: the warehouse's)"
    )

    run_parser = add_subcommand("run", _run, warehouse, calendar)
    run_parser.add_argument("--extracts", help="folder of landed CSV files")
    run_parser.add_argument(
        "--years", nargs="+", type=int, help="seasons to use (default: all)"
    )
    run_parser.add_argument(
        "--force", action="store_true", help="rebuild finished tables"
    )
    for stage in ("ingest", "features", "training"):
        run_parser.add_argument(f"--skip-{stage}", action="store_true")

    catch_up_parser = add_subcommand("catch-up", _catch_up, warehouse, calendar, model)
    catch_up_parser.add_argument(
        "--extracts", required=True, help="folder of landed CSV files"
    )

    add_subcommand("load", _load, warehouse).add_argument(
        "paths", nargs="+", help="Parquet tables; earlier ones win"
    )
    add_subcommand("train", _train, warehouse, feature_table)
    add_subcommand("tune", _tune, warehouse, feature_table)
    add_subcommand("promote", _promote, warehouse, feature_table)
    add_subcommand("export", _export, warehouse, feature_table, model).add_argument(
        "--out", required=True, help="new path"
    )
    add_subcommand("publish", _publish, warehouse).add_argument(
        "--out", required=True, help="folder for the plain copies"
    )

    features_parser = add_subcommand("features", _features)
    features_parser.add_argument(
        "--pitches", required=True, help="Parquet table to read"
    )
    features_parser.add_argument("--out", required=True, help="Parquet folder to write")
    features_parser.add_argument(
        "--force", action="store_true", help="rebuild a finished output"
    )

    profile_parser = add_subcommand("profile", _profile, warehouse, model)
    profile_parser.add_argument("--pitcher", type=int, required=True)
    profile_parser.add_argument("--game", type=int, required=True)

    rank_parser = add_subcommand("rank", _rank, warehouse, model)
    rank_parser.add_argument("--year", type=int, required=True)
    rank_parser.add_argument(
        "--top", type=int, default=TOP_N, help="how many appearances to log"
    )

    predict_parser = add_subcommand("predict", _predict, warehouse, model)
    predict_parser.add_argument(
        "--batch", required=True, help="Parquet table with the 38 feature columns"
    )
    threshold_group = predict_parser.add_mutually_exclusive_group()
    threshold_group.add_argument(
        "--threshold",
        type=float,
        help="default: 0.5, or the promoted model's if none is named",
    )
    threshold_group.add_argument(
        "--tuned", action="store_true", help="use the threshold saved with the model"
    )

    sql_parser = add_subcommand("sql", _sql, warehouse)
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--report", help="name under which to save the whole result"
    )

    workload_parser = add_subcommand("workload", _workload, warehouse)
    workload_parser.add_argument(
        "--spans", nargs="+", type=int, default=WORKLOAD_SPANS, help="lengths in days"
    )

    outings_parser = add_subcommand("outings", _outings, warehouse)
    outings_parser.add_argument(
        "--spans",
        nargs=2,
        type=int,
        default=WORKLOAD_SPANS,
        help="a short and a long span of days",
    )
    outings_parser.add_argument(
        "--borrow-days",
        type=int,
        default=MAX_BASELINE_FILL_DAYS,
        help="how far to look for a baseline",
    )

    diff_parser = add_subcommand("diff", _diff, warehouse)
    for version in ("old", "new"):
        diff_parser.add_argument(version, help="Parquet table")

    add_subcommand("totals", _totals, warehouse).add_argument(
        "paths", nargs="+", help="Parquet tables of whole games"
    )
    add_subcommand("audit", _audit, warehouse).add_argument(
        "--revisions", required=True, help="Parquet table"
    )
    add_subcommand("concurrency", _concurrency, warehouse).add_argument(
        "--feed", required=True, help="Parquet table"
    )
    return parser
