"""Command-line interface with one subcommand per job and one option per job argument."""

import argparse
import datetime as dt
import importlib
import inspect
import json
import logging
import typing
from collections.abc import Callable, Sequence
from types import UnionType

from pyspark.sql import DataFrame, SparkSession

from lapsewise.plans import (
    maintenance,
    monitoring,
    preparation,
    scoring,
    streams,
    studies,
    training,
)
from lapsewise.session import build_session
from lapsewise.sources.tables import write_parquet


def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a predefined query, such as `retention.retention_curve`, against a data directory."""
    module_name, _, function_name = name.partition(".")
    return getattr(
        importlib.import_module(f"lapsewise.queries.{module_name}"), function_name
    )(spark, data_dir)


JOBS: tuple[Callable[..., DataFrame | None], ...] = (
    query,
    preparation.ingest_workbooks,
    preparation.prepare_from_workbooks,
    preparation.profile_export,
    preparation.clean_table,
    preparation.list_unfunded_players,
    preparation.derive_lifetimes,
    preparation.write_feature_table,
    preparation.list_model_inputs,
    training.fit_survival_baseline,
    training.evaluate_classifier,
    training.train_and_publish,
    training.import_model_runs,
    training.train_overall_model,
    training.train_segment_models,
    training.train_all_models,
    training.retrain_flagged_segments,
    scoring.validate_players,
    scoring.score_players,
    scoring.score_with_run,
    scoring.score_night,
    scoring.run_daily_cycle,
    scoring.publish_scores,
    scoring.export_riskiest_accounts,
    monitoring.build_drift_reference,
    monitoring.load_reference_files,
    monitoring.review_model_runs,
    monitoring.import_metrics_history,
    monitoring.check_model_health,
    monitoring.update_control_table,
    monitoring.run_nightly_cycle,
    monitoring.recalibrate,
    monitoring.recalibrate_flagged_segments,
    monitoring.write_model_cards,
    maintenance.import_activity,
    maintenance.import_lifetimes,
    maintenance.add_predictions,
    maintenance.merge_feed,
    maintenance.refresh_lifetimes,
    maintenance.backfill_labels,
    maintenance.store_scores_by_day,
    maintenance.archive_old_scores,
    streams.follow_feed,
    streams.follow_silence,
    streams.follow_spells,
    streams.follow_new_players,
    streams.follow_latest_scores,
    streams.follow_health,
    streams.follow_drift,
    studies.compare_models,
    studies.backtest_model,
    studies.fit_individual_curves,
    studies.fit_trajectory_model,
    studies.fit_pooled_models,
)

_OPTION_KWARGS_BY_TYPE = {
    dt.date: {"type": dt.date.fromisoformat, "metavar": "YYYY-MM-DD"},
    dict: {"type": json.loads, "metavar": "JSON"},
    Sequence[str]: {"nargs": "*"},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lapsewise", description="Churn and retention jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=summary, description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.kind is not parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
        subparser.add_argument(
            "--result-path", help="also write the job's result here, as Parquet"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        subparser.set_defaults(run=job)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        param_type = typing.get_args(param_type)[0]
    extra_kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    if parameter.default is parameter.empty:
        extra_kwargs = {"required": True}
    option = f"--{parameter.name.replace('_', '-')}"
    parser.add_argument(
        option,
        **_OPTION_KWARGS_BY_TYPE.get(param_type, {"type": param_type}),
        **extra_kwargs,
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. Write its result to Parquet if a path is given; otherwise show the first rows."""
    args = vars(build_parser().parse_args(argv))
    job = args.pop("run")
    result_path = args.pop("result_path")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("lapsewise").setLevel(logging.INFO)
    spark_conf = dict(setting.split("=", 1) for setting in args.pop("conf"))
    result = job(build_session(settings=spark_conf), **args)
    if result is not None and result_path:
        write_parquet(result, result_path)
    elif result is not None:
        result.show()
