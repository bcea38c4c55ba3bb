"""Command-line interface: ``python -m tillcast <command> --input FOLDER --output FOLDER``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime

from tillcast.jobs import (
    best_model,
    bucketed,
    extracts,
    forecasting,
    ingest,
    single_site,
    snapshots,
    training,
    tuning,
    updates,
)
from tillcast.models.comparison import MODEL_NAMES
from tillcast.operators.sales import SalesRules
from tillcast.runtime import build_session
from tillcast.sources.inputs import Inputs
from tillcast.streaming import feeds

JOBS = {
    "station-weather": extracts.station_weather,
    "point-forecast": extracts.point_forecast,
    "payload-weather": extracts.payload_weather,
    "payload-forecast": extracts.payload_forecast,
    "search-trend": extracts.search_trend,
    "rule-calendars": extracts.rule_calendars,
    "validate-exports": ingest.validate_exports,
    "read-workbooks": ingest.read_workbooks,
    "hourly-demand": ingest.hourly_demand,
    "workbook-demand": ingest.workbook_demand,
    "pattern-demand": ingest.pattern_demand,
    "merge-exports": ingest.merge_exports,
    "merged-demand": ingest.merged_demand,
    "bucket-demand": bucketed.bucket_demand,
    "bucket-covariates": bucketed.bucket_covariates,
    "bucketed-training-table": bucketed.training_table,
    "training-table": training.training_table,
    "workbook-training-table": training.workbook_training_table,
    "site-training-table": single_site.training_table,
    "training-csv": training.training_csv,
    "train": training.train_and_save,
    "compare-models": training.compare_models,
    "tune-trees": tuning.tune_trees,
    "forecast-with-tuned": tuning.forecast_with_tuned,
    "forecast": forecasting.daily_forecast,
    "explain-forecast": forecasting.explain_forecast,
    "input-drift": forecasting.input_drift,
    "backtest": forecasting.recent_backtest,
    "exports-to-forecast": forecasting.exports_to_forecast,
    "csv-handover": forecasting.csv_handover,
    "choose-models": best_model.choose_models,
    "forecast-with-chosen": best_model.forecast_with_chosen,
    "best-model-forecast": best_model.best_model_forecast,
    "merge-demand": updates.merge_demand,
    "merge-weather": updates.merge_weather,
    "merge-trends": updates.merge_trends,
    "append-features": updates.append_features,
    "refresh-training-table": updates.refresh_training_table,
    "retrain": updates.retrain_models,
    "snapshot": snapshots.snapshot,
}
STREAMS = {
    "stream-sales": feeds.build_new_sales_feed,
    "stream-demand": feeds.hourly_demand,
    "stream-weather": feeds.hourly_weather,
    "stream-point-forecast": feeds.point_forecast,
    "stream-windows": feeds.build_weather_windows_feed,
    "stream-errors": feeds.build_daily_error_feed,
    "stream-requests": feeds.build_request_forecast_feed,
}


def _parse_depth(text: str) -> int | None:
    return None if text == "full" else int(text)


# argparse settings for each job parameter. Defaults are defined in the job signatures.
_OPTIONS = {
    "as_of": {
        "type": datetime.fromisoformat,
        "help": "use what was known then; UTC without an offset",
    },
    "end": {
        "type": datetime.fromisoformat,
        "help": "last time to include; UTC without an offset",
    },
    "saved_at": {
        "type": datetime.fromisoformat,
        "help": "time to record with the models",
    },
    "trend_period": {
        "type": date.fromisoformat,
        "nargs": 2,
        "help": "first and last date of the trends",
    },
    "days": {"type": int, "help": "length of the weather history"},
    "hours_ahead": {"type": int, "help": "length of the weather forecast"},
    "rows": {"type": int, "help": "number of latest hours per site"},
    "max_age_hours": {"type": int, "help": "age beyond which a model is refitted"},
    "late_hours": {
        "type": int,
        "help": "how late an hour of history may still be handed in",
    },
    "models": {"nargs": "+", "choices": MODEL_NAMES, "help": "models to compare"},
    "repeats": {"type": int, "help": "number of random holdouts"},
    "seed": {"type": int, "help": "seed of the holdouts and ensembles"},
    "depths": {
        "type": _parse_depth,
        "nargs": "+",
        "help": "depth limits of the forests; full for none",
    },
    "rates": {
        "type": float,
        "nargs": "+",
        "help": "learning rates of the boosted models",
    },
    "max_rounds": {"type": int, "help": "most rounds of boosting"},
    "csv": {"action": "store_true", "help": "write the training table as CSV"},
    "stations": {"type": int, "nargs": "+", "help": "only these weather stations"},
    "keywords": {"nargs": "+", "help": "only these search terms"},
    "boxes": {
        "nargs": "+",
        "help": "boxes lon_min,lat_min,lon_max,lat_max to use instead of the sites",
    },
    "workbook_folder": {
        "help": "read the sales exports from the .xlsx files in this folder"
    },
    "payloads": {"metavar": "PATH", "help": "the provider's nested downloads"},
    "site_patterns": {
        "metavar": "PATH",
        "help": "table of site_id and pattern, a regular expression",
    },
    "deliveries": {"metavar": "PATH", "nargs": "+", "help": "exports with any columns"},
    "buckets": {
        "type": int,
        "help": "number of buckets; the same for demand and covariates",
    },
    "table_path": {
        "metavar": "PATH",
        "help": "read this training table, not the site history",
    },
    "location": {"help": "regular expression for the site's till locations"},
    "name": {"help": "the stored table in the input folder, such as training_table"},
    "order_by": {
        "metavar": "COLUMN",
        "nargs": "+",
        "help": "columns by which the rows are sorted into files",
    },
    "site_id": {"type": int, "help": "number to give the site"},
    "rules": {
        "type": SalesRules,
        "metavar": "TEXT",
        "help": "what the names of exports contain",
    },
}
_FLAGS = {"rules": "--name-part", "table_path": "--training-table"}


def _parse_table_location(text: str) -> tuple[str, str]:
    name, path = text.split("=", 1)
    return name, path


def _add_options(parser: argparse.ArgumentParser, handler: Callable) -> None:
    parser.add_argument("--input", required=True, help="folder of the input tables")
    parser.add_argument(
        "--output", required=True, help="folder under which tables are stored"
    )
    parser.add_argument(
        "--table",
        type=_parse_table_location,
        action="append",
        default=[],
        metavar="NAME=PATH",
        help="read one input table from elsewhere",
    )
    _inputs, _output, *parameters = inspect.signature(handler).parameters.values()
    for parameter in parameters:
        parser.add_argument(
            _FLAGS.get(parameter.name, f"--{parameter.name.replace('_', '-')}"),
            dest=parameter.name,
            required=parameter.default is parameter.empty,
            default=argparse.SUPPRESS,
            **_OPTIONS[parameter.name],
        )
    if handler is single_site.training_table or any(
        p.name == "workbook_folder" for p in parameters
    ):
        parser.add_argument(
            "--all-columns",
            action="store_true",
            help="tell workbook sales apart by every column",
        )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and stream, exposing its parameters as options."""
    parser = argparse.ArgumentParser(
        "tillcast", description="Hourly demand forecasting on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, handler in (JOBS | STREAMS).items():
        summary = inspect.getdoc(handler).splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        _add_options(subparser, handler)
        if name in STREAMS:
            subparser.add_argument(
                "--every", help='keep running and look for files every "5 minutes"'
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job or stream."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillcast").setLevel(logging.INFO)
    command = options.pop("command")
    output_dir = options.pop("output")
    inputs = Inputs(build_session(), options.pop("input"), dict(options.pop("table")))
    if options.pop("all_columns", False):
        options["rules"] = replace(options.get("rules", SalesRules()), all_columns=True)
    if command in STREAMS:
        trigger_interval = options.pop("every")
        STREAMS[command](inputs, output_dir, **options).start(
            trigger_interval
        ).awaitTermination()
    else:
        JOBS[command](inputs, output_dir, **options).show(truncate=False)
