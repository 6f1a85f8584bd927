"""Command-line interface: one subcommand per job, plus `query` to run any catalog query."""

import argparse
import json
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import UTC, datetime
from itertools import product

from pyspark.sql import SparkSession

from featurelab import schemas
from featurelab.catalog import QUERIES
from featurelab.functions.draws import DEFAULT_SEED
from featurelab.models.forest import ForestSettings
from featurelab.models.project import Project
from featurelab.models.runs import SOLVERS, Parameters
from featurelab.models.scoring import load_model
from featurelab.operators.gate import THRESHOLDS
from featurelab.operators.partitioning import DEFAULT_PARTITIONS
from featurelab.plans.clicks.cleaning import run_cleaning_job
from featurelab.plans.clicks.features import run_feature_job
from featurelab.plans.clicks.generation import run_generation_job
from featurelab.plans.clicks.layout import (
    write_by_user,
    write_evenly,
    write_train_and_test,
)
from featurelab.plans.clicks.profiles import inspect_click_folder
from featurelab.plans.labelled.deliveries import run_delivery_check
from featurelab.plans.labelled.preparation import run_preparation_job
from featurelab.plans.runs.logged import get_gate_failures
from featurelab.plans.scoring.requests import run_scoring_job
from featurelab.plans.training.experiments import run_experiments
from featurelab.plans.training.forests import run_forest_job
from featurelab.plans.training.promotion import PROMOTED, run_promotion_job
from featurelab.plans.training.spend import (
    fit_on_past_clicks,
    prepare_timestamped_clicks,
)
from featurelab.plans.training.workflow import register_run, run_training_workflow
from featurelab.session import build_session
from featurelab.sources import files
from featurelab.sources.tables import read_parquet, stream_parquet, write_parquet
from featurelab.sources.topics import DEFAULT_TOPIC, open_topic
from featurelab.streaming import activity, delivery, training
from featurelab.streaming.inference import score_click_stream
from featurelab.streaming.messages import land_clean_clicks, land_events, publish_events
from featurelab.streaming.refresh import refresh_features
from featurelab.streaming.runner import StreamRun
from featurelab.streaming.serving import read_answer_hours, score_stream

EXIT_GATE_FAILED = 1
EXIT_BAD_INPUT = 2

Handler = Callable[[SparkSession, Namespace], int | None]

_PATH_ARG_HELP = {
    "input": "the files to read",
    "output": "the folder to write",
    "metrics": "the JSON file for the run's figures",
    "project": "the folder of snapshots, runs and the model registry",
    "model": "a saved model's folder; for scoring also a project, meaning its Production model",
    "source": "a folder in which Parquet files arrive",
    "broker": "kafka://host:port, or a folder that stands in for the broker",
    "progress": "the folder in which the stream keeps its position and state",
    "history": "the raw clicks that the stored history starts from",
    "registry": "a folder with the tables model_versions and model_weights",
    "data": "a folder with the tables, each as <name>.parquet",
}
_LAYOUT_WRITERS = {
    "by-user": write_by_user,
    "even": write_evenly,
    "train-test": write_train_and_test,
}
# Maps each subject to its streaming job and the table that defines its source schema.
_TRACKERS = {
    "distinct-events": (activity.land_distinct_events, "click_events"),
    "users": (activity.track_users, "click_events"),
    "categories": (activity.track_categories, "click_events"),
    "devices": (activity.track_devices, "click_events"),
    "sessions": (activity.track_sessions, "click_events"),
    "late-events": (delivery.route_late_events, "click_events"),
    "delays": (delivery.watch_delays, "click_events"),
    "bursts": (delivery.watch_bursts, "click_messages"),
    "confusion": (training.track_confusion, "run_scores"),
    "spreads": (training.track_spreads, "flower_samples"),
}
_LIVE_TABLES = {
    "users": activity.read_users,
    "categories": activity.read_categories,
    "devices": activity.read_devices,
    "sessions": activity.read_sessions,
    "bursts": delivery.read_bursts,
    "confusion": training.read_confusion,
    "answers": read_answer_hours,
}


def _generate(spark: SparkSession, args: Namespace) -> None:
    """Generate a seeded synthetic click table of the given size."""
    run_generation_job(
        spark, args.output, args.rows, args.partitions, args.skew_ratio, args.seed
    )


def _preview(spark: SparkSession, args: Namespace) -> None:
    """Show a click dataset's schema, size and five earliest rows."""
    inspect_click_folder(spark, args.input).show()


def _clean(spark: SparkSession, args: Namespace) -> None:
    """Write the cleaned click table."""
    _print_json(
        {"output_rows": run_cleaning_job(spark, args.input, args.output).count()}
    )


def _rewrite(spark: SparkSession, args: Namespace) -> None:
    """Rewrite raw clicks partitioned by user, evenly rebalanced, or as a train/test split."""
    files.require_no_path_overlap(spark, args.input, args.output)
    output_df = _LAYOUT_WRITERS[args.layout](
        read_parquet(spark, args.input, schemas.CLICK_SCHEMA), args.output
    )
    _print_json({"output_rows": output_df.count()})


def _features(spark: SparkSession, args: Namespace) -> None:
    """Clean raw clicks and write the 18-column feature table."""
    _, report = run_feature_job(
        spark, args.input, args.output, args.metrics, args.partitions
    )
    _print_json(asdict(report))


def _check_csv(spark: SparkSession, args: Namespace) -> None:
    """Classify the lines of input CSV files as complete, incomplete or malformed."""
    _print_json(run_delivery_check(spark, args.input, args.output))


def _prepare(spark: SparkSession, args: Namespace) -> None:
    """Build a new standardized snapshot from labelled CSV files."""
    snapshots = Project(spark, args.project).snapshots
    _print_json(
        {
            "data_version": run_preparation_job(
                spark, args.input, snapshots, args.text_labels
            )
        }
    )


def _train(spark: SparkSession, args: Namespace) -> None:
    """Fit, evaluate and log a logistic regression for each regularization value and solver."""
    grid = [
        Parameters(c, args.max_iter, solver)
        for c, solver in product(args.reg_c, args.solver)
    ]
    project = Project(spark, args.project)
    runs = run_experiments(
        project, grid, args.data_version, args.seed, max_classes=args.max_classes
    )
    _print_json([run.figures() for run in runs])


def _gate(spark: SparkSession, args: Namespace) -> int:
    """Check a run's metrics against the quality thresholds; exit with 1 if any fails."""
    thresholds = {name: getattr(args, f"min_{name}") for name in THRESHOLDS}
    failures = get_gate_failures(spark, args.project, args.run_id, thresholds)
    _print_json({"run_id": args.run_id, "failures": failures})
    return EXIT_GATE_FAILED if failures else 0


def _register(spark: SparkSession, args: Namespace) -> None:
    """Register a run's model as a Staging version."""
    version = register_run(Project(spark, args.project), args.run_id, args.description)
    _print_json({"model_version": version})


def _promote(spark: SparkSession, args: Namespace) -> None:
    """Promote a model version to Production."""
    registry = Project(spark, args.project).registry
    registry.promote(args.model_version, args.description)
    registry.read().orderBy("model_version", ascending=False).show(truncate=False)


def _promote_staging(spark: SparkSession, args: Namespace) -> int:
    """Promote Staging if it passes the gate and is no worse than Production; else exit with 1."""
    samples = read_parquet(spark, args.input)
    _, report = run_promotion_job(
        samples, args.registry, args.output, args.description, args.execution
    )
    _print_json(report)
    return 0 if report["decision"] == PROMOTED else EXIT_GATE_FAILED


def _workflow(spark: SparkSession, args: Namespace) -> int:
    """Prepare data, then train, validate and register a model; exit with 1 if the gate fails."""
    samples = read_parquet(spark, args.input)
    project = Project(spark, args.project)
    parameters = Parameters(args.reg_c, args.max_iter, args.solver)
    result = run_training_workflow(
        samples, project, args.execution, parameters, args.retry_delay
    )
    _print_json(result)
    return EXIT_GATE_FAILED if result["failures"] else 0


def _train_forest(spark: SparkSession, args: Namespace) -> None:
    """Fit a random forest on labelled samples and save it."""
    settings = ForestSettings(args.trees, args.max_depth, args.max_bins, args.seed)
    run_forest_job(spark, args.input, args.model, settings)


def _train_spend(spark: SparkSession, args: Namespace) -> None:
    """Train a high-spend classifier on raw clicks and save the model with its features."""
    clicks = prepare_timestamped_clicks(
        read_parquet(spark, args.input, schemas.CLICK_SCHEMA)
    )
    fit_on_past_clicks(clicks, args.model, args.before or datetime.now(UTC))


def _score_clicks(spark: SparkSession, args: Namespace) -> None:
    """Score a stream of click events with a saved spend model."""
    events = stream_parquet(spark, args.source, schemas.EVENT_SCHEMA)
    score_click_stream(
        events, args.model, StreamRun(args.output, args.progress, args.interval)
    )


def _score(spark: SparkSession, args: Namespace) -> None:
    """Batch score logged JSON requests with a saved model."""
    requests = read_parquet(spark, args.input, schemas.REQUEST_SCHEMA)
    responses = run_scoring_job(requests, args.model, args.output)
    _print_json(
        {
            "requests": responses.count(),
            "rejected": responses.filter("NOT is_valid").count(),
        }
    )


def _serve(spark: SparkSession, args: Namespace) -> None:
    """Score a stream of JSON requests."""
    model = load_model(spark, args.model)
    requests = stream_parquet(spark, args.source, schemas.REQUEST_SCHEMA)
    score_stream(requests, model, StreamRun(args.output, args.progress, args.interval))


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish click events as JSON messages keyed by user."""
    events = stream_parquet(spark, args.source, schemas.EVENT_SCHEMA)
    run = StreamRun(args.broker, args.progress, args.interval)
    _print_json({"published": publish_events(events, run, args.topic)})


def _consume(spark: SparkSession, args: Namespace) -> None:
    """Consume the event topic and write typed events or cleaned clicks."""
    ingest = land_clean_clicks if args.as_clicks else land_events
    messages = open_topic(spark, args.broker, args.topic).read_stream()
    ingest(messages, StreamRun(args.output, args.progress, args.interval))


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Merge the topic's unconsumed clicks into the stored history and rewrite the feature table."""
    click_log = read_parquet(spark, args.history, schemas.CLICK_SCHEMA)
    messages = open_topic(spark, args.broker, args.topic).read_stream()
    features = refresh_features(
        click_log, messages, StreamRun(args.output, args.progress)
    )
    _print_json({"output_rows": features.count()})


def _track(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming feature or monitoring job and show its latest output."""
    job, table = _TRACKERS[args.subject]
    source = stream_parquet(spark, args.source, schemas.TABLE_SCHEMAS[table])
    job(source, StreamRun(args.output, args.progress, args.interval)).show()


def _show(spark: SparkSession, args: Namespace) -> None:
    """Show a live table's current contents, even while its streaming job is running."""
    _LIVE_TABLES[args.subject](spark, args.input).show()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a query on a data directory and show or write its result."""
    if args.output:
        files.require_no_path_overlap(spark, args.data, args.output)
        write_parquet(QUERIES[args.name](spark, args.data), args.output)
    else:
        QUERIES[args.name](spark, args.data).show()


def _print_json(payload: object) -> None:
    print(json.dumps(payload, indent=2))


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _get_docstring_summary(function: Callable) -> str:
    return function.__doc__.partition("\n")[0]


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets `handler`."""
    parser = argparse.ArgumentParser(prog="featurelab")
    parser.add_argument("--master", help="the Spark master, such as local[4]")
    parser.add_argument(
        "--set",
        type=_parse_setting,
        action="append",
        default=[],
        help="a Spark setting, as KEY=VALUE",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Handler, *path_args: str
    ) -> argparse.ArgumentParser:
        summary = _get_docstring_summary(handler)
        sub = subparsers.add_parser(name, help=summary, description=summary)
        sub.set_defaults(handler=handler)
        for path_arg in path_args:
            sub.add_argument(
                f"--{path_arg}", required=True, help=_PATH_ARG_HELP[path_arg]
            )
        if "progress" in path_args and handler is not _refresh:
            sub.add_argument(
                "--interval", help="keep running, with a batch every e.g. '1 minute'"
            )
        return sub

    sub = add_command("generate", _generate, "output")
    sub.add_argument("--rows", type=int, default=10_000_000)
    sub.add_argument("--partitions", type=int, default=DEFAULT_PARTITIONS)
    sub.add_argument(
        "--skew-ratio", type=float, default=0.0, help="the first category's share"
    )
    sub.add_argument("--seed", type=int, default=DEFAULT_SEED)

    add_command("preview", _preview, "input")
    add_command("clean", _clean, "input", "output")
    add_command("rewrite", _rewrite, "input", "output").add_argument(
        "layout", choices=_LAYOUT_WRITERS
    )
    sub = add_command("features", _features, "input", "output", "metrics")
    sub.add_argument("--partitions", type=int, default=DEFAULT_PARTITIONS)

    add_command("check-csv", _check_csv, "input", "output")
    sub = add_command("prepare", _prepare, "input", "project")
    sub.add_argument(
        "--text-labels", action="store_true", help="the target holds class names"
    )
    sub = add_command("train", _train, "project")
    sub.add_argument(
        "--data-version", help="the snapshot to train on; by default the latest"
    )
    sub.add_argument("--reg-c", type=float, nargs="+", default=[Parameters.reg_c])
    sub.add_argument(
        "--solver", choices=SOLVERS, nargs="+", default=[Parameters.solver]
    )
    sub.add_argument("--max-iter", type=int, default=Parameters.max_iter)
    sub.add_argument(
        "--seed", type=int, default=DEFAULT_SEED, help="the seed of the split"
    )
    sub.add_argument(
        "--max-classes", type=int, help="refuse a target with more distinct values"
    )

    sub = add_command("gate", _gate, "project")
    sub.add_argument("--run-id", type=int, required=True)
    for name, threshold in THRESHOLDS.items():
        sub.add_argument(
            f"--min-{name.replace('_', '-')}", type=float, default=threshold
        )

    sub = add_command("register", _register, "project")
    sub.add_argument("--run-id", type=int, required=True)
    sub.add_argument("--description")
    sub = add_command("promote", _promote, "project")
    sub.add_argument("--model-version", type=int, required=True)
    sub.add_argument("--description")

    sub = add_command(
        "promote-staging", _promote_staging, "input", "registry", "output"
    )
    sub.add_argument("--description", required=True)
    sub.add_argument(
        "--execution", required=True, help="a name; give it again to resume"
    )

    sub = add_command("workflow", _workflow, "input", "project")
    sub.add_argument(
        "--execution", required=True, help="a name; give it again to resume"
    )
    sub.add_argument("--reg-c", type=float, default=Parameters.reg_c)
    sub.add_argument("--solver", choices=SOLVERS, default=Parameters.solver)
    sub.add_argument("--max-iter", type=int, default=Parameters.max_iter)
    sub.add_argument("--retry-delay", type=float, default=120.0, help="in seconds")

    sub = add_command("train-forest", _train_forest, "input", "model")
    sub.add_argument("--trees", type=int, default=ForestSettings.n_trees)
    sub.add_argument("--max-depth", type=int, default=ForestSettings.max_depth)
    sub.add_argument("--max-bins", type=int, default=ForestSettings.max_bins)
    sub.add_argument("--seed", type=int, default=ForestSettings.seed)

    sub = add_command("train-spend", _train_spend, "input", "model")
    sub.add_argument(
        "--before", type=_parse_timestamp, help="learn from clicks before this UTC time"
    )
    add_command("score-clicks", _score_clicks, "source", "model", "output", "progress")

    add_command("score", _score, "input", "model", "output")
    add_command("serve", _serve, "source", "model", "output", "progress")
    sub = add_command("publish", _publish, "source", "broker", "progress")
    sub.add_argument("--topic", default=DEFAULT_TOPIC)
    sub = add_command("consume", _consume, "broker", "output", "progress")
    sub.add_argument("--topic", default=DEFAULT_TOPIC)
    sub.add_argument(
        "--as-clicks", action="store_true", help="write input for the feature job"
    )
    sub = add_command("track", _track, "source", "output", "progress")
    sub.add_argument("subject", choices=_TRACKERS)
    add_command("show", _show, "input").add_argument("subject", choices=_LIVE_TABLES)
    sub = add_command("refresh", _refresh, "history", "broker", "output", "progress")
    sub.add_argument("--topic", default=DEFAULT_TOPIC)

    sub = add_command("query", _query, "data")
    sub.add_argument("name", choices=QUERIES, metavar="name")
    sub.add_argument("--output", help=_PATH_ARG_HELP["output"])
    sub.formatter_class = argparse.RawDescriptionHelpFormatter
    sub.epilog = "\n".join(
        f"{name}: {_get_docstring_summary(query)}" for name, query in QUERIES.items()
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code. Reports go to stdout, and logs to stderr."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("featurelab").setLevel(logging.INFO)
    session = spark or build_session(args.master, dict(args.set))
    try:
        return args.handler(session, args) or 0
    except (OSError, LookupError, ValueError) as error:
        print(f"featurelab: {error}", file=sys.stderr)
        return EXIT_BAD_INPUT
    finally:
        if spark is None:
            session.stop()
