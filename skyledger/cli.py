"""Historical air-attack analytics on Spark: jobs, streams and queries."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from functools import partial
from typing import Any

from pyspark.sql import SparkSession

from skyledger.context.boundaries import build_outline_index
from skyledger.dashboard.periods import Period
from skyledger.dashboard.serving import serve_views
from skyledger.errors import InvalidInputError, SkyledgerError
from skyledger.learning.features import build_daily_outcomes, load_daily_outcomes
from skyledger.learning.registry import ModelRegistry
from skyledger.oblasts.dictionary import OblastDictionary
from skyledger.plans import (
    context,
    health,
    learning,
    processed,
    quality,
    relational,
    restatements,
    snapshot,
    weekly,
)
from skyledger.quality.certificates import require_sound_certificates
from skyledger.queries import discover_queries
from skyledger.scratch import scratch_scope
from skyledger.session import build_session, run_in_parallel
from skyledger.sources.archive import archive_downloads, list_archived_days
from skyledger.sources.documents import Document, to_json
from skyledger.sources.export import FORMATS, export_store, save_table
from skyledger.sources.inputs import InputFolder, open_tables, read_tables
from skyledger.sources.schemas import require_columns
from skyledger.sources.store import Store
from skyledger.streaming import context as context_streams
from skyledger.streaming import records as record_streams
from skyledger.streaming import register as register_streams

Options = argparse.Namespace

_PERIOD = {"nargs": 2, "type": date.fromisoformat, "metavar": ("FIRST", "LAST")}

# Streaming job name -> (start function, loader for its static input, if any).
STREAMS = {
    "attack-ingest": (record_streams.ingest_attacks, OblastDictionary.of),
    "intake-quality": (record_streams.watch_intake, OblastDictionary.of),
    "alert-daily": (context_streams.count_alerts, OblastDictionary.of),
    "incident-daily": (
        context_streams.count_incidents,
        lambda inputs: build_outline_index(inputs.table("boundaries")),
    ),
    "oblast-daily": (register_streams.count_attacks, None),
    "possible-duplicates": (register_streams.review_duplicates, OblastDictionary.of),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print its result as JSON and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(options.master)
    try:
        with scratch_scope(spark):
            result = options.run(spark, options)
    except SkyledgerError as error:
        print(f"skyledger: {error}", file=sys.stderr)
        return 1
    if result is not None:
        print(to_json(result))
    return 0


def _archive(spark: SparkSession, options: Options) -> Document:
    """Archive each raw_attacks download unmodified as CSV."""
    archive = Store(spark, options.output)
    extracts = InputFolder(spark, options.input).extracts("raw_attacks")
    late_rows = sum(archive_downloads(extract, archive) for extract in extracts)
    return {"snapshots": len(list_archived_days(archive)), "late_rows": late_rows}


def _process(spark: SparkSession, options: Options) -> Document:
    """Normalize raw_attacks and overwrite the processed tables."""
    inputs = open_tables(spark, options.input)
    raw = inputs.table("raw_attacks")
    dictionary = OblastDictionary.of(inputs)
    output = Store(spark, options.output)
    return processed.build_processed(raw, dictionary, output, strict=options.strict)


def _merge(spark: SparkSession, options: Options) -> Document:
    """Merge new raw_attacks into the processed tables."""
    inputs = open_tables(spark, options.input)
    raw = inputs.table("raw_attacks")
    dictionary = OblastDictionary.of(inputs)
    return processed.merge_downloads(
        raw, dictionary, Store(spark, options.output), options.batch
    )


def _review(spark: SparkSession, options: Options) -> Document:
    """Write invalid raw_attacks fields to a review table."""
    (raw,) = read_tables(spark, options.input, "raw_attacks")
    return {"findings": processed.review_raw_records(raw, Store(spark, options.output))}


def _corrections(spark: SparkSession, options: Options) -> Document:
    """Write raw_attacks records redelivered with different counts to a review table."""
    (raw,) = read_tables(spark, options.input, "raw_attacks")
    return {"versions": processed.review_corrections(raw, Store(spark, options.output))}


def _load(spark: SparkSession, options: Options) -> Document:
    """Load raw_attacks and raw_alerts into the validated tables of the relational model."""
    inputs = open_tables(spark, options.input)
    output = Store(spark, options.output)
    return relational.load_relational_model(inputs, output, options.run_at)


def _backfill(spark: SparkSession, options: Options) -> Document:
    """Backfill the register's daily counts as of each past weekly run."""
    register = open_tables(spark, options.input)
    output = Store(spark, options.output)
    return {"versions": restatements.backfill_count_history(register, output)}


def _as_of(spark: SparkSession, options: Options) -> None:
    """Save the published daily counts as of a given time, using the backfill output."""
    counts = restatements.read_counts_as_of(
        open_tables(spark, options.input), options.time
    )
    save_table(counts, options.output, options.format)


def _serve(spark: SparkSession, options: Options) -> list[str]:
    """Save all dashboard views for a period, using only a published snapshot."""
    views = serve_views(spark, options.input, *options.period, options.oblast)
    paths = {name: f"{options.output}/{name}.{options.format}" for name in views}
    run_in_parallel(
        spark,
        [
            partial(save_table, views[name], paths[name], options.format)
            for name in views
        ],
    )
    return list(views)


def _quality(spark: SparkSession, options: Options) -> Document:
    """Publish the register's quality report, then fail if it has blocking errors."""
    register = open_tables(spark, options.input)
    report = quality.publish_quality_report(register, Store(spark, options.output))
    quality.enforce_quality_gate(report)
    return report


def _context(spark: SparkSession, options: Options) -> Document:
    """Build the daily incident and alert tables and the source status."""
    return context.build_context(
        open_tables(spark, options.input), Store(spark, options.output)
    )


def _learn(spark: SparkSession, options: Options) -> Document:
    """Run one gated training cycle on the register."""
    register = open_tables(spark, options.input)
    audit_tables = open_tables(spark, options.certificates or options.input)
    certificates = (
        audit_tables.table if options.certificates else audit_tables.optional
    )("observation_days")
    if options.strict and certificates is not None:
        require_sound_certificates(certificates)
    return learning.run_learning_cycle(
        build_daily_outcomes(
            *register.require("attacks", "attack_regions"), certificates
        ),
        _read_report(spark, options.quality, quality.REPORT)
        or quality.measure_readiness(register),
        Store(spark, options.output),
        ModelRegistry(Store(spark, options.registry)),
        options.run_at,
        certificates,
        options.skip_unknown,
    )


def _score(spark: SparkSession, options: Options) -> Document:
    """Score every oblast for the register's latest day with a stored model."""
    register = open_tables(spark, options.input)
    scores = learning.score_newest_day(
        load_daily_outcomes(register),
        quality.measure_readiness(register),
        Store(spark, options.output),
        ModelRegistry(Store(spark, options.registry)),
        options.role,
    )
    return {"oblasts": scores.count()}


def _snapshot(spark: SparkSession, options: Options) -> Document:
    """Publish the dashboard snapshot of the register."""
    return snapshot.publish_snapshot(
        open_tables(spark, options.input),
        Store(spark, options.output),
        options.run_at,
        _read_report(spark, options.quality, quality.REPORT),
        _read_report(spark, options.learning, learning.REPORT),
        Store(spark, options.context) if options.context else None,
        options.deployment,
        open_tables(spark, options.curated or options.input),
    )


def _health(spark: SparkSession, options: Options) -> None:
    """Merge run_reports into the health history and champion model tables."""
    (reports,) = read_tables(spark, options.input, "run_reports")
    health.merge_health_history(
        reports, Store(spark, f"{options.output}/history"), options.batch
    )
    health.merge_champions(
        reports, Store(spark, f"{options.output}/champions"), options.batch
    )


def _refresh(spark: SparkSession, options: Options) -> Document:
    """Run the weekly pipeline. Pass the same --run-at to resume an interrupted run."""
    inputs = open_tables(spark, options.input)
    outputs = weekly.Outputs.at(spark, options.output)
    stages = weekly.run_weekly_refresh(
        inputs, outputs, options.run_at, options.deployment
    )
    return {"run_at": options.run_at, "stages_run": stages}


def _stream(spark: SparkSession, options: Options) -> None:
    """Incrementally update a table from Parquet files arriving in INPUT/<table>/."""
    start_stream, load_static = STREAMS[options.job]
    static_inputs = (
        [load_static(open_tables(spark, options.input))] if load_static else []
    )
    start_stream(
        options.input, Store(spark, options.output), *static_inputs, options.interval
    ).awaitTermination()


def _query(spark: SparkSession, options: Options) -> None:
    """Run a predefined query and show or save its result."""
    query = discover_queries()[options.name]
    result = query(spark, options.input, **_build_query_arguments(query, options))
    if options.order_by:
        require_columns(result.columns, options.order_by, options.name)
        result = result.orderBy(*options.order_by)
    if options.output is None:
        result.show(options.rows, truncate=False)
    else:
        save_table(result, options.output, options.format)


def _export(spark: SparkSession, options: Options) -> list[str]:
    """Export a job's published output to a new directory of plain files."""
    return export_store(Store(spark, options.input), options.output, options.format)


def _build_query_arguments(query: Callable, options: Options) -> dict[str, Any]:
    """Map the supplied CLI options to the query's keyword arguments."""
    query_params = inspect.signature(query).parameters
    kwargs = {
        "snapshot_day": options.snapshot_day,
        "official_hosts": options.official_host,
    }
    if options.period:
        period = Period("custom", *options.period)
        kwargs |= (
            {"period": period} if "period" in query_params else {"periods": [period]}
        )
    if "oblast" in query_params and len(options.oblast) == 1:
        kwargs["oblast"] = options.oblast[0]
    else:
        kwargs["oblasts"] = options.oblast
    kwargs = {name: value for name, value in kwargs.items() if value}
    if unsupported := sorted(kwargs.keys() - query_params.keys()):
        raise InvalidInputError(
            f"{query.__name__} does not take: {', '.join(unsupported)}"
        )
    return kwargs


def _read_report(spark: SparkSession, location: str | None, name: str) -> Document:
    return Store(spark, location).document(name) if location else {}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="skyledger", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    shared_options = {
        "--output": {"required": True, "help": "location to publish to"},
        "--registry": {"required": True, "help": "location of the model registry"},
        "--batch": {"default": "batch", "help": "label for the release of this batch"},
        "--format": {"choices": FORMATS, "default": "csv"},
        "--strict": {
            "action": "store_true",
            "help": "stop at bad rows, not set them aside",
        },
        "--quality": {"help": "location of the published quality report"},
        "--deployment": {
            "default": snapshot.DEFAULT_DEPLOYMENT,
            "help": "this installation",
        },
        "--run-at": {
            "type": datetime.fromisoformat,
            "default": datetime.now(timezone.utc).replace(microsecond=0),
            "help": "time of the run, in UTC unless it has an offset (default: now)",
        },
    }

    def add_command(
        name: str, handler: Callable, *shared_flags: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--input", required=True, help="folder of tables, or a job's output"
        )
        for flag in shared_flags:
            subparser.add_argument(flag, **shared_options[flag])
        return subparser

    add_command("archive", _archive, "--output")
    add_command("process", _process, "--output", "--strict")
    add_command("merge", _merge, "--output", "--batch")
    add_command("review", _review, "--output")
    add_command("corrections", _corrections, "--output")
    add_command("load", _load, "--output", "--run-at")
    add_command("backfill", _backfill, "--output")
    as_of_parser = add_command("as-of", _as_of, "--output", "--format")
    as_of_parser.add_argument("time", type=datetime.fromisoformat)
    add_command("quality", _quality, "--output")
    add_command("context", _context, "--output")

    learn_parser = add_command(
        "learn", _learn, "--output", "--registry", "--quality", "--run-at", "--strict"
    )
    learn_parser.add_argument(
        "--certificates", help="folder with observation_days (default: INPUT)"
    )
    learn_parser.add_argument(
        "--skip-unknown", action="store_true", help="train on verified rows alone"
    )

    score_parser = add_command("score", _score, "--output", "--registry")
    score_parser.add_argument(
        "--role", choices=("champion", "candidate"), default="champion"
    )

    snapshot_parser = add_command(
        "snapshot", _snapshot, "--output", "--quality", "--run-at", "--deployment"
    )
    snapshot_parser.add_argument(
        "--learning", help="location of the published learning report"
    )
    snapshot_parser.add_argument(
        "--context", help="location of the published context tables"
    )
    snapshot_parser.add_argument(
        "--curated", help="folder with event_cards and aliases (default: INPUT)"
    )

    serve_parser = add_command("serve", _serve, "--output", "--format")
    serve_parser.add_argument("--period", required=True, **_PERIOD)
    serve_parser.add_argument("--oblast")

    add_command("health", _health, "--output", "--batch")
    add_command("refresh", _refresh, "--output", "--run-at", "--deployment")

    stream_parser = add_command("stream", _stream, "--output")
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--interval", help="keep running and look this often, e.g. '10 minutes'"
    )

    add_command("export", _export, "--output", "--format")

    _add_query_options(add_command("query", _query))
    return parser


def _add_query_options(parser: argparse.ArgumentParser) -> None:
    queries = discover_queries()
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.epilog = "queries:\n" + "\n".join(
        f"  {name:28} {inspect.getdoc(query).splitlines()[0]}"
        for name, query in queries.items()
    )
    parser.add_argument("name", choices=queries, metavar="NAME")
    parser.add_argument("--output", help="new folder for the result (default: show it)")
    parser.add_argument("--format", choices=FORMATS, default="parquet")
    parser.add_argument("--rows", type=int, default=20, help="how many rows to show")
    parser.add_argument("--order-by", nargs="+", metavar="COLUMN")
    parser.add_argument("--period", **_PERIOD)
    parser.add_argument("--oblast", action="append", default=[], help="may be repeated")
    parser.add_argument(
        "--snapshot-day", type=date.fromisoformat, help="last day of the card feed"
    )
    parser.add_argument("--official-host", action="append", help="may be repeated")
