"""Command-line interface for the jobs: `python -m fieldatlas`, or spark-submit `__main__.py`."""

from __future__ import annotations

import argparse
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from fieldatlas.layout import RECORD_SCHEMA
from fieldatlas.operators.documents import LENIENT, STRICT
from fieldatlas.operators.drift import Baseline
from fieldatlas.plans.extract import ExtractionResult, run_extraction
from fieldatlas.plans.harvest import Harvester, UnsupportedSpecError
from fieldatlas.plans.history import FieldHistory
from fieldatlas.plans.info import run_info
from fieldatlas.plans.refresh import IncrementalInventory
from fieldatlas.plans.reload import run_reload
from fieldatlas.plans.resume import ResumableExtraction
from fieldatlas.plans.spec_first import run_startup_check
from fieldatlas.plans.verify import run_explore_verification, run_inventory_verification
from fieldatlas.queries import all_queries
from fieldatlas.session import build_session
from fieldatlas.sources.lines import read_lines
from fieldatlas.sources.sinks import (
    Format,
    read_inventory,
    write_inventory,
    write_report,
)
from fieldatlas.sources.tables import (
    API_SPECS,
    EXPLORE_DOCS,
    MODEL_LISTING,
    SPEC_BASELINE,
    STORED_FIELDS,
    USAGE_EVENTS,
)
from fieldatlas.streaming.drift import DriftAlertStream
from fieldatlas.streaming.inventory import SeenInStream, UpsertStream
from fieldatlas.streaming.responses import (
    ExtractStream,
    FetchHealthStream,
    VerifyStream,
)
from fieldatlas.streaming.usage import DailyUsageStream

_MAX_DISPLAY_ROWS = 50

# Maps each streaming job name to its class and source table.
_STREAMS = {
    "extract": (ExtractStream, EXPLORE_DOCS),
    "upsert": (UpsertStream, EXPLORE_DOCS),
    "seen-in": (SeenInStream, EXPLORE_DOCS),
    "health": (FetchHealthStream, EXPLORE_DOCS),
    "verify": (VerifyStream, EXPLORE_DOCS),
    "drift": (DriftAlertStream, API_SPECS),
    "usage": (DailyUsageStream, USAGE_EVENTS),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status, which is 1 if a check failed."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fieldatlas").setLevel(logging.INFO)
    return 0 if options.run(build_session(), options) else 1


def _run_extract(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Extract the listed explores into an inventory."""
    result = run_extraction(
        MODEL_LISTING.read(spark, options.data),
        EXPLORE_DOCS.read(spark, options.data),
        options.output,
        options.format,
        options.model,
        options.explore,
        failures_path=options.failures,
        reading=LENIENT if options.lenient else STRICT,
        project_source=options.project_source,
        lists=not options.counts_only,
        **_sink_options(options),
    )
    return _report(result)


def _run_harvest(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Validate a server's API spec, fetch its listed explores, and write the inventory."""
    snapshots = API_SPECS.read(spark, options.data)
    job = Harvester(spark, options.folder, options.lookup, options.concurrency)
    try:
        result = job.run(
            MODEL_LISTING.read(spark, options.data),
            snapshots.filter(snapshots.server_name == options.server),
            Baseline.from_table(SPEC_BASELINE.read(spark, options.data)),
            options.output,
            options.format,
            options.model,
            options.explore,
            project_source=options.project_source,
            **_sink_options(options),
        )
    except UnsupportedSpecError as error:
        print(error)
        return False
    return _report(result)


def _sink_options(options: argparse.Namespace) -> dict[str, str]:
    return {"compression": options.compression} if options.compression else {}


def _report(result: ExtractionResult) -> bool:
    print(f"{result.n_rows} rows of {result.n_definitions} definitions")
    print(f"{result.n_failed} of {result.n_pairs} explores failed")
    return True


def _run_resume(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Extract in slices, resuming from where an earlier run in this folder stopped."""
    job = ResumableExtraction(spark, options.folder, options.slices)
    return job.run(
        MODEL_LISTING.read(spark, options.data), EXPLORE_DOCS.read(spark, options.data)
    )


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Merge the current responses into a persisted inventory; failed explores keep their rows."""
    inventory = IncrementalInventory(spark, options.folder)
    if options.adopt:
        inventory.adopt(
            read_inventory(spark, options.adopt, options.format, RECORD_SCHEMA)
        )
    inventory.merge(
        MODEL_LISTING.read(spark, options.data), EXPLORE_DOCS.read(spark, options.data)
    )
    print(f"{inventory.stale().count()} explores could not be refreshed")
    return True


def _run_history(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Load the responses into the field definition history, seeded from the stored inventory."""
    history = FieldHistory(spark, options.folder)
    history.start(STORED_FIELDS.read(spark, options.data))
    history.load(EXPLORE_DOCS.read(spark, options.data))
    return True


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run a streaming job until it has caught up, or indefinitely if an interval is given."""
    job_class, table = _STREAMS[options.job]
    static_inputs = {}
    if job_class is VerifyStream:
        static_inputs["stored"] = STORED_FIELDS.read(spark, options.data)
    elif job_class is DriftAlertStream:
        static_inputs["baseline"] = Baseline.from_table(
            SPEC_BASELINE.read(spark, options.data)
        )
    job = job_class(spark, options.folder, **static_inputs)
    job.start(table.stream(spark, options.data), options.interval).awaitTermination()
    return True


def _run_salvage(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Rewrite existing JSON Lines files as an inventory, quarantining malformed lines."""
    result = run_reload(read_lines(spark, options.files), options.quarantine)
    write_inventory(result.records.drop("line_id"), options.output, options.format)
    print(f"{result.quarantine.count()} lines were set aside")
    return True


def _verify(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Compare one explore of an inventory with its current response."""
    responses = EXPLORE_DOCS.read(spark, options.data)
    result = run_explore_verification(
        responses, options.model, options.explore, options.output, options.format
    )
    result.findings.orderBy("field_name").show(_MAX_DISPLAY_ROWS, truncate=False)
    return result.passed


def _run_verify_all(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Compare a whole inventory with the current responses, and write a report."""
    responses = EXPLORE_DOCS.read(spark, options.data)
    result = run_inventory_verification(
        responses, options.output, options.report, options.format
    )
    result.findings.groupBy("result").count().show()
    return result.passed


def _run_info(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Show the largest models and the server's totals."""
    info = run_info(MODEL_LISTING.read(spark, options.data), options.top)
    info.ranking.select("rank", "model_name", "project_name", "n_explores").show(
        options.top, False
    )
    print(f"{info.total_models} models with {info.total_explores} explores")
    return True


def _run_check_specs(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Show the servers whose latest API spec blocks extraction."""
    baseline = Baseline.from_table(SPEC_BASELINE.read(spark, options.data))
    check = run_startup_check(
        API_SPECS.read(spark, options.data), baseline, options.report
    )
    check.blocked.show(_MAX_DISPLAY_ROWS, truncate=False)
    return check.blocked.isEmpty()


def _run_query(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run a predefined query, and write its result as Parquet or show its first rows."""
    result = all_queries()[options.name](spark, options.data)
    if options.output:
        write_report(result, options.output)
    else:
        result.show(_MAX_DISPLAY_ROWS)
    return True


def _build_parser() -> argparse.ArgumentParser:
    def shared_option(*flags: str, **kwargs) -> argparse.ArgumentParser:
        parent = argparse.ArgumentParser(add_help=False)
        parent.add_argument(*flags, **kwargs)
        return parent

    def add_command(name: str, handler: Callable, *parents) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    parser = argparse.ArgumentParser(prog="fieldatlas")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    data = shared_option(
        "--data", required=True, help="the folder that holds the tables"
    )
    folder = shared_option(
        "--folder", required=True, help="where the job keeps its state and results"
    )
    output = shared_option(
        "-o", "--output", required=True, help="the inventory's folder or table"
    )
    format_names = ", ".join(fmt.value for fmt in Format)
    file_format = shared_option(
        "-f", "--format", type=Format.named, default="jsonl", help=format_names
    )

    extract = add_command("extract", _run_extract, data, output, file_format)
    harvest = add_command("harvest", _run_harvest, data, folder, output, file_format)
    for command, project_source in ((extract, "explore"), (harvest, "field")):
        command.add_argument("-m", "--model", help="only this model")
        command.add_argument("-e", "--explore", help="only explores of this name")
        command.add_argument(
            "--project-source", choices=("explore", "field"), default=project_source
        )
        command.add_argument(
            "--compression", help="the output's codec; zstd suits large JSON Lines"
        )
    harvest.add_argument("server", help="the server's name in api_specs")
    harvest.add_argument(
        "lookup", type=pkgutil.resolve_name, help="module:function that asks it"
    )
    harvest.add_argument("--concurrency", type=int, default=10)
    extract.add_argument("--failures", help="the folder for failed explores")
    extract.add_argument(
        "--lenient", action="store_true", help="read JSON nulls as missing keys"
    )
    extract.add_argument(
        "--counts-only", action="store_true", help="leave the seen-in lists empty"
    )

    add_command("resume", _run_resume, data, folder).add_argument(
        "--slices", type=int, default=16
    )
    add_command("history", _run_history, data, folder)
    refresh = add_command("refresh", _run_refresh, data, folder, file_format)
    refresh.add_argument("--adopt", help="an earlier inventory to start from")

    stream = add_command("stream", _run_stream, data, folder)
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument(
        "--interval", help='the time between batches, such as "1 minute"'
    )

    salvage = add_command("salvage", _run_salvage, output, file_format)
    salvage.add_argument("files", help="a JSON Lines file, or a folder of them")
    salvage.add_argument(
        "--quarantine", required=True, help="the folder for damaged lines"
    )

    verify = add_command("verify", _verify, data, output, file_format)
    verify.add_argument("model")
    verify.add_argument("explore")

    report = shared_option("--report", required=True, help="the folder for the report")
    add_command("verify-all", _run_verify_all, data, output, file_format, report)
    add_command("check-specs", _run_check_specs, data, report)
    add_command("info", _run_info, data).add_argument(
        "--top", type=int, default=_MAX_DISPLAY_ROWS
    )

    query = add_command("query", _run_query, data)
    query.add_argument(
        "name", choices=sorted(all_queries()), metavar="name", help="%(choices)s"
    )
    query.add_argument("-o", "--output", help="the folder for the result")
    return parser
