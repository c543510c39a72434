"""Command-line interface. Commands exit with status 1 if they are rejected or need attention."""

import argparse
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from hemicycle.catalog import QUERIES
from hemicycle.entities import ENTITIES, Entity
from hemicycle.ingest import journal, loader, monitoring
from hemicycle.ingest.renewal import renew_raw_tables
from hemicycle.ingest.resync import resync as resync_logs
from hemicycle.jobs import sample
from hemicycle.jobs.build import build_warehouse
from hemicycle.jobs.daily import NEEDS_ATTENTION, run_daily
from hemicycle.plans.models import Models
from hemicycle.plans.schemas import CORE, MARTS, STAGING
from hemicycle.plans.storage import read_marts
from hemicycle.quality.suite import failing_rows
from hemicycle.report.document import write_report
from hemicycle.session import start_session
from hemicycle.settings import Settings
from hemicycle.sources.extract import Extract
from hemicycle.sources.pages import read_pages, stream_pages
from hemicycle.sources.tables import find_superseded_folders
from hemicycle.sources.warehouse import Warehouse
from hemicycle.streaming.landing import FeedLanding
from hemicycle.streaming.queries import Following


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


ARGUMENTS = {
    "warehouse": {"help": "the warehouse's root folder"},
    "pages": {"help": "fetched API pages: a folder of response files, or Parquet"},
    "extract": {"help": "a folder with the logs, the journal and the pages as Parquet"},
    "folder": {"help": "where the files are written or read"},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "job": {"choices": sorted(name for name in QUERIES if name.startswith("stream_"))},
    "check": {"help": "a check_name from the build's summary"},
    "statement": {"help": "a Spark SQL query over the models"},
    "day": {"type": date.fromisoformat, "help": "a local date like 2026-06-02"},
    "--entity": {"action": "append", "choices": [entity.name for entity in ENTITIES]},
    "--force": {
        "action": "store_true",
        "help": "also load entities that have a checkpoint",
    },
    "--batch-rows": {
        "type": int,
        "help": "how many rows of an entity are written at once",
    },
    "--pass-gaps": {
        "action": "store_true",
        "help": "go on beyond pages that were never fetched",
    },
    "--files-per-batch": {"type": int, "default": 1000},
    "--every": {"help": "keep running at this interval, like '1 minute'"},
    "--column": {"help": "model.column, for the checks not_null and relationships"},
    "--output": {"help": "write the whole result to this new folder as Parquet"},
    "--now": {
        "type": _instant,
        "help": "run as if at this instant; UTC unless it has an offset",
    },
    "--scope-start": {
        "type": date.fromisoformat,
        "help": "the first day that the models cover",
    },
    "--storage-limit": {
        "type": int,
        "help": "the storage budget in bytes; none by default",
    },
    "--renew-after-days": {
        "type": int,
        "help": "the age at which raw tables are rewritten",
    },
}
SNAPSHOT_OPTIONS = ("--batch-rows", "--storage-limit", "--now")
LOAD_OPTIONS = ("--pass-gaps", *SNAPSHOT_OPTIONS)
MAX_DISPLAY_ROWS = 50


class Run:
    """Spark session, parsed arguments and settings passed to each command."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace) -> None:
        self.spark = spark
        self.args = args
        overrides = {
            field.name: vars(args).get(field.name) for field in fields(Settings)
        }
        self.settings = Settings(
            **{k: v for k, v in overrides.items() if v is not None}
        )

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.args.warehouse)

    @property
    def pages(self) -> DataFrame:
        return read_pages(self.spark, self.args.pages)

    @property
    def entities(self) -> list[Entity]:
        return [
            e for e in ENTITIES if not self.args.entity or e.name in self.args.entity
        ]

    @property
    def models(self) -> Models:
        models = Models(self.spark, self.warehouse.log, self.settings)
        return models.use(read_marts(self.warehouse))

    def show(self, df: DataFrame, fails_if: str | None = None) -> bool:
        """Print `df` or write it to `--output`, and return whether any row matches `fails_if`."""
        if vars(self.args).get("output"):
            df.write.parquet(self.args.output)
        else:
            df.show(MAX_DISPLAY_ROWS, truncate=False)
        return bool(fails_if) and not df.filter(fails_if).isEmpty()


Command = Callable[[Run], bool | None]
COMMANDS: dict[Command, Sequence[str]] = {}


def command(*arguments: str) -> Callable[[Command], Command]:
    """Register a subcommand with the given `ARGUMENTS` keys. Commands return True on failure."""

    def register(function: Command) -> Command:
        COMMANDS[function] = arguments
        return function

    return register


@command("warehouse", "extract")
def adopt(run: Run) -> None:
    """Initialize a warehouse from existing change logs and their journal, without copying them."""
    Warehouse.copy_of(Extract(run.spark, run.args.extract), run.args.warehouse)


@command("warehouse", "pages", "--entity", "--force", *SNAPSHOT_OPTIONS)
def bootstrap(run: Run) -> bool:
    """Load a snapshot and set the initial checkpoints."""
    loader.bootstrap(
        run.warehouse, run.pages, run.settings, run.entities, force=run.args.force
    )
    return status(run)


@command("warehouse", "pages", "--entity", *LOAD_OPTIONS)
def load(run: Run) -> bool:
    """Incrementally load feed changes from each entity's checkpoint."""
    job = loader.ChangeLoad(run.warehouse, run.pages, run.settings, run.entities).run()
    summary = job.summary().join(job.gaps(), "entity", "left")
    return run.show(summary, fails_if="stopped OR beyond_gap > 0")


@command("warehouse", "pages", "--entity", "--output", *SNAPSHOT_OPTIONS)
def resync(run: Run) -> None:
    """Load a new snapshot into an existing warehouse, and show the records that had drifted."""
    findings = resync_logs(run.warehouse, run.pages, run.settings, run.entities)
    run.show(findings.filter("finding != 'equal'"))


@command("warehouse", "pages", "--entity", *LOAD_OPTIONS)
def recover(run: Run) -> bool:
    """Rebuild lost or never loaded logs from a snapshot, and catch up from the feed."""
    loader.catch_up(run.warehouse, run.pages, run.settings, run.entities)
    return status(run)


@command("warehouse", "pages", "--files-per-batch", "--every", "--storage-limit")
def stream(run: Run) -> None:
    """Ingest feed pages as they arrive."""
    pages = stream_pages(run.spark, run.args.pages, run.args.files_per_batch)
    FeedLanding(run.warehouse, run.settings).start(
        pages, run.args.every
    ).awaitTermination()


@command(
    "job", "extract", "folder", "--files-per-batch", "--every", "--output", "--now"
)
def follow(run: Run) -> None:
    """Run a streaming job over new files in an extract, resuming from the job's folder."""
    args = run.args
    options = Following(
        args.folder, None, args.files_per_batch, args.every, run.settings
    )
    run.show(QUERIES[args.job](run.spark, args.extract, options))


@command("warehouse", "--renew-after-days", "--storage-limit", "--now")
def renew(run: Run) -> None:
    """Rewrite all raw tables if the oldest has reached the renewal age."""
    renewal = renew_raw_tables(run.warehouse, run.settings)
    print(f"renewed {len(renewal.rows) if renewal.renewed else 'no'} tables")


@command("warehouse", "--scope-start", "--now")
def build(run: Run) -> bool:
    """Rebuild the marts and run the data quality checks."""
    return run.show(
        build_warehouse(run.warehouse, run.settings).checks, fails_if="NOT build_ok"
    )


@command("warehouse", "pages", "--scope-start", *LOAD_OPTIONS)
def cold_start(run: Run) -> bool:
    """Load the change logs from API pages and build the marts from scratch."""
    loader.catch_up(run.warehouse, run.pages, run.settings)
    return build(run)


@command("warehouse", "folder")
def report(run: Run) -> None:
    """Write the report document from the stored marts."""
    print(
        write_report(
            read_marts(run.warehouse), run.args.folder, run.settings.min_shared
        )
    )


@command("warehouse", "pages", "--scope-start", "--renew-after-days", *LOAD_OPTIONS)
def daily(run: Run) -> bool:
    """Load changes, renew old tables, rebuild the marts and write the report."""
    return run.show(
        run_daily(run.warehouse, run.pages, run.settings), fails_if=NEEDS_ATTENTION
    )


@command("warehouse", "--entity", "--now")
def status(run: Run) -> bool:
    """Show each entity's row count, checkpoint and age, and whether it is ready for a load."""
    load_status = monitoring.get_load_status(
        run.warehouse, run.settings.now, run.entities
    )
    return run.show(load_status, fails_if=f"state != '{loader.READY}'")


@command("warehouse", "--storage-limit")
def budget(run: Run) -> bool:
    """Show the bytes written per step, and fail once the storage limit is reached."""
    usage = journal.storage_by_step(run.warehouse.ledger(), run.settings.storage_limit)
    return run.show(usage.orderBy("bytes", ascending=False), fails_if="exceeded")


@command("warehouse", "--now")
def freshness(run: Run) -> bool:
    """Show when the loader last ran, and fail if the data is stale."""
    result = monitoring.check_freshness(run.warehouse.checkpoints(), run.settings.now)
    return run.show(result, fails_if="status = 'error'")


@command("folder")
def superseded(run: Run) -> None:
    """List superseded paths in a warehouse, export or job folder, removable once not in use."""
    for folder in find_superseded_folders(run.spark, run.args.folder.rstrip("/")):
        print(folder)


@command("warehouse", "check", "--column", "--output", "--scope-start", "--now")
def failures(run: Run) -> None:
    """Show the rows that fail a data quality check."""
    run.show(failing_rows(run.models, run.args.check, run.args.column))


@command("warehouse", "day", "folder", "--scope-start")
def export_sample(run: Run) -> None:
    """Export one sitting day and all the records it references as JSON Lines."""
    sample.export_sample(
        run.spark, run.warehouse.log, run.args.day, run.args.folder, run.settings
    )


@command("warehouse", "folder", "--scope-start", "--now")
def load_sample(run: Run) -> bool:
    """Load an exported sample day into an empty warehouse and build the marts."""
    run.show(sample.load_sample(run.warehouse, run.args.folder))
    return build(run)


@command("warehouse", "statement", "--output", "--scope-start", "--now")
def sql(run: Run) -> None:
    """Query the models of a built warehouse."""
    run.models.offer_views(*STAGING, *CORE, *MARTS)
    run.show(run.spark.sql(run.args.statement))


@command("name", "extract", "--output")
def query(run: Run) -> None:
    """Run a named query over an extract."""
    run.show(QUERIES[run.args.name](run.spark, run.args.extract))


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="hemicycle", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for function, arguments in COMMANDS.items():
        name = function.__name__.replace("_", "-")
        help_text = function.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=function)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    args = parser.parse_args(argv)
    try:
        failed = args.command(
            Run(SparkSession.getActiveSession() or start_session(), args)
        )
    except (loader.Refused, FileExistsError, FileNotFoundError) as error:
        print(f"refused: {error}", file=sys.stderr)
        failed = True
    return 1 if failed else 0
