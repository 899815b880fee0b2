"""Command-line interface: ``python -m ledgerloom <command> ...``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.activity import FEEDS, TRANSACTIONS
from ledgerloom.operators.ranking import CHART_BARS, MAX_PAGES, PAGE_SIZE, SNAPSHOT_SIZE
from ledgerloom.operators.sends import DEFAULT_RECEIPT_TIMEOUTS
from ledgerloom.plans import (
    archive,
    backfill,
    chart,
    convert,
    indexed_archive,
    intake,
    publish,
    report,
    tokens,
)
from ledgerloom.plans.all_stages import STAGES, AllStages
from ledgerloom.plans.exports import audit, summarise
from ledgerloom.plans.first_stages import ingest_and_chart
from ledgerloom.plans.ingest import (
    PageSource,
    fetch_activity,
    ingest,
    plan_catch_up,
    plan_scans,
    create_single_run,
)
from ledgerloom.queries.catalogue import QUERIES
from ledgerloom.session import build_session
from ledgerloom.sources.activity_api import REQUESTS_PER_SECOND, HttpActivityApi
from ledgerloom.sources.pinning import UPLOADS_PER_SECOND, HttpPinningService
from ledgerloom.sources.remote import RateLimit
from ledgerloom.sources.stored import StoredTable, replace_table
from ledgerloom.sources.tables import read_tables
from ledgerloom.streaming import jobs
from ledgerloom.streaming.dashboard import REFRESH_SETTINGS
from ledgerloom.streaming.landing import StreamSettings
from ledgerloom.streaming.registry import changes_table, publish_changes
from ledgerloom.workspace import releasing_spools

SHOWN_ROWS = 10


def _moment(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_OPTIONS = {
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "see the command 'list'",
    },
    "path": {"help": "a table that a job has written"},
    "--tables": {"help": "folder of the input tables"},
    "--output": {"required": True, "help": "folder for the job's tables"},
    "job": {"choices": jobs.STREAM_NAMES},
    "--landing": {
        "required": True,
        "help": "folder with a landing folder for each input table",
    },
    "--every": {"default": REFRESH_SETTINGS.every, "help": "time between batches"},
    "--once": {"action": "store_true", "help": "work off what has landed, and stop"},
    "--state-partitions": {"type": int, "help": "fixed at a stream's first start"},
    "--runs": {"help": "table written by catch-up or plan-scans, instead of runs"},
    "--address": {"help": "scan this one account, instead of runs"},
    "--feed": {"choices": FEEDS, "default": TRANSACTIONS},
    "--chain-id": {"type": int, "default": 1},
    "--start-block": {"type": int, "default": 0},
    "--end-block": {"type": int, "default": 99_999_999},
    "--sort": {
        "choices": ["asc", "desc"],
        "default": "asc",
        "help": "order of blocks in pages",
    },
    "--page-size": {"type": int, "default": PAGE_SIZE},
    "--max-pages": {"type": int, "default": MAX_PAGES},
    "--as-of": {
        "type": _moment,
        "help": "start of the run on --address, UTC; by default now",
    },
    "--archive": {"required": True, "help": "folder of the indexed archive"},
    "--by": {
        "nargs": "+",
        "choices": indexed_archive.INDEXES,
        "default": indexed_archive.INDEXES,
    },
    "--hash": {"nargs": "+", "default": [], "help": "transactions on --chain-id"},
    "--wanted": {"help": "stored table with chain_id and tx_hash, such as the alerts"},
    "--store": {"required": True, "help": "path of the backfill store"},
    "--through": {
        "type": date.fromisoformat,
        "default": date.max,
        "help": "last date, UTC",
    },
    "source": {"help": "the file or folders to take in"},
    "--exports": {
        "help": "export file, folder or tree of folders, instead of export_files"
    },
    "--records": {
        "dest": "exports",
        "help": "the same, for a folder that ingest or convert wrote",
    },
    "--images": {"help": "table written by chart, instead of chart_images"},
    "--api-url": {"help": "fetch from this activity API instead of reading api_pages"},
    "--pinning-url": {"help": "upload to this service instead of the content store"},
    "--provider": {"choices": ["pinner", "bucket", "node"], "default": "pinner"},
    "--rate": {"type": float, "help": "remote requests per second, over all tasks"},
    "--limit": {"type": int, "default": SNAPSHOT_SIZE, "help": "records per snapshot"},
    "--bars": {"type": int, "default": CHART_BARS, "help": "transfers per chart"},
    "--wait": {
        "type": int,
        "default": DEFAULT_RECEIPT_TIMEOUTS.mint,
        "help": "seconds to await a receipt",
    },
    "--batch": {"required": True, "help": "name of this pass; give it again to resume"},
    "--stage": {"choices": STAGES, "help": "run only this stage, from stored input"},
    "--run-id": {"type": int, "help": "show only this run"},
}
_EXPORT_OPTIONS = ("--tables", "--exports", "--records", "--output")
_REQUEST_OPTIONS = ("--address", "--feed", "--chain-id", "--start-block", "--end-block")
_PAGING_OPTIONS = ("--sort", "--page-size", "--max-pages")
_RUN_OPTIONS = ("--tables", "--output", "--runs", *_REQUEST_OPTIONS, *_PAGING_OPTIONS)
_SCAN_OPTIONS = (*_RUN_OPTIONS, "--api-url", "--rate")
_COMMANDS: dict[str, tuple[Callable, Sequence[str]]] = {}


def _register_command(*options: str) -> Callable[[Callable], Callable]:
    def register(method: Callable) -> Callable:
        _COMMANDS[method.__name__.replace("_", "-")] = method, options
        return method

    return register


class _Commands:
    """Subcommand handlers. If a handler returns a DataFrame, its first few rows are displayed."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark, self.args = spark, args

    @_register_command(*_SCAN_OPTIONS)
    def ingest(self) -> DataFrame:
        """Scan the account feed for each run, or for a single account, and write typed records."""
        return ingest(self._runs(), self._pages(), self.args.output)

    @_register_command("--tables", "--output")
    def catch_up(self) -> DataFrame:
        """Plan new runs for the blocks that earlier scans did not fetch."""
        return plan_catch_up(*self._tables("runs", "api_pages"), self.args.output)

    @_register_command(*_RUN_OPTIONS)
    def plan_scans(self) -> DataFrame:
        """Split each run, or a single account's request, into runs that fit the page limit."""
        return plan_scans(self._runs(), *self._tables("activity"), self.args.output)

    @_register_command("source", "--output")
    def unpack(self) -> DataFrame:
        """Read export files, decompressing if needed, and write their records as JSON Lines."""
        return intake.unpack_exports(self.spark, self.args.source, self.args.output)

    @_register_command("source", "--output")
    def import_array(self) -> None:
        """Convert a JSON array of any size to one JSON Lines file, or a directory containing it."""
        print(intake.import_array(self.spark, self.args.source, self.args.output))

    @_register_command(*_SCAN_OPTIONS, "--limit", "--bars")
    def first_stages(self) -> DataFrame:
        """Run ingest, convert and chart, with each stage reading the previous stage's files."""
        args = self.args
        return ingest_and_chart(
            self._runs(), self._pages(), args.output, args.limit, args.bars
        )

    @_register_command(*_EXPORT_OPTIONS, "--limit")
    def convert(self) -> DataFrame:
        """Write the latest records of each export as a snapshot."""
        return convert.convert(self._exports(), self.args.output, self.args.limit)

    @_register_command(*_EXPORT_OPTIONS, "--bars")
    def chart(self) -> DataFrame:
        """Rank and plot the largest transfers of each export."""
        return chart.draw(self._exports(), self.args.output, self.args.bars)

    @_register_command(*_EXPORT_OPTIONS)
    def summarise(self) -> DataFrame:
        """Write the dashboard summary of each export."""
        return summarise(self._exports(), self.args.output)

    @_register_command(*_EXPORT_OPTIONS)
    def audit(self) -> DataFrame:
        """Check that each export contains only the records its run requested."""
        return audit(self._exports(), *self._tables("runs"), self.args.output)

    @_register_command(
        *_EXPORT_OPTIONS, "--images", "--pinning-url", "--provider", "--rate"
    )
    def publish(self) -> DataFrame:
        """Store or upload each run's data, chart and token metadata."""
        args = self.args
        images = (
            self._stored(args.images)
            if args.images
            else self._tables("chart_images")[0]
        )
        inputs = (self._exports(), images, *self._tables("runs", "chains"))
        if not args.pinning_url:
            return publish.publish(*inputs, args.output)
        token_env_var = (
            None if args.provider == "node" else HttpPinningService.token_variable
        )
        service = HttpPinningService(args.pinning_url, args.provider, token_env_var)
        rate_limiter = RateLimit(args.rate or UPLOADS_PER_SECOND)
        return publish.pin_remotely(*inputs, service, args.output, rate_limiter)

    @_register_command("--tables", "--output")
    def record_deployments(self) -> DataFrame:
        """Record each run's contract, whether reused or newly deployed."""
        inputs = self._tables("runs", "submissions", "receipts", "rpc_replies")
        return tokens.record_deployments(*inputs, self.args.output)

    @_register_command("--tables", "--output")
    def prepare_mints(self) -> DataFrame:
        """Validate each run's mint and write the requests that are ready for signing."""
        inputs = self._tables(
            "runs", "upload_replies", "submissions", "receipts", "rpc_replies"
        )
        return tokens.prepare_mints(*inputs, self.args.output)

    @_register_command("--tables", "--output", "--wait")
    def record_mints(self) -> DataFrame:
        """Record the outcome and token id of each submitted mint."""
        inputs = self._tables("submissions", "receipts")
        return tokens.record_mints(*inputs, self.args.output, self.args.wait)

    @_register_command("--tables", "--output")
    def index_tokens(self) -> DataFrame:
        """Index minted tokens from receipts and list those missing from the mint log."""
        return tokens.index_minted_tokens(
            *self._tables("receipts", "mint_log"), self.args.output
        )

    @_register_command("--tables", "--output")
    def verify(self) -> DataFrame:
        """Verify each run's contract, token and content."""
        inputs = self._tables("runs", "mint_log", "pins", "rpc_replies")
        return tokens.verify(*inputs, self.args.output)

    @_register_command("--tables", "--output")
    def report(self) -> DataFrame:
        """Write the results of all runs."""
        inputs = report.RunTraces(*self._tables(*report.RunTraces._fields))
        return report.report_runs(inputs, self.args.output)

    @_register_command(*_SCAN_OPTIONS, "--batch", "--stage", "--limit")
    def all_stages(self) -> DataFrame | None:
        """Ingest, snapshot, publish and prepare mints, resuming the batch if it was interrupted."""
        args = self.args
        job = AllStages(
            self._runs(), self._pages(), args.output, args.batch, args.limit
        )
        return job.run_stage(args.stage) if args.stage else job.run()

    @_register_command("--tables", "--output")
    def merge(self) -> DataFrame:
        """Upsert a batch of activity into the table of current records."""
        archive.merge_batch(*self._tables("activity"), self.args.output)
        return archive.read_current_records(self.spark, self.args.output)

    @_register_command("--tables", "--archive", "--by")
    def index(self) -> None:
        """Index activity for lookups by hash, account and address."""
        indexed_archive.index_archive(
            *self._tables("activity"), self.args.archive, self.args.by
        )

    @_register_command("--archive", "--wanted", "--hash", "--chain-id", "--output")
    def look_up(self) -> DataFrame:
        """Look up transactions in the indexed archive."""
        args = self.args
        key_rows = [(args.chain_id, tx_hash) for tx_hash in args.hash]
        lookup_keys = self.spark.createDataFrame(
            key_rows, "chain_id BIGINT, tx_hash STRING"
        )
        if args.wanted:
            lookup_keys = lookup_keys.union(
                self._stored(args.wanted).select(lookup_keys.columns)
            )
        return indexed_archive.look_up_transactions(
            args.archive, lookup_keys, args.output
        )

    @_register_command("--archive", *_RUN_OPTIONS)
    def select(self) -> DataFrame:
        """Select activity from the indexed archive for each run, or for a single account."""
        selected = indexed_archive.select_activity(self.args.archive, self._runs())
        return replace_table(selected, f"{self.args.output}/selected")

    @_register_command("--archive", *_RUN_OPTIONS, "--as-of", "--limit")
    def replay(self) -> DataFrame:
        """Rebuild snapshots from the indexed archive as of each run's start time."""
        args = self.args
        return indexed_archive.replay_runs(
            args.archive, self._runs(), args.output, args.limit
        )

    @_register_command("--tables", "--exports", "--store")
    def backfill(self) -> None:
        """Load exports, or activity by default, into the backfill store, preserving all fields."""
        if self.args.exports:
            backfill.load_exports(self.args.exports, self.args.store)
        else:
            backfill.load_archive(*self._tables("activity"), self.args.store)

    @_register_command("--store", "--output")
    def export_store(self) -> DataFrame:
        """Export the backfill store as JSON Lines."""
        return backfill.export_store(self.spark, self.args.store, self.args.output)

    @_register_command("--output", "--through")
    def publish_changes(self) -> DataFrame:
        """Publish a stopped registry job's pending dates to its change feed."""
        publish_changes(self.spark, self.args.output, self.args.through)
        return changes_table(self.spark, self.args.output).read()

    @_register_command(
        "job",
        "--landing",
        "--tables",
        "--output",
        "--every",
        "--once",
        "--state-partitions",
    )
    def follow(self) -> None:
        """Run a streaming job, updating its tables until stopped. Restart it to resume."""
        args = self.args
        settings = StreamSettings(
            None if args.once else args.every, args.state_partitions
        )
        runs = self._tables("runs")[0] if args.tables else None
        query = jobs.start(
            self.spark, args.job, args.landing, runs, args.output, settings
        )
        query.awaitTermination()

    @_register_command("name", "--tables", "--output")
    def query(self) -> DataFrame:
        """Run a predefined query and write the result to a table of the same name."""
        result = QUERIES[self.args.name](self.spark, self._folder())
        return replace_table(result, f"{self.args.output}/{self.args.name}")

    @_register_command("path", "--run-id")
    def show(self) -> DataFrame:
        """Show the current rows of a stored table."""
        table = StoredTable.open(self.spark, self.args.path)
        return (
            table.read()
            if self.args.run_id is None
            else table.find("run_id", self.args.run_id)
        )

    def _folder(self) -> str:
        if not self.args.tables:
            raise SystemExit("This command needs --tables.")
        return self.args.tables

    def _tables(self, *names: str) -> list[DataFrame]:
        return read_tables(self.spark, self._folder(), *names)

    def _stored(self, path: str) -> DataFrame:
        return StoredTable.open(self.spark, path).read()

    def _runs(self) -> DataFrame:
        args = self.args
        if args.address is not None:
            return create_single_run(
                self.spark,
                *(
                    args.address,
                    args.chain_id,
                    args.feed,
                    args.start_block,
                    args.end_block,
                ),
                sort_order=args.sort,
                page_size=args.page_size,
                max_pages=args.max_pages,
                started_at=vars(args).get("as_of"),
            )
        return self._stored(args.runs) if args.runs else self._tables("runs")[0]

    def _exports(self) -> DataFrame | str:
        return self.args.exports or self._tables("export_files")[0]

    def _pages(self) -> PageSource:
        args = self.args
        if not args.api_url:
            return self._tables("api_pages")[0]
        return partial(
            fetch_activity,
            api=HttpActivityApi(args.api_url),
            output=args.output,
            limit=RateLimit(args.rate or REQUESTS_PER_SECOND),
            batch=vars(args).get("batch"),
        )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerloom")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the ready-made queries.")
    for name, (method, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=method.__doc__, description=method.__doc__
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)

    if args.command == "list":
        print(
            "\n".join(
                f"{name}: {inspect.getdoc(query)}" for name, query in QUERIES.items()
            )
        )
        return
    method, _ = _COMMANDS[args.command]
    spark = SparkSession.getActiveSession() or build_session()
    with releasing_spools(spark):
        result = method(_Commands(spark, args))
        if result is not None:
            result.show(SHOWN_ROWS)
