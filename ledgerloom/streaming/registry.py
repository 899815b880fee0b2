"""Incrementally maintain the token registry and its daily change feed from the mint log.

Each batch reads and rewrites only the tokens that its mints can renumber. The feed is append-only
and is published one full UTC date at a time: once the date has ended and a mint for a later date
has arrived, or on ``publish_changes``. A late mint for a published date is booked on the first
unpublished date, so applying all adds and retractions always reproduces the registry.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.times import utc_date
from ledgerloom.operators import renumbering
from ledgerloom.operators.batches import compute_batch_boundaries, split_by_time
from ledgerloom.operators.grouped import lookup
from ledgerloom.operators.registry import has_owner, mints
from ledgerloom.sources.layout import sharded_layout
from ledgerloom.sources.stored import StoredTable
from ledgerloom.streaming.landing import (
    REPLAY_BATCHES,
    AVAILABLE_NOW,
    StreamSettings,
    replay_batches,
    read_landing_stream,
    start_foreach_batch,
)
from ledgerloom.workspace import spooled

_REGISTRY_SCHEMA = """
    contract STRING, token_id BIGINT, mint_seq BIGINT, tx_hash STRING, owner STRING,
    token_uri STRING, token_exists BOOLEAN, booked_on DATE
"""
_CHANGE_FEED_SCHEMA = """
    change_date DATE, mint_seq BIGINT, change_kind STRING, contract STRING, token_id BIGINT,
    owner STRING, token_uri STRING
"""
_DAILY_MINTS_SCHEMA = (
    "contract STRING, booked_on DATE, n_mints BIGINT, first_seq BIGINT"
)
_FEED_BATCH_PREFIX = "through."
_MAX_SEQ = 2**63 - 1


def registry_table(spark: SparkSession, output: str) -> StoredTable:
    key = ["contract", "mint_seq"]
    layout = sharded_layout("contract", sort_by=["mint_seq"])
    return StoredTable(spark, f"{output}/live_registry", _REGISTRY_SCHEMA, key, layout)


def changes_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the change feed table. Each batch is named after the last date it publishes."""
    return StoredTable(spark, f"{output}/registry_changes", _CHANGE_FEED_SCHEMA)


def _supplies_table(spark: SparkSession, output: str) -> StoredTable:
    path = f"{output}/registry_supplies"
    schema = "contract STRING, supply BIGINT"
    return StoredTable(spark, path, schema, ["contract"], sharded_layout("contract"))


def _daily_mints_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of per-contract mint counts for dates unpublished as of the last batch."""
    return StoredTable(spark, f"{output}/open_days", _DAILY_MINTS_SCHEMA)


def keep_registry(
    mint_log: DataFrame, output: str, settings: StreamSettings = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain ``live_registry`` and publish each completed date to ``registry_changes``."""

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        spark = batch_df.sparkSession
        _register_mints(batch_df, batch, output)
        max_date = (
            _daily_mints_table(spark, output).read().agg(F.max("booked_on")).first()[0]
        )
        if max_date:
            publish_changes(
                spark, output, min(max_date, datetime.now(UTC).date()) - timedelta(1)
            )

    return start_foreach_batch(mint_log, process_batch, output, settings)


def _register_mints(batch_df: DataFrame, batch: str, output: str) -> None:
    """Apply a batch of mints to the daily mints, registry and supplies tables.

    Each table is written before those whose prior state it depends on, so it is safe to retry
    after a failure at any point.
    """
    spark = batch_df.sparkSession
    registry = registry_table(spark, output)
    supplies = _supplies_table(spark, output)
    first_unpublished = F.date_add(
        F.lit(_get_last_published_date(spark, output)).cast("date"), 1
    )
    booked_on = F.greatest(utc_date(F.col("logged_at")), first_unpublished)
    batch_mints = mints(batch_df).withColumns(
        {"booked_on": booked_on, "token_exists": has_owner()}
    )
    batch_mints = spooled(batch_mints.drop("logged_at"))
    affected_tokens = spooled(_get_tokens_from_seq(registry, batch_mints, "mint_seq"))
    new_mints = batch_mints.join(affected_tokens, "mint_seq", "anti")

    _daily_mints_table(spark, output).replace(
        renumbering.aggregate_daily_mints(
            new_mints, _read_unpublished_days(spark, output)
        ),
        batch,
    )
    registry.upsert(
        renumbering.reassign_token_ids(
            new_mints, affected_tokens, supplies.read_keys(batch_mints)
        ),
        batch,
    )
    supply = (F.max("token_id") + 1).alias("supply")
    supplies.upsert(registry.read_batch(batch).groupBy("contract").agg(supply), batch)


def publish_changes(
    spark: SparkSession, output: str, end_date: date = date.max
) -> None:
    """Append unpublished dates up to and including ``end_date`` to the change feed.

    Only call this when the job is stopped and has completed its last batch.
    """
    days = _read_unpublished_days(spark, output)
    is_due = F.col("booked_on") <= end_date.isoformat()
    last_date = days.where(is_due).agg(F.max("booked_on")).first()[0]
    if last_date:
        supplies = _supplies_table(spark, output).read_keys(days)
        due_days = renumbering.with_closing_supply(days, supplies).where(is_due)
        affected_tokens = _get_tokens_from_seq(
            registry_table(spark, output), days.where(is_due), "first_seq"
        )
        changes = renumbering.build_daily_changelog(affected_tokens, due_days)
        changes_table(spark, output).append(changes, f"{_FEED_BATCH_PREFIX}{last_date}")


def _get_tokens_from_seq(
    registry: StoredTable, contract_seqs: DataFrame, seq_col: str
) -> DataFrame:
    """Return the tokens of each contract in ``contract_seqs``, from its minimum ``seq_col`` on."""
    starts = contract_seqs.groupBy("contract").agg(F.min(seq_col).alias("start"))
    tokens = registry.read_keys(starts, between=("start", F.lit(_MAX_SEQ)))
    return (
        lookup(tokens, starts, ["contract"], "inner")
        .where("mint_seq >= start")
        .drop("start")
    )


def _get_last_published_date(spark: SparkSession, output: str) -> str | None:
    names = (
        name
        for name in changes_table(spark, output).batches()
        if _FEED_BATCH_PREFIX in name
    )
    return max((name.removeprefix(_FEED_BATCH_PREFIX) for name in names), default=None)


def _read_unpublished_days(spark: SparkSession, output: str) -> DataFrame:
    days = _daily_mints_table(spark, output).read()
    last_published = _get_last_published_date(spark, output)
    return days.where(F.col("booked_on") > last_published) if last_published else days


def backfill_registry(
    mint_log: DataFrame, output: str, n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Backfill ``keep_registry`` in ``logged_at`` order and return the full change feed."""
    spark = mint_log.sparkSession
    landing_dir = f"{output}/landing"
    batches = split_by_time(
        mint_log,
        "logged_at",
        compute_batch_boundaries(mint_log, "logged_at", n_batches),
    )

    def start_query() -> StreamingQuery:
        return keep_registry(
            read_landing_stream(spark, f"{landing_dir}/mint_log", "mint_log"), output
        )

    replay_batches({"mint_log": batches}, landing_dir, start_query)
    publish_changes(spark, output)
    return changes_table(spark, output).read()
