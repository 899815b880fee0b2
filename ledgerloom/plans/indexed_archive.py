"""Jobs that build and query the archive's indexes, one sorted copy per access pattern.

Each index is a table of typed rows under the archive folder. A lookup reads only the pages that
contain its keys and block range (see ``sources.key_index``). Very large sets of lookups fall back
to a full table scan.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import replay, watchlist
from ledgerloom.operators.activity import ACCOUNT_FEED_KEY, typed
from ledgerloom.operators.ledger import TRANSACTION_KEY, assemble_transactions
from ledgerloom.operators.ranking import SNAPSHOT_SIZE
from ledgerloom.operators.validation import filter_valid_addresses
from ledgerloom.sources.filesystem import check_no_source_overlap
from ledgerloom.sources.layout import Layout, sharded_layout
from ledgerloom.sources.stored import StoredTable, replace_table, upsert_table
from ledgerloom.workspace import spooled

_FEED_BLOCK_LAYOUT = sharded_layout(*ACCOUNT_FEED_KEY, sort_by=["block_number", "seq"])
# Index name -> (transform applied to the typed rows, storage layout).
_INDEXES = {
    "hash": (lambda df: df, sharded_layout(*TRANSACTION_KEY, sort_by=["seq"])),
    "account": (replay.with_validity, _FEED_BLOCK_LAYOUT),
    "address": (watchlist.mentions, _FEED_BLOCK_LAYOUT),
}
INDEXES = tuple(_INDEXES)

_SNAPSHOT_LAYOUT = Layout(
    "json", shard_by=["run_id"], sort_by=["run_id", "position"], spread="record"
)
# Snapshot column name -> API field name.
_API_FIELDS = {
    "block_number": "blockNumber",
    "epoch_s": "timeStamp",
    "tx_hash": "hash",
    "from_address": "from",
    "to_address": "to",
    "value_wei": "value",
}


def index_archive(
    raw: DataFrame, archive_path: str, indexes: Iterable[str] = INDEXES
) -> None:
    """Rebuild the given indexes: by 'hash', by fetched 'account' or by participating 'address'."""
    check_no_source_overlap(archive_path, raw)
    for name in indexes:
        transform, layout = _INDEXES[name]
        replace_table(transform(typed(raw)), f"{archive_path}/by_{name}", layout)


def look_up_transactions(
    archive_path: str, requests: DataFrame, output: str
) -> DataFrame:
    """Look up transactions in the hash index by ``chain_id`` and case-insensitive ``tx_hash``.

    Writes the assembled results to ``transactions`` and unmatched keys to ``unknown_transactions``.
    """
    keys = requests.select(
        F.lower("tx_hash").alias("tx_hash"), F.col("chain_id").cast("bigint")
    )
    keys = spooled(keys.distinct())
    rows = spooled(
        _open_index(requests.sparkSession, archive_path, "hash").read_keys(
            keys.dropna()
        )
    )
    matched = replace_table(assemble_transactions(rows), f"{output}/transactions")
    replace_table(
        keys.join(matched, list(TRANSACTION_KEY), "anti"),
        f"{output}/unknown_transactions",
    )
    return matched


def select_activity(archive_path: str, runs: DataFrame) -> DataFrame:
    """Return the same rows as ``watchlist.select_requested``, using the address index."""
    return watchlist.match_requests(
        _read_index_for_runs(archive_path, "address", runs), runs
    )


def replay_runs(
    archive_path: str, runs: DataFrame, output: str, n: int = SNAPSHOT_SIZE
) -> DataFrame:
    """Rebuild each run's snapshot from the account index and return per-run counts.

    Writes the snapshots to ``replayed`` as JSON Lines for downstream stages. Runs whose page limit
    excluded some of the latest records go to ``stale_runs``. In both tables, existing rows for
    these runs are replaced and rows for other runs are preserved.
    """
    counts, snapshots = replay.replay_runs(
        _read_index_for_runs(archive_path, "account", runs), runs, n
    )
    record = F.to_json(
        F.struct(
            *(F.col(name).alias(api_field) for name, api_field in _API_FIELDS.items())
        )
    )
    lines = snapshots.select("run_id", "position", "seq", record.alias("record"))
    upsert_table(
        lines, f"{output}/replayed", ["run_id"], clearing=runs, layout=_SNAPSHOT_LAYOUT
    )
    counts = spooled(counts)
    upsert_table(
        counts.where("n_missed > 0"), f"{output}/stale_runs", ["run_id"], clearing=runs
    )
    return counts


def _open_index(spark: SparkSession, archive_path: str, name: str) -> StoredTable:
    return StoredTable.open(spark, f"{archive_path}/by_{name}")


def _read_index_for_runs(archive_path: str, name: str, runs: DataFrame) -> DataFrame:
    index = _open_index(runs.sparkSession, archive_path, name)
    return index.read_near(
        filter_valid_addresses(runs, "account"), between=("start_block", "end_block")
    )
