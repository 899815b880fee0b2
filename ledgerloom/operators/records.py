"""Current versions, change history and nonce gaps for repeatedly fetched records.

A *record* is one account's view of a transfer. Fetching it again adds a row to the archive, and
after a chain reorganisation that row may differ from the earlier ones.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.numbers import digits_to_long
from ledgerloom.operators.activity import (
    ACCOUNT_KEY,
    ACCOUNT_FEED_KEY,
    TRANSACTIONS,
    is_failed,
)
from ledgerloom.operators.grouped import (
    first_per_key,
    lookup,
    running_max,
    running_min,
    running_sum,
    with_running_aggregates,
)
from ledgerloom.workspace import checkpoint_eagerly

RECORD_KEY = ("tx_hash", "entry_no", *ACCOUNT_FEED_KEY, "unhashed_seq")
FETCH_ORDER = ("fetched_at", "seq")
_VERSION_STATS_COLUMNS = ("n_versions", "first_fetched_at")


def with_record_key(df: DataFrame) -> DataFrame:
    """Add ``unhashed_seq``, which gives each typed row without a hash a unique record key."""
    return df.withColumn("unhashed_seq", F.when(F.isnull("tx_hash"), F.col("seq")))


def get_latest_fetch(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Return the most recently fetched row per key, breaking ties by the highest ``seq``."""
    return first_per_key(df, key, [F.desc(name) for name in FETCH_ORDER])


def get_current_records(df: DataFrame) -> DataFrame:
    """Return the latest fetch of each record."""
    return get_latest_fetch(with_record_key(df), RECORD_KEY).drop("unhashed_seq")


def to_versions(df: DataFrame) -> DataFrame:
    """Convert typed rows to the ``merge_versions`` schema, counting each as one version."""
    return with_record_key(df).withColumns(
        {"n_versions": F.lit(1).cast("bigint"), "first_fetched_at": F.col("fetched_at")}
    )


def merge_versions(versions: DataFrame) -> DataFrame:
    """Merge to one row per record with its latest fetch, version count and first fetch time.

    The merge is associative and commutative, so the result can be merged with further versions.
    """
    metadata_cols = {*RECORD_KEY, *FETCH_ORDER, *_VERSION_STATS_COLUMNS}
    payload_cols = [name for name in versions.columns if name not in metadata_cols]
    merged = versions.groupBy(*RECORD_KEY).agg(
        F.max_by(F.struct(*FETCH_ORDER, *payload_cols), F.struct(*FETCH_ORDER)).alias(
            "latest"
        ),
        F.sum("n_versions").alias("n_versions"),
        F.min("first_fetched_at").alias("first_fetched_at"),
    )
    return merged.select(*RECORD_KEY, "latest.*", *_VERSION_STATS_COLUMNS)


def build_change_history(df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of records whose block, time, amount or failure flag changed.

    Each version is valid from ``valid_from`` until ``valid_to``, which is null for the current one.
    """
    content = F.struct(
        "block_number", "epoch_s", "value_wei", is_failed().alias("is_failed")
    )
    fetches = with_record_key(df.where(F.isnotnull("tx_hash")))
    fetches = fetches.select(*RECORD_KEY, *FETCH_ORDER, content.alias("content"))
    order = [F.unix_micros("fetched_at"), F.col("seq")]
    aggregates = {
        "previous": running_max(F.struct(*FETCH_ORDER, "content")),
        "first": running_min(F.struct(*FETCH_ORDER, "content")),
    }
    # Few records ever change, so the steps after this pass process little data.
    changes = checkpoint_eagerly(
        with_running_aggregates(fetches, RECORD_KEY, order, aggregates)
        .where(F.col("content") != F.col("previous.content"))
        .select(F.col("first.seq").alias("first_seq"), "first", *FETCH_ORDER, "content")
    )
    numbered = with_running_aggregates(
        changes, ["first_seq"], order, {"earlier": running_sum(F.lit(1))}
    )
    later_versions = numbered.withColumn("version_no", F.col("earlier") + 2).drop(
        "earlier"
    )
    initial_versions = later_versions.where(F.col("version_no") == 2).select(
        "first_seq", "first.*", F.lit(1).alias("version_no")
    )
    end_times = later_versions.select(
        "first_seq",
        (F.col("version_no") - 1).alias("version_no"),
        F.col("fetched_at").alias("valid_to"),
    )
    versions = later_versions.drop("first").unionByName(initial_versions)
    return lookup(versions, end_times, ["first_seq", "version_no"]).select(
        "seq",
        "first_seq",
        "version_no",
        "content.*",
        F.col("fetched_at").alias("valid_from"),
        "valid_to",
    )


def find_nonce_gaps(df: DataFrame) -> DataFrame:
    """Find each account's missing nonce ranges, i.e. outgoing transactions never fetched."""
    nonce = F.col("nonce")
    previous = F.col("previous")
    outgoing = df.where(
        (F.col("feed") == TRANSACTIONS) & (F.col("from_address") == F.col("account"))
    )
    nonces = outgoing.select(*ACCOUNT_KEY, digits_to_long(nonce).alias("nonce")).where(
        nonce.isNotNull()
    )
    return (
        with_running_aggregates(
            checkpoint_eagerly(nonces.distinct()),
            ACCOUNT_KEY,
            [nonce],
            {"previous": running_max(nonce)},
        )
        .where(nonce - previous > 1)
        .select(
            *ACCOUNT_KEY,
            (previous + 1).alias("first_missing"),
            (nonce - 1).alias("last_missing"),
            (nonce - previous - 1).alias("n_missing"),
        )
    )
