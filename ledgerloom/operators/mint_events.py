"""Extract mint events from transaction receipts, independently of the mint log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.numbers import hex_to_long
from ledgerloom.functions.text import decode_utf8
from ledgerloom.operators import receipts
from ledgerloom.operators.grouped import first_per_key, lookup
from ledgerloom.operators.registry import normalize_mint_log

_WORD_HEX_DIGITS = 64
# An ABI-encoded string in log data: an offset word (32), a length word, then the string's bytes.
_ABI_STRING_PATTERN = r"\A0x0{62}20[0-9a-fA-F]{64,}+\z"
_STRING_DATA_OFFSET = len("0x") + 2 * _WORD_HEX_DIGITS


def decode_abi_string(data: Column) -> Column:
    """Decode the ABI string in a log's ``data``; null if malformed, truncated or invalid UTF-8."""
    length_word = F.substring(
        data, _STRING_DATA_OFFSET - _WORD_HEX_DIGITS + 1, _WORD_HEX_DIGITS
    )
    n_bytes = hex_to_long(F.concat(F.lit("0x"), length_word))
    n_digits = F.length(data) - _STRING_DATA_OFFSET
    is_complete = (
        data.rlike(_ABI_STRING_PATTERN)
        & (n_digits % 2 == 0)
        & (n_bytes <= n_digits / 2)
    )
    hex_digits = F.substr(
        data,
        F.lit(_STRING_DATA_OFFSET + 1),
        2 * F.when(is_complete, n_bytes).cast("int"),
    )
    return decode_utf8(F.unhex(hex_digits))


def extract_mint_events(polls: DataFrame) -> DataFrame:
    """Extract mint events from each transaction's latest receipt, if it reports success.

    ``contract``, ``token_id`` and ``token_uri`` are null when they cannot be decoded.
    """
    decoded_receipts = receipts.decode_polls(polls, with_uri_data=True).where(
        "is_receipt"
    )
    latest_receipts = first_per_key(
        decoded_receipts, ["tx_hash"], [F.desc("seen_at"), F.desc("poll_id")]
    )
    mints = receipts.extract_transfer_events(
        latest_receipts.where("succeeded"), "uri_data"
    ).where("is_mint")
    return mints.select(
        "tx_hash",
        "log_no",
        "contract",
        "token_id",
        F.col("receiver").alias("owner"),
        decode_abi_string(F.col("uri_data")).alias("token_uri"),
        "token_hex",
    )


def with_is_logged(events: DataFrame, mint_log: DataFrame) -> DataFrame:
    """Add ``is_logged``: whether the event matches the mint log on transaction and contract."""
    logged_mints = normalize_mint_log(mint_log).select(
        "tx_hash", "contract", F.lit(True).alias("is_logged")
    )
    return lookup(events, logged_mints.distinct(), ["tx_hash", "contract"]).fillna(
        {"is_logged": False}
    )


def unreadable(events: DataFrame) -> DataFrame:
    """Return events with missing fields, listing the field names in ``unreadable``."""
    missing_fields = (
        F.when(F.isnull(field), field)
        for field in ("contract", "token_id", "token_uri")
    )
    flagged = events.withColumn("unreadable", F.array_compact(F.array(*missing_fields)))
    return flagged.where(F.size("unreadable") > 0)
