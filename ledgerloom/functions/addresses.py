"""Validation helpers for addresses and transaction hashes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ADDRESS_LENGTH = 42
ADDRESS_PATTERN = r"\A0x[0-9a-fA-F]{40}\z"
HASH_PATTERN = r"\A0x[0-9a-fA-F]{64}\z"
ZERO_ADDRESS = "0x" + "0" * 40
ZERO_HASH = "0x" + "0" * 64


def is_address(text: Column) -> Column:
    """Check whether ``text`` is '0x' followed by exactly 40 ASCII hex digits; false for null."""
    return text.isNotNull() & text.rlike(ADDRESS_PATTERN)


def address_failure(text: Column) -> Column:
    """Return the first validation error for a raw address, or null if it is valid."""
    return (
        F.when(text.isNull() | (text == ""), "missing")
        .when(~text.startswith("0x"), "prefix")
        .when(F.length(text) != ADDRESS_LENGTH, "length")
        .when(~text.rlike(ADDRESS_PATTERN), "not_hex")
    )
