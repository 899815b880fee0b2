"""Content identifiers (CIDs) and their IPFS URIs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

IPFS_SCHEME = "ipfs://"

# CID header (version 1, raw block, SHA-256, 32 bytes) and the base32 prefix of all such CIDs.
_RAW_BLOCK_HEADER = "01551220"
RAW_BLOCK_PREFIX = "bafkrei"

_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_RFC_4648_DIGITS = "abcdefghijklmnopqrstuvwxyz234567"
_ENCODED_LENGTH = 58


def digest_to_cid(sha256_hex: Column) -> Column:
    """Encode a SHA-256 hex digest as a raw-block CID.

    Spark has no base32 encoder, but 15 hex digits are exactly 12 base-32 digits and fit ``conv``.
    """
    padded = F.concat(F.lit(_RAW_BLOCK_HEADER), sha256_hex, F.lit("000"))
    chunks = F.regexp_extract_all(padded, F.lit(".{15}"), 0)
    encoded = F.transform(chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 12, "0"))
    digits = F.substring(F.array_join(encoded, ""), 1, _ENCODED_LENGTH)
    return F.concat(F.lit("b"), F.translate(digits, _CONV_DIGITS, _RFC_4648_DIGITS))


def content_id(content: Column) -> Column:
    """Compute the CID of binary content or UTF-8 encoded text."""
    return digest_to_cid(F.sha2(content, 256))


def cid_to_uri(cid: Column) -> Column:
    return F.concat(F.lit(IPFS_SCHEME), cid)


def uri_to_cid(uri: Column) -> Column:
    """Return everything after the ``ipfs://`` prefix, or null for any other URI."""
    return F.when(
        uri.startswith(IPFS_SCHEME), F.substr(uri, F.lit(len(IPFS_SCHEME) + 1))
    )
