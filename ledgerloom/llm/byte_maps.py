"""Byte translation tables for lowercasing text and mapping separators in one vectorized pass."""

import string
from collections.abc import Mapping

import numpy as np
import pyarrow as pa

from ledgerloom.llm.batches import Ragged, contiguous


def build_lowercase_table(replacements: Mapping[str, str]) -> np.ndarray:
    """Build a byte translation table that lowercases A-Z and applies ASCII ``replacements``.

    Multi-byte UTF-8 sequences contain no ASCII bytes, so all other characters are unchanged.
    """
    table = np.arange(256, dtype=np.uint8)
    lowercase_map = dict(
        zip(string.ascii_uppercase, string.ascii_lowercase, strict=True)
    )
    for old, new in {**lowercase_map, **replacements}.items():
        table[ord(old)] = ord(new)
    return table


def translate_bytes(texts: pa.Array, table: np.ndarray) -> pa.StringArray:
    """Translate every byte of ``texts`` using ``table``. The input must not contain nulls."""
    text_bytes = Ragged.from_strings(contiguous(texts).cast(pa.string()))
    return Ragged(table.take(text_bytes.values), text_bytes.sizes).to_strings()
