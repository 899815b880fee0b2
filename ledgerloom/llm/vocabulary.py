"""Loading, encoding and decoding helpers for the ``tokenizers`` library."""

import os
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Encoding, Tokenizer, decoders

from ledgerloom.llm.batches import Ragged, strings

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Byte-level vocabularies map these bytes to themselves, and the rest, in order, to U+0100 onwards.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_CODE_POINT_TO_BYTE = (
    *range(256),
    *(byte for byte in range(256) if byte not in _PRINTABLE_BYTES),
)


def load_tokenizer(file: str, folder: str | None = None) -> Tokenizer:
    """Load a ``.json`` tokenizer from ``folder``, which defaults to ``TOKENIZER_DIR``.

    Jobs send the tokenizer to their tasks, so executors do not need the file.
    """
    tokenizer = Tokenizer.from_file(
        str(Path(folder or os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), file))
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def get_added_tokens(tokenizer: Tokenizer) -> list[str]:
    """Return the added tokens, each encoded as a single token wherever it appears."""
    return [token.content for token in tokenizer.get_added_tokens_decoder().values()]


def encode_texts(tokenizer: Tokenizer, texts: list[str]) -> list[Encoding]:
    """Encode each text without adding special tokens, single-threaded as a task has one core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return tokenizer.encode_batch_fast(texts, add_special_tokens=False)


def to_byte_level_strings(texts: pa.Array) -> list[str]:
    """Convert each text to the byte-level alphabet, with one character per byte."""
    byte_to_char = {
        byte: chr(code_point) for code_point, byte in enumerate(_CODE_POINT_TO_BYTE)
    }
    alphabet = Ragged.from_strings(
        pa.array([byte_to_char[byte] for byte in range(256)])
    )
    return strings(Ragged.from_strings(texts).expanded(alphabet).to_strings())


def decoder(tokenizer: Tokenizer) -> Callable[[Ragged], list[str]]:
    """Return a function that decodes rows of token ids to text.

    Each row must contain only regular (not added) tokens and decode to complete characters.
    Byte-level tokens are decoded with a lookup table, which is faster than calling the tokenizer.
    """
    if not isinstance(tokenizer.decoder, decoders.ByteLevel):
        return lambda rows: [
            tokenizer.decode(ids) for ids in rows.to_arrow().to_pylist()
        ]
    added_tokens = tokenizer.get_added_tokens_decoder()
    tokens = [
        "" if token_id in added_tokens else tokenizer.id_to_token(token_id) or ""
        for token_id in range(tokenizer.get_vocab_size(with_added_tokens=False))
    ]
    code_points = np.frombuffer("".join(tokens).encode("utf-32-le"), np.uint32)
    lengths = np.fromiter(map(len, tokens), np.int64)
    token_bytes = Ragged(np.array(_CODE_POINT_TO_BYTE, np.uint8)[code_points], lengths)

    def decode(rows: Ragged) -> list[str]:
        row_bytes = rows.expanded(token_bytes)
        data = row_bytes.values.tobytes()
        return [
            data[start:end].decode()
            for start, end in pairwise(row_bytes.offsets.tolist())
        ]

    return decode
