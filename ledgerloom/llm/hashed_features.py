"""Feature hashing: represent texts as bags of word n-grams in a fixed number of hash buckets."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerloom.llm.batches import Ragged
from ledgerloom.llm.byte_maps import build_lowercase_table, translate_bytes
from ledgerloom.llm.checksums import crc32_of_spans
from ledgerloom.llm.words import TokenizedTexts

_WORD_BYTE_TABLE = build_lowercase_table(
    {chr(code): " " for code in range(128) if not chr(code).isalnum()}
)


@dataclass(frozen=True)
class HashedFeatures:
    """Feature hasher for n-grams of up to ``max_words`` words, joined by single spaces.

    Words consist of lowercased ASCII letters, digits and any non-ASCII characters. A feature's
    bucket is the CRC-32 of its UTF-8 bytes, modulo ``n_buckets``.
    """

    max_words: int = 3
    n_buckets: int = 10_000

    def __post_init__(self):
        if self.max_words < 1 or not 1 <= self.n_buckets <= 2**24:
            raise ValueError(
                "Features need at least one word, and from 1 to 2^24 buckets."
            )

    @property
    def bucket_type(self) -> np.dtype:
        """The smallest dtype that fits every bucket index, always little-endian for portability."""
        return np.min_scalar_type(self.n_buckets - 1).newbyteorder("<")

    def of(self, texts: pa.Array) -> tuple[np.ndarray, Ragged]:
        """Return each text's word count and feature bucket indices, including duplicates."""
        words = TokenizedTexts(translate_bytes(texts, _WORD_BYTE_TABLE))
        padded_words = pc.binary_join_element_wise(words.vocabulary, "", " ").take(
            words.codes
        )
        word_bytes = Ragged.from_strings(padded_words)

        buckets = np.zeros((len(words), self.max_words), self.bucket_type)
        codes = words.codes
        for offset in range(min(self.max_words, len(words))):
            if offset:
                pairs = (
                    codes[:-1].astype(np.int64) * len(words.vocabulary)
                    + words.codes[offset:]
                )
                codes = pa.array(pairs).dictionary_encode().indices.to_numpy()
            position_by_code = np.empty(codes.max() + 1, np.int64)
            position_by_code[codes] = np.arange(len(codes))
            starts = word_bytes.offsets[position_by_code]
            ends = word_bytes.offsets[position_by_code + offset + 1] - 1
            bucket_by_code = (
                crc32_of_spans(word_bytes.values, starts, ends - starts)
                % self.n_buckets
            )
            buckets[: len(codes), offset] = bucket_by_code[codes]

        words_left = words.offsets[1:][words.rows] - np.arange(len(words))
        is_within_text = np.arange(self.max_words) < words_left[:, None]
        n_features = words.total(np.minimum(words_left, self.max_words))
        return words.counts, Ragged(buckets[is_within_text], n_features)

    def pack(self, buckets: Ragged) -> pa.BinaryArray:
        """Serialize each row of buckets to binary, which Spark transfers much faster than an array."""
        data = Ragged(
            buckets.values.view(np.uint8), buckets.sizes * self.bucket_type.itemsize
        )
        return data.to_strings().view(pa.binary())

    def unpack(self, packed: pa.Array) -> Ragged:
        data = Ragged.from_strings(packed.cast(pa.binary()).view(pa.string()))
        return Ragged(
            data.values.view(self.bucket_type), data.sizes // self.bucket_type.itemsize
        )
