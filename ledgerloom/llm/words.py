"""Vectorized tokenization of a batch of texts into flat arrays, splitting on ASCII whitespace.

Word n-grams are compared by 64-bit hashes, which are deterministic across tasks and runs.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from ledgerloom.llm.batches import Ragged, contiguous, strings

# The odd multipliers of the SplitMix64 generator.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def hash_strings(values: pa.Array) -> np.ndarray:
    digests = map(xxh3_64_intdigest, strings(values.cast(pa.binary())))
    return np.fromiter(digests, np.uint64, len(values)).view(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers to well-distributed 64-bit hashes with the bijective SplitMix64 mixer."""
    bits = values.astype(np.uint64)
    bits += _HASH_MULTIPLIER
    for shift, multiplier in ((30, _MIX_MULTIPLIER_1), (27, _MIX_MULTIPLIER_2)):
        bits ^= bits >> shift
        bits *= multiplier
    bits ^= bits >> 31
    return bits.view(np.int64)


def build_span_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any ``[start, end)`` span."""
    depth = np.zeros(size + 1, np.int32)
    np.add.at(depth, starts, np.int32(1))
    np.subtract.at(depth, ends, np.int32(1))
    return np.cumsum(depth, out=depth)[:size] > 0


class TokenizedTexts:
    """The words of ``texts`` in order. Word ``i`` is ``vocabulary[codes[i]]`` in text ``rows[i]``.

    Its bytes are ``data[starts[i]:ends[i]]``. In ``data``, text ``t`` starts at ``text_starts[t]``
    and is followed by one space. It has ``counts[t]`` words, starting at word index ``offsets[t]``.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        padded = pc.binary_join_element_wise(
            contiguous(texts).cast(pa.string()), "", " "
        )
        buffer = padded.buffers()[2] or pa.py_buffer(b"")
        self.text_starts = np.concatenate(
            [[0], np.cumsum(pc.binary_length(padded).to_numpy())]
        )
        self.data = np.frombuffer(buffer, np.uint8, self.text_starts[-1])

        in_word = (self.data != ord(" ")) & (
            (self.data < ord("\t")) | (self.data > ord("\r"))
        )
        self._edges = edges = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)
        self.rows = np.repeat(np.arange(len(texts), dtype=np.int32), self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    def spelled(self, indices: np.ndarray) -> pa.StringArray:
        """Return the words at ``indices`` as strings."""
        bounds = pa.py_buffer(np.concatenate([[0], self._edges]).astype(np.int32))
        data = pa.py_buffer(self.data)
        return pa.StringArray.from_buffers(len(self._edges), bounds, data).take(
            2 * indices + 1
        )

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.spelled(np.arange(len(self))).dictionary_encode()

    @cached_property
    def vocabulary(self) -> pa.StringArray:
        return self._encoded.dictionary

    @cached_property
    def codes(self) -> np.ndarray:
        return self._encoded.indices.to_numpy()

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.codes]

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values for each text."""
        return np.diff(np.concatenate([[0], np.cumsum(word_values)])[self.offsets])

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every n-gram of ``length`` words within a text."""
        hashes = _compute_rolling_hashes(self.hashes, length)
        ngram_starts = np.flatnonzero(
            self.rows[: len(hashes)] == self.rows[length - 1 :]
        )
        return ngram_starts, hashes[ngram_starts]

    def shingle_sets(self, length: int) -> Ragged:
        """Return the distinct hashes of each text's shingles of ``length`` words.

        A shorter text yields a single shingle, provided it has at least one word.
        """
        padded = np.zeros(len(self) + len(self.counts) * length, np.int64)
        indices = np.arange(len(self)) + self.rows.astype(np.int64) * length
        padded[indices] = self.hashes
        shingles = Ragged(_compute_rolling_hashes(padded, length)[indices], self.counts)
        last_start = np.maximum(self.counts - length, 0)
        return shingles.where(shingles.places() <= last_start[self.rows]).distinct()

    def repeated(self, length: int) -> np.ndarray:
        """Return a mask of words in any n-gram of ``length`` words that repeats within its text."""
        ngram_starts, hashes = self.windows(length)
        per_text_hashes = hashes + self.rows[ngram_starts]
        order = np.argsort(per_text_hashes)
        duplicates = np.flatnonzero(np.diff(per_text_hashes[order]) == 0)
        ngram_starts = ngram_starts[order[np.concatenate([duplicates, duplicates + 1])]]
        return build_span_mask(ngram_starts, ngram_starts + length, len(self))


class FastTokenizedTexts(TokenizedTexts):
    """A ``TokenizedTexts`` variant that hashes word bytes without building a vocabulary.

    Its hash values differ from those of the base class.
    """

    @cached_property
    def hashes(self) -> np.ndarray:
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        sizes = self.ends - self.starts
        uint64_windows = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        prefixes = uint64_windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        hashes = mix64(prefixes + sizes.view(np.uint64) * _MIX_MULTIPLIER_1)
        over_8_bytes = np.flatnonzero(sizes > 8)
        suffixes = uint64_windows[self.ends[over_8_bytes] - 8].view(np.int64)
        hashes[over_8_bytes] = mix64(hashes[over_8_bytes] ^ suffixes)
        over_16_bytes = over_8_bytes[sizes[over_8_bytes] > 16]
        hashes[over_16_bytes] = hash_strings(self.spelled(over_16_bytes))
        return hashes


def _compute_rolling_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Compute a polynomial hash of every window of ``length`` hashes by repeated doubling."""
    if len(hashes) < length:
        return np.zeros(0, np.int64)
    sums = word_hashes = hashes.view(np.uint64)
    span = 1
    for bit in f"{length:b}"[1:]:
        doubled = sums[:-span] * np.uint64(pow(int(_HASH_MULTIPLIER), span, 2**64))
        doubled += sums[span:]
        sums, span = doubled, 2 * span
        if bit == "1":
            sums = sums[:-1]
            sums *= _HASH_MULTIPLIER
            sums += word_hashes[span:]
            span += 1
    return mix64(sums)
