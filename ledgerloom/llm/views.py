"""Two disjoint feature views of a document: its text content and its page-level properties."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from ledgerloom.llm.batches import Ragged, contiguous, strings
from ledgerloom.llm.words import TokenizedTexts, hash_strings

N_TOKEN_IDS = 2**22
VIEW_TYPE = "STRUCT<measures: ARRAY<FLOAT>, tokens: ARRAY<INT>>"

_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_STEM_LENGTHS = (5, 10)
_SHORT_WORD_LENGTH = 3
# Added to the word count when computing ratios, so very short texts do not get extreme values.
_SMOOTHING_WORD_COUNT = 5


class View(NamedTuple):
    """A numeric feature vector and a set of hashed tokens for each document."""

    measures: np.ndarray
    tokens: Ragged

    @classmethod
    def from_arrow(cls, structs: pa.Array | pa.ChunkedArray) -> "View":
        measures, tokens = contiguous(structs).flatten()
        matrix = (
            measures.flatten()
            .to_numpy()
            .reshape(len(measures), -1 if len(measures) else 0)
        )
        return cls(matrix, Ragged.from_arrow(tokens))

    def to_arrow(self) -> pa.Array:
        n_rows, n_features = self.measures.shape
        rows = Ragged(
            self.measures.astype(np.float32).ravel(), np.full(n_rows, n_features)
        )
        return pa.StructArray.from_arrays(
            [rows.to_arrow(), self.tokens.to_arrow()], self._fields
        )


def build_content_view(texts: pa.Array) -> View:
    """Extract document-level style features and hashed word prefixes."""
    words = TokenizedTexts(texts)
    stripped = pc.utf8_trim(words.vocabulary, _PUNCTUATION)
    lengths = pc.utf8_length(stripped).to_numpy()
    n_punct = pc.utf8_length(words.vocabulary).to_numpy() - lengths
    char_flags = [
        pc.utf8_is_upper(stripped),
        pc.utf8_is_title(stripped),
        pc.invert(pc.utf8_is_alpha(stripped)),
    ]
    shape_flags = [
        lengths == 0,
        lengths <= _SHORT_WORD_LENGTH,
        n_punct == 1,
        n_punct > 1,
    ]
    word_flags = [
        np.asarray(flags)[words.codes] for flags in (*char_flags, *shape_flags)
    ]
    repeats_previous = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(words.rows, prepend=-1) == 0
    )

    terms = pc.utf8_lower(stripped).dictionary_encode()
    doc_terms = Ragged(terms.indices.to_numpy()[words.codes], words.counts).distinct()
    stems = [
        _hash_to_token_ids(pc.utf8_slice_codeunits(terms.dictionary, 0, n))
        for n in _STEM_LENGTHS
    ]
    tokens = Ragged(
        np.column_stack(stems)[doc_terms.values].ravel(), doc_terms.sizes * len(stems)
    ).distinct()

    totals = [
        words.total(flags)
        for flags in (*word_flags, repeats_previous, words.repeated(3))
    ]
    ratios = (
        np.column_stack([*totals, doc_terms.sizes])
        / (words.counts + _SMOOTHING_WORD_COUNT)[:, None]
    )
    return View(np.column_stack([ratios, np.log1p(words.counts)]), tokens)


def build_page_view(texts: pa.Array, attributes: Sequence[pa.Array]) -> View:
    """Extract size, layout and compression features, and hash ``attributes`` such as the source."""
    lines = pc.split_pattern(texts, "\n")
    lengths = Ragged(
        pc.binary_length(lines.flatten()).to_numpy(), lines.value_lengths().to_numpy()
    )
    n_bytes = pc.binary_length(texts).to_numpy()
    longest_line = np.maximum.reduceat(lengths.values, lengths.offsets[:-1])
    compress = zstandard.ZstdCompressor(level=1).compress
    compressed_sizes = np.array(
        [len(compress(page)) for page in strings(texts.cast(pa.binary()))]
    )
    compression_ratio = np.minimum(compressed_sizes / (n_bytes + 1), 1)
    sizes = np.log1p([n_bytes, compressed_sizes, lengths.sizes, longest_line]).T

    ids = [_hash_to_token_ids(values, salt) for salt, values in enumerate(attributes)]
    tokens = Ragged(np.array(ids, np.int32).T.ravel(), np.full(len(texts), len(ids)))
    return View(np.column_stack([sizes, compression_ratio]), tokens)


def _hash_to_token_ids(values: pa.Array, salt: int = 0) -> np.ndarray:
    return ((hash_strings(values) + salt) % N_TOKEN_IDS).astype(np.int32)
