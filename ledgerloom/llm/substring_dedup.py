"""Substring deduplication: remove repeated passages using fixed-size blocks as anchors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import Columns, Ragged, map_slices
from ledgerloom.llm.documents import row_key, select_texts
from ledgerloom.llm.exact_repeats import (
    LAST_ID,
    PASSAGES,
    find_exact_repeats,
    id_sort_keys,
    find_consecutive_ranges,
)
from ledgerloom.llm.tally import Shards, Tally
from ledgerloom.llm.words import FastTokenizedTexts, TokenizedTexts, build_span_mask
from ledgerloom.operators.costly import spread
from ledgerloom.operators.grouped import lookup
from ledgerloom.workspace import settled, spooled

_RESULT = (
    "doc_id BIGINT, text STRING, n_words BIGINT, n_removed BIGINT, "
    "removed ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
)


def remove_repeated_passages(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """Remove passages that already occurred earlier in the corpus.

    Returns ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed`` and ``removed`` spans.

    A word is removed if it is part of an n-gram of ``min_words`` words that also starts earlier,
    either in a document with a smaller id or in the same document. N-grams are matched against the
    original input. Spans are maximal, zero-based, end-exclusive word ranges, and their trailing
    whitespace is removed with them.

    Each input row produces one output row, so empty input gives empty output. Null text becomes an
    empty string, and long texts are never truncated. Rows that share an id are not deduplicated
    against each other, and null ids are ordered last. Other columns are ignored.

    Texts are split into blocks of half an n-gram, so every n-gram contains a full block. The blocks
    form an index that is probed at every position of every text. Only probe hits are extended, in
    both directions, to the n-grams that contain them. N-grams whose hashes point to the same
    earlier document are merged into passages and verified against it word by word, so a hash
    collision never removes text. A passage is compared only with its first occurrence, so it can
    repeat any number of times.
    """
    texts = select_texts(docs).withColumn("text_hash", F.xxhash64("text"))
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    doc_key = F.struct("doc_id", "text_hash").alias("row_key")
    shards = Shards(texts, doc_key, n_bytes)
    search = _RepeatSearch(min_words, (min_words + 1) // 2, shards.coarse_mask)
    anchors = shards.repeated(search.probes, matters=_is_block_in_any_shard)
    repeated_ngrams = shards.repeated(search.extensions, anchors)
    passages = settled(shards.map(search.passages, repeated_ngrams, PASSAGES))
    repeats = find_exact_repeats(passages, min_words, shards.count)

    spans = F.collect_set(F.struct("start", "end")).alias("spans")
    spans_by_doc = spooled(repeats.groupBy(doc_key).agg(spans))
    with_spans = lookup(
        select_texts(spread(docs)).select("*", row_key()), spans_by_doc, ["row_key"]
    )
    bounds = (
        F.coalesce(F.col("spans")[name], F.array()).alias(name)
        for name in ("start", "end")
    )
    return map_slices(
        with_spans.select("doc_id", "text", *bounds), _remove_spans_batch, _RESULT
    )


def _is_block_in_any_shard(own: Tally, overall: Tally) -> np.ndarray:
    return overall.firsts == 0


@dataclass(frozen=True)
class _RepeatSearch:
    """The three per-shard passes of the search: probe, extend and merge into passages."""

    run: int
    block: int
    mask: int

    def probes(self, shard: pa.Table) -> Tally:
        """Return each block-length window's hash and offset from a block start (0 if aligned)."""
        words = FastTokenizedTexts(shard["text"])
        positions, hashes = words.windows(self.block)
        doc_positions = positions - words.offsets[words.rows[positions]]
        return Tally.of(hashes & self.mask, doc_positions % self.block)

    def extensions(self, shard: pa.Table, anchors: Tally) -> Tally:
        """Return the hash and document of each n-gram that contains an anchor match."""
        words = FastTokenizedTexts(shard["text"])
        positions, hashes = words.windows(self.block)
        hits = positions[anchors.find(hashes & self.mask)[0]]
        contains_hit = build_span_mask(
            np.maximum(hits + self.block - self.run, 0), hits + 1, len(words)
        )

        positions, hashes = words.windows(self.run)
        is_candidate = contains_hit[positions]
        doc_sort_keys = id_sort_keys(shard)[words.rows[positions[is_candidate]]]
        return Tally.of(hashes[is_candidate] & self.mask, doc_sort_keys)

    def passages(self, shard: pa.Table, repeated_ngrams: Tally) -> Columns:
        """Merge consecutive n-grams whose repeated hashes first occur in the same document."""
        words = FastTokenizedTexts(shard["text"])
        positions, hashes = words.windows(self.run)
        matched, ngrams = repeated_ngrams.find(hashes & self.mask)
        positions = positions[matched]
        first_idx, last_idx = find_consecutive_ranges(
            positions, words.rows[positions], ngrams.firsts
        )
        rows = words.rows[positions[first_idx]]
        source_ids = ngrams.firsts[first_idx]
        starts = words.starts[positions[first_idx]]
        ends = words.ends[positions[last_idx] + self.run - 1]
        return {
            "doc_id": shard["doc_id"].take(rows),
            "text_hash": shard["text_hash"].take(rows),
            "source_id": pa.array(source_ids, mask=source_ids == LAST_ID),
            "start": positions[first_idx] - words.offsets[rows],
            "text": [
                words.data[a:b].tobytes() for a, b in zip(starts, ends, strict=True)
            ],
        }


def _remove_spans_batch(batch: pa.RecordBatch) -> Columns:
    """Remove the word spans given by ``start`` and ``end`` from each text."""
    words = TokenizedTexts(batch["text"])
    bounds = (Ragged.from_arrow(batch[name]) for name in ("start", "end"))
    is_removed = build_span_mask(
        *(bound.values + words.offsets[bound.rows()] for bound in bounds), len(words)
    )
    removed = np.flatnonzero(is_removed)
    first_idx, last_idx = find_consecutive_ranges(removed, words.rows[removed])
    starts = removed[first_idx]
    ends = removed[last_idx] + 1
    return {
        "doc_id": batch["doc_id"],
        "text": _remove_word_spans(words, starts, ends),
        "n_words": words.counts,
        "n_removed": words.total(is_removed),
        "removed": _group_spans_by_text(words, starts, ends),
    }


def _group_spans_by_text(
    words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    first_word = words.offsets[words.rows[starts]]
    spans = pa.StructArray.from_arrays(
        [starts - first_word, ends - first_word], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, words.offsets).astype(np.int32), spans
    )


def _remove_word_spans(
    words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    rows = words.rows[starts]
    text_ends = words.text_starts[1:] - 1
    byte_starts = words.starts[starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends], text_ends[rows]
    )
    boundaries = np.column_stack([byte_starts, byte_ends]).ravel()
    lengths = np.diff(boundaries, prepend=0, append=len(words.data))
    is_removed = np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)
    is_removed[text_ends] = True
    sizes = (
        np.diff(words.text_starts)
        - 1
        - np.bincount(rows, byte_ends - byte_starts, len(text_ends))
    )
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    remaining_bytes = words.data[~is_removed]
    return pa.StringArray.from_buffers(
        len(sizes), pa.py_buffer(offsets), pa.py_buffer(remaining_bytes)
    )
