"""Mine all frequent phrases in a corpus, with exact counts, in a few passes.

Based on Toivonen, "Sampling large databases for association rules" (1996). A phrase can only be
frequent if both of its *parents* are: its prefix (last word removed) and suffix (first word removed).

1. Mine a sample at a lowered support threshold to generate *candidate* phrases.
2. In a full pass, count every phrase whose parents are both candidates. This covers the candidates
   and their *negative border*: all other words, and the minimal phrases that are not candidates.
3. A border phrase that turns out to be frequent is a *failure*, because its extensions were not
   counted. Another pass, with its own negative border, then counts the newly eligible phrases.

The result is complete after the first pass with no failures. The border is never materialized,
because it contains every pair of candidate words. Instead, tasks identify it using a size-limited
Bloom filter. False positives cause extra counting, but those phrases are still counted by text and
consistently across tasks, so neither sampling nor hash collisions can affect the result.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm import bloom
from ledgerloom.llm.batches import Columns, map_slices
from ledgerloom.llm.byte_maps import build_lowercase_table, translate_bytes
from ledgerloom.llm.words import TokenizedTexts, hash_strings, mix64
from ledgerloom.workspace import settled

# Phrases never span these punctuation marks or line breaks.
PUNCTUATION = ".,;:!?"

_SEGMENT_BYTE_TABLE = build_lowercase_table(
    dict.fromkeys(f"{PUNCTUATION}\x0b\x0c\r", "\n")
)
_COUNTS_SCHEMA = "lang STRING, phrase STRING, frequency BIGINT"
_CHECKED_COUNTS_SCHEMA = (
    f"{_COUNTS_SCHEMA}, n_words INT, hash BIGINT, is_failure BOOLEAN"
)


@dataclass(frozen=True)
class PhraseSearchConfig:
    """Performance settings for the mining passes. They do not affect the result.

    Attributes:
        sample_share: Fraction of documents sampled to generate candidates.
        leniency: Multiplier applied to the support threshold after scaling it to the sample size.
        lookahead: Number of words by which each later pass extends the known phrases. Smaller
            values mean less work per pass, but more passes.
        filter_words: Maximum size of each pass's Bloom filter, in 64-bit words.
    """

    sample_share: float = 0.1
    leniency: float = 0.8
    lookahead: int = 3
    filter_words: int = bloom.MAX_WORDS


DEFAULT_SEARCH_CONFIG = PhraseSearchConfig()


class MiningResult(NamedTuple):
    """Output of ``mine_phrases``.

    Attributes:
        phrases: One row per ``lang`` and frequent ``phrase``, with ``n_words`` and ``frequency``.
        totals: Total word count ``n`` for each ``lang`` large enough to have a frequent phrase.
        failures: Number of negative border failures in each full pass. The last entry is 0.
    """

    phrases: DataFrame
    totals: DataFrame
    failures: list[int]


def mine_phrases(
    texts: DataFrame,
    min_count: int,
    max_words: int,
    config: PhraseSearchConfig = DEFAULT_SEARCH_CONFIG,
) -> MiningResult:
    """Find phrases of up to ``max_words`` words with at least ``min_count`` occurrences in a language.

    ``texts`` must have non-null ``lang`` and ``text`` columns. ASCII letters are lowercased, words
    are split on spaces and tabs, and overlapping occurrences are all counted.
    """
    if min(min_count, max_words, config.lookahead) < 1:
        raise ValueError(
            "The count, the number of words and the lookahead must be at least 1."
        )
    sc = texts.sparkSession.sparkContext
    parent_hashes = _sample_candidate_hashes(texts, min_count, max_words, config)
    filters = []
    results = []
    failures = []
    while not failures or failures[-1]:
        filters.append(
            sc.broadcast(bloom.build_filter(parent_hashes, config.filter_words))
        )
        mining_pass = _MiningPass(tuple(filters), max_words, config.lookahead)
        counts = (
            map_slices(texts, mining_pass.count, _COUNTS_SCHEMA)
            .groupBy("phrase", "lang")
            .agg(F.sum("frequency").alias("frequency"))
            .where(F.col("frequency") >= min_count)
        )
        results.append(
            settled(map_slices(counts, mining_pass.judge, _CHECKED_COUNTS_SCHEMA))
        )
        failures.append(results[-1].where("is_failure").count())
        frequent = reduce(DataFrame.union, results)
        parent_hashes = frequent.where(
            F.col("n_words").between(1, max_words - 1)
        ).select("hash")
    for broadcast_filter in filters:
        broadcast_filter.destroy()
    return MiningResult(
        frequent.where("n_words > 0").select("lang", "phrase", "n_words", "frequency"),
        results[0].where("n_words = 0").select("lang", F.col("frequency").alias("n")),
        failures,
    )


def _sample_candidate_hashes(
    texts: DataFrame, min_count: int, max_words: int, config: PhraseSearchConfig
) -> DataFrame:
    """Return the hashes of phrases that are frequent in a sample of ``texts``.

    Phrases of ``max_words`` words are never parents, and are counted even if they are not candidates.
    """

    def count_hashes(batch: pa.RecordBatch) -> Columns:
        ngrams_by_length = _TextSegments(batch["lang"], batch["text"]).runs(
            max(max_words - 1, 1)
        )
        hashes = np.concatenate(
            [ngrams.hashes[ngrams.is_phrase] for ngrams in ngrams_by_length]
        )
        return dict(
            zip(("hash", "n"), np.unique(hashes, return_counts=True), strict=True)
        )

    threshold = max(int(min_count * config.sample_share * config.leniency), 1)
    partial_counts = map_slices(
        texts.sample(config.sample_share, seed=0), count_hashes, "hash BIGINT, n BIGINT"
    )
    totals = partial_counts.groupBy("hash").agg(F.sum("n").alias("n"))
    return settled(totals.where(F.col("n") >= threshold).select("hash"))


class _NGrams(NamedTuple):
    """N-grams of one length by start position: their hashes and whether each is a valid phrase."""

    hashes: np.ndarray
    is_phrase: np.ndarray


class _TextSegments:
    """Tokenized texts, split into segments at phrase boundaries."""

    def __init__(self, langs: pa.Array, texts: pa.Array):
        self.words = words = TokenizedTexts(translate_bytes(texts, _SEGMENT_BYTE_TABLE))
        encoded = langs.dictionary_encode()
        self.langs = encoded.dictionary
        self.lang_codes = encoded.indices.to_numpy()[words.rows]
        is_segment_start = np.zeros(len(words) + 1, bool)
        is_segment_start[
            np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
        ] = True
        is_segment_start[words.offsets] = True
        self.continues = ~is_segment_start[:-1]

    def runs(self, max_words: int) -> Iterator[_NGrams]:
        """Yield the n-grams of each length from 1 to ``max_words``."""
        hashes = hash_strings(self.langs)[self.lang_codes]
        is_phrase = np.ones(len(self.words), bool)
        for offset in range(max_words):
            hashes = mix64(hashes + self.words.hashes[offset:])
            yield _NGrams(hashes, is_phrase)
            hashes = hashes[:-1]
            is_phrase = is_phrase[:-1] & self.continues[offset + 1 :]

    def tally(self, starts: np.ndarray, n_words: int) -> pa.Table:
        """Return the text and count of each distinct ``n_words``-word phrase beginning at ``starts``."""
        codes = {f"word{i}": self.words.codes[starts + i] for i in range(n_words)}
        occurrences = pa.table({"lang": self.lang_codes[starts], **codes})
        grouped = occurrences.group_by(occurrences.column_names, use_threads=False)
        grouped = grouped.aggregate([([], "count_all")])
        decoded_words = (self.words.vocabulary.take(grouped[name]) for name in codes)
        phrases = (
            pc.binary_join_element_wise(*decoded_words, " ")
            if codes
            else [""] * len(grouped)
        )
        columns = [self.langs.take(grouped["lang"]), phrases, grouped["count_all"]]
        return pa.table(columns, names=["lang", "phrase", "frequency"])


@dataclass(frozen=True)
class _MiningPass:
    """Executor-side logic for one full pass. ``filters`` covers this pass and all earlier ones."""

    filters: Sequence[Broadcast]
    max_words: int
    lookahead: int

    def count(self, batch: pa.RecordBatch) -> Columns:
        """Count phrases in a batch. The first pass also counts the empty phrase, once per word."""
        segments = _TextSegments(batch["lang"], batch["text"])
        count_masks, _ = self._duties(list(segments.runs(self.max_words)))
        counts = [
            segments.tally(np.flatnonzero(mask), n)
            for n, mask in enumerate(count_masks, start=1)
        ]
        if len(self.filters) == 1 and len(segments.words):
            counts.append(segments.tally(np.arange(len(segments.words)), 0))
        return pa.concat_tables(counts, promote_options="default")

    def judge(self, batch: pa.RecordBatch) -> Columns:
        """Add each frequent phrase's length and hash, and flag those on this pass's negative border."""
        segments = _TextSegments(batch["lang"], batch["phrase"])
        ngrams_by_length = list(segments.runs(self.max_words))
        _, parent_masks = self._duties(ngrams_by_length)
        n_words = segments.words.counts
        starts = segments.words.offsets[:-1]
        hashes = np.zeros(len(batch), np.int64)
        is_failure = np.zeros(len(batch), bool)
        for length_idx in range(self.max_words - 1):
            rows = np.flatnonzero(n_words == length_idx + 1)
            hashes[rows] = ngrams_by_length[length_idx].hashes[starts[rows]]
            is_failure[rows] = ~parent_masks[length_idx][starts[rows]]
        columns = dict(zip(batch.column_names, batch.columns, strict=True))
        return columns | {"n_words": n_words, "hash": hashes, "is_failure": is_failure}

    def _duties(
        self, ngrams_by_length: list[_NGrams]
    ) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Return per-length masks of the n-grams this pass counts and those it treats as parents.

        Earlier passes are replayed to determine what has already been counted. A phrase is a parent
        if it matches the pass's Bloom filter, or if it is new and below the lookahead limit.
        """
        counted_masks = [np.zeros_like(ngrams.is_phrase) for ngrams in ngrams_by_length]
        for pass_idx, broadcast_filter in enumerate(self.filters):
            lookahead = self.lookahead if pass_idx else 1
            count_masks = []
            parent_masks = []
            has_parents, parent_depth = True, 0
            for ngrams, is_counted in zip(ngrams_by_length, counted_masks, strict=True):
                is_eligible = ngrams.is_phrase & has_parents
                is_new = is_eligible & ~is_counted
                is_counted |= is_new
                depth = (parent_depth + np.int32(1)) * is_new
                is_parent = is_new & (depth < lookahead)
                probe_idx = np.flatnonzero(
                    is_eligible if ngrams is not ngrams_by_length[-1] else ()
                )
                is_parent[probe_idx] |= bloom.might_contain(
                    broadcast_filter.value, ngrams.hashes[probe_idx]
                )
                count_masks.append(is_new)
                parent_masks.append(is_parent)
                has_parents = is_parent[:-1] & is_parent[1:]
                parent_depth = np.maximum(depth[:-1], depth[1:])
        return count_masks, parent_masks
