"""Count the tokens in a corpus without encoding every document."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloom.llm.batches import Columns, Ragged, contiguous, map_slices
from ledgerloom.llm.documents import select_texts
from ledgerloom.llm.pre_tokens import encode_pre_tokens, pre_tokenize
from ledgerloom.operators.costly import spread
from ledgerloom.operators.grouped import lookup
from ledgerloom.workspace import settled, spooled

_MAX_COMMON_PRE_TOKEN_BYTES = 64
_PARTIAL_COUNTS_SCHEMA = "doc_id BIGINT, n_bytes BIGINT, n_common BIGINT, pre_token ARRAY<STRING>, frequency ARRAY<INT>"


class _CommonPreTokens(NamedTuple):
    pre_tokens: pa.Array
    n_pieces: pa.Array


def count_tokens(
    docs: DataFrame, tokenizer: Tokenizer, max_common: int = 300_000
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each document.

    Counts match the output of ``tokenizer`` without added special tokens. Null text has 0 bytes and
    0 tokens, and long texts are never truncated. Each input row produces one output row regardless
    of its id, so empty input gives empty output. Other columns are ignored.

    Merges never cross pre-token boundaries, so each distinct pre-token is encoded once and its
    token count is joined to the per-document pre-token frequencies. The most common pre-tokens
    would be hot keys and account for most of that join, so up to ``max_common`` of them (at most
    64 bytes each) are broadcast and only the rest are shuffled.
    """
    sc = docs.sparkSession.sparkContext
    tokenizer_bc = sc.broadcast(tokenizer)
    texts = select_texts(spread(docs))

    def count_occurrences(batch: pa.RecordBatch) -> Columns:
        vocabulary, codes = pre_tokenize(tokenizer_bc.value, batch["text"])
        return {"pre_token": vocabulary, "frequency": np.bincount(codes.values)}

    def count_pieces(batch: pa.RecordBatch) -> Columns:
        counts = encode_pre_tokens(tokenizer_bc.value, batch["pre_token"]).sizes
        return {
            "pre_token": batch["pre_token"],
            "total": batch["total"],
            "n_pieces": counts,
        }

    pre_token_totals = (
        map_slices(
            texts.select("text"),
            count_occurrences,
            "pre_token STRING, frequency BIGINT",
        )
        .groupBy("pre_token")
        .agg(F.sum("frequency").alias("total"))
    )
    pre_token_stats = settled(
        map_slices(
            pre_token_totals,
            count_pieces,
            "pre_token STRING, total BIGINT, n_pieces BIGINT",
        )
    )
    # Broadcast a plain tuple: pickle references classes by name, and executors may not have ours.
    common_bc = sc.broadcast(
        tuple(_collect_common_pre_tokens(pre_token_stats, max_common))
    )

    def count_batch(batch: pa.RecordBatch) -> Columns:
        return _count_pre_tokens(
            batch, tokenizer_bc.value, _CommonPreTokens(*common_bc.value)
        )

    partial_counts = map_slices(texts, count_batch, _PARTIAL_COUNTS_SCHEMA)
    return _sum_token_counts(
        spooled(partial_counts.withColumn("row_id", F.monotonically_increasing_id())),
        pre_token_stats,
    )


def _count_pre_tokens(
    batch: pa.RecordBatch, tokenizer: Tokenizer, common: _CommonPreTokens
) -> Columns:
    """Return each document's token count for common pre-tokens, and frequencies for the rest."""
    vocabulary, codes = pre_tokenize(tokenizer, batch["text"])
    n_pieces = common.n_pieces.take(pc.index_in(vocabulary, common.pre_tokens))
    rare = codes.where(np.asarray(n_pieces.is_null())[codes.values])
    packed_keys, counts = np.unique(
        rare.rows().astype(np.int64) << 32 | rare.values, return_counts=True
    )
    frequencies = Ragged(
        counts, np.bincount(packed_keys >> 32, minlength=len(batch))
    ).to_arrow()
    return {
        "doc_id": batch["doc_id"],
        "n_bytes": pc.binary_length(batch["text"]),
        "n_common": Ragged(
            n_pieces.fill_null(0).to_numpy()[codes.values], codes.sizes
        ).totals(),
        "pre_token": pa.ListArray.from_arrays(
            frequencies.offsets, vocabulary.take(packed_keys % 2**32)
        ),
        "frequency": frequencies,
    }


def _collect_common_pre_tokens(
    pre_token_stats: DataFrame, limit: int
) -> _CommonPreTokens:
    """Collect up to ``limit`` of the most frequent pre-tokens, in whole log2 frequency buckets."""
    eligible = pre_token_stats.where(
        F.octet_length("pre_token") <= _MAX_COMMON_PRE_TOKEN_BYTES
    )
    eligible = eligible.withColumn("power", F.floor(F.log2("total")))
    powers = []
    for power, n_pre_tokens in sorted(
        eligible.groupBy("power").count().collect(), reverse=True
    ):
        limit -= n_pre_tokens
        if limit >= 0:
            powers.append(power)
    selected = (
        eligible.where(F.col("power").isin(powers))
        .select("pre_token", "n_pieces")
        .toArrow()
    )
    return _CommonPreTokens(*map(contiguous, selected.columns))


def _sum_token_counts(
    partial_counts: DataFrame, pre_token_stats: DataFrame
) -> DataFrame:
    rare = partial_counts.select(
        "row_id", F.inline(F.arrays_zip("pre_token", "frequency"))
    )
    rare_counts = (
        rare.join(pre_token_stats, "pre_token")
        .groupBy("row_id")
        .agg(F.sum(F.col("frequency") * F.col("n_pieces")).alias("n_rare"))
    )
    n_tokens = F.col("n_common") + F.coalesce("n_rare", F.lit(0))
    return lookup(partial_counts, rare_counts, ["row_id"]).select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )
