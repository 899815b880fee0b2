"""Decode and hash formatted conversations to verify that tokenization is lossless."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from ledgerloom.llm.batches import strings
from ledgerloom.llm.chat import ChatCodec, ChatTemplate
from ledgerloom.session import register_helpers_by_value

_DIGEST_SCHEMA = (
    "conv_id BIGINT, n_turns BIGINT, turns_sha256 STRING, loss_chars BIGINT, loss_sha256 STRING, "
    "formatted_chars BIGINT, n_tokens BIGINT, n_loss_tokens BIGINT"
)
_ROWS_PER_BATCH = 10_000

_Part = tuple[int | None, int, np.ndarray, np.ndarray]


def digest_conversations(
    formatted_df: DataFrame,
    tokenizer: Tokenizer,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Return one row of digests and counts per conversation from ``format_conversations``.

    Digests are computed from the token ids and loss mask only. ``turns_sha256`` hashes each turn
    as role, newline, text, newline, and ``loss_sha256`` hashes the text selected by the loss mask.
    Hashing is sequential, so the parts of a split conversation are streamed through one task in
    constant memory. All other rows avoid the shuffle.
    """
    register_helpers_by_value()
    broadcast_tokenizer = formatted_df.sparkSession.sparkContext.broadcast(tokenizer)
    schema = to_arrow_schema(StructType.fromDDL(_DIGEST_SCHEMA))

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = ChatCodec(broadcast_tokenizer.value, template)
        conversations = groupby(_iter_parts(batches), key=itemgetter(0))
        rows = (
            (conv_id, *_digest_conversation(codec, parts))
            for conv_id, parts in conversations
        )
        for chunk in batched(rows, _ROWS_PER_BATCH):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk, strict=True)], schema
            )

    split_df = formatted_df.where("is_split").repartition("conv_id")
    return (
        formatted_df.where(~F.col("is_split"))
        .union(split_df.sortWithinPartitions("conv_id", "part"))
        .select(
            F.col("conv_id").cast("bigint"), F.length("text"), "input_ids", "loss_mask"
        )
        .mapInArrow(compute_digests, _DIGEST_SCHEMA)
    )


def _iter_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[_Part]:
    for batch in batches:
        yield from zip(
            batch[0].to_pylist(), *map(strings, batch.columns[1:]), strict=True
        )


def _digest_conversation(codec: ChatCodec, parts: Iterable[_Part]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = n_chars = n_tokens = n_loss_tokens = 0
    for _, text_length, input_ids, loss_mask in parts:
        for role, text in codec.read_turns(input_ids):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for text in codec.read_learned(input_ids, loss_mask):
            loss_hash.update(text.encode())
            loss_chars += len(text)
        n_chars += text_length
        n_tokens += len(input_ids)
        n_loss_tokens += np.count_nonzero(loss_mask)
    counts = (n_chars, n_tokens, n_loss_tokens)
    return n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), *counts
