"""Format conversations as token sequences with a loss mask for supervised fine-tuning."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloom.llm.batches import Columns, Ragged, map_rows_to_struct, strings
from ledgerloom.llm.documents import clean_text
from ledgerloom.llm.pre_tokens import token_ids
from ledgerloom.llm.vocabulary import get_added_tokens, decoder
from ledgerloom.llm.words import build_span_mask
from ledgerloom.operators.grouped import (
    lookup,
    with_ordered_id,
    running_sum,
    with_running_aggregates,
)
from ledgerloom.workspace import spooled

_FORMATTED_SCHEMA = "text STRING, input_ids ARRAY<INT>, loss_mask ARRAY<BOOLEAN>"
_TURNS_TYPE = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
_ROUND_TRIP_PROBE = " Mixed CASE,\n\t  spaces and é 😀 "


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format: ``begin``, then ``open_role`` role ``close_role`` text ``end`` for each turn.

    These four special tokens take the first ids after the tokenizer's vocabulary.
    ``foreign_markers`` are special tokens from other common templates, which are escaped in case
    the text is later used with one of them.
    """

    begin: str = "<s>"
    open_role: str = "[ROLE]"
    close_role: str = "[/ROLE]"
    end: str = "</s>"
    foreign_markers: tuple[str, ...] = ("[INST]", "[/INST]")
    learned_roles: tuple[str, ...] = ("assistant",)
    learns_end: bool = False

    @property
    def markers(self) -> tuple[str, ...]:
        return (self.begin, self.open_role, self.close_role, self.end)


class FormattedConversations(NamedTuple):
    text: str
    input_ids: np.ndarray
    loss_mask: np.ndarray


class ChatCodec:
    """Encode conversation turns as token ids and decode them back.

    A special token inside a role or text is escaped by inserting a backslash after its first
    character, even if it already has backslashes there. Unescaping removes one backslash, so the
    round trip is lossless.
    """

    def __init__(self, tokenizer: Tokenizer, template: ChatTemplate):
        self.tokenizer = tokenizer
        self.template = template
        self.first_reserved = max(
            tokenizer.get_vocab_size(with_added_tokens=False),
            max(tokenizer.get_added_tokens_decoder(), default=0) + 1,
        )
        special_tokens = [
            *template.markers,
            *template.foreign_markers,
            *get_added_tokens(tokenizer),
        ]
        first_chars = {"\\", *(token[:1] for token in special_tokens)}
        if any(
            len(token) < 2 or token[0] == "\\" or first_chars & set(token[1:])
            for token in special_tokens
        ):
            raise ValueError(
                "Control strings must be unable to overlap, and hold no backslash."
            )
        probe = tokenizer.encode(_ROUND_TRIP_PROBE, add_special_tokens=False)
        if tokenizer.decode(probe.ids) != _ROUND_TRIP_PROBE:
            raise ValueError(
                "This tokenizer loses text, so its conversations cannot be read back."
            )
        lookarounds = "|".join(
            rf"(?<={re.escape(token[0])})(?=\\*{re.escape(token[1:])})"
            for token in special_tokens
        )
        first_char_pattern = f"([{re.escape(''.join(sorted(first_chars)))}])"
        self._plain = re.compile(f"{first_char_pattern}(?:{lookarounds})")
        self._escaped = re.compile(rf"{first_char_pattern}(?:{lookarounds})\\")

    def escape(self, text: str) -> str:
        return self._plain.sub(r"\1\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub(r"\1", text)

    def assemble(self, turns: Sequence[tuple[str, str]]) -> FormattedConversations:
        """Format and tokenize a single conversation from its (role, text) pairs."""
        columns = self.assemble_all(
            pa.array([turns], _TURNS_TYPE), begins=np.array([True])
        )
        return FormattedConversations(
            *(strings(columns[name])[0] for name in FormattedConversations._fields)
        )

    def assemble_all(self, turns: pa.ListArray, begins: np.ndarray) -> Columns:
        """Build the ``FormattedConversations`` columns for a batch of turn lists.

        ``begins`` flags the rows that start a conversation. Each role and text is tokenized
        separately so that no token crosses a loss mask boundary.
        """
        template = self.template
        roles, texts = (
            strings(turns.flatten().field(name)) for name in ("role", "text")
        )
        contents = pa.array(map(self.escape, roles + texts), pa.string())
        marker_ids = [[self.first_reserved + i] for i in range(len(template.markers))]
        segment_tokens = Ragged.stacked(
            Ragged.from_lists(marker_ids), token_ids(self.tokenizer, contents)
        )
        segment_bytes = Ragged.from_strings(
            pa.concat_arrays([pa.array(template.markers), contents])
        )
        segments, text_positions = _build_segments(
            turns.value_lengths().to_numpy(), begins
        )

        ids = segments.expanded(segment_tokens)
        starts = np.concatenate([[0], np.cumsum(segment_tokens.sizes[segments.values])])
        loss_positions = text_positions[
            np.array([role in template.learned_roles for role in roles], bool)
        ]
        mask = build_span_mask(
            starts[loss_positions],
            starts[loss_positions + 1 + template.learns_end],
            starts[-1],
        )
        return {
            "text": segments.expanded(segment_bytes).to_strings(),
            "input_ids": ids.to_arrow(),
            "loss_mask": Ragged(mask, ids.sizes).to_arrow(),
        }

    def read_turns(self, input_ids: np.ndarray) -> list[tuple[str, str]]:
        """Decode token ids into one (role, text) pair per turn."""
        segments = self._read(
            input_ids, np.flatnonzero(input_ids > self.first_reserved)
        )
        return list(zip(segments[::3], segments[1::3], strict=True))

    def read_learned(self, input_ids: np.ndarray, loss_mask: np.ndarray) -> list[str]:
        """Decode the spans where ``loss_mask`` is true."""
        positions = np.flatnonzero(loss_mask)
        return self._read(
            input_ids[positions], np.flatnonzero(np.diff(positions, prepend=-2) > 1)
        )

    def _read(self, ids: np.ndarray, starts: np.ndarray) -> list[str]:
        """Decode the span from each offset in ``starts`` to the next, skipping template markers."""
        spans = Ragged(ids, np.diff(starts, prepend=0, append=len(ids)))
        return list(
            map(self.unescape, self._decode(spans.where(ids < self.first_reserved))[1:])
        )

    @cached_property
    def _decode(self) -> Callable[[Ragged], list[str]]:
        return decoder(self.tokenizer)


def _build_segments(
    n_turns: np.ndarray, begins: np.ndarray
) -> tuple[Ragged, np.ndarray]:
    """Return each row's ordered segment ids and the flattened position of each turn's text.

    Segment ids are assigned to the four markers first, then to all roles, then to all texts.
    """
    begin, open_role, close_role, end = range(4)
    role_ids = end + 1 + np.arange(n_turns.sum())
    text_ids = role_ids + len(role_ids)
    turn_segments = np.column_stack(
        np.broadcast_arrays(open_role, role_ids, close_role, text_ids, end)
    )
    rows = Ragged(turn_segments.ravel(), turn_segments.shape[1] * n_turns)
    segment_ids = np.insert(rows.values, rows.offsets[:-1][begins], begin)
    return Ragged(segment_ids, rows.sizes + begins), np.flatnonzero(
        segment_ids > end + len(role_ids)
    )


def format_conversations(
    turns_df: DataFrame,
    tokenizer: Tokenizer,
    template: ChatTemplate = ChatTemplate(),
    part_bytes: int = 2**20,
) -> DataFrame:
    """Return the formatted ``text``, ``input_ids`` and ``loss_mask`` for each ``conv_id``.

    ``turns_df`` must have ``conv_id``, ``turn`` (the turn number), ``role`` and ``text`` columns.
    The loss mask covers the text of the template's ``learned_roles``. Conversations larger than
    ``part_bytes`` are split into multiple rows at turn boundaries and flagged with ``is_split``,
    so no conversation has to fit in a single task. Concatenating the rows in ``part`` order gives
    the full sequence.

    A null role or text is treated as empty. Null turn numbers sort last, and ties are broken by
    role and text. Duplicate rows are kept as repeated turns. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input yields empty output. A single turn is
    never split, regardless of its size.
    """
    ChatCodec(
        tokenizer, template
    )  # Validate the tokenizer and template before any task runs.
    broadcast_tokenizer = turns_df.sparkSession.sparkContext.broadcast(tokenizer)

    def format_batch(batch: pa.RecordBatch) -> Columns:
        codec = ChatCodec(broadcast_tokenizer.value, template)
        return codec.assemble_all(batch["turns"], begins=batch["part"].to_numpy() == 0)

    cleaned_df = turns_df.select(
        F.struct("conv_id").alias("conversation"),
        F.struct(
            F.isnull("turn").alias("is_unnumbered"),
            "turn",
            clean_text("role").alias("role"),
            clean_text().alias("text"),
        ).alias("turn"),
    )
    formatted_col = map_rows_to_struct(
        format_batch, _FORMATTED_SCHEMA, turns=F.col("turns"), part=F.col("part")
    )
    return (
        _assign_parts(cleaned_df, part_bytes, sum(map(len, template.markers)))
        .groupBy("conversation", "part", "is_split")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
        .select(
            "conversation.conv_id", "part", "is_split", formatted_col.alias("formatted")
        )
        .select("conv_id", "part", "is_split", "formatted.*")
    )


def _assign_parts(df: DataFrame, part_bytes: int, marker_bytes: int) -> DataFrame:
    """Assign a ``part`` number to each turn. Only oversized conversations need to be sorted."""
    turn_bytes = (
        F.octet_length("turn.role") + F.octet_length("turn.text") + marker_bytes
    ).cast("bigint")
    sizes_df = df.groupBy("conversation").agg(F.sum(turn_bytes).alias("size"))
    oversized_df = spooled(sizes_df.where(F.col("size") > part_bytes))
    single_part_cols = {"part": F.lit(0).cast("bigint"), "is_split": F.lit(False)}
    if oversized_df.isEmpty():
        return df.withColumns(single_part_cols)

    ordered_df = with_ordered_id(
        lookup(df, oversized_df, ["conversation"], "semi"), df.columns, "place"
    )
    split_df = with_running_aggregates(
        ordered_df, ["conversation"], ["place"], {"start": running_sum(turn_bytes)}
    ).select(*df.columns, F.floor(F.col("start") / part_bytes), F.lit(True))
    return (
        lookup(df, oversized_df, ["conversation"], "anti")
        .withColumns(single_part_cols)
        .union(split_df)
    )
