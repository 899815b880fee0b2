"""Cutting files of any size into their lines or, if they are JSON arrays, their elements.

Whether a comma parts two elements depends on all that came before it: it must lie outside strings,
and within exactly one bracket. No task reads all that. Instead:

1. Each block is surveyed twice over, as if it began outside a string and as if it began inside.
2. Running sums over those small summaries tell how each block really begins: first whether in a
   string, from that how deep, and from that after how many cuts.
3. Each block is cut on its own. Only what lies before its first cut and after its last is shuffled,
   to be joined with the ends of the neighbouring blocks.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.blocks import BLOCK_KEY, BLOCK_ORDER, map_partition_rows
from ledgerloom.operators.grouped import lookup, running_sum, with_running_aggregates
from ledgerloom.operators.ranking import collect_ordered
from ledgerloom.workspace import spooled

MAX_RECORD_BYTES = 2**28

_BLOCK_KEY_SCHEMA = "file_id BIGINT, split BIGINT, block_no BIGINT"
_NESTING_STATS_TYPE = "STRUCT<rise: INT, level: INT, n_commas: INT>"
_BLOCK_STATS_SCHEMA = f"""
    {_BLOCK_KEY_SCHEMA}, n_bytes INT, n_line_feeds INT, opens_array BOOLEAN, n_quotes INT,
    outside {_NESTING_STATS_TYPE}, inside {_NESTING_STATS_TYPE}
"""
_PARTS_SCHEMA = f"""
    {_BLOCK_KEY_SCHEMA}, n_before BIGINT, n_cuts INT, is_element BOOLEAN, inner ARRAY<BINARY>,
    ends ARRAY<BINARY>
"""
# No JSON text holds this character, so what is left of an overlong item can pass for nothing.
_TRUNCATION_MARKER = b"\0"


def split_into_items(
    blocks: DataFrame, arrays: bool = False, max_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """The ``text`` of each item, with its ``file_id`` and its ``item_no`` from 1.

    An item is a line, without its line feed. With ``arrays``, a file that opens with a bracket is
    cut at its outermost commas instead, and its items say ``is_element``. The first and last of
    them keep the brackets. All items but a file's last, which may be empty, say ``is_closed``.

    A damaged file can seem to be a single item. One of more than ``max_bytes`` loses its middle.
    """
    rows = blocks.select(*BLOCK_KEY, "content")
    survey = spooled(
        map_partition_rows(
            rows, partial(_scan_blocks, arrays=arrays), _BLOCK_STATS_SCHEMA
        )
    )
    plan = _count_array_delimiters(survey) if arrays else _count_line_delimiters(survey)
    counted = {"n_before": running_sum("n_cuts")}
    plan = spooled(
        with_running_aggregates(plan, ["file_id"], BLOCK_ORDER, counted, survey)
    )

    middle = ["file_id", "n_before", "n_cuts"]
    spans = (
        plan.where("n_cuts = 0")
        .groupBy(*middle)
        .agg(F.sum("n_bytes").alias("overlong"))
    )
    plan = lookup(plan, spans.where(F.col("overlong") > max_bytes), middle)
    # Stored, the plan shows how small it is, and goes to the blocks instead of both being shuffled.
    plan = spooled(plan.drop("n_bytes"), dense=True)
    content = F.when(F.isnull("overlong"), F.col("content")).otherwise(
        F.lit(_TRUNCATION_MARKER)
    )
    planned = rows.join(plan, list(BLOCK_KEY))
    planned = planned.select(*BLOCK_KEY, "n_before", "n_cuts", "in_string", content)
    return _reassemble_items(
        spooled(
            map_partition_rows(planned, _split_blocks, _PARTS_SCHEMA),
            wide=True,
            dense=True,
        )
    )


def _count_line_delimiters(survey: DataFrame) -> DataFrame:
    unasked = F.lit(None).cast("boolean").alias("in_string")
    return survey.select(
        *BLOCK_KEY, "n_bytes", F.col("n_line_feeds").alias("n_cuts"), unasked
    )


def _count_array_delimiters(survey: DataFrame) -> DataFrame:
    """Each block's ``n_cuts`` and, if it is part of an array, whether it begins ``in_string``."""
    opening = F.min_by("opens_array", F.struct(*BLOCK_ORDER)).alias("is_array")
    openings = survey.dropna(subset="opens_array").groupBy("file_id").agg(opening)
    marked = lookup(survey, openings, ["file_id"])

    in_string = F.col("n_quotes_before") % 2 == 1
    reading = F.when(in_string, F.col("inside")).otherwise(F.col("outside"))
    for fold in (
        {"n_quotes_before": running_sum("n_quotes")},
        {"depth": running_sum(reading["rise"])},
    ):
        marked = with_running_aggregates(marked, ["file_id"], BLOCK_ORDER, fold, survey)
    n_commas = F.when(
        F.col("depth") + reading["level"] == 1, reading["n_commas"]
    ).otherwise(0)
    return marked.select(
        *BLOCK_KEY,
        "n_bytes",
        F.when(F.col("is_array"), n_commas)
        .otherwise(F.col("n_line_feeds"))
        .alias("n_cuts"),
        F.when(F.col("is_array"), in_string).alias("in_string"),
    )


def _reassemble_items(parts: DataFrame) -> DataFrame:
    """Items from the ``inner`` parts of blocks, which are whole, and their one or two ``ends``."""
    item = ("file_id", "is_element", "item_no")
    at = F.col("at")
    text = F.col("text").cast("string")
    whole = parts.select("*", F.posexplode("inner").alias("at", "text"))
    whole = whole.withColumn("item_no", F.col("n_before") + at + 2)
    ends = parts.select("*", F.posexplode("ends").alias("at", "text"))
    ends = ends.withColumn("item_no", F.col("n_before") + at * F.col("n_cuts") + 1)
    ends = ends.withColumn("position", F.struct(*BLOCK_ORDER))
    joined = ends.groupBy(*item).agg(
        F.array_join(collect_ordered(text), "").alias("text"),
        F.bool_or(at < F.size("ends") - 1).alias("is_closed"),
    )
    return joined.union(whole.select(*item, text, F.lit(True)))


class _NestingStats(NamedTuple):
    """How much deeper a block ends than it began, and its outermost commas with their level."""

    rise: int
    level: int
    commas: np.ndarray


class _StructuralIndex:
    """The quotes, brackets and commas of a block, without the quotes that are escaped."""

    def __init__(self, content: bytes):
        data = np.frombuffer(
            content.replace(b"\\\\", b"  ").replace(b'\\"', b"  "), np.uint8
        )
        self.places = np.flatnonzero(_matches_any_byte(data, b'",[]{}'))
        marks = data[self.places]
        self.is_quote = _matches_any_byte(marks, b'"')
        self.is_comma = _matches_any_byte(marks, b",")
        self.steps = _matches_any_byte(marks, b"[{").astype(
            np.int32
        ) - _matches_any_byte(marks, b"]}")

    def read(self, in_string: bool) -> _NestingStats:
        counts = np.cumsum(self.is_quote) % 2 == in_string
        steps = self.steps * counts
        is_comma = self.is_comma & counts
        levels = np.cumsum(steps)[is_comma]
        level = int(levels.min()) if len(levels) else 0
        return _NestingStats(
            int(steps.sum()), level, self.places[is_comma][levels == level]
        )


def _matches_any_byte(data: np.ndarray, wanted: bytes) -> np.ndarray:
    return np.logical_or.reduce([data == byte for byte in wanted])


def _scan_blocks(blocks: Iterable[tuple], arrays: bool) -> Iterator[tuple]:
    for *place, content in blocks:
        structure = [None] * 4
        if arrays:
            marks = _StructuralIndex(content)
            first = content.lstrip(b" \t\r\n")[:1]
            readings = map(marks.read, (False, True))
            structure = [first == b"[" if first else None, int(marks.is_quote.sum())]
            structure += [
                (rise, level, len(commas)) for rise, level, commas in readings
            ]
        yield *place, len(content), content.count(b"\n"), *structure


def _split_blocks(blocks: Iterable[tuple]) -> Iterator[tuple]:
    for *place, n_cuts, in_string, content in blocks:
        if in_string is None:
            parts = content.split(b"\n")
        else:
            cuts = (
                _StructuralIndex(content).read(in_string).commas.tolist()
                if n_cuts
                else []
            )
            parts = [content[a + 1 : b] for a, b in pairwise([-1, *cuts, len(content)])]
        yield *place, n_cuts, in_string is not None, parts[1:-1], parts[:1] + parts[1:][
            -1:
        ]
