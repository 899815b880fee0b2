"""Render each run's chart series as a small PNG. Identical series produce identical bytes."""

import struct
import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.ranking import collect_ordered
from ledgerloom.session import register_helpers_by_value

WIDTH, HEIGHT = 800, 480
_MARGIN = 50
# RGB values for the background, bars and text.
_PALETTE = bytes.fromhex("f8f9fa 4682b4 202020")
_BAR, _INK = 1, 2

# A 3 x 5 bitmap font: five octal digits per character, one for each row.
_GLYPHS = dict(
    zip(
        "0123456789#.-+ADEHNOPT ",
        "75557 26227 71747 71717 55711 74717 74757 71111 75757 75717 57575 00002 00700 02720 "
        "25755 65556 74647 55755 75555 25552 75744 72222 00000".split(),
        strict=True,
    )
)


def draw_charts(series: DataFrame, runs_without_data: DataFrame) -> DataFrame:
    """Render one PNG per run as ``content``: a bar chart or a 'NO DATA' placeholder."""

    @F.arrow_udf("binary")
    def render_png(charts: pa.Array) -> pa.Array:
        return pa.array(
            [_encode_png(_render_bars(bars or [])) for bars in charts.to_pylist()],
            pa.binary(),
        )

    register_helpers_by_value()
    bars = collect_ordered(F.struct("label", "value_eth", "value_label"), "rank").alias(
        "bars"
    )
    charts = series.groupBy("run_id").agg(bars)
    charts = charts.unionByName(
        runs_without_data.select("run_id"), allowMissingColumns=True
    )
    # Rows are small but expensive to render, so data size must not determine the partition count.
    n_partitions = series.sparkSession.sparkContext.defaultParallelism
    return charts.repartition(n_partitions, "run_id").select(
        "run_id", render_png("bars").alias("content")
    )


def _render_bars(bars: Sequence[dict]) -> np.ndarray:
    canvas = np.zeros((HEIGHT, WIDTH), np.uint8)
    if not bars:
        _draw_text(canvas, "NO DATA", WIDTH // 2, HEIGHT // 2 - 20, scale=8)
        return canvas
    _draw_text(canvas, f"TOP {len(bars)} - ETH", WIDTH // 2, 8, scale=4)
    values = np.array([0.0] + [bar["value_eth"] for bar in bars])
    y_coords = _MARGIN + (values.max() - values) / (np.ptp(values) or 1) * (
        HEIGHT - 2 * _MARGIN
    )
    axis_y, *end_ys = y_coords.astype(int)
    slot_width = WIDTH // len(bars)
    for index, (bar, end_y) in enumerate(zip(bars, end_ys, strict=True)):
        center_x = index * slot_width + slot_width // 2
        top = min(end_y, axis_y)
        canvas[
            top : max(end_y, axis_y) + 1,
            center_x - slot_width // 3 : center_x + slot_width // 3,
        ] = _BAR
        label_fits = len(bar["value_label"]) * 8 <= slot_width
        _draw_text(
            canvas,
            bar["value_label"] if label_fits else f"{bar['value_eth']:.2E}",
            center_x,
            top - 14,
        )
        _draw_text(canvas, bar["label"], center_x, HEIGHT - _MARGIN + 12)
    canvas[axis_y] = _INK
    return canvas


def _draw_text(
    canvas: np.ndarray, text: str, center_x: int, top: int, scale: int = 2
) -> None:
    glyph_rows = np.array(
        [[int(row) for row in _GLYPHS[character]] for character in text]
    ).T
    bitmap = (glyph_rows[:, :, None] >> np.array([3, 2, 1, 0]) & 1).reshape(5, -1)
    ys, xs = np.nonzero(bitmap.repeat(scale, axis=0).repeat(scale, axis=1))
    canvas[top + ys, np.clip(center_x - 2 * scale * len(text) + xs, 0, WIDTH - 1)] = (
        _INK
    )


def _encode_png(canvas: np.ndarray) -> bytes:
    """Encode the canvas as a 2-bit indexed PNG, using filter type 0 for every scanline."""

    def encode_chunk(chunk_type: bytes, data: bytes) -> bytes:
        return (
            struct.pack(">I", len(data))
            + chunk_type
            + data
            + struct.pack(">I", zlib.crc32(chunk_type + data))
        )

    packed = (
        canvas[:, 0::4] << 6
        | canvas[:, 1::4] << 4
        | canvas[:, 2::4] << 2
        | canvas[:, 3::4]
    )
    return (
        b"\x89PNG\r\n\x1a\n"
        + encode_chunk(b"IHDR", struct.pack(">IIBBBBB", WIDTH, HEIGHT, 2, 3, 0, 0, 0))
        + encode_chunk(b"PLTE", _PALETTE)
        + encode_chunk(
            b"IDAT", zlib.compress(np.pad(packed, ((0, 0), (1, 0))).tobytes())
        )
        + encode_chunk(b"IEND", b"")
    )
