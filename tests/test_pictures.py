"""Tests that decode the rendered PNG charts and check their pixels."""

import struct
import zlib

import numpy as np
import pytest

from ledgerloom.operators.pictures import HEIGHT, WIDTH
from ledgerloom.plans.chart import draw
from ledgerloom.sources.tables import read_table
from tests.brute_force import exports
from tests.brute_force.basics import Tables
from tests.helpers import lines, table

BAR = 1


def decode(png):
    assert png[:8] == b"\x89PNG\r\n\x1a\n"
    chunks, remaining = {}, bytes(png[8:])
    while remaining:
        end = 8 + int.from_bytes(remaining[:4])
        assert zlib.crc32(remaining[4:end]) == int.from_bytes(remaining[end : end + 4])
        chunks[remaining[4:8]], remaining = remaining[8:end], remaining[end + 4 :]
    assert struct.unpack(">IIBB", chunks[b"IHDR"][:10]) == (WIDTH, HEIGHT, 2, 3)
    packed = np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(
        HEIGHT, -1
    )[:, 1:]
    return (packed[:, :, None] >> np.array([6, 4, 2, 0]) & 3).reshape(HEIGHT, WIDTH)


def test_bar_heights_are_proportional_to_amounts(spark, output):
    content = lines(*({"value": value} for value in ("1e18", "4e18", "-2e18")))
    files = [
        {"run_id": run_id, "content": text}
        for run_id, text in enumerate([content, content, ""])
    ]
    images = dict(
        draw(table(spark, "export_files", files), output)
        .select("run_id", "content")
        .collect()
    )
    bar_centers = [WIDTH // 6, WIDTH // 2, WIDTH * 5 // 6]
    heights = (decode(images[0]) == BAR).sum(axis=0)[bar_centers]
    assert heights / heights[1] == pytest.approx([4, 1, 2], rel=0.03)
    assert images[0] == images[1]
    assert set(np.unique(decode(images[2]))) == {0, 2}


def test_renders_image_for_every_chartable_or_empty_run(spark, odd_folder, output):
    tables = Tables(odd_folder)
    charted_run_ids = {row[0] for row in exports.chart_top_transfers(tables)}
    nonempty_run_ids = {row[0] for row in exports.live_summary(tables)}
    images = draw(read_table(spark, odd_folder, "export_files"), output).collect()
    expected = charted_run_ids | (exports.folders(tables).keys() - nonempty_run_ids)
    assert sorted(image.run_id for image in images) == sorted(expected)
    assert all(decode(image.content).any() for image in images)
