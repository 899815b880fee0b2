"""File decompression, with the format detected from magic bytes rather than the file name."""

import bz2
import lzma
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import functions as F

from ledgerloom.operators.blocks import (
    BLOCK_KEY,
    BLOCK_BYTES,
    BLOCK_ORDER,
    BLOCK_SCHEMA,
    FileBlocks,
    iter_blocks,
    map_partition_rows,
)
from ledgerloom.operators.grouped import lookup
from ledgerloom.session import get_shuffle_partitions
from ledgerloom.workspace import spooled

# Magic bytes for each format, in hex. For bzip2 they are "BZh", the compression level, and either
# a block header or the end-of-stream marker.
SIGNATURES = {
    "gzip": "1F8B",
    "bzip2": "425A683[1-9](314159265359|177245385090)",
    "xz": "FD377A585A00",
}
_SIGNATURE_BYTES = 10


def unpacked(source: FileBlocks) -> FileBlocks:
    """Return the files with their ``compression`` (or 'none'), and their decompressed blocks.

    Compressed files are not splittable, so each streams through one task in constant memory.
    Multi-member files are supported. ``damage`` flags a file as 'cut_short' or 'corrupt'.
    A damaged file's entire content is replaced by one non-JSON line that names the error.
    """
    header = F.min_by(
        F.substring("content", 1, _SIGNATURE_BYTES), F.struct(*BLOCK_ORDER)
    )
    matches = (
        F.when(F.hex(header).rlike(f"^{signature}"), name)
        for name, signature in SIGNATURES.items()
    )
    compression = F.coalesce(*matches, F.lit("none")).alias("compression")
    formats = spooled(source.blocks.groupBy("file_id").agg(compression))
    files = source.files.join(formats, "file_id", "left")
    blocks = source.blocks

    compressed = formats.where(F.col("compression") != "none")
    if not compressed.isEmpty():
        sorted_blocks = (
            lookup(blocks, compressed, ["file_id"], "inner")
            .repartition(get_shuffle_partitions(blocks.sparkSession), "file_id")
            .sortWithinPartitions(*BLOCK_KEY)
            .select("file_id", "compression", "content")
        )
        decompressed = map_partition_rows(
            sorted_blocks, _decompress_files, f"{BLOCK_SCHEMA}, fault STRING"
        )
        decompressed = spooled(decompressed, wide=True)
        blocks = lookup(blocks, compressed, ["file_id"], "anti").unionByName(
            decompressed.drop("fault")
        )
        files = files.join(
            decompressed.select("file_id", "fault").dropna(), "file_id", "left"
        )
        files = spooled(
            files.withColumn("damage", F.coalesce("damage", "fault")).drop("fault")
        )

    damaged = files.where(F.isnotnull("damage"))
    error_line = F.format_string("<damaged file: %s>", "damage").cast("binary")
    error_blocks = damaged.select("file_id", F.lit(0), F.lit(0), error_line)
    return FileBlocks(
        files, lookup(blocks, damaged, ["file_id"], "anti").union(error_blocks)
    )


def _decompress_files(blocks: Iterable[tuple[int, str, bytes]]) -> Iterator[tuple]:
    for (file_id, compression), group in groupby(blocks, itemgetter(0, 1)):
        try:
            content = decompress_chunks(compression, (chunk for _, _, chunk in group))
            yield from (
                (file_id, 0, *block, None) for block in enumerate(iter_blocks(content))
            )
        except EOFError:
            yield file_id, None, None, None, "cut_short"
        except (OSError, lzma.LZMAError, zlib.error):
            yield file_id, None, None, None, "corrupt"


def decompress_chunks(compression: str, chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Decompress incrementally, allowing zero padding after a member but no trailing garbage.

    The standard library's readers would silently stop at a corrupt second member.
    """
    make_decompressor = {
        "gzip": partial(zlib.decompressobj, 16 + zlib.MAX_WBITS),
        "bzip2": bz2.BZ2Decompressor,
        "xz": partial(lzma.LZMADecompressor, lzma.FORMAT_XZ),
    }[compression]
    decompressor = None
    for data in chunks:
        while decompressor or (data := data.lstrip(b"\0")):
            decompressor = decompressor or make_decompressor()
            yield (output := decompressor.decompress(data, BLOCK_BYTES))
            if decompressor.eof:
                decompressor, data = None, decompressor.unused_data
            elif (
                not (data := getattr(decompressor, "unconsumed_tail", b""))
                and len(output) < BLOCK_BYTES
            ):
                break
    if decompressor:
        raise EOFError("The last member has no end.")
