"""Parse records from files read in blocks, using the rules of ``export_files.parse_files``."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import strict_json
from ledgerloom.functions.text import is_nonblank
from ledgerloom.operators.blocks import FileBlocks
from ledgerloom.operators.costly import spread
from ledgerloom.operators.cutting import split_into_items
from ledgerloom.operators.grouped import lookup, running_sum, with_running_aggregates
from ledgerloom.workspace import spooled

_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_ARRAY_PATTERN = rf"(?s)\A{_WHITESPACE_PATTERN}\[(.*)\]{_WHITESPACE_PATTERN}\z"
_EMPTY_ARRAY_PATTERN = (
    rf"\A{_WHITESPACE_PATTERN}\[{_WHITESPACE_PATTERN}\]{_WHITESPACE_PATTERN}\z"
)


class FileRecords(NamedTuple):
    """The result of ``read_records``.

    Attributes:
        files: Each file with its ``file_format`` ('lines', 'document' or 'unreadable'),
            ``n_records`` and ``first_bad_item``, the first line or element that is not a JSON object.
        records: The ``file_id``, ``record_no`` and single-line ``record`` of the readable files.
    """

    files: DataFrame
    records: DataFrame


def read_records(source: FileBlocks) -> FileRecords:
    """Validate each file as a whole and extract its records, without loading it in one task."""
    blocks = lookup(source.blocks, source.files, ["file_id"], "semi")
    items = spooled(
        _validate_items(spread(split_into_items(blocks, arrays=True))), dense=True
    )
    first_bad = F.min(F.when(F.col("is_bad"), F.col("item_no")))
    file_stats = items.groupBy("file_id", "is_element").agg(
        F.when(first_bad.isNotNull(), "unreadable")
        .when(F.col("is_element"), "document")
        .otherwise("lines")
        .alias("file_format"),
        F.when(first_bad.isNull(), F.count("record")).otherwise(0).alias("n_records"),
        first_bad.alias("first_bad_item"),
        F.max(F.when(F.isnotnull("record"), F.col("item_no"))).alias("last_item"),
    )
    files = spooled(source.files.join(file_stats.drop("is_element"), "file_id"))

    def get_records(selected_files: DataFrame) -> DataFrame:
        non_null_items = items.select("file_id", "item_no", "record").dropna()
        return lookup(
            non_null_items, selected_files.where("n_records > 0"), ["file_id"], "semi"
        )

    # Only files with blank lines between records need a shuffle to renumber them.
    contiguous = get_records(files.where("last_item = n_records"))
    with_gaps = get_records(files.where("last_item > n_records"))
    with_gaps = with_running_aggregates(
        with_gaps, ["file_id"], ["item_no"], {"n_before": running_sum(F.lit(1))}
    )
    records = contiguous.union(
        with_gaps.select("file_id", F.col("n_before") + 1, "record")
    )
    return FileRecords(
        files.drop("last_item"), records.withColumnRenamed("item_no", "record_no")
    )


def _validate_items(items: DataFrame) -> DataFrame:
    """Return each item's ``record`` (null for a blank line or empty array) and ``is_bad`` flag.

    An array element is wrapped in its missing outer brackets and must then form a complete array.
    Valid JSON only has line breaks between tokens, so they can safely be removed.
    """
    text = F.col("text")
    is_element = F.col("is_element")
    is_first = F.col("item_no") == 1
    is_last = ~F.col("is_closed")
    array_text = F.concat_ws("", F.when(~is_first, "["), text, F.when(~is_last, "]"))
    is_empty_array = is_first & is_last & text.rlike(_EMPTY_ARRAY_PATTERN)
    record = F.when(
        is_element & ~is_empty_array, F.regexp_extract(array_text, _ARRAY_PATTERN, 1)
    )
    extracted = items.withColumn(
        "record", record.when(~is_element & is_nonblank(text), text)
    )
    return extracted.select(
        "file_id",
        "is_element",
        "item_no",
        (F.isnotnull("record") & ~strict_json.is_json_object(F.col("record"))).alias(
            "is_bad"
        ),
        F.trim(F.regexp_replace("record", rf"[\r\n]{_WHITESPACE_PATTERN}", "")).alias(
            "record"
        ),
    )
