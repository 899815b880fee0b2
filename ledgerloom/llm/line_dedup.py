"""Deduplicate lines across documents to remove boilerplate such as menus, notices and footers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.documents import (
    WHITE_SPACE,
    ascii_lower,
    row_key,
    clean_text,
    pack_row,
    unpack_row_with_results,
)
from ledgerloom.operators.costly import once, spread
from ledgerloom.operators.grouped import lookup
from ledgerloom.workspace import spooled


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = 2, min_length: int = 10
) -> DataFrame:
    """Remove cross-document duplicate lines from ``text`` and add ``n_lines`` and ``n_dropped``.

    Lines are compared after trimming whitespace and lowercasing ASCII letters. A line of at least
    ``min_length`` characters found in at least ``min_documents`` documents is kept only in the one
    with the smallest id, which retains every occurrence. ``n_lines`` is the count before removal.

    Null or empty text counts as one empty line and is returned as an empty string. Every input row
    produces an output row. Rows sharing an id are treated as one document, as are rows with a null
    id, which sort last. Texts are never truncated. Other columns are preserved unless an output
    column has the same name. Empty input produces empty output.

    Only hashes and positions are aggregated and joined, so texts are shuffled at most once.
    """
    lines = spooled(_hash_lines(spread(docs), min_length))
    doc_id = F.col("row_key.doc_id")
    duplicate_lines = (
        lines.select("line_hash", doc_id)
        .distinct()
        .groupBy("line_hash")
        .agg(F.count("*").alias("n_documents"), F.min("doc_id").alias("keeper"))
        .where(F.col("n_documents") >= min_documents)
    )
    dropped_positions = (
        lookup(lines, duplicate_lines, ["line_hash"], "inner")
        .where(~doc_id.eqNullSafe(F.col("keeper")))
        .groupBy("row_key")
        .agg(F.collect_set("position").alias("dropped"))
    )
    return _rebuild_texts(
        lookup(docs.select(row_key(), pack_row()), dropped_positions, ["row_key"])
    )


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    lines = docs.select(row_key(), clean_text().alias("text")).select(
        "row_key", F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    stripped = F.btrim("line", F.lit(WHITE_SPACE))
    return lines.where(F.length(stripped) >= min_length).select(
        "row_key", "position", F.unhex(F.md5(ascii_lower(stripped))).alias("line_hash")
    )


def _rebuild_texts(df: DataFrame) -> DataFrame:
    df = df.select(
        "row",
        F.coalesce("dropped", F.array()).alias("dropped"),
        once(F.split(clean_text("row.text"), "\n")).alias("lines"),
    )
    n_lines = F.size("lines")
    retained_positions = F.array_except(F.sequence(F.lit(0), n_lines - 1), "dropped")
    results = {
        "text": F.array_join(
            F.transform(retained_positions, lambda pos: F.get("lines", pos)), "\n"
        ),
        "n_lines": n_lines.cast("bigint"),
        "n_dropped": F.size("dropped").cast("bigint"),
    }
    return unpack_row_with_results(df, results)
