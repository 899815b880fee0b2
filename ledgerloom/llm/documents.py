"""Document schema conventions and column helpers shared by all corpus operators.

A document table has an integer ``doc_id`` and a ``text`` column. Null text is treated as empty.
Operators select these two columns under internal names to avoid collisions with other columns.
Operators that return the input columns pass them through in a single struct, and a result column
overwrites any input column with the same name.
"""

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

WHITE_SPACE = " \t\n\x0b\x0c\r"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def clean_text(column: str = "text") -> Column:
    """Cast a column to a valid UTF-8 string, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, the cleaned ``text`` and any ``extra_cols``."""
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    return docs.select(doc_id, clean_text().alias("text"), *extra_cols)


def row_key() -> Column:
    """Build the join key for results. The text hash disambiguates null or duplicate ids."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("row_key")


def pack_row() -> Column:
    """Pack all columns into a struct named ``row``, for use with ``unpack_row_with_results``."""
    return F.struct("*").alias("row")


def unpack_row_with_results(df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Unpack the ``row`` struct and add ``results``, overwriting columns with the same name."""
    row = F.col("row")
    for name, value in results.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def normalize_whitespace(text: Column) -> Column:
    """Collapse whitespace to single spaces and trim. The regex skips existing single spaces."""
    return F.trim(
        F.regexp_replace(
            text, rf"{WHITESPACE_PATTERN}(?:{WHITESPACE_PATTERN}++|(?<!\x20))", " "
        )
    )


def word_count(text: Column, pattern: str = WORD_PATTERN) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("bigint")


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)
