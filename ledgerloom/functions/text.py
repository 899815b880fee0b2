"""Column expressions for plain text and line handling.

Lines are terminated by a line feed. Non-empty text after the last line feed also counts as a line.
A line is blank if it contains only spaces, tabs and carriage returns.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def lower_non_empty(text: Column) -> Column:
    return F.lower(null_if_empty(text))


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8; return null if they are invalid."""
    return F.try_validate_utf8(content.cast("string"))


def split_lines(content: Column) -> Column:
    """Split text on line feeds. The last element is empty if the text ends with a line feed."""
    return F.split(content, "\n")


def is_nonblank(line: Column) -> Column:
    return line.rlike(r"[^ \t\r]")


def has_unterminated_line(content: Column) -> Column:
    """Check whether the last line is missing a trailing line feed."""
    return (content != "") & ~content.endswith("\n")


def newline_count(content: Column) -> Column:
    without_newlines = F.replace(content, F.lit("\n"))
    return (F.octet_length(content) - F.octet_length(without_newlines)).cast("bigint")


def line_count(content: Column) -> Column:
    return newline_count(content) + has_unterminated_line(content).cast("bigint")


def nonblank_line_count(content: Column) -> Column:
    return F.array_size(F.filter(split_lines(content), is_nonblank)).cast("bigint")
