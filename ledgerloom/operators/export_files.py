"""Whole-file export parsing: each file is JSON Lines, one JSON array of objects, or unreadable."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import strict_json
from ledgerloom.functions.text import is_nonblank, split_lines
from ledgerloom.operators.costly import spread
from ledgerloom.operators.export_lines import is_part_file, select_files_with_fallback
from ledgerloom.schemas import get_record_keys


def select_export_files(files: DataFrame) -> DataFrame:
    """Select each folder's files with '.json' in their name, falling back to its 'part-' files."""
    return select_files_with_fallback(
        files, F.col("file_name").contains(".json"), is_part_file()
    )


def parse_files(files: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Replace each file's content with ``file_format``, ``n_records`` and a ``records`` array.

    The format is 'lines', 'document' or 'unreadable'. ``explode_file_records`` flattens the array.
    """
    keys = get_record_keys(*fields)
    content = F.col("content")

    def parse_line(line: Column) -> Column:
        return F.struct(
            strict_json.parse_object(line, keys).alias("fields"), line.alias("record")
        )

    def parse_element(value: Column) -> Column:
        record = strict_json.as_json(value)
        return F.struct(
            strict_json.as_object(value, keys).alias("fields"), record.alias("record")
        )

    def null_unless_all_objects(name: str) -> Column:
        return F.when(
            F.forall(name, lambda record: record["fields"].isNotNull()), F.col(name)
        )

    lines = null_unless_all_objects("_lines")
    document = null_unless_all_objects("_elements")
    elements = strict_json.parse_list(F.when(lines.isNull(), content))
    records = F.coalesce(lines, document)
    file_format = (
        F.when(lines.isNotNull(), "lines")
        .when(document.isNotNull(), "document")
        .otherwise("unreadable")
    )
    return (
        spread(files)
        .withColumn(
            "_lines",
            F.transform(F.filter(split_lines(content), is_nonblank), parse_line),
        )
        .withColumn("_elements", F.transform(elements, parse_element))
        .withColumns(
            {
                "file_format": file_format,
                "n_records": F.coalesce(F.array_size(records), F.lit(0)).cast("bigint"),
                "records": records,
            }
        )
        .drop("content", "_lines", "_elements")
    )


def explode_file_records(
    parsed_files: DataFrame, strings_only: Sequence[str] = ()
) -> DataFrame:
    """Return one row per record with its ``record_no`` in the file, fields as text and full JSON.

    A file without records is kept as one row with a null ``record``. JSON numbers are treated as
    missing in the fields listed in ``strings_only``.
    """

    def extract_field(name: str) -> Column:
        convert = strict_json.as_string if name in strings_only else strict_json.as_text
        return convert(F.col(f"_item.fields.{name}"))

    exploded = parsed_files.select(
        "*", F.posexplode_outer("records").alias("record_no", "_item")
    )
    fields = exploded.select("_item.fields.*").columns
    offset = (
        F.col("records_before") if "records_before" in exploded.columns else F.lit(0)
    )
    return (
        exploded.withColumns({name: extract_field(name) for name in fields})
        .withColumn("record_no", offset + F.col("record_no").cast("bigint") + 1)
        .withColumn("record", F.col("_item.record"))
        .drop("n_records", "records", "records_before", "_item")
    )


def summarize_files(files: DataFrame, parsed_files: DataFrame) -> DataFrame:
    """Return each file's format and record count, marking unparsed files as 'ignored'."""
    n_records = F.sum("n_records").alias("n_records")
    totals = parsed_files.groupBy("file_id", "file_format").agg(n_records)
    return (
        files.select("file_id", "run_id", "file_name")
        .join(totals, "file_id", "left")
        .fillna({"file_format": "ignored", "n_records": 0})
    )


def folder_problems(files: DataFrame, parsed_files: DataFrame) -> DataFrame:
    """Return the folders that cannot be converted, marked 'no_usable_file' or 'unreadable_file'."""
    unreadable_name = F.when(F.col("file_format") == "unreadable", F.col("file_name"))
    run_stats = parsed_files.groupBy("run_id").agg(
        F.count("*").alias("n_chosen"), F.min(unreadable_name).alias("first_unreadable")
    )
    problem = F.when(F.col("n_chosen").isNull(), "no_usable_file").when(
        F.col("first_unreadable").isNotNull(), "unreadable_file"
    )
    return (
        files.select("run_id")
        .distinct()
        .join(run_stats, "run_id", "left")
        .select("run_id", problem.alias("problem"), "first_unreadable")
        .where(F.col("problem").isNotNull())
    )
