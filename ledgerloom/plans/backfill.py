"""Backfill job: load the archive and export batches into one store, preserving every field.

Exports have no fixed schema, and their field names may differ only in case, which Spark columns
cannot. The store therefore maps each field name to its value as JSON text. This supports nested
values and, unlike VARIANT, preserves numbers of any length exactly as written.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import strict_json
from ledgerloom.operators import export_files
from ledgerloom.operators.costly import spread
from ledgerloom.schemas import RECORD_KEYS
from ledgerloom.sources.export_folders import as_selected_files
from ledgerloom.sources.layout import Layout
from ledgerloom.sources.stored import StoredTable, replace_table

ORIGIN_KEY = ("origin", "origin_id", "record_no")

_SOURCE_FIELD = "_source"
_FETCH_COLUMNS = ("fetched_at", "chain_id", "account", "feed")
_STORE_SCHEMA = """
    origin STRING, origin_id BIGINT, record_no BIGINT, run_id BIGINT, fetched_at TIMESTAMP,
    chain_id BIGINT, account STRING, feed STRING, fields MAP<STRING, STRING>
"""


def open_field_store(spark: SparkSession, path: str) -> StoredTable:
    """Open the table of all loaded records, with their provenance and ``fields`` map."""
    return StoredTable(spark, path, _STORE_SCHEMA, ["origin_id", "origin"])


def extract_archive_fields(raw: DataFrame) -> DataFrame:
    """Convert raw activity to store records with API field names. Extra columns keep their names."""
    columns = [name for name in raw.columns if name not in ("seq", *_FETCH_COLUMNS)]
    field_names = F.array(*(F.lit(RECORD_KEYS.get(name, name)) for name in columns))
    quoted = (f"`{name.replace('`', '``')}`" for name in columns)
    json_values = F.array(*(strict_json.to_json_text(F.col(name)) for name in quoted))
    return raw.select(
        F.lit("archive").alias("origin"),
        F.col("seq").alias("origin_id"),
        F.lit(1).cast("bigint").alias("record_no"),
        *(name for name in _FETCH_COLUMNS if name in raw.columns),
        F.map_filter(
            F.map_from_arrays(field_names, json_values), lambda _, v: v != "null"
        ).alias("fields"),
    )


def extract_export_fields(exports: DataFrame | str) -> DataFrame:
    """Extract records, with all top-level fields, from the selected files that are readable."""
    records = export_files.explode_file_records(
        export_files.parse_files(as_selected_files(exports))
    )
    return records.where(F.isnotnull("record_no")).select(
        F.lit("export").alias("origin"),
        F.col("file_id").alias("origin_id"),
        "record_no",
        "run_id",
        strict_json.parse_member_map(F.col("record")).alias("fields"),
    )


def load_archive(raw: DataFrame, path: str) -> None:
    """Upsert a batch of raw activity into the store. Existing rows are not duplicated."""
    open_field_store(raw.sparkSession, path).upsert(extract_archive_fields(spread(raw)))


def load_exports(exports: DataFrame | str, path: str) -> None:
    """Upsert a batch of export files into the store. Reloading a file replaces its records.

    File selection within a folder considers only the files in this batch.
    """
    records = extract_export_fields(exports)
    open_field_store(records.sparkSession, path).upsert(records)


def export_store(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Overwrite ``all_records`` with the store as JSON Lines, and return each ``line``.

    Fields are written at the top level with their original names and types. A leading ``_source``
    field holds the provenance, and is prefixed with extra underscores if its name would collide.
    """
    records = open_field_store(spark, path).read()
    conflicting_names = F.filter(
        F.map_keys("fields"), lambda name: name.rlike(rf"\A_*{_SOURCE_FIELD}\z")
    )
    max_length = (
        records.agg(
            F.max(F.array_max(F.transform(conflicting_names, F.char_length)))
        ).first()[0]
        or 0
    )
    source = F.to_json(F.struct(*records.drop("fields").columns), {"timeZone": "UTC"})
    members = F.map_concat(
        F.create_map(F.lit(_SOURCE_FIELD.rjust(max_length + 1, "_")), source), "fields"
    )
    lines = records.select(strict_json.member_map_to_json(members).alias("line"))
    return replace_table(lines, f"{output}/all_records", Layout("json", spread="line"))


def describe_lines(lines: DataFrame) -> DataFrame:
    """Return each exported record's origin and the names, types and values of its non-null fields."""
    members = F.col("members")
    source = strict_json.as_object(
        members[0]["value"], dict(zip(ORIGIN_KEY, ORIGIN_KEY, strict=True))
    )
    fields = F.sort_array(
        F.filter(members, lambda member, i: (i > 0) & member["value"].isNotNull())
    )
    types = F.transform("fields.value", strict_json.type_name)
    text_values = F.transform("fields.value", strict_json.as_text)
    return (
        lines.select(strict_json.parse_members(F.col("line")).alias("members"))
        .select(source.alias("source"), fields.alias("fields"))
        .select(
            strict_json.as_text(F.col("source.origin")).alias("origin"),
            *(
                strict_json.as_text(F.col("source")[n]).cast("bigint").alias(n)
                for n in ORIGIN_KEY[1:]
            ),
            F.array_join("fields.name", ",").alias("field_names"),
            F.array_join(types, ",").alias("field_types"),
            F.array_join(text_values, ",", "").alias("field_texts"),
        )
    )
