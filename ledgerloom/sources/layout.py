"""Table storage layouts: Parquet, or JSON Lines that preserve precision, nulls and characters."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.functions import strict_json
from ledgerloom.session import get_shuffle_partitions
from ledgerloom.sources.key_index import (
    KEY_HASH,
    SMALL_PAGE_OPTIONS,
    collect_probes,
    build_probe_filter,
)

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "mode": "FAILFAST",
    "maxNumLen": str(2**31 - 1),
}
_FORMAT_OPTIONS = {"parquet": {}, "json": _JSON_OPTIONS}
# Unlike the text writer, the CSV writer supports a custom file extension. JSON text contains no
# control characters, so these options write each line unchanged.
_RAW_JSON_LINE_OPTIONS = {
    "extension": "json",
    "sep": "\x01",
    "quote": "\x02",
    "lineSep": "\n",
}
_EMPTY_PARTITION_MARKER = "~"
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


@dataclass(frozen=True)
class Layout:
    """A table's file format, partitioning, sharding and sort order.

    Attributes:
        file_format: 'parquet' or 'json' (JSON Lines).
        partition_by: Low-cardinality columns, with one directory per value.
        shard_by: High-cardinality columns, such as a run id. Rows are hashed on these into one
            directory per shuffle partition, so a single-key lookup reads one directory. Parquet
            is also sorted by the hash, so a multi-key lookup reads one page per key (see
            ``key_index``). Batches appended to such a table therefore need only one shard.
        sort_by: Sort order within each file of a sharded table or, for Parquet, within each key.
        spread: A column of JSON objects whose fields are flattened into the top level of each JSON
            line. Other columns override fields of the same name. On read, it holds the full line.
            If it is the only column, it must contain complete lines, which are written unchanged.
        aliases: (alias, column) pairs that add a column's value to that line under another name.
    """

    file_format: str = "parquet"
    partition_by: Sequence[str] = ()
    shard_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    spread: str | None = None
    aliases: Sequence[Sequence[str]] = ()

    @property
    def is_indexed(self) -> bool:
        return bool(self.shard_by) and self.file_format == "parquet"

    def shard_count(self, spark: SparkSession, is_whole_table: bool) -> int | None:
        if not self.shard_by:
            return None
        return (
            get_shuffle_partitions(spark)
            if is_whole_table or not self.is_indexed
            else 1
        )

    def write(self, df: DataFrame, path: str, n_shards: int | None = None) -> None:
        """Write ``df`` to a new directory, creating a ``_SUCCESS`` marker on completion."""
        data_cols = [name for name in df.columns if name not in self.partition_by]
        partition_cols = list(self.partition_by)
        df = df.withColumns(
            {name: _encode_partition_value(name) for name in self._text_folders(df)}
        )
        if self.shard_by:
            partition_cols.append("shard")
            df = df.withColumn(
                "shard", _compute_shard_name(self.shard_by, F.lit(n_shards))
            )
        if self.is_indexed:
            df = df.withColumn(KEY_HASH, F.xxhash64(*self.shard_by))
            df = df.orderBy(*partition_cols, KEY_HASH, *self.sort_by)
        elif self.shard_by:
            df = df.hint("rebalance", "shard").sortWithinPartitions(
                *partition_cols, *self.sort_by
            )
        if self.spread:
            writer = df.select(
                self._json_line(data_cols), *partition_cols
            ).write.format("csv")
            writer = writer.options(**_RAW_JSON_LINE_OPTIONS)
        else:
            writer = df.write.format(self.file_format).options(
                **_FORMAT_OPTIONS[self.file_format]
            )
        if self.is_indexed:
            writer = writer.options(**SMALL_PAGE_OPTIONS)
        writer.options(**_SUCCESS_MARKER_OPTIONS).partitionBy(*partition_cols).save(
            path
        )

    def read(
        self,
        spark: SparkSession,
        schema: StructType,
        base_path: str,
        subdirs: Sequence[str],
    ) -> DataFrame:
        """Read the output of ``write`` from the given subdirectories of ``base_path``.

        Subdirectories are named ``column=value``, using the last column of ``schema``.
        """
        partition_cols = [schema.names[-1], *self.partition_by]
        if self.shard_by:
            schema, partition_cols = StructType([*schema]).add("shard", "string"), [
                *partition_cols,
                "shard",
            ]
        if self.is_indexed:
            schema = schema.add(KEY_HASH, "long")
        paths = [f"{base_path}/{subdir}" for subdir in subdirs]
        if not paths:
            df = spark.read.schema(schema).load([]).limit(0)
        elif self.spread:
            text_schema = StructType([schema[name] for name in partition_cols]).add(
                self.spread, "string"
            )
            json_schema = StructType(
                [field for field in schema if field.name not in text_schema.names]
            )
            lines = spark.read.schema(text_schema).load(
                paths, "text", basePath=base_path, lineSep="\n"
            )
            parsed_cols = F.inline(
                F.array(F.from_json(self.spread, json_schema, _JSON_OPTIONS))
            )
            df = lines.select("*", parsed_cols) if json_schema.fields else lines
        else:
            reader = spark.read.schema(schema).options(
                **_FORMAT_OPTIONS[self.file_format]
            )
            df = reader.load(paths, self.file_format, basePath=base_path)
        return df.withColumns(
            {name: _decode_partition_value(name) for name in self._text_folders(df)}
        )

    def near(
        self,
        df: DataFrame,
        keys: DataFrame,
        shard_counts: Iterable[int],
        bounds: Sequence[Column | str] | None = None,
    ) -> DataFrame:
        """Prune the result of ``read`` to the shards and pages that may contain ``keys``."""
        key_cols = [
            F.col(name).cast(df.schema[name].dataType) for name in self.shard_by
        ]
        if not self.is_indexed:
            names = F.array(
                *(_compute_shard_name(key_cols, F.lit(count)) for count in shard_counts)
            )
            shards = [
                name for (name,) in keys.select(F.explode(names)).distinct().collect()
            ]
            return df.where(F.col("shard").isin(shards))
        probes = collect_probes(df, keys, F.xxhash64(*key_cols), bounds)
        if probes is None:
            return df
        shards = {
            f"{probe.key_hash % n}of{n}" for n in shard_counts for probe in probes
        }
        probe_filter = build_probe_filter(
            df.sparkSession, probes, next(iter(self.sort_by), None)
        )
        return df.where(F.col("shard").isin(sorted(shards)) & probe_filter)

    def may_hold(self, key: Column) -> Column:
        """Build the ``near`` filter for one key, parsing the shard count from names like '3of8'."""
        n_shards = F.substring_index("shard", "of", -1).cast("int")
        in_shard = F.col("shard") == _compute_shard_name([key], n_shards)
        hash_filter = (F.col(KEY_HASH) == F.xxhash64(key)) | F.isnull(KEY_HASH)
        return in_shard & hash_filter if self.is_indexed else in_shard

    def _text_folders(self, df: DataFrame) -> list[str]:
        return [name for name in self.partition_by if dict(df.dtypes)[name] == "string"]

    def _json_line(self, data_cols: Sequence[str]) -> Column:
        columns = {name: name for name in data_cols if name != self.spread} | dict(
            self.aliases
        )
        if not columns:
            return F.col(self.spread)
        row_struct = F.struct(
            *(F.col(column).alias(name) for name, column in columns.items())
        )
        json_prefix = F.regexp_extract(
            F.to_json(row_struct, _JSON_OPTIONS), r"(?s)(.*)\}", 1
        )
        members = strict_json.members_as_json(F.col(self.spread), without=list(columns))
        return F.concat(F.concat_ws(",", json_prefix, members), F.lit("}")).alias(
            "line"
        )


def _encode_partition_value(column: str) -> Column:
    """Encode empty strings, which Spark treats as null, and characters some file systems reject."""
    return F.when(F.col(column) == "", _EMPTY_PARTITION_MARKER).otherwise(
        F.url_encode(column)
    )


def _decode_partition_value(column: str) -> Column:
    return F.url_decode(F.replace(column, F.lit(_EMPTY_PARTITION_MARKER)))


def _compute_shard_name(key_cols: Sequence[Column | str], n_shards: Column) -> Column:
    return F.concat_ws("of", F.pmod(F.xxhash64(*key_cols), n_shards), n_shards)


def sharded_layout(*columns: str, sort_by: Sequence[str] = ()) -> Layout:
    """Return a sharded Parquet layout for tables that every batch queries by key.

    Skewed keys are split across tasks and files by ``sort_by``.
    """
    return Layout(shard_by=columns, sort_by=sort_by)


PARQUET = Layout()
JSON_LINES = Layout("json")
