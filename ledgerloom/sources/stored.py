"""Output tables with atomic overwrite, append and upsert.

Each write adds one directory, a *commit*, which is visible once its ``_SUCCESS`` marker exists::

    <path>/commit=000000003-0-0-<batch>/part-...

A delta commit contains only the rows of changed keys, so its cost scales with the batch rather than
the table; readers resolve each key to its latest commit. Other commits supersede a range of earlier
commits, encoded in the directory name. Tiered compaction keeps both the commit count and write
amplification logarithmic in the number of batches. Writes are idempotent per batch name, so retries
and restarts are safe. A table supports one writer at a time. Later batches may add columns, which
are null in earlier rows.

Superseded commits are removed from the table directory. Those written by the current process are
deleted. The library never deletes data from an earlier run, so the rest go to ``<path>_replaced``.
"""

import json
import re
import uuid
from collections.abc import Sequence
from dataclasses import asdict
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.operators.grouped import lookup
from ledgerloom.operators.sieves import MembershipFilter
from ledgerloom.sources import filesystem
from ledgerloom.sources.layout import PARQUET, Layout
from ledgerloom.workspace import spooled

COMMITS_PER_TIER = 8
# Below this size, shuffling the table is faster than building a membership filter.
_SIFTED_BYTES = 2**23
_BATCH_NAME = re.compile(r"[A-Za-z0-9_.-]+")
_written_by_this_process: set[str] = set()


class _Commit(NamedTuple):
    """A table commit, which supersedes the commits numbered in the range ``[start, stop)``."""

    number: int
    start: int
    stop: int
    batch: str

    @property
    def folder(self) -> str:
        return f"commit={self.number:09d}-{self.start}-{self.stop}-{self.batch}"

    @classmethod
    def at(cls, path: str) -> Self:
        *numbers, batch = path.rsplit("/commit=", 1)[1].split("/")[0].split("-", 3)
        return cls(*map(int, numbers), batch)


class StoredTable:
    """A table stored at ``path``. Upserts match on the ``key`` columns, which need not be unique."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str] = (),
        layout: Layout = PARQUET,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = list(key)
        self.layout = layout

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        return bool(filesystem.glob_paths(spark, f"{path}/commit=*/_SUCCESS"))

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open an existing table using the schema, key and layout in its metadata."""
        markers = filesystem.glob_paths(spark, f"{path}/commit=*/_SUCCESS")
        if not markers:
            raise FileNotFoundError(f"No table has been written at {path}.")
        folder = _Commit.at(markers[-1]).folder
        metadata = json.loads(filesystem.read_text(spark, f"{path}/_about/{folder}"))
        schema = StructType.fromJson(metadata["schema"])
        return cls(spark, path, schema, metadata["key"], Layout(**metadata["layout"]))

    def has_batch(self, batch: str) -> bool:
        has_commit = any(commit.batch == batch for commit in self._commits())
        return has_commit or filesystem.is_file(
            self.spark, f"{self.path}/_batches/of-{batch}"
        )

    def batches(self) -> set[str]:
        """Return the names of all batches ever written, including superseded ones."""
        markers = filesystem.glob_paths(self.spark, f"{self.path}/_batches/of-*")
        return {path.rsplit("/of-", 1)[1] for path in markers} | {
            c.batch for c in self._commits()
        }

    def replace(self, df: DataFrame, batch: str | None = None) -> None:
        """Overwrite the table with ``df`` and remove superseded commits from its directory."""
        self._commit(df, batch, superseding=self._live_commits(), is_whole_table=True)
        self._retire_superseded()

    def append(self, df: DataFrame, batch: str | None = None) -> None:
        """Append ``df`` to a table without a key."""
        if self.key:
            raise ValueError("A table with a key takes upserts, not appends.")
        self._add(df, batch)

    def upsert(
        self, df: DataFrame, batch: str | None = None, clearing: DataFrame | None = None
    ) -> None:
        """Replace all rows for keys in ``df``, and delete existing rows for keys in ``clearing``."""
        if not self.key:
            raise ValueError("A table without a key takes appends, not upserts.")
        self._add(df, batch, clearing)

    def compact(self) -> None:
        """Compact all commits into one to minimise read cost."""
        self.replace(self.read())

    def read(self) -> DataFrame:
        """Read the current rows. Large tables shuffle only keys present in multiple commits."""
        commits = self._live_commits()
        df = self._scan(commits)
        if (
            not self.key
            or len(commits) < 2
            or filesystem.get_max_input_bytes(df) < _SIFTED_BYTES
        ):
            return self._current(df, commits)
        key_versions = self._mentions(df, commits)
        key_hash = F.xxhash64(self._key_struct())
        is_shared = (F.min("commit") < F.max("commit")).alias("is_shared")
        hashes = key_versions.groupBy(F.xxhash64("_key")).agg(is_shared)
        overlap_filter = MembershipFilter(hashes.where("is_shared").drop("is_shared"))
        columns = self.schema.names
        if overlap_filter.masks.isEmpty():
            return df.select(*columns)
        latest_commits = _get_latest_commit_per_key(
            overlap_filter.caught(key_versions, F.xxhash64("_key"))
        )
        latest_df = self._written_in(
            overlap_filter.caught(df, key_hash), latest_commits
        )
        return (
            overlap_filter.passed(df, key_hash)
            .select(*columns)
            .union(latest_df.select(*columns))
        )

    def read_batch(self, batch: str) -> DataFrame:
        """Read the rows written by one batch, available at least until the next is written."""
        commits = [commit for commit in self._commits() if commit.batch == batch]
        if not commits:
            raise FileNotFoundError(f"{self.path} holds no batch {batch} of its own.")
        return self._scan(commits).select(*self.schema.names)

    def read_keys(
        self, keys: DataFrame, between: Sequence[Column | str] | None = None
    ) -> DataFrame:
        """Read the current rows matching ``keys``, using null-safe equality.

        The lookup uses the shard columns, or the table key if unsharded, and reads only the
        matching shards and pages. ``between`` names the lower and upper bounds, in ``keys``, of a
        range on the layout's first sort column. Rows outside that range may be pruned.
        """
        commits = self._live_commits()
        lookup_cols = self.layout.shard_by or self.key
        df, keys = self._candidates(keys, commits, between)
        lookup_keys = keys.select(F.struct(*lookup_cols).alias("_sought")).distinct()

        def filter_by_keys(source_df: DataFrame) -> DataFrame:
            keyed_df = source_df.withColumn("_sought", F.struct(*lookup_cols))
            return lookup(keyed_df, lookup_keys, ["_sought"], "semi")

        if not self.key or len(commits) < 2:
            return filter_by_keys(df).select(*self.schema.names)
        key_versions = filter_by_keys(self._mentions(df, commits).select("*", "_key.*"))
        return self._written_in(
            df, spooled(_get_latest_commit_per_key(key_versions))
        ).select(*self.schema.names)

    def read_near(
        self, keys: DataFrame, between: Sequence[Column | str] | None = None
    ) -> DataFrame:
        """Read a superset of the ``read_keys`` result, for callers that filter it with a join.

        A table without a key is read without shuffling its rows.
        """
        if self.key:
            return self.read_keys(keys, between)
        return self._candidates(keys, self._live_commits(), between)[0].select(
            *self.schema.names
        )

    def find(self, column: str, value: object) -> DataFrame:
        """Read current rows matching ``value``, scanning one shard if sharded by ``column``."""
        lookup_value = F.lit(value).cast(self.schema[column].dataType)
        commits = self._live_commits()
        df = self._scan(commits)
        if [column] == list(self.layout.shard_by):
            df = df.where(self.layout.may_hold(lookup_value))
        return self._current(df, commits).where(F.col(column) == lookup_value)

    def folders(self) -> list[str]:
        """Return the directories of all live commits."""
        return [f"{self.path}/{commit.folder}" for commit in self._live_commits()]

    def _extends(self, existing: Self) -> bool:
        """Return whether this table has the key, layout and at least the columns of ``existing``."""
        old_fields, new_fields = (
            {field.simpleString() for field in table.schema}
            for table in (existing, self)
        )
        configs = {
            json.dumps([table.key, asdict(table.layout)]) for table in (existing, self)
        }
        return old_fields <= new_fields and len(configs) == 1

    def _add(
        self, df: DataFrame, batch: str | None, clearing: DataFrame | None = None
    ) -> None:
        """Write a delta commit, compacting earlier commits first if needed.

        Compacted commits are retained until the next compaction so in-flight reads can finish.
        JSON Lines tables drop superseded rows immediately, because external tools read every line.
        """
        commits = self._live_commits()
        batch = batch or generate_batch_name()
        if commits and not self._extends(self.open(self.spark, self.path)):
            raise ValueError(
                f"The table at {self.path} has other columns, key or format."
            )
        if (tier := _select_commits_to_compact(commits)) and not self.has_batch(batch):
            self._retire_superseded()
            self._merge(tier, judged_by=tier)
        self._commit(df, batch, clearing)
        if self.layout.file_format == "json":
            self._drop_replaced_rows(batch)
            self._retire_superseded()

    def _drop_replaced_rows(self, batch: str) -> None:
        """Rewrite shards to remove superseded rows, reading only the shards ``batch`` affects."""
        commits = self._live_commits()
        batch_commits = [commit for commit in commits if commit.batch == batch]
        if not self.key or not batch_commits or len(commits) < 2:
            return
        keys = self._mentions(self._scan(batch_commits), batch_commits).select("_key.*")
        df = self._near(self._scan(commits), keys, commits)
        shard_col = F.col("shard") if self.layout.shard_by else F.lit("")
        key_locations = spooled(
            df.select(*self.key, "commit", shard_col.alias("shard")).distinct()
        )
        latest_commits = _get_latest_commit_per_key(
            self._mentions(key_locations, commits)
        )
        stale_shards = (
            self._written_in(key_locations, latest_commits, "anti")
            .select("commit", "shard")
            .distinct()
        )
        commits_by_number = {commit.number: commit for commit in commits}
        stale_shards = [
            (commits_by_number[number], shard)
            for number, shard in stale_shards.collect()
        ]
        if stale_shards and self.layout.shard_by:
            stale_shard_ids = [
                f"{commit.number}/{shard}" for commit, shard in stale_shards
            ]
            is_stale = F.concat_ws("/", "commit", "shard").isin(stale_shard_ids)
            self._commit(self._written_in(df.where(is_stale), latest_commits), None)
        for commit, shard in stale_shards:
            if self.layout.shard_by:
                self._retire(commit, [f"{commit.folder}/shard={shard}"])
            else:
                self._merge([commit], judged_by=commits)

    def _merge(self, commits: Sequence[_Commit], judged_by: Sequence[_Commit]) -> None:
        """Compact adjacent ``commits`` into one, dropping rows superseded within ``judged_by``."""
        df = self._scan(commits)
        tombstones = self._cleared(commits)
        if self.key:
            latest_commits = _get_latest_commit_per_key(
                self._mentions(self._scan(judged_by), judged_by)
            )
            df = self._written_in(df, latest_commits)
            needs_tombstones = (
                tombstones is not None and commits[0] != self._live_commits()[0]
            )
            tombstones = (
                self._written_in(tombstones, latest_commits)
                if needs_tombstones
                else None
            )
        self._commit(df, None, tombstones, commits)

    def _commit(
        self,
        df: DataFrame,
        batch: str | None,
        clearing: DataFrame | None = None,
        superseding: Sequence[_Commit] = (),
        is_whole_table: bool = False,
    ) -> None:
        batch = batch or generate_batch_name()
        if not _BATCH_NAME.fullmatch(batch):
            raise ValueError(
                f"A batch name holds letters, digits, '_', '.' and '-': {batch!r}"
            )
        if self.has_batch(batch):
            return
        metadata_paths = filesystem.glob_paths(
            self.spark, f"{self.path}/_about/commit=*"
        )
        superseded_range = (
            (superseding[0].number, superseding[-1].number + 1)
            if superseding
            else (0, 0)
        )
        commit = _Commit(
            _Commit.at(metadata_paths[-1]).number + 1 if metadata_paths else 0,
            *superseded_range,
            batch,
        )
        metadata = {
            "schema": self.schema.jsonValue(),
            "key": self.key,
            "layout": asdict(self.layout),
        }
        metadata["n_shards"] = self.layout.shard_count(df.sparkSession, is_whole_table)
        filesystem.write_text(
            self.spark, f"{self.path}/_about/{commit.folder}", json.dumps(metadata)
        )
        if metadata_paths and clearing is not None:
            tombstones = clearing.select(*self.key).distinct()
            PARQUET.write(tombstones, f"{self.path}/_cleared/{commit.folder}")
        folder = f"{self.path}/{commit.folder}"
        self.layout.write(df.to(self.schema.toNullable()), folder, metadata["n_shards"])
        _written_by_this_process.add(folder)

    def _retire_superseded(self) -> None:
        for commit in sorted(set(self._commits()) - set(self._live_commits())):
            filesystem.touch(self.spark, f"{self.path}/_batches/of-{commit.batch}")
            prefixes = ("", "_cleared/", "_about/")
            self._retire(commit, [f"{prefix}{commit.folder}" for prefix in prefixes])
            _written_by_this_process.discard(f"{self.path}/{commit.folder}")

    def _retire(self, commit: _Commit, subpaths: Sequence[str]) -> None:
        for subpath in subpaths:
            if f"{self.path}/{commit.folder}" in _written_by_this_process:
                filesystem.delete(self.spark, f"{self.path}/{subpath}")
            else:
                filesystem.move(
                    self.spark,
                    f"{self.path}/{subpath}",
                    f"{self.path}_replaced/{subpath}",
                )

    def _commits(self, prefix: str = "") -> list[_Commit]:
        markers = filesystem.glob_paths(
            self.spark, f"{self.path}/{prefix}commit=*/_SUCCESS"
        )
        return [_Commit.at(marker) for marker in markers]

    def _live_commits(self) -> list[_Commit]:
        commits = self._commits()
        return [
            commit
            for commit in commits
            if not any(c.start <= commit.number < c.stop for c in commits)
        ]

    def _candidates(
        self,
        keys: DataFrame,
        commits: Sequence[_Commit],
        between: Sequence[Column | str] | None,
    ) -> tuple[DataFrame, DataFrame]:
        """Return the candidate rows and keys for a lookup; both may include false positives.

        If a large table needs a full scan, both sides are prefiltered by their common key hashes.
        """
        full_scan_df = self._scan(commits)
        df = self._near(full_scan_df, keys, commits, between)
        if (
            df is not full_scan_df
            or not commits
            or filesystem.get_max_input_bytes(df) < _SIFTED_BYTES
        ):
            return df, keys
        lookup_cols = self.layout.shard_by or self.key
        key_hash = F.xxhash64(
            *(F.col(name).cast(self.schema[name].dataType) for name in lookup_cols)
        )
        table_hashes, lookup_hashes = (
            side.select(key_hash.alias("hash")).distinct() for side in (df, keys)
        )
        hash_filter = MembershipFilter(table_hashes.join(lookup_hashes, "hash", "semi"))
        return hash_filter.caught(df, key_hash), hash_filter.caught(keys, key_hash)

    def _near(
        self,
        df: DataFrame,
        keys: DataFrame,
        commits: Sequence[_Commit],
        between: Sequence[Column | str] | None = None,
    ) -> DataFrame:
        if not commits or not self.layout.shard_by:
            return df
        metadata_paths = (f"{self.path}/_about/{commit.folder}" for commit in commits)
        shard_counts = {
            json.loads(filesystem.read_text(self.spark, path))["n_shards"]
            for path in metadata_paths
        }
        return self.layout.near(df, keys, shard_counts, between)

    def _scan(self, commits: Sequence[_Commit], prefix: str = "") -> DataFrame:
        layout = PARQUET if prefix else self.layout
        schema = StructType([*self.schema]).add("commit", "string")
        folders = [commit.folder for commit in commits]
        df = layout.read(
            self.spark, schema, f"{self.path}/{prefix}".rstrip("/"), folders
        )
        return df.withColumn(
            "commit", F.substring_index("commit", "-", 1).cast("bigint")
        )

    def _cleared(self, commits: Sequence[_Commit]) -> DataFrame | None:
        tombstone_commits = [
            commit for commit in self._commits("_cleared/") if commit in commits
        ]
        return self._scan(tombstone_commits, "_cleared/") if tombstone_commits else None

    def _current(self, df: DataFrame, commits: Sequence[_Commit]) -> DataFrame:
        if self.key and len(commits) > 1:
            df = self._written_in(
                df, _get_latest_commit_per_key(self._mentions(df, commits))
            )
        return df.select(*self.schema.names)

    def _mentions(self, df: DataFrame, commits: Sequence[_Commit]) -> DataFrame:
        """Return the keys written or deleted by each commit."""
        key_versions = df.select(self._key_struct(), "commit")
        if (tombstones := self._cleared(commits)) is not None:
            key_versions = key_versions.union(
                tombstones.select(self._key_struct(), "commit")
            )
        return key_versions

    def _written_in(
        self, df: DataFrame, latest_commits: DataFrame, how: str = "semi"
    ) -> DataFrame:
        return lookup(
            df.select("*", self._key_struct()), latest_commits, ["_key", "commit"], how
        )

    def _key_struct(self) -> Column:
        return F.struct(*self.key).alias("_key")


def _get_latest_commit_per_key(mentions: DataFrame) -> DataFrame:
    return mentions.groupBy("_key").agg(F.max("commit").alias("commit"))


def _select_commits_to_compact(commits: Sequence[_Commit]) -> Sequence[_Commit]:
    """Return the trailing commits to compact, or an empty list if too few qualify.

    The tier starts at the first commit that covers no more writes than all later ones combined.
    """
    numbers = [-1, *(commit.number for commit in commits)]
    for index in range(len(commits) - COMMITS_PER_TIER + 1):
        if numbers[index + 1] - numbers[index] <= numbers[-1] - numbers[index + 1]:
            return commits[index:]
    return []


def generate_batch_name() -> str:
    return uuid.uuid4().hex[:16]


def replace_table(df: DataFrame, path: str, layout: Layout = PARQUET) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the stored rows."""
    table = StoredTable(df.sparkSession, path, df.schema, layout=layout)
    table.replace(df)
    return table.read()


def upsert_table(
    df: DataFrame,
    path: str,
    key: Sequence[str],
    clearing: DataFrame | None = None,
    batch: str | None = None,
    layout: Layout = PARQUET,
) -> DataFrame:
    """Upsert ``df`` into the table at ``path`` and return the rows written by this batch."""
    batch = batch or generate_batch_name()
    table = StoredTable(df.sparkSession, path, df.schema, key, layout)
    table.upsert(df, batch, clearing)
    return table.read_batch(batch)
