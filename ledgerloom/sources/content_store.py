"""A content-addressed object store that deduplicates identical content.

Objects are stored as rows in a Parquet table to avoid creating billions of individual files.
Large objects span multiple rows, ordered by ``part``.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.artifacts import PART_TYPE, deduplicate_by_cid
from ledgerloom.operators.grouped import lookup
from ledgerloom.operators.uploads import ARTIFACT_KEY
from ledgerloom.sources.stored import StoredTable


class ContentStore:
    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(
            spark, path, f"cid STRING, part {PART_TYPE}, content BINARY"
        )

    def put(self, artifact_cids: DataFrame, parts: DataFrame) -> None:
        """Append the artifacts that are not already stored.

        ``artifact_cids`` holds the ``cid`` of each run's artifacts, and ``parts`` their content.
        """
        existing_cids = self.table.read().select("cid").distinct()
        new_artifacts = deduplicate_by_cid(artifact_cids).join(
            existing_cids, "cid", "anti"
        )
        self.table.append(lookup(parts, new_artifacts, ARTIFACT_KEY, "inner"))

    def get(self, cid: str) -> Iterator[bytes]:
        """Stream an object's parts in order. The iterator is empty if ``cid`` is not found."""
        parts = self.table.read().where(F.col("cid") == cid).orderBy("part")
        return (part.content for part in parts.toLocalIterator())
