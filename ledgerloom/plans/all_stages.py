"""Resumable end-to-end pipeline: ingest, snapshot, publish and prepare mint requests.

Each stage reads only the previous stage's stored output for the same batch, and commits its own
table last. A stage is skipped if its table already contains the batch.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.addresses import is_address
from ledgerloom.functions.content_ids import cid_to_uri
from ledgerloom.operators import artifacts
from ledgerloom.operators.ranking import SNAPSHOT_SIZE, newest
from ledgerloom.plans import ingest
from ledgerloom.sources.content_store import ContentStore
from ledgerloom.sources.stored import StoredTable, upsert_table
from ledgerloom.workspace import checkpoint_eagerly, spooled

STAGES = ("ingest", "snapshot", "publish", "mint")

_STAGE_OUTPUT_SCHEMA = (
    "n_records BIGINT, n_snapshot BIGINT, data_cid STRING, token_uri STRING"
)


@dataclass
class AllStages:
    """A pipeline execution over ``runs``. Reuse ``batch`` to resume, or change it to reprocess."""

    runs: DataFrame
    pages: ingest.PageSource
    output: str
    batch: str
    snapshot_size: int = SNAPSHOT_SIZE

    def __post_init__(self) -> None:
        spark = self.runs.sparkSession
        run_key = ["run_id"]
        self.records = ingest.open_records_table(spark, self.output)
        self.snapshots = StoredTable(
            spark,
            f"{self.output}/snapshots",
            ingest.RECORD_SCHEMA,
            run_key,
            ingest.RUN_LAYOUT,
        )
        self.store = ContentStore(spark, f"{self.output}/content")
        self.manifest = StoredTable(
            spark,
            f"{self.output}/manifest",
            f"run_id BIGINT, {_STAGE_OUTPUT_SCHEMA}",
            run_key,
        )
        self.status = StoredTable(
            spark,
            f"{self.output}/status",
            f"run_id BIGINT, status STRING, {_STAGE_OUTPUT_SCHEMA}",
            run_key,
        )

    def run(self) -> DataFrame:
        """Run the unfinished stages in order, and return each run's status."""
        for stage in STAGES:
            self.run_stage(stage)
        return self.status.read_batch(self.batch)

    def run_stage(self, stage: str) -> None:
        """Run one stage from the previous stage's stored output, unless already committed."""
        table, stage_fn = {
            "ingest": (self.records, self._ingest),
            "snapshot": (self.snapshots, self._snapshot),
            "publish": (self.manifest, self._publish),
            "mint": (self.status, self._prepare_mints),
        }[stage]
        if not table.has_batch(self.batch):
            stage_fn()

    def _ingest(self) -> None:
        ingest.ingest(self.runs, self.pages, self.output, self.batch)

    def _snapshot(self) -> None:
        records = self.records.read_batch(self.batch).withColumnRenamed(
            "position", "seq"
        )
        snapshots = newest(records, ["run_id"], self.snapshot_size)
        self.snapshots.upsert(snapshots, self.batch, clearing=self.runs)

    def _publish(self) -> None:
        serialized = spooled(
            artifacts.serialize_snapshots(
                self.snapshots.read_batch(self.batch), ["run_id"]
            )
        )
        data_artifacts = serialized.withColumn("artifact_kind", F.lit("data"))
        self.store.put(data_artifacts, artifacts.build_single_parts(serialized, "data"))
        scans = ingest.open_scans_table(self.runs.sparkSession, self.output).read_batch(
            self.batch
        )
        count_with_placeholder = F.greatest("n_records", F.lit(1))
        manifest = serialized.join(scans, "run_id").select(
            "run_id",
            count_with_placeholder.alias("n_records"),
            F.col("n_rows").alias("n_snapshot"),
            F.col("cid").alias("data_cid"),
            cid_to_uri(F.col("cid")).alias("token_uri"),
        )
        self.manifest.upsert(manifest, self.batch, clearing=self.runs)

    def _prepare_mints(self) -> None:
        status = (
            F.when(F.isnull("data_cid"), "ingest_failed")
            .when(
                is_address(F.col("contract")) & is_address(F.col("recipient")), "ready"
            )
            .otherwise("mint_blocked")
        )
        results = checkpoint_eagerly(
            self.runs.select("run_id", "contract", "recipient")
            .join(self.manifest.read_batch(self.batch), "run_id", "left")
            .withColumn("status", status)
        )
        ready = results.where(F.col("status") == "ready")
        requests = ready.select("run_id", "contract", "recipient", "token_uri")
        upsert_table(
            requests, f"{self.output}/mint_requests", ["run_id"], self.runs, self.batch
        )
        self.status.upsert(results, self.batch)
