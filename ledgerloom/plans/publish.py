"""Publish jobs that store each run's data, chart and token metadata by content ID (CID)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.content_ids import cid_to_uri
from ledgerloom.operators import artifacts, uploads
from ledgerloom.operators.activity import union_batches
from ledgerloom.operators.export_lines import select_data_files
from ledgerloom.operators.grouped import lookup
from ledgerloom.operators.uploads import ARTIFACT_KEY
from ledgerloom.schemas import TABLE_SCHEMAS
from ledgerloom.sources.content_store import ContentStore
from ledgerloom.sources.export_folders import as_export_chunks
from ledgerloom.sources.pinning import PinningService, upload
from ledgerloom.sources.remote import RateLimit
from ledgerloom.sources.stored import (
    StoredTable,
    generate_batch_name,
    replace_table,
    upsert_table,
)
from ledgerloom.workspace import checkpoint_eagerly

_REMOTE_CID_SCHEMA = "content_cid STRING, n_attempts BIGINT, outcome STRING, cid STRING"


def publish(
    exports: DataFrame | str,
    images: DataFrame,
    runs: DataFrame,
    chains: DataFrame,
    output: str,
) -> DataFrame:
    """Write each run's artifacts to the ``content`` store and return its ``manifest`` entry.

    The manifest is written after the content, so it never references missing artifacts. Metadata
    is generated only for runs with an image. ``runs_without_data`` lists runs with nothing to
    publish. Files read from a path are hashed and stored in chunks, so no file has to fit in a
    task's memory.
    """
    files = as_export_chunks(exports)
    parts, cids = _build_data_and_image_artifacts(files, images)
    metadata_parts = _metadata(cids, runs, chains)
    cids = checkpoint_eagerly(
        union_batches(cids, artifacts.compute_single_part_cids(metadata_parts))
    )
    store = ContentStore(files.sparkSession, f"{output}/content")
    store.put(cids, union_batches(parts, metadata_parts))

    primary_kind = F.when(F.isnotnull("metadata_cid"), "metadata").otherwise("data")
    manifest = _build_manifest(cids).select(
        "run_id",
        "n_lines",
        "data_bytes",
        "data_cid",
        "image_cid",
        "metadata_cid",
        primary_kind.alias("primary_kind"),
        cid_to_uri(F.col("primary_cid")).alias("token_uri"),
    )
    entries = upsert_table(manifest, f"{output}/manifest", ["run_id"], clearing=files)

    published = StoredTable.open(files.sparkSession, f"{output}/manifest").read()
    all_run_ids = runs.select("run_id").union(files.select("run_id")).distinct()
    replace_table(
        all_run_ids.join(published, "run_id", "anti"), f"{output}/runs_without_data"
    )
    return entries


def pin_remotely(
    exports: DataFrame | str,
    images: DataFrame,
    runs: DataFrame,
    chains: DataFrame,
    service: PinningService,
    output: str,
    limit: RateLimit | None = None,
) -> DataFrame:
    """Upload each run's artifacts and return their ``outcome`` and service-assigned ``cid``.

    Metadata must reference the service-assigned CIDs, so it is uploaded in a second pass. Uploads
    are deduplicated by content, and reruns skip content that is already pinned.
    """
    files = as_export_chunks(exports)
    spark = files.sparkSession
    responses = StoredTable(
        spark, f"{output}/upload_replies", TABLE_SCHEMAS["upload_replies"]
    )
    remote_cids = StoredTable(
        spark, f"{output}/remote_names", _REMOTE_CID_SCHEMA, ["content_cid"]
    )

    def upload_artifacts(parts: DataFrame, cids: DataFrame) -> DataFrame:
        batch = generate_batch_name()
        pinned = remote_cids.read().where(F.isnotnull("cid")).select("content_cid")
        deduplicated = artifacts.deduplicate_by_cid(cids)
        unpinned = deduplicated.withColumnRenamed("cid", "content_cid").join(
            pinned, "content_cid", "anti"
        )
        responses.append(
            upload(lookup(parts, unpinned, ARTIFACT_KEY, "semi"), service, limit), batch
        )
        outcomes = uploads.resolve_upload_outcomes(responses.read_batch(batch)).join(
            unpinned, list(ARTIFACT_KEY)
        )
        remote_cids.upsert(outcomes, batch)
        resolved = lookup(
            cids.withColumnRenamed("cid", "content_cid"),
            remote_cids.read(),
            ["content_cid"],
        )
        return checkpoint_eagerly(resolved)

    asset_uploads = upload_artifacts(*_build_data_and_image_artifacts(files, images))
    metadata_parts = checkpoint_eagerly(_metadata(asset_uploads, runs, chains))
    metadata_uploads = upload_artifacts(
        metadata_parts, artifacts.compute_single_part_cids(metadata_parts)
    )
    results = union_batches(asset_uploads, metadata_uploads).select(
        *ARTIFACT_KEY, "n_bytes", "content_cid", "n_attempts", "outcome", "cid"
    )
    upsert_table(
        uploads.manifest(results),
        f"{output}/remote_manifest",
        ["run_id"],
        clearing=files,
    )
    return upsert_table(results, f"{output}/uploads", ["run_id"], clearing=files)


def _build_data_and_image_artifacts(
    files: DataFrame, images: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the parts and CIDs of the data and chart artifacts for runs with a data file."""
    data_parts = artifacts.build_data_parts(select_data_files(files))
    image_parts = artifacts.build_single_parts(images, "image")
    cids = union_batches(
        artifacts.compute_data_cids(data_parts),
        artifacts.compute_single_part_cids(image_parts),
    )
    cids = checkpoint_eagerly(cids)
    runs_with_data = cids.where(F.col("artifact_kind") == "data").select("run_id")
    return union_batches(data_parts.drop("n_lines"), image_parts), cids.join(
        runs_with_data, "run_id", "semi"
    )


def _build_manifest(cids: DataFrame) -> DataFrame:
    data_bytes = F.max(F.when(F.col("artifact_kind") == "data", F.col("n_bytes")))
    return uploads.manifest(
        cids, F.max("n_lines").alias("n_lines"), data_bytes.alias("data_bytes")
    )


def _metadata(cids: DataFrame, runs: DataFrame, chains: DataFrame) -> DataFrame:
    complete_entries = _build_manifest(cids).dropna(subset=["image_cid", "data_cid"])
    enriched = artifacts.with_chain(
        complete_entries.withColumnRenamed("n_lines", "tx_count"), runs, chains
    )
    return artifacts.build_single_parts(
        artifacts.with_metadata(enriched), "metadata", "metadata_json"
    )
