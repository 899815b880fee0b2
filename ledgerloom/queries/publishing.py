"""Queries about published artifacts, their uploads and the content store."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import pins, uploads
from ledgerloom.operators.artifacts import build_upload_metadata
from ledgerloom.operators.export_lines import select_data_files
from ledgerloom.plans.publish import publish
from ledgerloom.sources.tables import read_table, read_tables
from ledgerloom.workspace import new_temp_path


def publish_run_artifacts(spark: SparkSession, folder: str) -> DataFrame:
    """Store each run's data, chart and metadata by content ID (CID) and return the manifest."""
    inputs = read_tables(
        spark, folder, "export_files", "chart_images", "runs", "chains"
    )
    return publish(*inputs, new_temp_path(spark, "publish"))


def upload_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each upload's CID or failure from its provider's retry policy and response format."""
    return uploads.resolve_upload_outcomes(read_table(spark, folder, "upload_replies"))


def artifact_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's uploaded image, data and metadata CIDs, and its token's primary CID."""
    return uploads.manifest(upload_outcomes(spark, folder))


def build_token_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Build the token metadata document for each run whose image and data were uploaded."""
    files, runs, chains = read_tables(spark, folder, "export_files", "runs", "chains")
    manifest = artifact_manifest(spark, folder)
    text_columns = ("name", "description", "image", "data_cid", "metadata_json")
    metadata_df = build_upload_metadata(
        manifest, select_data_files(files), runs, chains
    )
    return metadata_df.select("run_id", "chain_name", "tx_count", *text_columns)


def check_pin_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Verify each stored object against its CID and report its copies and a preview."""
    return pins.integrity(read_table(spark, folder, "pins"))


def audit_token_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each token's metadata is well-formed, complete and consistent with its data."""
    return pins.validate_token_metadata(*read_tables(spark, folder, "mint_log", "pins"))


def reachable_pins(spark: SparkSession, folder: str) -> DataFrame:
    """Identify which stored objects are reachable from tokens and which can be unpinned."""
    return pins.compute_pin_reachability(
        *read_tables(spark, folder, "pins", "mint_log")
    )
