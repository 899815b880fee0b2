"""Parse stored pinning service responses into content IDs (CIDs) and a manifest per run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import strict_json
from ledgerloom.functions.text import null_if_empty
from ledgerloom.operators.grouped import top_n
from ledgerloom.operators.ranking import collect_ordered

ARTIFACT_KEY = ("run_id", "artifact_kind")
ARTIFACT_KINDS = ("image", "data", "metadata")

# Only this provider is retried after throttling, a server error or no response.
RETRYING_PROVIDER = "pinner"
MAX_ATTEMPTS = 3


def is_transient(status: Column) -> Column:
    return status.isNull() | (status == 429) | status.between(500, 599)


def resolve_upload_outcomes(responses: DataFrame) -> DataFrame:
    """Return each artifact's upload outcome: 'pinned' with a ``cid``, or the failure reason."""
    json_keys = {
        "pinner": "IpfsHash",
        "bucket": "cid",
        "nested": "value",
        "node": "Hash",
    }
    nested_cid = strict_json.as_object(F.col("parsed.nested"), {"cid": "cid"})["cid"]

    def extract_cid(col_name: str) -> Column:
        return null_if_empty(strict_json.as_string(F.col(col_name)))

    response = F.struct(
        "provider",
        "http_status",
        extract_cid("parsed.pinner").alias("pinner"),
        F.coalesce(extract_cid("parsed.bucket"), extract_cid("nested")).alias("bucket"),
        extract_cid("parsed.node").alias("node"),
    )
    attempts = (
        responses.withColumn(
            "parsed", strict_json.parse_object(F.col("body"), json_keys)
        )
        .withColumn("nested", nested_cid)
        .select(*ARTIFACT_KEY, "attempt", response.alias("reply"))
        .distinct()
    )
    attempts_by_artifact = (
        top_n(attempts, ARTIFACT_KEY, ["attempt"], MAX_ATTEMPTS)
        .groupBy(*ARTIFACT_KEY)
        .agg(collect_ordered(F.col("reply"), "rank").alias("tries"))
    )

    provider = F.col("provider")
    status = F.col("last.http_status")
    is_retryable = F.transform("tries.http_status", is_transient)
    first_terminal = F.array_position(F.array_append(is_retryable, False), False)
    n_attempts = F.when(
        provider == RETRYING_PROVIDER, F.least(first_terminal, F.array_size("tries"))
    )
    is_success = status.between(200, 299)
    provider_cid = (
        F.when(provider == "pinner", F.col("last.pinner"))
        .when(provider == "bucket", F.col("last.bucket"))
        .otherwise(F.col("last.node"))
    )
    outcome = (
        F.when(F.isnotnull("cid"), "pinned")
        .when(is_success, "no_cid")
        .when(is_transient(status), "unavailable")
        .otherwise("refused")
    )
    return (
        attempts_by_artifact.withColumn("provider", F.get("tries.provider", 0))
        .withColumn("n_attempts", n_attempts.otherwise(1))
        .withColumn("last", F.get("tries", F.col("n_attempts").cast("int") - 1))
        .withColumn("cid", F.when(is_success, provider_cid))
        .select(
            *ARTIFACT_KEY, "provider", "n_attempts", outcome.alias("outcome"), "cid"
        )
    )


def manifest(artifact_cids: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per run with its three CIDs and the primary CID for its token.

    Metadata describes an image, so its CID is null if the run has no image. ``extra_aggs`` are
    additional aggregates over a run's artifacts.
    """
    run_cids = artifact_cids.groupBy("run_id").agg(
        *(
            F.max(F.when(F.col("artifact_kind") == kind, F.col("cid"))).alias(
                f"{kind}_cid"
            )
            for kind in ARTIFACT_KINDS
        ),
        *extra_aggs,
    )
    metadata_cid = F.when(F.isnotnull("image_cid"), F.col("metadata_cid"))
    return run_cids.withColumns(
        {
            "metadata_cid": metadata_cid,
            "primary_cid": F.coalesce(metadata_cid, "data_cid"),
        }
    )
