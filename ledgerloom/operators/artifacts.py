"""Build the artifacts published for a run: JSON Lines data and token metadata."""

import hashlib
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.content_ids import cid_to_uri, content_id, digest_to_cid
from ledgerloom.functions.text import has_unterminated_line, nonblank_line_count
from ledgerloom.operators.grouped import lookup
from ledgerloom.operators.ranking import collect_ordered
from ledgerloom.operators.uploads import ARTIFACT_KEY
from ledgerloom.session import register_helpers_by_value

# Text templates and trait names for token metadata.
TOKEN_NAME_TEMPLATE = "%s Transaction Data NFT"
TOKEN_DESCRIPTION_TEMPLATE = (
    "On-chain transaction data visualization from %s testnet. "
    "Contains %d transactions with visual chart representation."
)
CHAIN_TRAIT = "Chain"
COUNT_TRAIT = "Transaction Count"
DATA_TRAIT = "Data CID"
GENERATED_TRAIT = "Generated"
UNKNOWN_CHAIN = "Unknown"

PART_TYPE = "STRUCT<file_name: STRING, file_id: BIGINT, piece: BIGINT>"
_DIGESTS_PER_BATCH = 10_000


def serialize_snapshots(snapshots: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Serialize each snapshot of typed records to canonical JSON Lines ``content`` with a ``cid``.

    Identical records always produce identical bytes. Snapshot size is bounded, so it fits in a row.
    """
    string_fields = F.struct(
        F.col("tx_hash").alias("hash"),
        F.col("from_address").alias("from"),
        F.col("to_address").alias("to"),
        F.col("value_wei").alias("value"),
    )
    # These fields are already lowercase; lower() only normalizes JSON's \u escapes.
    json_suffix = F.substr(
        F.lower(F.to_json(string_fields, {"ignoreNullFields": "false"})), F.lit(2)
    )
    line = F.concat(
        F.lit('{"blockNumber":'),
        F.col("block_number").cast("string"),
        F.lit(',"timeStamp":'),
        F.col("epoch_s").cast("string"),
        F.lit(","),
        json_suffix,
        F.lit("\n"),
    )
    content = F.col("content")
    return (
        snapshots.groupBy(*group_cols)
        .agg(
            F.count("*").alias("n_rows"),
            F.array_join(collect_ordered(line), "").alias("content"),
        )
        .withColumns(
            {
                "n_bytes": F.octet_length(content).cast("bigint"),
                "cid": content_id(content),
            }
        )
    )


def build_data_parts(data_files: DataFrame) -> DataFrame:
    """Convert each run's files into the newline-terminated parts of its data artifact.

    ``part`` is the sort key. The artifact is the concatenation of its parts and is never fully
    materialized. A file may span several rows of complete lines, ordered by ``piece``.
    """
    content = F.col("content")
    piece = F.col("piece") if "piece" in data_files.columns else F.lit(0)
    terminated = F.when(
        has_unterminated_line(content), F.concat(content, F.lit("\n"))
    ).otherwise(content)
    return data_files.select(
        "run_id",
        F.lit("data").alias("artifact_kind"),
        F.struct("file_name", "file_id", piece).cast(PART_TYPE).alias("part"),
        terminated.cast("binary").alias("content"),
        nonblank_line_count(content).alias("n_lines"),
    )


def build_single_parts(
    artifacts: DataFrame, kind: str, content_col: str = "content"
) -> DataFrame:
    """Convert single-row artifacts to the part format used by ``build_data_parts``."""
    return artifacts.select(
        "run_id",
        F.lit(kind).alias("artifact_kind"),
        F.lit(None).cast(PART_TYPE).alias("part"),
        F.col(content_col).cast("binary").alias("content"),
    )


def compute_single_part_cids(parts: DataFrame) -> DataFrame:
    """Compute ``cid`` and ``n_bytes`` for artifacts from ``build_single_parts``."""
    content = F.col("content")
    n_bytes = F.octet_length(content).cast("bigint")
    return parts.select(
        *ARTIFACT_KEY, content_id(content).alias("cid"), n_bytes.alias("n_bytes")
    )


def deduplicate_by_cid(artifact_cids: DataFrame) -> DataFrame:
    """Keep one artifact per ``cid``, so identical content is transferred only once."""
    deduplicated = artifact_cids.groupBy("cid").agg(
        F.min(F.struct(*ARTIFACT_KEY)).alias("owner")
    )
    return deduplicated.select("cid", "owner.*")


def compute_data_cids(parts: DataFrame) -> DataFrame:
    """Compute ``cid``, ``n_bytes`` and ``n_lines`` for each run's data artifact.

    Partial SHA-256 digests cannot be merged, so a run's parts are streamed through one hasher
    in order. Memory usage is constant regardless of run size.
    """
    register_helpers_by_value()
    digests = (
        parts.repartition("run_id")
        .sortWithinPartitions("run_id", "part")
        .select("run_id", "n_lines", "content")
        .mapInArrow(
            _digest_runs, "run_id BIGINT, n_lines BIGINT, n_bytes BIGINT, digest STRING"
        )
    )
    cid = digest_to_cid(F.col("digest")).alias("cid")
    return digests.select(
        "run_id", F.lit("data").alias("artifact_kind"), cid, "n_bytes", "n_lines"
    )


def _iter_run_slices(batch: pa.RecordBatch) -> Iterator[tuple[int, int, pa.Buffer]]:
    """Iterate over the runs in a batch as (run ID, line count, zero-copy content slice) tuples."""
    run_ids = batch["run_id"].to_numpy()
    content = batch["content"].cast(pa.large_binary())
    _, offsets, data = content.buffers()
    starts = np.flatnonzero(np.concatenate([[True], run_ids[1:] != run_ids[:-1]]))
    bounds = np.frombuffer(offsets, np.int64)[
        content.offset + np.append(starts, len(batch))
    ]
    n_lines = np.add.reduceat(batch["n_lines"].to_numpy(), starts)
    slices = (data[start:end] for start, end in pairwise(bounds.tolist()))
    return zip(run_ids[starts].tolist(), n_lines.tolist(), slices, strict=True)


def _digest_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[dict]:
        slices = (
            run_slice for batch in batches for run_slice in _iter_run_slices(batch)
        )
        for run_id, run_slices in groupby(slices, itemgetter(0)):
            hasher, n_lines, n_bytes = hashlib.sha256(), 0, 0
            for _, slice_line_count, content in run_slices:
                hasher.update(content)
                n_lines += slice_line_count
                n_bytes += len(content)
            yield dict(
                run_id=run_id,
                n_lines=n_lines,
                n_bytes=n_bytes,
                digest=hasher.hexdigest(),
            )

    for rows in batched(iter_digests(), _DIGESTS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(rows)


def with_chain(df: DataFrame, runs: DataFrame, chains: DataFrame) -> DataFrame:
    """Left-join each run's chain columns, which are null if the run or chain has no match."""
    with_chain_id = lookup(df, runs.select("run_id", "chain_id"), ["run_id"])
    return lookup(with_chain_id, chains, ["chain_id"])


def with_metadata(df: DataFrame, generated_at: datetime | None = None) -> DataFrame:
    """Add an ERC-721 document, ``metadata_json``, and its name, description and image.

    ``df`` must have ``chain_name``, ``tx_count``, ``image_cid`` and ``data_cid``. Passing
    ``generated_at`` adds a timestamp trait, so the CID changes with every new timestamp.
    """

    def build_trait(trait_type: str, value: Column) -> Column:
        return F.struct(
            F.lit(trait_type).alias("trait_type"), value.cast("variant").alias("value")
        )

    traits = [
        build_trait(CHAIN_TRAIT, F.col("chain_name")),
        build_trait(COUNT_TRAIT, F.col("tx_count")),
        build_trait(DATA_TRAIT, F.col("data_cid")),
    ]
    if generated_at:
        timestamp = generated_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        traits.append(build_trait(GENERATED_TRAIT, F.lit(timestamp)))
    document = F.struct(
        "name", "description", "image", F.array(*traits).alias("attributes")
    )
    return (
        df.withColumns(
            {
                "chain_name": F.coalesce("chain_name", F.lit(UNKNOWN_CHAIN)),
                "tx_count": F.greatest("tx_count", F.lit(0)),
            }
        )
        .withColumns(
            {
                "name": F.format_string(TOKEN_NAME_TEMPLATE, "chain_name"),
                "description": F.format_string(
                    TOKEN_DESCRIPTION_TEMPLATE, "chain_name", "tx_count"
                ),
                "image": cid_to_uri(F.col("image_cid")),
            }
        )
        .withColumn("metadata_json", F.to_json(document))
    )


def build_upload_metadata(
    manifest: DataFrame, data_files: DataFrame, runs: DataFrame, chains: DataFrame
) -> DataFrame:
    """Build token metadata for every run whose manifest has both an image CID and a data CID."""
    counts = data_files.groupBy("run_id").agg(
        F.sum(nonblank_line_count(F.col("content"))).alias("tx_count")
    )
    uploaded = manifest.select("run_id", "image_cid", "data_cid").dropna()
    return with_metadata(
        with_chain(uploaded.join(counts, "run_id", "left"), runs, chains)
    )
