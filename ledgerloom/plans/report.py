"""Run report with one row per run, showing its outputs and pipeline progress."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.links import address_link, gateway_link
from ledgerloom.functions.text import line_count
from ledgerloom.operators import minting, registry, scans, uploads
from ledgerloom.operators.export_lines import select_data_files
from ledgerloom.operators.grouped import lookup
from ledgerloom.operators.sends import resolve_submissions
from ledgerloom.sources.stored import replace_table
from ledgerloom.workspace import checkpoint_eagerly


class RunTraces(NamedTuple):
    """Input tables for the run report."""

    runs: DataFrame
    chains: DataFrame
    api_pages: DataFrame
    export_files: DataFrame
    chart_images: DataFrame
    upload_replies: DataFrame
    submissions: DataFrame
    receipts: DataFrame
    rpc_replies: DataFrame
    mint_log: DataFrame


def report_runs(inputs: RunTraces, output: str) -> DataFrame:
    """Overwrite and return the ``run_report`` table.

    Each stage's completion flag is derived from the data, and ``first_missing`` is the first stage
    with no output. A token id minted by the run takes precedence over the contract's latest one.
    """
    stages = {
        "ingested": ~F.col("outcome").isin(*scans.UNUSABLE_OUTCOMES),
        "exported": F.isnotnull("n_lines"),
        "charted": F.isnotnull("drawn_at"),
        "pinned": F.isnotnull("primary_cid"),
        "deployed": F.isnotnull("contract"),
        "minted": F.isnotnull("n_mints"),
    }
    first_missing = F.coalesce(
        *(F.when(~is_done, stage) for stage, is_done in stages.items())
    )
    report = (
        _join_stage_outputs(inputs)
        .transform(registry.with_latest_token_id, inputs.mint_log)
        .withColumn("token_id", F.coalesce("own_token_id", "latest_token_id"))
        .transform(registry.with_token, inputs.mint_log)
        .transform(lookup, inputs.chains, ["chain_id"])
        .select(
            "run_id",
            "n_lines",
            "primary_cid",
            "contract",
            "token_id",
            "owner",
            gateway_link("gateway_url", "primary_cid").alias("gateway_link"),
            address_link("explorer_url", "contract").alias("contract_link"),
            *(is_done.alias(stage) for stage, is_done in stages.items()),
            first_missing.alias("first_missing"),
        )
    )
    return replace_table(report, f"{output}/run_report")


def _join_stage_outputs(inputs: RunTraces) -> DataFrame:
    """Join all stage outputs on ``run_id``. Each side has one row per run, so there is no skew."""
    resolved = checkpoint_eagerly(
        resolve_submissions(
            inputs.submissions, inputs.receipts, details=minting.ALL_DETAIL_COLUMNS
        )
    )
    mint_order = F.when(F.isnotnull("token_id"), F.struct("sent_at", "submission_id"))
    mints = (
        minting.build_mint_results(resolved)
        .where(F.col("outcome").isin(*minting.MINTED_OUTCOMES))
        .groupBy("run_id")
        .agg(
            F.count("*").alias("n_mints"),
            F.max_by("token_id", mint_order).alias("own_token_id"),
        )
    )
    n_lines = F.sum(line_count(F.col("content"))).alias("n_lines")
    joined = scans.replay(inputs.runs, inputs.api_pages).select(
        "run_id", "chain_id", "outcome"
    )
    for stage_output in (
        select_data_files(inputs.export_files).groupBy("run_id").agg(n_lines),
        inputs.chart_images.select("run_id", "drawn_at"),
        uploads.manifest(uploads.resolve_upload_outcomes(inputs.upload_replies)).select(
            "run_id", "primary_cid"
        ),
        minting.resolve_deployments(inputs.runs, resolved, inputs.rpc_replies).select(
            "run_id", "contract"
        ),
        mints,
    ):
        joined = joined.join(stage_output, "run_id", "left")
    return joined
