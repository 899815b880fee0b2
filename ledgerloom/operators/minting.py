"""Transform a signer's inputs and outputs: deployments, mint requests and mint results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import links
from ledgerloom.functions.addresses import ADDRESS_LENGTH, is_address
from ledgerloom.functions.amounts import EXACT_DECIMAL
from ledgerloom.functions.content_ids import IPFS_SCHEME, cid_to_uri, uri_to_cid
from ledgerloom.functions.numbers import long_to_hex_word
from ledgerloom.functions.text import null_if_empty
from ledgerloom.operators.artifacts import with_chain
from ledgerloom.operators.grouped import first_per_key
from ledgerloom.operators.node_replies import with_has_code
from ledgerloom.operators.sends import (
    DEFAULT_RECEIPT_TIMEOUTS,
    ReceiptTimeouts,
    is_deploy,
    resolve_submissions,
)

# Receipt columns that ``sends.resolve_submissions`` must add for deployments and for mints.
DEPLOY_DETAIL_COLUMNS = ("gas_used", "contract_address")
MINT_DETAIL_COLUMNS = ("gas_used", "logged_token_id")
ALL_DETAIL_COLUMNS = ("gas_used", "contract_address", "logged_token_id")

USABLE_CONTRACT_STATUSES = ("reused", "deployed")
MINTED_OUTCOMES = ("confirmed", "inferred")


def get_latest_submission_per_run(submissions: DataFrame) -> DataFrame:
    return first_per_key(
        submissions, ["run_id"], [F.desc("sent_at"), F.desc("submission_id")]
    )


def resolve_deployments(
    runs: DataFrame, resolved_submissions: DataFrame, rpc_replies: DataFrame
) -> DataFrame:
    """Resolve each run's contract from its reuse address, falling back to its latest deployment.

    A deployment is successful once it is confirmed and the node reports code at its address.
    """
    requested_contract = F.col("contract")
    reused_address = F.when(
        requested_contract.startswith("0x")
        & (F.length(requested_contract) == ADDRESS_LENGTH),
        F.lower(requested_contract),
    )
    attempts = get_latest_submission_per_run(resolved_submissions.where(is_deploy()))
    attempts = attempts.withColumn(
        "address", F.coalesce("contract_address", "log_address")
    )
    attempt_outcome = (
        F.when(F.col("outcome") != "confirmed", F.col("outcome"))
        .when(F.isnull("address"), "no_address")
        .when(F.col("has_code"), "deployed")
        .otherwise("no_code")
    )
    attempts = with_has_code(attempts, rpc_replies, F.col("address")).select(
        "run_id", attempt_outcome.alias("tried"), "address", "submission_id", "gas_used"
    )
    is_new = F.isnull("reused")
    outcome = F.when(is_new, F.coalesce("tried", F.lit("not_sent"))).otherwise("reused")
    deployed_address = F.when(F.col("tried") == "deployed", F.col("address"))
    return (
        runs.select("run_id", reused_address.alias("reused"))
        .join(attempts, "run_id", "left")
        .select(
            "run_id",
            outcome.alias("outcome"),
            F.coalesce("reused", deployed_address).alias("contract"),
            *(
                F.when(is_new, F.col(name)).alias(name)
                for name in ("submission_id", "gas_used")
            ),
        )
    )


def mint_requests(
    runs: DataFrame, contracts: DataFrame, manifest: DataFrame, rpc_replies: DataFrame
) -> DataFrame:
    """Build each run's mint arguments with ``errors`` and ``warnings``; only errors block a mint.

    Operator-supplied values take precedence over the deployed contract and the published content.
    """
    deployments = contracts.select("run_id", F.col("contract").alias("deployed"))
    contract = F.col("contract")
    recipient = F.col("recipient")
    uri = F.col("token_uri")
    arguments = (
        runs.join(deployments, "run_id", "left")
        .join(manifest.select("run_id", "primary_cid"), "run_id", "left")
        .select(
            "run_id",
            F.coalesce(null_if_empty(contract), "deployed").alias("contract"),
            null_if_empty(recipient).alias("recipient"),
            F.coalesce(null_if_empty(uri), cid_to_uri(F.col("primary_cid"))).alias(
                "token_uri"
            ),
            "balance_wei",
        )
    )
    errors = _join_matching_labels(
        missing_contract=contract.isNull(),
        bad_contract=contract.isNotNull() & ~is_address(contract),
        missing_recipient=recipient.isNull(),
        bad_recipient=recipient.isNotNull() & ~is_address(recipient),
        missing_uri=uri.isNull(),
        no_code=is_address(contract) & ~F.col("has_code"),
    )
    warnings = _join_matching_labels(
        not_ipfs=~uri.startswith(IPFS_SCHEME),
        zero_balance=F.isnull("balance_wei") | F.col("balance_wei").isin("", "0"),
    )
    return (
        with_has_code(arguments, rpc_replies, contract)
        .withColumns({"errors": errors, "warnings": warnings})
        .withColumn("is_ready", F.col("errors") == "")
        .drop("balance_wei", "has_code")
    )


def _join_matching_labels(**conditions: Column) -> Column:
    return F.concat_ws(
        ",", *(F.when(condition, label) for label, condition in conditions.items())
    )


def build_mint_results(resolved_submissions: DataFrame) -> DataFrame:
    """Return the resolved mints, adding ``token_id`` and ``id_source`` for successful ones.

    The ID comes from the receipt's first Transfer log. It falls back to the supply minus one,
    which is incorrect for concurrent mints; ``id_source`` records which method was used.
    """
    is_minted = F.col("outcome").isin(*MINTED_OUTCOMES)
    id_from_supply = F.when(F.col("supply_after") > 0, F.col("supply_after") - 1)
    id_source = (
        F.when(F.isnotnull("logged_token_id"), "log")
        .when(id_from_supply.isNotNull(), "supply")
        .otherwise("unknown")
    )
    return resolved_submissions.where(~is_deploy()).withColumns(
        {
            "contract": F.lower("contract"),
            "token_id": F.when(
                is_minted, F.coalesce("logged_token_id", id_from_supply)
            ),
            "id_source": F.when(is_minted, id_source),
        }
    )


def resolve_mints(
    submissions: DataFrame,
    polls: DataFrame,
    timeouts: ReceiptTimeouts = DEFAULT_RECEIPT_TIMEOUTS,
) -> DataFrame:
    """Resolve mint submissions against the receipt polls and apply ``build_mint_results``."""
    return build_mint_results(
        resolve_submissions(
            submissions.where(~is_deploy()), polls, timeouts, MINT_DETAIL_COLUMNS
        )
    )


def build_result_links(
    results: DataFrame, runs: DataFrame, chains: DataFrame
) -> DataFrame:
    """Build the transaction, token and content URLs for each successful mint."""
    token_id = F.col("token_id")
    cid = uri_to_cid(F.col("token_uri"))
    return with_chain(
        results.where(F.col("outcome").isin(*MINTED_OUTCOMES)), runs, chains
    ).select(
        "submission_id",
        "run_id",
        token_id,
        long_to_hex_word(token_id).alias("token_hex"),
        links.transaction_link("explorer_url", "tx_hash").alias("transaction_link"),
        links.token_link("explorer_url", "contract", token_id).alias("token_link"),
        links.gateway_link("gateway_url", cid).alias("content_link"),
    )


def summarize_contract_usage(deployments: DataFrame, results: DataFrame) -> DataFrame:
    """Count deployments, reuses and mints per contract, and sum the deployment and mint gas."""
    columns = ("contract", "outcome", "gas_used")
    outcome = F.col("outcome")
    is_deployment = outcome == "deployed"
    is_mint = outcome.isin(*MINTED_OUTCOMES)

    def sum_gas(condition: Column) -> Column:
        total = F.sum(F.when(condition, F.col("gas_used").cast(EXACT_DECIMAL)))
        return F.coalesce(total.cast("string"), F.lit("0"))

    return (
        deployments.select(*columns)
        .union(results.select(*columns))
        .where(
            outcome.isin(*USABLE_CONTRACT_STATUSES, *MINTED_OUTCOMES)
            & F.isnotnull("contract")
        )
        .groupBy("contract")
        .agg(
            F.count_if(is_deployment).alias("n_deployments"),
            F.count_if(outcome == "reused").alias("n_reuses"),
            F.count_if(is_mint).alias("n_mints"),
            sum_gas(is_deployment).alias("deploy_gas"),
            sum_gas(is_mint).alias("mint_gas"),
        )
    )
