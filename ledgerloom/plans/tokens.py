"""Deploy, mint and verify jobs. An external wallet tool signs and sends the transactions.

``prepare_mints`` writes the requests for that tool, and the other jobs process its logs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators import mint_events, minting, registry, uploads
from ledgerloom.operators.sends import (
    DEFAULT_RECEIPT_TIMEOUTS,
    ReceiptTimeouts,
    is_deploy,
    resolve_submissions,
)
from ledgerloom.operators.token_checks import token_verdicts
from ledgerloom.sources.stored import replace_table, upsert_table
from ledgerloom.workspace import checkpoint_eagerly


def record_deployments(
    runs: DataFrame,
    submissions: DataFrame,
    receipts: DataFrame,
    rpc_replies: DataFrame,
    output: str,
    timeouts: ReceiptTimeouts = DEFAULT_RECEIPT_TIMEOUTS,
) -> DataFrame:
    """Upsert each run's address into ``contracts``, or its failure into ``failed_deployments``."""
    deployments = checkpoint_eagerly(
        _resolve_deployments(runs, submissions, receipts, rpc_replies, timeouts)
    )
    is_usable = F.col("outcome").isin(*minting.USABLE_CONTRACT_STATUSES)
    for table, condition in (
        ("contracts", is_usable),
        ("failed_deployments", ~is_usable),
    ):
        upsert_table(
            deployments.where(condition), f"{output}/{table}", ["run_id"], clearing=runs
        )
    return deployments


def prepare_mints(
    runs: DataFrame,
    upload_replies: DataFrame,
    submissions: DataFrame,
    receipts: DataFrame,
    rpc_replies: DataFrame,
    output: str,
    timeouts: ReceiptTimeouts = DEFAULT_RECEIPT_TIMEOUTS,
) -> DataFrame:
    """Upsert ready requests into ``mint_requests``, and those with errors into ``blocked_mints``."""
    contracts = _resolve_deployments(runs, submissions, receipts, rpc_replies, timeouts)
    manifest = uploads.manifest(uploads.resolve_upload_outcomes(upload_replies))
    requests = checkpoint_eagerly(
        minting.mint_requests(runs, contracts, manifest, rpc_replies)
    )
    ready = requests.where("is_ready").drop("errors", "is_ready")
    blocked = requests.where("NOT is_ready").drop("is_ready")
    upsert_table(ready, f"{output}/mint_requests", ["run_id"], clearing=runs)
    upsert_table(blocked, f"{output}/blocked_mints", ["run_id"], clearing=runs)
    return requests


def record_mints(
    submissions: DataFrame,
    receipts: DataFrame,
    output: str,
    timeout_s: int = DEFAULT_RECEIPT_TIMEOUTS.mint,
) -> DataFrame:
    """Upsert successful mints into ``minted_tokens``, and all others into ``open_mints``."""
    mints = submissions.where(~is_deploy())
    results = checkpoint_eagerly(
        minting.resolve_mints(mints, receipts, ReceiptTimeouts(mint=timeout_s))
    )
    is_minted = F.col("outcome").isin(*minting.MINTED_OUTCOMES)
    common_columns = ["submission_id", "run_id", "contract", "outcome", "tx_hash"]
    minted = results.where(is_minted).select(
        *common_columns, "token_uri", "token_id", "id_source"
    )
    unminted = results.where(~is_minted).select(*common_columns, "reason")
    upsert_table(minted, f"{output}/minted_tokens", ["submission_id"], clearing=mints)
    upsert_table(unminted, f"{output}/open_mints", ["submission_id"], clearing=mints)
    return results.select(*common_columns, "token_id", "id_source", "gas_used")


def build_registry(mint_log: DataFrame, output: str) -> DataFrame:
    """Overwrite the ``registry`` table with all minted tokens and return it."""
    tokens = registry.tokens(mint_log).select(
        *registry.TOKEN_KEY, "mint_seq", "tx_hash", "owner", "token_uri", "token_exists"
    )
    return replace_table(tokens, f"{output}/registry")


def index_minted_tokens(
    receipts: DataFrame, mint_log: DataFrame, output: str
) -> DataFrame:
    """Overwrite ``tokens`` with the minted tokens found in the receipts and return them.

    Tokens missing from the mint log are written to ``missed_mints``. Events whose contract, token
    id or URI cannot be decoded go to ``unreadable_mints``. If only the URI is missing, the token
    is still included in ``tokens``.
    """
    events = checkpoint_eagerly(mint_events.extract_mint_events(receipts))
    replace_table(mint_events.unreadable(events), f"{output}/unreadable_mints")
    keyed_events = events.dropna(subset=list(registry.TOKEN_KEY)).drop("token_hex")
    reconciled = mint_events.with_is_logged(keyed_events, mint_log).select(
        *keyed_events.columns, "is_logged"
    )
    tokens = replace_table(reconciled, f"{output}/tokens")
    replace_table(
        tokens.where("NOT is_logged").drop("is_logged"), f"{output}/missed_mints"
    )
    return tokens


def verify(
    requests: DataFrame,
    mint_log: DataFrame,
    pins: DataFrame,
    rpc_replies: DataFrame,
    output: str,
) -> DataFrame:
    """Verify the requested contracts and tokens, and overwrite the ``token_verdicts`` report."""
    results = token_verdicts(requests, mint_log, pins, rpc_replies)
    return replace_table(results, f"{output}/token_verdicts")


def _resolve_deployments(
    runs: DataFrame,
    submissions: DataFrame,
    receipts: DataFrame,
    rpc_replies: DataFrame,
    timeouts: ReceiptTimeouts,
) -> DataFrame:
    resolved = resolve_submissions(
        submissions.where(is_deploy()),
        receipts,
        timeouts,
        minting.DEPLOY_DETAIL_COLUMNS,
    )
    return minting.resolve_deployments(runs, resolved, rpc_replies)
