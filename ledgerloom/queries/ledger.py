"""Queries over transfers, deduplicated across accounts and fetches."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import accounts, chain_reports
from ledgerloom.operators.ledger import find_large_transfers, build_ledger
from ledgerloom.plans.archive import export_account_kpis
from ledgerloom.plans.indexed_archive import index_archive, look_up_transactions
from ledgerloom.queries.inputs import ACCOUNT_COLUMNS, read_typed_activity
from ledgerloom.sources.tables import read_table
from ledgerloom.workspace import new_temp_path


def _move_columns_first(df: DataFrame, *first: str) -> DataFrame:
    return df.select(*first, *(name for name in df.columns if name not in first))


def transfer_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated transfers, flagging those that moved ether as payments."""
    key_columns = ("chain_id", "feed", "tx_hash", "entry_no")
    value_columns = (
        "from_address",
        "to_address",
        "epoch_s",
        "value_wei",
        "n_accounts",
        "is_payment",
    )
    return build_ledger(read_typed_activity(spark, folder)).select(
        "seq", *key_columns, *value_columns
    )


def account_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Report volume, direction, failures, counterparties and active days per watched account."""
    kpis = export_account_kpis(
        read_table(spark, folder, "activity"), new_temp_path(spark, "kpis")
    )
    return _move_columns_first(kpis, *ACCOUNT_COLUMNS)


def account_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Return each watched account's payments in time order, with the running net amount."""
    return _move_columns_first(
        accounts.build_account_statements(read_typed_activity(spark, folder)),
        *ACCOUNT_COLUMNS
    )


def top_counterparties(spark: SparkSession, folder: str) -> DataFrame:
    """Return each watched account's top ten counterparties by ether volume."""
    counterparties = accounts.get_top_counterparties(read_typed_activity(spark, folder))
    return _move_columns_first(counterparties, *ACCOUNT_COLUMNS, "rank")


def payment_kpi_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up payments, distinct parties and exact volume per chain by day, month and overall."""
    return chain_reports.rollup_payments(read_typed_activity(spark, folder))


def gas_fee_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily total fees, failed transaction fees and median and p90 gas price per chain."""
    return chain_reports.compute_daily_fees(read_typed_activity(spark, folder))


def token_net_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the net flow per fungible token and address, exact for 256-bit amounts."""
    return chain_reports.compute_token_positions(read_typed_activity(spark, folder))


def nft_last_owners(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last known holder of each NFT in the watched accounts' transfers."""
    holders = chain_reports.get_latest_nft_holders(read_typed_activity(spark, folder))
    return _move_columns_first(holders, "chain_id", "token_contract", "token_id")


def lookup_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each transaction with a large transfer by hash and aggregate all its rows."""
    archive_path = new_temp_path(spark, "archive")
    index_archive(read_table(spark, folder, "activity"), archive_path, ["hash"])
    large_transfers = find_large_transfers(read_typed_activity(spark, folder))
    return _move_columns_first(
        look_up_transactions(
            archive_path, large_transfers, new_temp_path(spark, "lookup")
        ),
        "chain_id",
    )
