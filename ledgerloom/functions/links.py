"""Build URLs for a chain's block explorer and IPFS gateway. A URL is null if any part is null."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def gateway_link(gateway_url: Column | str, cid: Column | str) -> Column:
    return F.concat(gateway_url, F.lit("/ipfs/"), cid)


def address_link(explorer_url: Column | str, address: Column | str) -> Column:
    return F.concat(explorer_url, F.lit("/address/"), address)


def transaction_link(explorer_url: Column | str, tx_hash: Column | str) -> Column:
    return F.concat(explorer_url, F.lit("/tx/"), tx_hash)


def token_link(
    explorer_url: Column | str, contract: Column | str, token_id: Column
) -> Column:
    return F.concat(
        explorer_url, F.lit("/token/"), contract, F.lit("?a="), token_id.cast("string")
    )
