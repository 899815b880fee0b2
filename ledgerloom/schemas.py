"""Explicit schemas for the input tables. The library never uses schema inference."""

TABLE_SCHEMAS = {
    "activity": """
        seq BIGINT, fetched_at TIMESTAMP, chain_id BIGINT, account STRING, feed STRING,
        block_number STRING, time_stamp STRING, tx_hash STRING, entry_no STRING,
        from_address STRING, to_address STRING, value_raw STRING, gas STRING, gas_price STRING,
        gas_used STRING, nonce STRING, call_data STRING, is_error STRING, token_contract STRING,
        token_id STRING, token_symbol STRING, token_decimals STRING
    """,
    "chains": "chain_id BIGINT, chain_name STRING, explorer_url STRING, gateway_url STRING",
    "runs": """
        run_id BIGINT, started_at TIMESTAMP, chain_id BIGINT, account STRING, feed STRING,
        start_block BIGINT, end_block BIGINT, sort_order STRING, page_size INT, max_pages INT,
        contract STRING, recipient STRING, token_uri STRING, balance_wei STRING,
        check_token STRING
    """,
    "api_pages": """
        run_id BIGINT, page_no BIGINT, attempt BIGINT, fetched_at TIMESTAMP, http_status INT,
        body STRING
    """,
    "export_files": """
        file_id BIGINT, run_id BIGINT, file_name STRING, written_at TIMESTAMP, content STRING
    """,
    "chart_images": "run_id BIGINT, drawn_at TIMESTAMP, content BINARY",
    "upload_replies": """
        run_id BIGINT, artifact_kind STRING, attempt BIGINT, provider STRING,
        replied_at TIMESTAMP, http_status INT, body STRING
    """,
    "pins": "cid STRING, pinned_at TIMESTAMP, content BINARY",
    "submissions": """
        submission_id BIGINT, run_id BIGINT, send_kind STRING, sent_at TIMESTAMP,
        contract STRING, recipient STRING, token_uri STRING, send_log STRING,
        supply_before BIGINT, supply_after BIGINT
    """,
    "receipts": "poll_id BIGINT, tx_hash STRING, seen_at TIMESTAMP, body STRING",
    "rpc_replies": """
        call_id BIGINT, called_at TIMESTAMP, rpc_method STRING, address STRING,
        http_status INT, body STRING
    """,
    "mint_log": """
        mint_seq BIGINT, logged_at TIMESTAMP, tx_hash STRING, contract STRING,
        recipient STRING, token_uri STRING
    """,
}

# Maps raw activity columns to their JSON keys in activity API responses and exports.
# The last two are aliases that some exporters write instead of "hash" and "timeStamp".
RECORD_KEYS = {
    "block_number": "blockNumber",
    "time_stamp": "timeStamp",
    "tx_hash": "hash",
    "entry_no": "logIndex",
    "from_address": "from",
    "to_address": "to",
    "value_raw": "value",
    "gas": "gas",
    "gas_price": "gasPrice",
    "gas_used": "gasUsed",
    "nonce": "nonce",
    "call_data": "input",
    "is_error": "isError",
    "token_contract": "contractAddress",
    "token_id": "tokenID",
    "token_symbol": "tokenSymbol",
    "token_decimals": "tokenDecimal",
    "tx_hash_alias": "transactionHash",
    "time_stamp_alias": "timestamp",
}


def get_record_keys(*columns: str) -> dict[str, str]:
    """Map the given raw activity columns to their JSON keys."""
    return {column: RECORD_KEYS[column] for column in columns}
