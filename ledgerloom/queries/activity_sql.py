"""DuckDB SQL reference implementations of the ``activity`` queries."""

from ledgerloom.queries.shared_sql import FETCHES, TYPED, ZERO_ADDRESS, is_address

CONFORM_ACTIVITY = f"""WITH {TYPED}
SELECT seq, chain_id, account, feed, tx_hash, from_address, to_address, block_number, epoch_s, ts,
    is_dated, value_raw
FROM typed"""

CONVERT_AMOUNTS = rf"""WITH {TYPED}
SELECT seq, value_wei, value_eth,
    if(value_wei LIKE '-%', '-', '') || regexp_replace(
        repeat('0', 19) || ltrim(value_wei, '-'), '^0*(\d+)(\d{{18}})$', '\1.\2') AS eth_exact,
    parsed IS NOT NULL AS is_parsed, is_overflow
FROM typed"""

GATE_AMOUNTS = f"""WITH {TYPED}
SELECT chain_id, account, feed, count(*) AS n_rows, count(*) - count(value_raw) AS n_missing,
    count(value_raw) - count(parsed) AS n_bad,
    min(seq) FILTER (value_raw IS NOT NULL AND parsed IS NULL) AS first_bad_seq,
    arg_min(value_raw, seq) FILTER (parsed IS NULL) AS first_bad_value,
    CASE WHEN n_bad > 0 THEN 'bad_value' WHEN n_missing = n_rows THEN 'no_values' ELSE 'ok' END
        AS verdict
FROM typed GROUP BY chain_id, account, feed"""

ACTIVITY_QUALITY_PROFILE = """WITH judged AS (
    SELECT chain_id, feed, field_name, text, regexp_full_match(text, CASE
        WHEN field_name = 'tx_hash' THEN '0x[0-9a-fA-F]{64}'
        WHEN field_name LIKE '%address' THEN '0x[0-9a-fA-F]{40}' ELSE '[0-9]+' END) AS is_valid
    FROM activity UNPIVOT INCLUDE NULLS (text FOR field_name IN (
        block_number, time_stamp, value_raw, gas_price, tx_hash, from_address, to_address)))
SELECT chain_id, feed, field_name, count(*) FILTER (text IS NULL) AS n_null,
    count(*) FILTER (text = '') AS n_empty, count(*) FILTER (is_valid) AS n_valid,
    count(*) FILTER (text <> '' AND NOT is_valid) AS n_malformed,
    min(text) FILTER (text <> '' AND NOT is_valid) AS example
FROM judged GROUP BY ALL"""

SELECT_WATCHED_ACTIVITY = f"""WITH {TYPED},
mentions AS (SELECT *, unnest(list_distinct([from_address, to_address])) AS address FROM typed)
SELECT run_id, seq,
    CASE WHEN from_address = to_address THEN 'self' WHEN from_address = address THEN 'out'
        ELSE 'in' END AS direction,
    block_number
FROM runs JOIN mentions USING (chain_id, feed)
WHERE {is_address("runs.account")} AND lower(runs.account) = address
    AND block_number BETWEEN start_block AND end_block"""

FILL_EMPTY_ACCOUNTS = f"""WITH {TYPED},
requested AS (
    SELECT chain_id, lower(account) AS account, feed, max(started_at) AS started_at
    FROM runs WHERE {is_address("runs.account")} GROUP BY ALL)
SELECT chain_id, account, feed, seq, tx_hash, from_address, to_address, block_number, epoch_s,
    value_wei, false AS is_placeholder
FROM typed
UNION ALL
SELECT chain_id, account, feed, NULL, '0x' || repeat('0', 64), {ZERO_ADDRESS}, {ZERO_ADDRESS}, 0,
    floor(epoch(started_at))::BIGINT, '0', true
FROM requested ANTI JOIN typed USING (chain_id, account, feed)"""

DISTINCT_ADDRESSES = f"""WITH {TYPED}
SELECT chain_id, account, address, bool_or(side = 'from_address') AS is_sender,
    bool_or(side = 'to_address') AS is_receiver
FROM typed UNPIVOT (address FOR side IN (from_address, to_address)) GROUP BY ALL"""

STORE_ACTIVITY_PARQUET = f"""WITH {TYPED}
SELECT chain_id, feed, count(*) AS n_rows, count(DISTINCT account) AS n_accounts,
    count(*) FILTER (is_dated) AS n_dated, count(*) FILTER (is_overflow) AS n_overflow,
    min(block_number) AS min_block, max(block_number) AS max_block, max(wei)::VARCHAR AS max_wei
FROM typed GROUP BY ALL"""

EXPORT_ACTIVITY_JSONL = f"""WITH {TYPED}
SELECT seq, chain_id, account, feed, tx_hash, epoch_s, ts, value_raw, value_wei, token_symbol,
    length(call_data) AS call_data_length
FROM typed"""

MERGE_ACTIVITY_STORE = f"""WITH {FETCHES}
SELECT seq, chain_id, account, feed, tx_hash, entry_no, block_number, epoch_s,
    count(*) OVER record AS n_versions, min(fetched_at) OVER record AS first_fetched_at
FROM fetches WINDOW record AS (PARTITION BY first_seq) QUALIFY is_current"""

RECORD_CHANGE_HISTORY = f"""WITH {FETCHES},
starts AS (
    SELECT *, (block_number, epoch_s, value_wei, is_failed) AS content FROM fetches
    QUALIFY content IS DISTINCT FROM
        lag(content) OVER (PARTITION BY first_seq ORDER BY fetched_at, seq))
SELECT seq, first_seq, row_number() OVER record AS version_no, block_number, epoch_s, value_wei,
    is_failed, fetched_at AS valid_from, lead(fetched_at) OVER record AS valid_to
FROM starts WINDOW record AS (PARTITION BY first_seq ORDER BY fetched_at, seq)
QUALIFY count(*) OVER (PARTITION BY first_seq) > 1"""

NONCE_GAPS = """WITH used AS (
    SELECT DISTINCT chain_id, lower(account) AS account, try_cast(nonce AS BIGINT) AS number
    FROM activity
    WHERE feed = 'txlist' AND lower(from_address) = lower(account)
        AND regexp_full_match(nonce, '[0-9]{1,18}'))
SELECT chain_id, account,
    lag(number) OVER (PARTITION BY chain_id, account ORDER BY number) + 1 AS first_missing,
    number - 1 AS last_missing, number - first_missing AS n_missing
FROM used QUALIFY n_missing > 0"""

SELECT_INDEXED_ACTIVITY = f"""WITH {TYPED}
SELECT selected.*, tx_hash, value_wei
FROM ({SELECT_WATCHED_ACTIVITY}) selected JOIN typed USING (seq)"""
