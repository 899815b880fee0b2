"""DuckDB SQL that computes the final state of the ``streams`` queries."""

from ledgerloom.queries.exports_sql import LINES
from ledgerloom.queries.ranking_sql import SNAPSHOTS
from ledgerloom.queries.runs_sql import INGEST_ACCOUNT_ACTIVITY
from ledgerloom.queries.sends_sql import CONFIRM_SUBMISSIONS, MINTS
from ledgerloom.queries.shared_sql import TYPED, json_text, parse_long_or_zero
from ledgerloom.queries.tokens_sql import REGISTRY

STREAM_LIVE_SUMMARY = f"""WITH {SNAPSHOTS},
summaries AS (
    SELECT chain_id, account, feed, count(*) AS snapshot_size, least(count(*), 5) AS sample_size,
        arg_min(seq, position) AS latest_seq, arg_min(block_number, position) AS latest_block,
        list_sort(list_distinct(flatten(list([from_address, to_address]) FILTER (position <= 5))))
            AS seen,
        string_agg(coalesce(tx_hash, ''), ',' ORDER BY position) FILTER (position <= 5) AS hashes
    FROM snapshots GROUP BY ALL)
SELECT * EXCLUDE (seen, hashes), len(seen) AS unique_addresses,
    coalesce(array_to_string(seen[:8], ','), '') AS addresses, hashes
FROM summaries"""

STREAM_LARGE_TRANSFER_ALERTS = f"""WITH {TYPED}
SELECT DISTINCT chain_id, account, tx_hash, if(from_address = account, 'out', 'in') AS direction
FROM typed
WHERE feed IN ('txlist', 'txlistinternal') AND tx_hash IS NOT NULL AND NOT is_failed
    AND regexp_full_match(value_wei, '[0-9]{{21,}}')"""

STREAM_PAGE_INGEST = f"""SELECT run_id, position, block_number, epoch_s, tx_hash, value_wei
FROM ({INGEST_ACCOUNT_ACTIVITY}) WHERE NOT is_placeholder"""

STREAM_EXPORT_INGEST = f"""WITH {LINES},
timed AS (SELECT file_id, is_record, {json_text("record", "timeStamp")} AS time_text FROM lines)
SELECT run_id, count(DISTINCT file_id) AS n_files, count(*) FILTER (is_record) AS n_records,
    count(*) FILTER (NOT is_record) AS n_rejected,
    max({parse_long_or_zero("time_text")}) FILTER (is_record) AS newest_epoch_s,
    max(written_at) AS last_written_at
FROM files LEFT JOIN timed USING (file_id)
WHERE is_part OR file_name LIKE '%.jsonl' GROUP BY run_id"""

STREAM_TOKEN_BALANCES = f"""WITH {REGISTRY}
SELECT contract, owner, count(*) AS balance, max(mint_seq) AS last_mint_seq,
    arg_max(token_uri, mint_seq) AS last_token_uri, latest_id + 1 AS supply
FROM existing JOIN latest USING (contract) GROUP BY ALL"""

STREAM_CONFIRMATIONS = CONFIRM_SUBMISSIONS

STREAM_SEND_CORRECTIONS = f"""WITH {MINTS},
last_receipts AS (
    FROM polls WHERE is_receipt
    QUALIFY row_number() OVER (PARTITION BY tx_hash ORDER BY seen_at DESC, poll_id DESC) = 1)
SELECT submission_id, tx_hash, outcome AS wait_outcome,
    CASE WHEN succeeded THEN 'confirmed' WHEN NOT succeeded THEN 'reverted' ELSE outcome END
        AS final_outcome,
    last_receipts.poll_id, block_number, final_outcome <> outcome AS is_corrected
FROM settled LEFT JOIN last_receipts USING (tx_hash) WHERE label = 'sent'"""

STREAM_REGISTRY_CHANGES = f"""WITH {REGISTRY},
dated AS (SELECT *, (logged_at AT TIME ZONE 'UTC')::DATE AS logged_on FROM registry),
daily AS (
    SELECT change_date, mint_seq, contract, owner, token_uri,
        row_number() OVER (PARTITION BY contract, change_date ORDER BY mint_seq) - 1 AS new_id
    FROM dated JOIN (SELECT DISTINCT contract, logged_on AS change_date FROM dated) USING (contract)
    WHERE logged_on <= change_date),
changed AS (
    SELECT *, lag(new_id) OVER (PARTITION BY mint_seq ORDER BY change_date) AS old_id
    FROM daily QUALIFY old_id IS DISTINCT FROM new_id)
FROM (
    SELECT change_date, mint_seq, unnest(['retract', 'add']) AS change_kind, contract,
        unnest([old_id, new_id]) AS token_id, owner, token_uri
    FROM changed)
WHERE token_id IS NOT NULL"""
