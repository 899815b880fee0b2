"""DuckDB SQL equivalents of the ``sends`` queries."""

from ledgerloom.operators.receipts import TRANSFER_TOPIC
from ledgerloom.queries.publishing_sql import MANIFEST
from ledgerloom.queries.shared_sql import (
    ZERO_ADDRESS,
    is_address,
    json_or_null,
    json_string,
    parse_hex_quantity,
)


def _receipt_value(key: str) -> str:
    is_top_level = f"json_type(reply, '$.{key}') <> 'NULL'"
    return f"if(is_receipt, json_extract(reply, if({is_top_level}, '$.{key}', '$.result.{key}')), NULL)"


def _receipt_string(key: str) -> str:
    return json_string(_receipt_value(key), "")


CALLS = f"""calls AS (
    SELECT *, CASE
        WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
        WHEN json_type(reply) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN json_type(reply, '$.error') <> 'NULL' THEN 'rpc_error'
        WHEN json_type(reply, '$.result') = 'VARCHAR' THEN 'ok' ELSE 'no_result' END AS reply_class,
        if(reply_class = 'ok', reply ->> '$.result', NULL) AS answer
    FROM (SELECT DISTINCT *, {json_or_null("body")} AS reply FROM rpc_replies)),
with_code AS (
    SELECT lower(address) AS contract FROM calls
    WHERE rpc_method = 'eth_getCode' AND reply_class = 'ok' AND address IS NOT NULL
    GROUP BY 1 HAVING arg_max(answer, (called_at, call_id)) NOT IN ('', '0x'))"""

MINTS = f"""{CALLS},
polls AS (
    SELECT poll_id, lower(tx_hash) AS tx_hash, is_receipt,
        if(is_receipt, {_receipt_string("status")} IS DISTINCT FROM '0x0', NULL) AS succeeded,
        if(is_receipt, coalesce(json_type({_receipt_value("status")}), 'NULL') = 'NULL', NULL)
            AS status_assumed,
        {parse_hex_quantity(_receipt_string("blockNumber"))} AS block_number,
        {parse_hex_quantity(_receipt_string("gasUsed"))} AS gas_used,
        {parse_hex_quantity(_receipt_string("effectiveGasPrice"))} AS gas_price,
        nullif(lower({_receipt_string("contractAddress")}), '') AS contract_address,
        seen_at, json_extract({_receipt_value("logs")}, '$[*]') AS logs
    FROM (
        SELECT DISTINCT *, {json_or_null("body")} AS reply, coalesce(
            json_type(reply, '$.logs') = 'ARRAY' OR json_type(reply, '$.result') = 'OBJECT', false
        ) AS is_receipt
        FROM receipts)),
transfer_logs AS (
    SELECT poll_id, log_no, tx_hash, lower({json_string("entry", ".address")}) AS contract,
        lower('0x' || right({json_string("entry", ".topics[1]")}, 40)) AS sender,
        lower('0x' || right({json_string("entry", ".topics[2]")}, 40)) AS receiver,
        lower({json_string("entry", ".topics[3]")}) AS token_hex,
        {parse_hex_quantity(json_string("entry", ".topics[3]"))} AS token_id,
        sender IS NOT DISTINCT FROM {ZERO_ADDRESS} AS is_mint
    FROM (SELECT *, unnest(logs) AS entry, generate_subscripts(logs, 1) AS log_no FROM polls)
    WHERE (entry ->> '$.topics[0]') = '{TRANSFER_TOPIC}'),
triaged AS (
    SELECT *, send_kind = 'deploy' AS is_deploy, CASE
        WHEN send_log ILIKE '%insufficient funds%' THEN 'insufficient_funds'
        WHEN NOT is_deploy AND send_log ILIKE '%execution reverted%' THEN 'execution_reverted'
        WHEN send_log ILIKE '%nonce too low%' THEN 'nonce_too_low'
        WHEN is_deploy AND regexp_matches(send_log, 'gas too low|intrinsic gas', 'i')
            THEN 'gas_too_low'
        WHEN regexp_matches(send_log, '0x[0-9a-fA-F]{{64}}') THEN 'sent'
        ELSE 'no_hash' END AS label,
        if(label = 'sent', lower(regexp_extract(send_log, '0x[0-9a-fA-F]{{64}}')), NULL) AS tx_hash,
        if(label = 'sent' AND is_deploy, lower(
            regexp_extract_all(send_log, '(0x[0-9a-fA-F]{{40}})(?:[^0-9a-fA-F]|$)', 1)[-1]
        ), NULL) AS log_address,
        if(label = 'execution_reverted',
            regexp_extract_all(send_log, 'execution reverted: ([^"\\n]*)', 1)[1], NULL) AS reason
    FROM submissions),
settled AS (
    SELECT s.*, poll_id, gas_used, gas_price, contract_address,
        (epoch_us(seen_at) - epoch_us(sent_at)) // 1000 AS latency_ms,
        CASE WHEN label <> 'sent' THEN label WHEN succeeded THEN 'confirmed'
            WHEN NOT succeeded THEN 'reverted'
            WHEN NOT is_deploy AND supply_after > coalesce(supply_before, 0) THEN 'inferred'
            ELSE 'pending' END AS outcome
    FROM triaged s LEFT JOIN polls p ON p.tx_hash = s.tx_hash AND is_receipt
        AND epoch_us(seen_at) - epoch_us(sent_at) BETWEEN 0 AND if(is_deploy, 60, 180) * 1000000
    QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY seen_at, poll_id) = 1),
mints AS (
    SELECT *, CASE WHEN outcome NOT IN ('confirmed', 'inferred') THEN NULL
            WHEN logged_id IS NOT NULL THEN 'log' WHEN supply_after > 0 THEN 'supply'
            ELSE 'unknown' END AS id_source,
        CASE id_source WHEN 'log' THEN logged_id WHEN 'supply' THEN supply_after - 1 END AS token_id
    FROM settled LEFT JOIN (
        SELECT poll_id, first(token_id ORDER BY log_no) AS logged_id FROM transfer_logs GROUP BY 1
    ) USING (poll_id)
    WHERE NOT is_deploy),
deploys AS (
    SELECT *, coalesce(contract_address, log_address) AS address FROM settled WHERE is_deploy
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY sent_at DESC, submission_id DESC) = 1),
deployments AS (
    SELECT r.run_id,
        CASE WHEN is_reused THEN 'reused' WHEN submission_id IS NULL THEN 'not_sent'
            WHEN d.outcome <> 'confirmed' THEN d.outcome WHEN address IS NULL THEN 'no_address'
            WHEN c.contract IS NULL THEN 'no_code' ELSE 'deployed' END AS outcome,
        if(is_reused, lower(r.contract), c.contract) AS contract, submission_id, gas_used
    FROM (SELECT *, coalesce(contract LIKE '0x' || repeat('_', 40), false) AS is_reused FROM runs) r
    LEFT JOIN deploys d ON d.run_id = r.run_id AND NOT is_reused
    LEFT JOIN with_code c ON c.contract = address AND d.outcome = 'confirmed')"""

TRIAGE_SEND_LOGS = f"""WITH {MINTS}
SELECT submission_id, label, tx_hash, log_address, reason FROM triaged"""

DECODE_RECEIPTS = f"WITH {MINTS} SELECT * EXCLUDE (seen_at, logs) FROM polls"

EXTRACT_TRANSFERS = f"WITH {MINTS} SELECT * FROM transfer_logs"

DECODE_RPC_REPLIES = f"""WITH {CALLS},
balances AS (
    SELECT call_id, right(repeat('0', 30) || answer[3:], 30) AS digits,
        ((('0x' || digits[:15])::BIGINT::HUGEINT << 60) + ('0x' || digits[16:])::BIGINT)
            // 1000000000000 AS millionths
    FROM calls
    WHERE rpc_method = 'eth_getBalance' AND regexp_full_match(answer, '0x0*[0-9a-fA-F]{{1,30}}'))
SELECT call_id, reply_class,
    if(reply_class = 'rpc_error', {json_string("reply", ".error.message")}, NULL) AS error_message,
    if(rpc_method = 'eth_blockNumber', {parse_hex_quantity("answer")}, NULL) AS block_number,
    if(rpc_method = 'eth_call', {parse_hex_quantity("answer")}, NULL) AS supply,
    (millionths // 1000000) || '.' || lpad((millionths % 1000000)::VARCHAR, 6, '0') AS balance_eth,
    if(rpc_method = 'eth_getCode', answer NOT IN ('', '0x'), NULL) AS has_code
FROM calls LEFT JOIN balances USING (call_id)"""

CONFIRM_SUBMISSIONS = f"""WITH {MINTS}
SELECT submission_id, tx_hash, outcome, poll_id, latency_ms FROM settled WHERE label = 'sent'"""

CONFIRM_DEPLOYMENTS = f"WITH {MINTS} SELECT * FROM deployments"

PREPARE_MINT_REQUESTS = f"""WITH {MINTS}, {MANIFEST},
arguments AS (
    SELECT run_id, coalesce(nullif(runs.contract, ''), deployments.contract) AS contract,
        nullif(recipient, '') AS recipient, balance_wei,
        coalesce(nullif(token_uri, ''), 'ipfs://' || primary_cid) AS token_uri
    FROM runs JOIN deployments USING (run_id) LEFT JOIN manifest USING (run_id))
SELECT run_id, a.contract, token_uri,
    concat_ws(',',
        CASE WHEN a.contract IS NULL THEN 'missing_contract'
            WHEN NOT {is_address("a.contract")} THEN 'bad_contract' END,
        CASE WHEN recipient IS NULL THEN 'missing_recipient'
            WHEN NOT {is_address("recipient")} THEN 'bad_recipient' END,
        if(token_uri IS NULL, 'missing_uri', NULL),
        if({is_address("a.contract")} AND c.contract IS NULL, 'no_code', NULL)) AS errors,
    concat_ws(',',
        if(token_uri NOT LIKE 'ipfs://%', 'not_ipfs', NULL),
        if(coalesce(balance_wei, '') IN ('', '0'), 'zero_balance', NULL)) AS warnings,
    errors = '' AS is_ready
FROM arguments a LEFT JOIN with_code c ON c.contract = lower(a.contract)"""

RECONCILE_MINTS = f"""WITH {MINTS}
SELECT submission_id, run_id, lower(contract) AS contract, outcome, tx_hash, token_id, id_source,
    gas_used
FROM mints"""

SEND_COST_LATENCY = f"""WITH {MINTS},
days AS (
    SELECT (sent_at AT TIME ZONE 'UTC')::DATE AS send_date, send_kind, count(*) AS n_submissions,
        count(*) FILTER (label <> 'sent') AS n_unsent,
        count(*) FILTER (outcome = 'confirmed') AS n_confirmed,
        count(*) FILTER (outcome = 'reverted') AS n_reverted,
        count(*) FILTER (outcome = 'inferred') AS n_inferred,
        count(*) FILTER (outcome = 'pending') AS n_pending,
        list(latency_ms ORDER BY latency_ms) FILTER (outcome = 'confirmed') AS delays,
        list(DISTINCT {{poll: poll_id, fee: gas_used::HUGEINT * gas_price}}) AS paid
    FROM settled GROUP BY ALL)
SELECT * EXCLUDE (delays, paid), delays[(n_confirmed + 1) // 2] AS median_latency_ms,
    delays[(n_confirmed * 19 + 19) // 20] AS p95_latency_ms,
    coalesce(list_sum([receipt.fee FOR receipt IN paid]), 0)::VARCHAR AS fee_wei
FROM days"""
