"""DuckDB SQL equivalents of the ``tokens`` queries."""

from ledgerloom.queries.sends_sql import CALLS, MINTS
from ledgerloom.queries.shared_sql import (
    ZERO_ADDRESS,
    is_address,
    json_string,
    parse_hex_quantity,
)

REGISTRY = f"""registry AS (
    SELECT lower(contract) AS contract,
        row_number() OVER (PARTITION BY lower(contract) ORDER BY mint_seq) - 1 AS token_id,
        mint_seq, lower(tx_hash) AS tx_hash, lower(recipient) AS owner, token_uri,
        owner <> {ZERO_ADDRESS} AS token_exists, logged_at
    FROM (SELECT DISTINCT * FROM mint_log)),
existing AS (FROM registry WHERE token_exists),
latest AS (SELECT contract, max(token_id) AS latest_id FROM registry GROUP BY contract),
contracts AS (
    SELECT contract FROM registry
    UNION SELECT lower(contract) FROM runs WHERE {is_address("contract")})"""

ASSIGN_TOKEN_IDS = f"WITH {REGISTRY} SELECT * EXCLUDE (logged_at) FROM registry"

LOOKUP_TOKENS = f"""WITH {REGISTRY},
wanted AS (
    SELECT DISTINCT lower(token_contract) AS contract, token_id AS token_text,
        if(regexp_full_match(token_id, '[0-9]+'), try_cast(token_id AS BIGINT), NULL) AS token_id
    FROM activity WHERE feed = 'tokennfttx' AND token_contract <> '' AND activity.token_id <> '')
SELECT contract, token_text, owner IS NOT NULL AS token_exists, owner, token_uri
FROM wanted LEFT JOIN existing USING (contract, token_id)"""

OWNER_BALANCES = f"""WITH {REGISTRY}
SELECT contract, owner, count(mint_seq) AS balance
FROM (
    SELECT contract, owner, mint_seq FROM registry
    UNION ALL
    SELECT lower(contract), lower(recipient), NULL FROM runs
    WHERE {is_address("contract")} AND {is_address("recipient")})
WHERE owner <> {ZERO_ADDRESS} GROUP BY ALL"""

TOKEN_SUPPLY = f"""WITH {REGISTRY}
SELECT contract, count(mint_seq) AS supply,
    count(DISTINCT owner) FILTER (token_exists) AS n_holders, max(token_id) AS latest_token_id,
    last(if(token_exists, token_uri, NULL) ORDER BY mint_seq) AS latest_token_uri
FROM contracts LEFT JOIN registry USING (contract) GROUP BY contract"""

VERIFY_TOKENS = f"""WITH {REGISTRY}, {CALLS},
asked AS (
    SELECT run_id, lower(runs.contract) AS contract, latest_id,
        CASE WHEN coalesce(check_token, '') = '' THEN latest_id
            WHEN regexp_full_match(check_token, '[0-9]{{1,18}}') THEN check_token::BIGINT END
            AS token_id
    FROM runs LEFT JOIN latest ON latest.contract = lower(runs.contract) WHERE runs.contract <> '')
SELECT run_id, contract, token_id, owner, token_uri,
    CASE WHEN contract NOT IN (FROM with_code) THEN 'no_code'
        WHEN latest_id IS NULL THEN 'no_tokens' WHEN owner IS NULL THEN 'no_such_token'
        WHEN token_uri = '' THEN 'no_uri' WHEN token_uri NOT LIKE 'ipfs://%' THEN 'not_ipfs'
        WHEN token_uri[8:] NOT IN (SELECT cid FROM pins) THEN 'content_missing'
        ELSE 'verified' END AS verdict
FROM asked LEFT JOIN existing USING (contract, token_id)"""

VERIFY_MINTED_URIS = f"""WITH {REGISTRY}, {MINTS},
minted AS (
    SELECT submission_id, latest.contract, coalesce(token_id, latest_id) AS token_id,
        token_uri AS sent_uri
    FROM mints LEFT JOIN latest ON latest.contract = lower(mints.contract)
    WHERE id_source IS NOT NULL)
SELECT submission_id, token_id, token_uri AS stored_uri, owner,
    CASE WHEN coalesce(token_uri, '') = '' THEN 'unverifiable'
        WHEN token_uri = sent_uri THEN 'match' ELSE 'mismatch' END AS verdict
FROM minted LEFT JOIN existing USING (contract, token_id)"""

CHECK_REFERENCES = f"""WITH {REGISTRY}, {CALLS}
SELECT 'missing_content' AS finding, contract, token_uri, count(*) AS n_tokens FROM existing
WHERE token_uri LIKE 'ipfs://%' AND token_uri[8:] NOT IN (SELECT cid FROM pins) GROUP BY ALL
UNION ALL
SELECT 'no_code', contract, '', count(token_id) FROM contracts LEFT JOIN existing USING (contract)
WHERE contract NOT IN (FROM with_code) GROUP BY ALL"""

RECONCILE_REGISTRY = f"""WITH {REGISTRY}, {MINTS}
SELECT tx_hash, contract, claim.token_id, receiver,
    CASE WHEN count(mint_seq) = 0 THEN 'not_logged'
        WHEN bool_or(registry.token_id = claim.token_id AND owner = receiver) THEN 'agrees'
        WHEN bool_or(registry.token_id = claim.token_id) THEN 'owner_differs'
        ELSE 'id_differs' END AS verdict,
    if(verdict IN ('agrees', 'owner_differs'), claim.token_id, min(registry.token_id))
        AS registry_token_id
FROM transfer_logs claim LEFT JOIN registry USING (tx_hash, contract)
WHERE is_mint AND contract IS NOT NULL AND claim.token_id IS NOT NULL AND receiver IS NOT NULL
GROUP BY 1, 2, 3, 4"""

SUPPLY_READING_DRIFT = f"""WITH {REGISTRY}, {CALLS},
readings AS (
    SELECT call_id, called_at, lower(address) AS contract, {parse_hex_quantity("answer")} AS node_supply
    FROM calls WHERE rpc_method = 'eth_call' AND address IS NOT NULL AND node_supply IS NOT NULL)
SELECT call_id, readings.contract, node_supply, count(mint_seq) AS logged_supply,
    node_supply - count(mint_seq) AS drift, max(logged_at) AS last_logged_at
FROM readings LEFT JOIN registry ON registry.contract = readings.contract AND logged_at <= called_at
GROUP BY 1, 2, 3"""

INDEX_MINTED_TOKENS = f"""WITH {MINTS},
last_receipts AS (
    FROM polls WHERE is_receipt
    QUALIFY row_number() OVER (PARTITION BY tx_hash ORDER BY seen_at DESC, poll_id DESC) = 1),
minted AS (
    SELECT *, logs[log_no] AS own, logs[log_no + 1] AS follower,
        if(lower(follower ->> '$.address') = contract
            AND json_array_length(follower, '$.topics') = 3
            AND lower(follower ->> '$.topics[1]') = lower(own ->> '$.topics[2]')
            AND lower(follower ->> '$.topics[2]') = token_hex,
            {json_string("follower", ".data")}, NULL) AS encoded
    FROM last_receipts JOIN transfer_logs USING (poll_id, tx_hash)
    WHERE succeeded AND is_mint AND contract IS NOT NULL AND token_id IS NOT NULL),
measured AS (SELECT *, {parse_hex_quantity("'0x' || encoded[67:130]")}::HUGEINT AS n_bytes FROM minted)
SELECT tx_hash, log_no, contract, token_id, receiver AS owner,
    CASE WHEN regexp_full_match(encoded, '0x0{{62}}20([0-9a-fA-F]{{2}}){{32,}}')
        AND 130 + 2 * n_bytes <= length(encoded)
        THEN try(decode(unhex(substr(encoded, 131, (2 * n_bytes)::BIGINT)))) END AS token_uri,
    EXISTS (FROM mint_log logged WHERE lower(logged.tx_hash) = measured.tx_hash
        AND lower(logged.contract) = measured.contract) AS is_logged
FROM measured"""
