"""DuckDB SQL equivalents of the queries in ``runs``."""

from ledgerloom.queries.exports_sql import LINES
from ledgerloom.queries.publishing_sql import MANIFEST
from ledgerloom.queries.sends_sql import MINTS
from ledgerloom.queries.shared_sql import (
    FETCHES,
    ZERO_ADDRESS,
    is_address,
    json_or_null,
    json_text,
    parse_long_or_zero,
    parse_whole_number,
)
from ledgerloom.queries.tokens_sql import REGISTRY

_SCAN_CTES = f"""attempts AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, page_no ORDER BY attempt) AS try_no,
        coalesce(http_status NOT IN (429, 500, 502, 503, 504), true) AS is_final,
        if(http_status = 200, {json_or_null("body")}, NULL) AS parsed
    FROM (SELECT DISTINCT * FROM api_pages) QUALIFY try_no <= 7),
answers AS (
    SELECT run_id, page_no, first(parsed ORDER BY try_no) FILTER (is_final) AS reply,
        least(coalesce(min(try_no) FILTER (is_final) - 1, count(*)), 6) AS n_retries
    FROM attempts GROUP BY ALL),
asked_pages AS (
    SELECT run_id, page_no, coalesce(n_retries, 0) AS n_retries,
        json_extract(reply, '$.result[*]') AS listed, CASE
            WHEN json_type(reply) IS DISTINCT FROM 'OBJECT' THEN 'failed'
            WHEN json_type(reply, '$.result') NOT IN ('NULL', 'ARRAY') THEN 'api_error'
            WHEN len(listed) = 0 THEN 'empty'
            WHEN len(listed) < page_size THEN 'short_page' END AS ending
    FROM (
        SELECT *, unnest(generate_series(1, max_pages)) AS page_no
        FROM runs WHERE {is_address("account")})
    LEFT JOIN answers USING (run_id, page_no)),
reached AS (
    FROM asked_pages QUALIFY count(ending) OVER (
        PARTITION BY run_id ORDER BY page_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0),
scans AS (
    SELECT run_id,
        if({is_address("account")}, coalesce(max(ending), 'max_pages'), 'invalid_account')
            AS outcome,
        if(outcome = 'failed', 0, count(*) FILTER (len(listed) > 0)) AS n_pages,
        if(outcome = 'failed', 0, coalesce(sum(len(listed)), 0))::BIGINT AS n_records,
        coalesce(sum(n_retries), 0)::BIGINT AS n_retries
    FROM runs LEFT JOIN reached USING (run_id) GROUP BY run_id, account)"""

VALIDATE_ADDRESSES = f"""
SELECT run_id, field_name, {is_address("text")} AS is_valid,
    CASE WHEN coalesce(text, '') = '' THEN 'missing' WHEN text NOT LIKE '0x%' THEN 'prefix'
        WHEN length(text) <> 42 THEN 'length' WHEN NOT is_valid THEN 'not_hex' END AS reason,
    if(is_valid, lower(text), NULL) AS address
FROM runs UNPIVOT INCLUDE NULLS (text FOR field_name IN (account, contract, recipient))"""

SCAN_OUTCOMES = f"WITH {_SCAN_CTES} SELECT * FROM scans"

SCAN_COVERAGE = f"""WITH {_SCAN_CTES},
ranges AS (
    SELECT * REPLACE (lower(account) AS account), max(end_block) OVER (
        PARTITION BY chain_id, lower(account), feed ORDER BY start_block, run_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM runs JOIN scans USING (run_id)
    WHERE outcome IN ('short_page', 'empty') AND start_block <= end_block),
merged AS (
    SELECT *, max(if(start_block <= reach::HUGEINT + 1, NULL, start_block)) OVER (
        PARTITION BY chain_id, account, feed ORDER BY start_block, run_id) AS from_block
    FROM ranges)
SELECT chain_id, account, feed, from_block, max(end_block) AS to_block, count(*) AS n_runs,
    max(started_at) AS last_started_at
FROM merged GROUP BY ALL"""

INGEST_ACCOUNT_ACTIVITY = f"""WITH {_SCAN_CTES},
kept AS (
    SELECT *, {json_text("record", "blockNumber")} AS block_text,
        {json_text("record", "timeStamp")} AS time_text, {json_text("record", "value")} AS value_raw
    FROM (
        SELECT run_id, page_no, unnest(listed) AS record, generate_subscripts(listed, 1) AS n
        FROM reached JOIN scans USING (run_id) WHERE outcome <> 'failed'))
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY page_no, n) AS position,
    {parse_long_or_zero("block_text")} AS block_number, {parse_long_or_zero("time_text")} AS epoch_s,
    nullif(lower({json_text("record", "hash")}), '') AS tx_hash,
    nullif(lower({json_text("record", "from")}), '') AS from_address,
    nullif(lower({json_text("record", "to")}), '') AS to_address,
    coalesce({parse_whole_number("value_raw")}, '0') AS value_wei,
    (value_wei || 'e-18')::DOUBLE AS value_eth, false AS is_placeholder
FROM kept
UNION ALL
SELECT run_id, 1, 0, floor(epoch(started_at))::BIGINT, '0x' || repeat('0', 64), {ZERO_ADDRESS},
    {ZERO_ADDRESS}, '0', 0, true
FROM runs JOIN scans USING (run_id)
WHERE outcome NOT IN ('invalid_account', 'failed') AND n_records = 0"""

RUN_REPORT = f"""WITH {_SCAN_CTES}, {LINES}, {MANIFEST}, {MINTS}, {REGISTRY},
products AS (
    SELECT run_id, chain_id, scans.outcome, n_lines, primary_cid, contract, n_mints,
        coalesce(own_id, latest_id) AS token_id
    FROM (SELECT run_id, chain_id FROM runs) JOIN scans USING (run_id)
    JOIN deployments USING (run_id) LEFT JOIN manifest USING (run_id)
    LEFT JOIN (
        SELECT run_id, sum(n_lines)::BIGINT AS n_lines FROM files WHERE is_data GROUP BY run_id
    ) USING (run_id)
    LEFT JOIN (
        SELECT run_id, count(id_source) AS n_mints,
            arg_max(token_id, (sent_at, submission_id)) AS own_id
        FROM mints GROUP BY run_id
    ) USING (run_id)
    LEFT JOIN latest USING (contract))
SELECT run_id, n_lines, primary_cid, contract, token_id, owner,
    gateway_url || '/ipfs/' || primary_cid AS gateway_link,
    explorer_url || '/address/' || contract AS contract_link,
    outcome NOT IN ('failed', 'invalid_account') AS ingested, n_lines IS NOT NULL AS exported,
    drawn_at IS NOT NULL AS charted, primary_cid IS NOT NULL AS pinned,
    contract IS NOT NULL AS deployed, coalesce(n_mints, 0) > 0 AS minted,
    CASE WHEN NOT ingested THEN 'ingested' WHEN NOT exported THEN 'exported'
        WHEN NOT charted THEN 'charted' WHEN NOT pinned THEN 'pinned'
        WHEN NOT deployed THEN 'deployed' WHEN NOT minted THEN 'minted' END AS first_missing
FROM products LEFT JOIN chains USING (chain_id) LEFT JOIN chart_images USING (run_id)
LEFT JOIN existing USING (contract, token_id)"""

SERVICE_HEALTH = """WITH requests AS (
    SELECT 'api' AS service, fetched_at AS moment, http_status
    FROM (SELECT DISTINCT * FROM api_pages)
    UNION ALL
    SELECT 'upload:' || provider, replied_at, http_status
    FROM (SELECT DISTINCT * FROM upload_replies)
    UNION ALL
    SELECT 'rpc', called_at, http_status FROM (SELECT DISTINCT * FROM rpc_replies)),
days AS (
    SELECT service, (moment AT TIME ZONE 'UTC')::DATE AS call_date, count(*) AS n_calls,
        count(*) FILTER (http_status BETWEEN 200 AND 299) AS n_ok,
        count(*) FILTER (http_status = 429) AS n_throttled,
        count(*) FILTER (http_status BETWEEN 500 AND 599) AS n_server_error,
        count(*) FILTER (http_status IS NULL) AS n_no_answer
    FROM requests GROUP BY ALL)
SELECT *, n_calls - n_ok - n_throttled - n_server_error - n_no_answer AS n_other,
    sum(n_calls - n_ok) OVER recent / sum(n_calls) OVER recent AS failure_rate_7d
FROM days
WINDOW recent AS (PARTITION BY service ORDER BY call_date RANGE INTERVAL 6 DAYS PRECEDING)"""

PLAN_SCAN_REQUESTS = f"""WITH RECURSIVE {FETCHES},
planned AS (
    SELECT * REPLACE (lower(account) AS account), page_size::BIGINT * max_pages AS cap FROM runs
    WHERE {is_address("account")} AND start_block <= end_block AND page_size > 0 AND max_pages > 0),
loads AS MATERIALIZED (
    SELECT run_id, block_number, count(*) AS load,
        sum(count(*)) OVER (PARTITION BY run_id ORDER BY block_number)::BIGINT AS reached
    FROM planned JOIN fetches USING (chain_id, account, feed)
    WHERE is_current AND block_number BETWEEN greatest(start_block, 1) AND end_block
    GROUP BY run_id, block_number),
requests(run_id, request_no, from_block, to_block, n_expected, done, cap, end_block) AS (
    SELECT run_id, 0::BIGINT, 0::HUGEINT, start_block::HUGEINT - 1, 0::BIGINT, 0::BIGINT, cap,
        end_block
    FROM planned
    UNION ALL
    SELECT run_id, request_no + 1, to_block + 1,
        if(is_alone, unfit, coalesce(unfit - 1, end_block)), if(is_alone, unfit_load, fitting),
        done + if(is_alone, unfit_load, fitting), cap, end_block
    FROM (
        SELECT requests.*, min(block_number) FILTER (reached - done > cap) AS unfit,
            arg_min(load, block_number) FILTER (reached - done > cap) AS unfit_load,
            coalesce(max(reached - done) FILTER (reached - done <= cap), 0) AS fitting,
            coalesce(unfit = to_block + 1, false) AS is_alone
        FROM requests LEFT JOIN loads ON loads.run_id = requests.run_id AND block_number > to_block
        WHERE to_block < end_block
        GROUP BY requests.run_id, request_no, from_block, to_block, n_expected, done, cap,
            end_block))
SELECT run_id, request_no, from_block::BIGINT AS from_block, to_block::BIGINT AS to_block,
    n_expected, n_expected > cap AS is_oversized
FROM requests WHERE request_no > 0"""

REPLAY_RUNS_AS_OF = f"""WITH {FETCHES},
asked AS (
    SELECT * REPLACE (lower(account) AS account), if(sort_order = 'desc', -1, 1)::HUGEINT AS way,
        greatest(page_size, 0)::BIGINT * greatest(max_pages, 0) AS cap
    FROM runs WHERE {is_address("account")}),
winners AS (
    FROM asked JOIN fetches USING (chain_id, account, feed) WHERE fetched_at <= started_at
    QUALIFY row_number() OVER (PARTITION BY run_id, first_seq ORDER BY fetched_at DESC, seq DESC)
        = 1),
known AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY epoch_s DESC, seq) AS newness,
        row_number() OVER (PARTITION BY run_id ORDER BY way * block_number, way * seq) <= cap
            AS is_served
    FROM winners WHERE block_number BETWEEN start_block AND end_block),
packed AS (
    SELECT run_id, count(seq) AS n_known, count(*) FILTER (is_served) AS n_served,
        least(n_served, 200) AS n_snapshot,
        count(*) FILTER (newness <= 200 AND NOT is_served) AS n_missed,
        list(json_object('blockNumber', block_number, 'timeStamp', epoch_s, 'hash', tx_hash,
            'from', from_address, 'to', to_address, 'value', value_wei) || chr(10)
            ORDER BY newness) FILTER (is_served) AS lines
    FROM asked LEFT JOIN known USING (run_id) GROUP BY run_id),
named AS (
    SELECT * EXCLUDE (lines),
        unhex('01551220' || sha256(array_to_string(lines[:200], '')))::BIT::VARCHAR || '00' AS bits
    FROM packed)
SELECT * EXCLUDE (bits), CASE WHEN n_served > 0 THEN 'b' || array_to_string([
    ('abcdefghijklmnopqrstuvwxyz234567')[('0b' || bits[i:i + 4])::INT + 1] FOR i IN range(1, 290, 5)
], '') END AS data_cid
FROM named"""
