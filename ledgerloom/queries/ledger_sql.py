"""DuckDB SQL equivalents of the queries in ``ledger``."""

from ledgerloom.queries.shared_sql import PAYMENTS, parse_long_or_zero

_ACCOUNT_PAYMENT_CTES = f"""{PAYMENTS},
deals AS (
    SELECT *, if(account = from_address, amount, 0) AS sent,
        if(account = to_address, amount, 0) AS received,
        if(account = from_address, to_address, from_address) AS counterparty
    FROM (
        SELECT * EXCLUDE (account), unnest(list_distinct([from_address, to_address])) AS account
        FROM payments)
    SEMI JOIN typed USING (chain_id, account))"""

TRANSFER_LEDGER = f"""WITH {PAYMENTS}
SELECT seq, chain_id, feed, tx_hash, entry_no, from_address, to_address, epoch_s, value_wei,
    n_accounts, is_payment
FROM transfers"""

ACCOUNT_KPIS = f"""WITH {_ACCOUNT_PAYMENT_CTES},
counts AS (
    SELECT chain_id, account, count(*) AS n_records,
        count(*) FILTER (from_address = account) AS n_out,
        count(*) FILTER (to_address = account) AS n_in, count(*) FILTER (is_failed) AS n_failed,
        list_unique(list(nullif(from_address, account)) || list(nullif(to_address, account)))
            ::BIGINT AS n_counterparties,
        min(ts) FILTER (is_dated) AS first_ts, max(ts) FILTER (is_dated) AS last_ts,
        count(DISTINCT utc_date) FILTER (is_dated) AS active_days
    FROM fetches WHERE is_current GROUP BY ALL),
flows AS (SELECT chain_id, account, sum(received) AS got, sum(sent) AS paid FROM deals GROUP BY ALL)
SELECT counts.*, coalesce(got, 0)::VARCHAR AS wei_in, coalesce(paid, 0)::VARCHAR AS wei_out
FROM counts LEFT JOIN flows USING (chain_id, account)"""

ACCOUNT_STATEMENT = f"""WITH {_ACCOUNT_PAYMENT_CTES}
SELECT chain_id, account, row_number() OVER history AS position, seq, epoch_s,
    (received - sent)::VARCHAR AS delta_wei, (sum(received - sent) OVER history)::VARCHAR AS net_wei
FROM deals WINDOW history AS (PARTITION BY chain_id, account ORDER BY epoch_s, seq)"""

TOP_COUNTERPARTIES = f"""WITH {_ACCOUNT_PAYMENT_CTES}
SELECT chain_id, account, row_number() OVER (own ORDER BY sum(amount) DESC, counterparty) AS rank,
    counterparty, count(*) AS n_payments, sum(sent)::VARCHAR AS sent_wei,
    sum(received)::VARCHAR AS received_wei,
    sum(amount)::VARCHAR::DOUBLE / (sum(sum(amount)) OVER own)::VARCHAR::DOUBLE AS volume_share
FROM deals WHERE counterparty <> account GROUP BY chain_id, account, counterparty
WINDOW own AS (PARTITION BY chain_id, account) QUALIFY rank <= 10"""

PAYMENT_KPI_ROLLUP = f"""WITH {PAYMENTS},
periods AS (
    SELECT *, unnest(['day', 'month', 'all']) AS grain,
        unnest([utc_date::VARCHAR, strftime(utc_date, '%Y-%m'), 'all']) AS period
    FROM payments)
SELECT chain_id, grain, period, count(*) AS n_payments, count(DISTINCT from_address) AS n_senders,
    count(DISTINCT to_address) AS n_receivers, sum(amount)::VARCHAR AS total_wei,
    max(amount)::VARCHAR AS max_wei
FROM periods GROUP BY ALL"""

GAS_FEE_REPORT = f"""WITH {PAYMENTS},
priced AS (
    SELECT *, try_cast(gas_price AS BIGINT) AS price, price * try_cast(gas_used AS HUGEINT) AS fee
    FROM transfers
    WHERE feed = 'txlist' AND is_dated AND regexp_full_match(gas_price, '[0-9]{{1,15}}')
        AND regexp_full_match(gas_used, '[0-9]{{1,10}}'))
SELECT chain_id, utc_date AS tx_date, count(*) AS n_transactions,
    count(*) FILTER (is_failed) AS n_failed, sum(fee)::VARCHAR AS fee_wei,
    sum(if(is_failed, fee, 0))::VARCHAR AS failed_fee_wei,
    list(price ORDER BY price)[(count(*) + 1) // 2] AS median_gas_price,
    list(price ORDER BY price)[(count(*) * 9 + 9) // 10] AS p90_gas_price
FROM priced GROUP BY ALL"""

TOKEN_NET_POSITIONS = f"""WITH {PAYMENTS},
moves AS (
    SELECT chain_id, lower(token_contract) AS token_contract,
        unnest([from_address, to_address]) AS address, unnest(['-', '']) AS sign, value_wei
    FROM transfers
    WHERE feed = 'tokentx' AND from_address IS NOT NULL AND to_address IS NOT NULL
        AND token_contract <> '' AND regexp_matches(value_wei, '^[1-9]'))
SELECT chain_id, token_contract, address, count(*) FILTER (sign = '') AS n_in,
    count(*) FILTER (sign = '-') AS n_out,
    regexp_replace(sum((sign || value_wei)::BIGNUM)::VARCHAR, '^-0$', '0') AS net_units
FROM moves GROUP BY ALL"""

NFT_LAST_OWNERS = f"""WITH {PAYMENTS},
moves AS (
    SELECT * REPLACE (
            lower(token_contract) AS token_contract,
            coalesce(nullif(ltrim(token_id, '0'), ''), '0') AS token_id),
        (block_number, {parse_long_or_zero("entry_no")}, seq) AS moment
    FROM transfers
    WHERE feed = 'tokennfttx' AND to_address IS NOT NULL AND token_contract <> ''
        AND regexp_full_match(token_id, '[0-9]+'))
SELECT chain_id, token_contract, token_id, arg_max(to_address, moment) AS holder,
    arg_max(seq, moment) AS last_seq, max(block_number) AS last_block, count(*) AS n_transfers,
    count(DISTINCT to_address) AS n_holders
FROM moves GROUP BY ALL"""

LOOKUP_TRANSACTIONS = f"""WITH {PAYMENTS},
alerted AS (
    SELECT chain_id, tx_hash, count(*) AS n_rows, count(DISTINCT account) AS n_accounts,
        min(fetched_at) AS first_fetched_at
    FROM typed GROUP BY chain_id, tx_hash
    HAVING bool_or(feed IN ('txlist', 'txlistinternal') AND NOT is_failed
        AND regexp_full_match(value_wei, '[0-9]{{21,}}'))),
moves AS (
    SELECT chain_id, tx_hash, count(*) FILTER (feed = 'txlistinternal') AS n_internal,
        count(*) FILTER (feed = 'tokentx') AS n_token,
        count(*) FILTER (feed = 'tokennfttx') AS n_nft,
        sum(if(is_payment, value_wei, '0')::HUGEINT)::VARCHAR AS paid_wei,
        max(seq) FILTER (feed = 'txlist') AS main_seq
    FROM transfers GROUP BY ALL)
SELECT alerted.*, moves.* EXCLUDE (chain_id, tx_hash), block_number, from_address, to_address
FROM alerted JOIN moves USING (chain_id, tx_hash) LEFT JOIN typed ON seq = main_seq"""
