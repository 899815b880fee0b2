"""DuckDB SQL equivalents of the queries in ``insights``."""

from ledgerloom.queries.activity_sql import DISTINCT_ADDRESSES
from ledgerloom.queries.shared_sql import PAYMENTS

TRACE_FUNDS = f"""WITH RECURSIVE {PAYMENTS},
origins AS (
    SELECT chain_id, account AS origin FROM typed GROUP BY chain_id, account
    QUALIFY row_number() OVER (PARTITION BY chain_id ORDER BY count(*) DESC, account) = 1),
trails AS (
    SELECT chain_id, origin, origin AS address, 0::BIGINT AS since, false AS is_direct FROM origins
    UNION
    SELECT chain_id, origin, to_address, epoch_s, from_address = origin
    FROM trails JOIN payments USING (chain_id) WHERE from_address = address AND epoch_s >= since)
SELECT chain_id, address, origin, min(since) AS first_epoch_s, bool_or(is_direct) AS is_direct
FROM trails WHERE address <> origin GROUP BY ALL"""

SIMILAR_ACCOUNTS = f"""WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY chain_id, account) AS size
    FROM ({DISTINCT_ADDRESSES}) WHERE address <> account QUALIFY size >= 5)
SELECT chain_id, a.account AS account_a, b.account AS account_b, count(*) AS n_shared,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM members a JOIN members b USING (chain_id, address) WHERE a.account < b.account
GROUP BY chain_id, a.account, b.account, a.size, b.size HAVING similarity >= 0.5"""
