"""DuckDB SQL equivalents of the queries in ``ranking``."""

from ledgerloom.queries.shared_sql import TYPED, rounded_ether

_PER_FEED = "PARTITION BY chain_id, account, feed"
_NEWEST_FIRST = "ORDER BY epoch_s DESC, seq"
_LARGEST_FIRST = "ORDER BY wei DESC, epoch_s DESC, seq"

SNAPSHOTS = f"""{TYPED},
snapshots AS (
    SELECT *, row_number() OVER ({_PER_FEED} {_NEWEST_FIRST}) AS position
    FROM typed QUALIFY position <= 200)"""

CHART_SERIES_OVERALL = f"""WITH {TYPED}
SELECT row_number() OVER ({_LARGEST_FIRST}) AS rank, '#' || rank AS label, seq, tx_hash, value_wei,
    {rounded_ether("value_wei", 4)} AS value_label
FROM (FROM typed {_NEWEST_FIRST} LIMIT 200) QUALIFY rank <= 10"""

CHART_SERIES_PER_ACCOUNT = f"""WITH {SNAPSHOTS}
SELECT chain_id, account, feed, row_number() OVER ({_PER_FEED} {_LARGEST_FIRST}) AS rank,
    '#' || rank AS label, seq, value_eth, {rounded_ether("value_wei", 4)} AS value_label
FROM snapshots QUALIFY rank <= 10"""

NEWEST_PER_ACCOUNT = f"""WITH {SNAPSHOTS}
SELECT chain_id, account, feed, position, seq, epoch_s, tx_hash FROM snapshots"""

TOP_BY_VALUE = f"""WITH {TYPED}
SELECT chain_id, account, feed, row_number() OVER ({_PER_FEED} {_LARGEST_FIRST}) AS rank, seq,
    tx_hash, value_wei, value_eth
FROM typed QUALIFY rank <= 10"""

TOP_VALUE_STATS = f"""WITH {TYPED},
ranked AS (SELECT *, row_number() OVER ({_PER_FEED} {_LARGEST_FIRST}) <= 10 AS is_top FROM typed)
SELECT chain_id, account, feed, count(*) AS n_rows, count(*) FILTER (is_top) AS n_top,
    max(wei)::VARCHAR AS max_wei, (min(wei) FILTER (is_top))::VARCHAR AS min_top_wei,
    max(value_eth) AS max_eth, min(value_eth) FILTER (is_top) AS min_top_eth
FROM ranked GROUP BY ALL"""

PAGINATE_ACTIVITY = f"""WITH {TYPED},
numbered AS (
    SELECT *, row_number() OVER ({_PER_FEED} ORDER BY block_number, seq) - 1 AS n FROM typed)
SELECT seq, chain_id, account, feed, n // 100 + 1 AS page_no, n % 100 + 1 AS position, block_number
FROM numbered WHERE n < 100 * 100"""

CHANGED_SNAPSHOTS = f"""WITH {SNAPSHOTS},
published AS (
    SELECT *, row_number() OVER ({_PER_FEED} {_NEWEST_FIRST}) AS old_position
    FROM typed WHERE fetched_at < TIMESTAMPTZ '2025-02-22 00:00:00+00' QUALIFY old_position <= 200),
counts AS (
    SELECT chain_id, account, feed, count(*) - count(old_position) AS n_added,
        count(*) - count(position) AS n_dropped, count(position + old_position) AS n_kept
    FROM snapshots FULL JOIN published USING (chain_id, account, feed, seq) GROUP BY ALL)
SELECT chain_id, account, feed,
    CASE WHEN n_dropped + n_kept = 0 THEN 'new' WHEN n_added = 0 THEN 'unchanged'
        ELSE 'changed' END AS change_kind,
    n_added, n_dropped, n_kept
FROM counts"""
