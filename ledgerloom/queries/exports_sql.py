"""DuckDB SQL equivalents of the queries in ``exports``."""

from ledgerloom.queries.shared_sql import (
    json_or_null,
    json_string,
    json_text,
    parse_long_or_zero,
    rounded_ether,
    parse_whole_number,
)
from ledgerloom.schemas import RECORD_KEYS

LINES = f"""files AS (
    SELECT *, file_name LIKE 'part-%' AS is_part, contains(file_name, '.json') AS is_json,
        if(bool_or(is_part) OVER folder, is_part, file_name LIKE '%.jsonl') AS is_data,
        if(bool_or(is_json) OVER folder, is_json, is_part) AS is_chosen,
        string_split(content, chr(10)) AS pieces, len(pieces) - (pieces[-1] = '')::INT AS n_lines
    FROM export_files WINDOW folder AS (PARTITION BY run_id)),
lines AS (
    SELECT *, {json_or_null("line")} AS record,
        coalesce(json_type(record) = 'OBJECT', false) AS is_record
    FROM (
        SELECT * EXCLUDE (content, pieces), unnest(pieces) AS line,
            generate_subscripts(pieces, 1) AS line_no
        FROM files)
    WHERE regexp_matches(line, '[^ \\t\\r]'))"""

_DISPLAY_CTES = f"""{LINES},
valued AS (
    SELECT *, {parse_whole_number("value_raw")} AS parsed, coalesce(parsed, '0') AS value_wei
    FROM (SELECT *, {json_text("record", "value")} AS value_raw FROM lines)
    WHERE is_data AND is_record),
shown AS (
    SELECT *,
        coalesce(nullif({json_text("record", "hash")}, ''),
            {json_text("record", "transactionHash")}, '') AS tx_hash,
        coalesce({json_text("record", "from")}, '') AS from_address,
        coalesce({json_text("record", "to")}, '') AS to_address,
        {rounded_ether("value_wei", 6)} AS value_eth,
        {json_text("record", "blockNumber")} AS block_text,
        coalesce(nullif({json_text("record", "timeStamp")}, ''),
            {json_text("record", "timestamp")}) AS time_text
    FROM valued)"""

_FOLDER_CTES = f"""{LINES},
formats AS (
    SELECT *, {json_or_null("content")} AS document, CASE
        WHEN NOT is_chosen THEN 'ignored'
        WHEN file_id NOT IN (SELECT file_id FROM lines WHERE NOT is_record) THEN 'lines'
        WHEN json_type(document) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(document, '$[*]'))
            THEN 'document'
        ELSE 'unreadable' END AS file_format
    FROM files),
folders AS (
    SELECT *, bool_or(is_chosen) OVER folder AND bool_and(file_format <> 'unreadable') OVER folder
        AS folder_ok
    FROM formats WINDOW folder AS (PARTITION BY run_id)),
records AS (
    SELECT file_id, record, row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS record_no
    FROM lines JOIN formats USING (file_id) WHERE file_format = 'lines'
    UNION ALL
    SELECT file_id, unnest(document -> '$[*]'), generate_subscripts(document -> '$[*]', 1)
    FROM formats WHERE file_format = 'document')"""

READ_EXPORT_FOLDERS = f"""WITH {_FOLDER_CTES}
SELECT file_id, run_id, file_name, file_format, count(record_no) AS n_records, folder_ok
FROM folders LEFT JOIN records USING (file_id) GROUP BY ALL"""

READ_EXPORT_LINES = f"""WITH {LINES}
SELECT file_id, line_no, run_id,
    CASE WHEN is_record THEN 'record' WHEN json_valid(line) THEN 'not_object' ELSE 'malformed' END
        AS line_status,
    {json_text("record", "hash")} AS tx_hash
FROM lines WHERE is_data"""

COUNT_EXPORT_LINES = f"""WITH {LINES}
SELECT file_id, files.run_id, files.n_lines, len(pieces) - 1 AS n_newlines,
    count(line_no) AS n_nonblank, count(*) FILTER (is_record) AS n_records,
    min(line_no) FILTER (NOT is_record) AS first_bad_line
FROM files LEFT JOIN lines USING (file_id) GROUP BY ALL"""

PREVIEW_EXPORTS = f"""WITH {LINES}
SELECT file_id, files.run_id, files.n_lines AS total_lines, count(line_no) AS n_shown,
    coalesce(string_agg(line_no, ',' ORDER BY line_no), '') AS shown_lines,
    coalesce(string_agg(line, chr(10) ORDER BY line_no), '') AS preview
FROM files LEFT JOIN (FROM lines WHERE is_record AND line_no <= 5) USING (file_id)
WHERE files.is_data GROUP BY ALL"""

DISPLAY_ROWS = f"""WITH {_DISPLAY_CTES}
SELECT file_id, line_no, tx_hash, from_address, to_address, value_eth, block_text, time_text
FROM shown"""

EXPORT_FIELD_PROFILE = f"""WITH {LINES},
found AS (FROM lines WHERE is_data AND is_record),
fields AS (
    SELECT run_id, written_at, unnest(json_keys(record)) AS field_name,
        unnest(json_type(record, '$.*')) AS kind
    FROM found)
SELECT field_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind) END AS json_type,
    count(*) AS n_records, count(DISTINCT run_id) AS n_runs, min(written_at) AS first_written_at,
    max(written_at) AS last_written_at, count(*) / (SELECT count(*) FROM found) AS record_share
FROM fields GROUP BY 1, 2"""

UNION_RAW_BATCHES = f"""WITH {_FOLDER_CTES}
SELECT 'archive' AS origin, seq AS origin_id, 1::BIGINT AS record_no, tx_hash, time_stamp,
    value_raw, nonce, token_id, token_symbol
FROM activity
UNION ALL
SELECT 'export', file_id, record_no, {json_text("record", "hash")},
    {json_text("record", "timeStamp")}, {json_text("record", "value")},
    {json_text("record", "nonce")}, {json_text("record", "tokenID")},
    {json_text("record", "tokenSymbol")}
FROM records"""

CONVERT_EXPORTS_TO_SNAPSHOTS = f"""WITH {_FOLDER_CTES},
pool AS (
    SELECT run_id, file_name, record_no, {parse_long_or_zero("time_stamp")} AS epoch_s, tx_hash,
        coalesce({parse_whole_number("value_raw")}, '0') AS value_wei
    FROM (
        SELECT *, {json_text("record", "timeStamp")} AS time_stamp,
            {json_text("record", "value")} AS value_raw, {json_string("record", ".hash")} AS tx_hash
        FROM records)
    JOIN folders USING (file_id) WHERE folder_ok)
SELECT run_id,
    row_number() OVER (PARTITION BY run_id ORDER BY epoch_s DESC, file_name, record_no) AS position,
    * EXCLUDE (run_id)
FROM pool QUALIFY position <= 200"""

CHART_TOP_TRANSFERS = f"""WITH {_DISPLAY_CTES},
sound AS (
    SELECT run_id, count(*) AS n_records FROM valued
    GROUP BY run_id HAVING count(value_raw) = count(parsed))
SELECT run_id,
    row_number() OVER (PARTITION BY run_id ORDER BY parsed::BIGNUM DESC, file_name, line_no)
        AS rank,
    '#' || rank AS label, file_id, line_no, (parsed || 'e-18')::DOUBLE AS value_eth,
    {rounded_ether("parsed", 4)} AS value_label, n_records
FROM valued JOIN sound USING (run_id) WHERE parsed IS NOT NULL QUALIFY rank <= 10"""

LIVE_SUMMARY = f"""WITH {_DISPLAY_CTES},
head AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY file_name, line_no) AS n
    FROM shown QUALIFY n <= 5),
summaries AS (
    SELECT run_id, count(*) AS sample_size,
        list_sort(list_distinct(
            list(nullif(lower(from_address), '')) || list(nullif(lower(to_address), '')))) AS seen,
        first(block_text ORDER BY n) AS latest_block, min(file_name) AS data_file,
        string_agg(tx_hash, ',' ORDER BY n) AS hashes,
        string_agg(value_eth, ',' ORDER BY n) AS amounts
    FROM head GROUP BY run_id)
SELECT run_id, sample_size, len(seen) AS unique_addresses,
    coalesce(array_to_string(seen[:8], ','), '') AS addresses, latest_block, data_file, hashes,
    amounts
FROM summaries"""

_ARCHIVED_FIELDS = ", ".join(
    f"'{key}', {column}"
    for column, key in RECORD_KEYS.items()
    if not column.endswith("_alias")
)

BACKFILL_GROWING_STORE = f"""WITH {_FOLDER_CTES},
pooled AS (
    SELECT 'archive' AS origin, seq AS origin_id, 1::BIGINT AS record_no,
        json_object({_ARCHIVED_FIELDS}) AS record
    FROM activity
    UNION ALL
    SELECT 'export', file_id, record_no, record FROM records),
members AS (
    SELECT origin, origin_id, record_no, key AS name, value ->> '$' AS content,
        CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(type) END AS kind
    FROM pooled, json_each(record) WHERE type <> 'NULL')
SELECT origin, origin_id, record_no,
    coalesce(string_agg(name, ',' ORDER BY name), '') AS field_names,
    coalesce(string_agg(kind, ',' ORDER BY name), '') AS field_types,
    string_agg(if(kind IN ('string', 'number'), content, ''), ',' ORDER BY name) AS field_texts
FROM pooled LEFT JOIN members USING (origin, origin_id, record_no) GROUP BY ALL"""
