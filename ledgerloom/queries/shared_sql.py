"""Expressions and common table expressions shared by the DuckDB queries.

DuckDB's JSON parser accepts NaN and trailing commas and reformats fractional numbers, so queries
that parse JSON are only correct for input that contains none of these.
"""

ZERO_ADDRESS = "'0x' || repeat('0', 40)"
_NUMERIC_PATTERN = r"' *([+-]?)(\d+)(?:\.(\d+))?(?:[eE]([+-]?\d\d?))? *'"


def is_address(expr: str) -> str:
    return f"coalesce(regexp_full_match({expr}, '0x[0-9a-fA-F]{{40}}'), false)"


def parse_whole_number(expr: str) -> str:
    sign, integer, fraction, exponent = (
        f"regexp_extract({expr}, {_NUMERIC_PATTERN}, {n})" for n in (1, 2, 3, 4)
    )
    width = f"greatest(length({integer}) + coalesce(try_cast({exponent} AS INT), 0), 0)::INT"
    digits = f"nullif(ltrim(rpad({integer} || {fraction}, {width}, '0'), '0'), '')"
    return f"""CASE WHEN length({expr}) <= 100 AND regexp_full_match({expr}, {_NUMERIC_PATTERN})
        THEN coalesce(replace({sign}, '+', '') || {digits}, '0') END"""


def parse_long_or_zero(expr: str) -> str:
    return f"coalesce(try_cast({parse_whole_number(expr)} AS BIGINT), 0)"


def parse_hex_quantity(expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({expr}, '0x[0-9a-fA-F]+')
        THEN try_cast({expr} AS BIGINT) END"""


def rounded_ether(wei: str, places: int) -> str:
    """Build SQL that converts wei to ether, rounding half to even.

    Adds just under half a unit before truncating, plus one wei if the last retained digit is odd.
    """
    n_truncated = 18 - places
    digits = f"repeat('0', 19) || ltrim({wei}, '-')"
    adjusted = f"""(ltrim({wei}, '-')::BIGNUM
        + ({10**n_truncated // 2 - 1} + ({digits})[-{n_truncated + 1}]::INT % 2)::BIGNUM)::VARCHAR"""
    signed = f"if({wei} LIKE '-%', '-', '') || repeat('0', 19) || {adjusted}"
    pattern = rf"'^(-?)0*(\d+)(\d{{{places}}})\d{{{n_truncated}}}$'"
    return rf"regexp_replace(regexp_replace({signed}, {pattern}, '\1\2.\3'), '^-([0.]*)$', '\1')"


def json_or_null(expr: str) -> str:
    return f"CASE WHEN json_valid({expr}) THEN {expr}::JSON END"


def json_string(expr: str, path: str) -> str:
    return f"CASE WHEN json_type({expr}, '${path}') = 'VARCHAR' THEN {expr} ->> '${path}' END"


def json_text(expr: str, key: str) -> str:
    return f"""CASE WHEN json_type({expr}, '$.{key}') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
        THEN {expr} ->> '$.{key}' END"""


TYPED = f"""typed AS (
    SELECT *, value_wei::BIGNUM AS wei, (value_wei || 'e-18')::DOUBLE AS value_eth,
        epoch_s BETWEEN 1 AND 9223372036 AS is_dated,
        CASE WHEN epoch_s BETWEEN -9223372036 AND 9223372036 THEN to_timestamp(epoch_s) END AS ts,
        (ts AT TIME ZONE 'UTC')::DATE AS utc_date,
        length(ltrim(value_wei, '-')) > 38 AS is_overflow
    FROM (
        SELECT * REPLACE (
                lower(account) AS account, nullif(lower(tx_hash), '') AS tx_hash,
                nullif(lower(from_address), '') AS from_address,
                nullif(lower(to_address), '') AS to_address,
                {parse_long_or_zero("block_number")} AS block_number),
            {parse_long_or_zero("time_stamp")} AS epoch_s,
            {parse_whole_number("value_raw")} AS parsed, coalesce(parsed, '0') AS value_wei,
            is_error IS NOT DISTINCT FROM '1' AS is_failed
        FROM activity))"""

FETCHES = f"""{TYPED},
fetches AS (
    SELECT *, first(seq) OVER record AS first_seq, lead(seq) OVER record IS NULL AS is_current
    FROM typed
    WINDOW record AS (
        PARTITION BY chain_id, account, feed, tx_hash, entry_no, if(tx_hash IS NULL, seq, NULL)
        ORDER BY fetched_at, seq))"""

PAYMENTS = f"""{FETCHES},
transfers AS (
    SELECT *, count(DISTINCT account) OVER transfer AS n_accounts,
        feed IN ('txlist', 'txlistinternal') AND is_dated AND NOT is_failed
            AND from_address IS NOT NULL AND to_address IS NOT NULL
            AND regexp_full_match(value_wei, '[1-9][0-9]{{0,26}}') AS is_payment
    FROM typed WHERE tx_hash IS NOT NULL
    WINDOW transfer AS (PARTITION BY chain_id, feed, tx_hash, entry_no)
    QUALIFY row_number() OVER (transfer ORDER BY fetched_at DESC, seq DESC) = 1),
payments AS (SELECT *, try_cast(value_wei AS HUGEINT) AS amount FROM transfers WHERE is_payment)"""
