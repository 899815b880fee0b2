"""In-memory tables and shared parsing and formatting helpers for the reference queries."""

import base64
import hashlib
import json
import re
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from fractions import Fraction
from math import ceil
from types import SimpleNamespace as Row

import pyarrow.parquet as pq

ZERO_ADDRESS = "0x" + "0" * 40
ZERO_HASH = "0x" + "0" * 64
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


class Tables:
    """Lazily load and cache each Parquet table in a directory as a list of rows."""

    def __init__(self, folder):
        self.folder = folder

    def __getattr__(self, name):
        rows = [
            Row(**row)
            for row in pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        ]
        setattr(self, name, rows)
        return rows


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def unique(rows, key):
    return [group[0] for group in group_by(rows, key).values()]


def lower(text):
    return None if text is None else text.lower()


def matches(pattern, text):
    return isinstance(text, str) and re.fullmatch(pattern, text) is not None


def is_address(text):
    return matches("0x[0-9a-fA-F]{40}", text)


def number(text):
    if text is None or len(text) > 100:
        return None
    is_numeric = matches(
        r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]{1,2})?", text.strip(" ")
    )
    return int(Fraction(text)) if is_numeric else None


def long_or_zero(text):
    value = number(text) or 0
    return value if -(2**63) <= value < 2**63 else 0


def parse_hex_quantity(text, bits=63):
    if matches("0x[0-9a-fA-F]+", text) and int(text, 16) < 2**bits:
        return int(text, 16)
    return None


def fixed(unscaled, scale):
    integer_part, fractional_part = divmod(abs(unscaled), 10**scale)
    return f"{'-' if unscaled < 0 else ''}{integer_part}.{fractional_part:0{scale}d}"


def ether_label(wei, scale):
    return fixed(round(Fraction(wei, 10 ** (18 - scale))), scale)


def seconds(timestamp):
    return (timestamp - EPOCH) // timedelta(seconds=1)


def exact_quantile(values, quantile):
    return (
        sorted(values)[ceil(len(values) * Fraction(quantile)) - 1] if values else None
    )


def cid_of(content):
    cid_bytes = bytes.fromhex("01551220") + hashlib.sha256(content).digest()
    return "b" + base64.b32encode(cid_bytes).decode().lower().rstrip("=")


def parse_ipfs_uri(uri):
    return uri[7:] if isinstance(uri, str) and uri.startswith("ipfs://") else None


class JsonNumber:
    """A JSON number that preserves its source text."""

    def __init__(self, text):
        self.text = text


INVALID_JSON = object()


def parse(text):
    def reject(constant):
        raise ValueError(constant)

    try:
        text = text.decode() if isinstance(text, bytes) else text
        return json.loads(
            text, parse_int=JsonNumber, parse_float=JsonNumber, parse_constant=reject
        )
    except (ValueError, TypeError):
        return INVALID_JSON


def get_member(value, key):
    return value.get(key) if isinstance(value, dict) else None


def string(value):
    return value if isinstance(value, str) else None


def list_or_empty(value):
    return value if isinstance(value, list) else []


def field(record, key):
    value = get_member(record, key)
    return value.text if isinstance(value, JsonNumber) else string(value)


def split_lines(content):
    lines = content.split("\n")
    return lines if lines[-1] else lines[:-1]


def nonblank(content):
    return [line for line in split_lines(content) if line.strip(" \t\r")]


def typed(raw):
    row = Row(**vars(raw))
    row.block_number, row.epoch_s = long_or_zero(raw.block_number), long_or_zero(
        raw.time_stamp
    )
    row.ts = (
        EPOCH + timedelta(seconds=row.epoch_s)
        if abs(row.epoch_s) <= 9223372036
        else None
    )
    row.is_dated = 1 <= row.epoch_s <= 9223372036
    row.account = lower(getattr(raw, "account", None))
    row.tx_hash = lower(raw.tx_hash or None)
    row.sender, row.receiver = lower(raw.from_address or None), lower(
        raw.to_address or None
    )
    row.parties = (row.tx_hash, row.sender, row.receiver)
    row.wei = number(raw.value_raw) or 0
    row.eth = row.wei / 10**18
    return row


def activity(tables):
    return [typed(raw) for raw in tables.activity]


def account_of(row):
    return row.chain_id, row.account.lower()


def feed_of(row):
    return *account_of(row), row.feed


def fetch_order(row):
    return row.fetched_at, row.seq


def records(tables):
    def dedup_key(row):
        return (feed_of(row), row.tx_hash, row.entry_no) if row.tx_hash else row.seq

    return [
        sorted(rows, key=fetch_order)
        for rows in group_by(activity(tables), dedup_key).values()
    ]


def compact_json(value):
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def serialize_rows(rows):
    def to_json_line(row):
        fields = {
            "blockNumber": row.block_number,
            "timeStamp": row.epoch_s,
            "hash": row.tx_hash,
        }
        fields |= {"from": row.sender, "to": row.receiver, "value": str(row.wei)}
        return compact_json(fields) + "\n"

    return "".join(map(to_json_line, rows)).encode()
