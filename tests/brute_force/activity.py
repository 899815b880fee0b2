from itertools import pairwise

from tests.brute_force import basics as b


def conform_activity(tables):
    for r in b.activity(tables):
        time_fields = r.epoch_s, r.ts, r.is_dated
        yield r.seq, *b.feed_of(
            r
        ), *r.parties, r.block_number, *time_fields, r.value_raw


def convert_amounts(tables):
    for r in b.activity(tables):
        is_parsed = b.number(r.value_raw) is not None
        yield r.seq, str(r.wei), r.eth, b.fixed(r.wei, 18), is_parsed, abs(
            r.wei
        ) >= 10**38


def gate_amounts(tables):
    for feed, rows in b.group_by(tables.activity, b.feed_of).items():
        non_null = [(r.seq, r.value_raw) for r in rows if r.value_raw is not None]
        invalid = [(seq, text) for seq, text in non_null if b.number(text) is None]
        status = "bad_value" if invalid else "ok" if non_null else "no_values"
        counts = len(rows), len(rows) - len(non_null), len(invalid)
        yield *feed, *counts, *min(invalid, default=(None, None)), status


def activity_quality_profile(tables):
    patterns = dict.fromkeys(
        ["block_number", "time_stamp", "value_raw", "gas_price"], "[0-9]+"
    )
    patterns |= dict.fromkeys(["from_address", "to_address"], "0x[0-9a-fA-F]{40}")
    patterns["tx_hash"] = "0x[0-9a-fA-F]{64}"
    for key, rows in b.group_by(
        tables.activity, lambda r: (r.chain_id, r.feed)
    ).items():
        for column, pattern in patterns.items():
            values = [getattr(r, column) for r in rows]
            malformed = [
                value for value in values if value and not b.matches(pattern, value)
            ]
            n_valid = sum(b.matches(pattern, value) for value in values)
            counts = values.count(None), values.count(""), n_valid, len(malformed)
            yield *key, column, *counts, min(malformed, default=None)


def select_watched_activity(tables):
    by_feed = b.group_by(b.activity(tables), lambda r: (r.chain_id, r.feed))
    directions = {(True, True): "self", (True, False): "out", (False, True): "in"}
    for run in filter(lambda run: b.is_address(run.account), tables.runs):
        account = run.account.lower()
        for r in by_feed[run.chain_id, run.feed]:
            direction = directions.get((r.sender == account, r.receiver == account))
            if direction and run.start_block <= r.block_number <= run.end_block:
                yield run.run_id, r.seq, direction, r.block_number


def fill_empty_accounts(tables):
    for r in b.activity(tables):
        yield *b.feed_of(r), r.seq, *r.parties, r.block_number, r.epoch_s, str(
            r.wei
        ), False
    archived_feeds = set(map(b.feed_of, tables.activity))
    valid_runs = [run for run in tables.runs if b.is_address(run.account)]
    for feed, runs in b.group_by(valid_runs, b.feed_of).items():
        if feed not in archived_feeds:
            epoch_s = b.seconds(max(run.started_at for run in runs))
            yield *feed, None, b.ZERO_HASH, b.ZERO_ADDRESS, b.ZERO_ADDRESS, 0, epoch_s, "0", True


def distinct_addresses(tables):
    for account, rows in b.group_by(b.activity(tables), b.account_of).items():
        senders = {r.sender for r in rows}
        receivers = {r.receiver for r in rows}
        for address in (senders | receivers) - {None}:
            yield *account, address, address in senders, address in receivers


def store_activity_parquet(tables):
    for key, rows in b.group_by(
        b.activity(tables), lambda r: (r.chain_id, r.feed)
    ).items():
        blocks = [r.block_number for r in rows]
        counts = (
            len(rows),
            len({r.account for r in rows}),
            sum(r.is_dated for r in rows),
        )
        n_overflow = sum(abs(r.wei) >= 10**38 for r in rows)
        yield *key, *counts, n_overflow, min(blocks), max(blocks), str(
            max(r.wei for r in rows)
        )


def export_activity_jsonl(tables):
    for r in b.activity(tables):
        call_data_len = None if r.call_data is None else len(r.call_data)
        text_fields = r.value_raw, str(r.wei), r.token_symbol
        yield r.seq, *b.feed_of(
            r
        ), r.tx_hash, r.epoch_s, r.ts, *text_fields, call_data_len


def merge_activity_store(tables):
    for fetches in b.records(tables):
        r = fetches[-1]
        fetch_stats = (len(fetches), fetches[0].fetched_at)
        yield r.seq, *b.feed_of(
            r
        ), r.tx_hash, r.entry_no, r.block_number, r.epoch_s, *fetch_stats


def record_change_history(tables):
    def get_content(r):
        return r.block_number, r.epoch_s, str(r.wei), r.is_error == "1"

    for fetches in b.records(tables):
        versions = fetches[:1] + [
            r for prev, r in pairwise(fetches) if get_content(r) != get_content(prev)
        ]
        if len(versions) > 1:
            for version_no, (r, next_version) in enumerate(
                pairwise([*versions, None]), 1
            ):
                valid_to = next_version and next_version.fetched_at
                yield r.seq, fetches[0].seq, version_no, *get_content(
                    r
                ), r.fetched_at, valid_to


def nonce_gaps(tables):
    outgoing = [
        r for r in b.activity(tables) if r.feed == "txlist" and r.sender == r.account
    ]
    for account, rows in b.group_by(outgoing, b.account_of).items():
        nonces = {int(r.nonce) for r in rows if b.matches("[0-9]{1,18}", r.nonce)}
        for low, high in pairwise(sorted(nonces)):
            if high - low > 1:
                yield *account, low + 1, high - 1, high - low - 1


def select_indexed_activity(tables):
    by_seq = {r.seq: r for r in b.activity(tables)}
    for row in select_watched_activity(tables):
        yield *row, by_seq[row[1]].tx_hash, str(by_seq[row[1]].wei)
