from itertools import accumulate

from tests.brute_force import basics as b


def transfers(tables):
    rows_with_hash = [r for r in b.activity(tables) if r.tx_hash]
    for rows in b.group_by(
        rows_with_hash, lambda r: (r.chain_id, r.feed, r.tx_hash, r.entry_no)
    ).values():
        r = max(rows, key=b.fetch_order)
        r.n_accounts = len({row.account for row in rows})
        is_eth_transfer = (
            r.feed in ("txlist", "txlistinternal") and r.is_dated and r.is_error != "1"
        )
        r.is_payment = bool(
            is_eth_transfer and r.sender and r.receiver and 1 <= r.wei < 10**27
        )
        yield r


def get_payments(tables):
    return [r for r in transfers(tables) if r.is_payment]


def get_priced_transactions(tables):
    for r in transfers(tables):
        has_gas = b.matches("[0-9]{1,15}", r.gas_price) and b.matches(
            "[0-9]{1,10}", r.gas_used
        )
        if r.feed == "txlist" and r.is_dated and has_gas:
            yield r


def key_by_period(rows):
    for grain, date_format in (("day", "%Y-%m-%d"), ("month", "%Y-%m"), ("all", "all")):
        for r in rows:
            yield (r.chain_id, grain, r.ts.strftime(date_format)), r


def group_by_key(keyed_rows):
    groups = b.group_by(keyed_rows, lambda pair: pair[0])
    return {key: [row for _, row in pairs] for key, pairs in groups.items()}


def group_payments_by_account(tables):
    by_account = group_by_key(
        ((r.chain_id, a), r) for r in get_payments(tables) for a in {*r.parties[1:]}
    )
    return {
        account: by_account.get(account, [])
        for account in map(b.account_of, tables.activity)
    }


def sum_sent_and_received(rows, address):
    sent = sum(r.wei for r in rows if r.sender == address)
    return sent, sum(r.wei for r in rows if r.receiver == address)


def transfer_ledger(tables):
    for r in transfers(tables):
        key = r.chain_id, r.feed, r.tx_hash, r.entry_no
        yield r.seq, *key, r.sender, r.receiver, r.epoch_s, str(
            r.wei
        ), r.n_accounts, r.is_payment


def account_kpis(tables):
    payments_by_account = group_payments_by_account(tables)
    for key, rows in b.group_by(
        (versions[-1] for versions in b.records(tables)), b.account_of
    ).items():
        senders = [r.sender for r in rows]
        receivers = [r.receiver for r in rows]
        counts = len(rows), senders.count(key[1]), receivers.count(key[1])
        n_failed = sum(r.is_error == "1" for r in rows)
        n_counterparties = len({*senders, *receivers} - {key[1], None})
        timestamps = [r.ts for r in rows if r.is_dated]
        time_stats = (
            min(timestamps, default=None),
            max(timestamps, default=None),
            len({t.date() for t in timestamps}),
        )
        sent, received = sum_sent_and_received(payments_by_account[key], key[1])
        yield *key, *counts, n_failed, n_counterparties, *time_stats, str(
            received
        ), str(sent)


def account_statement(tables):
    for key, rows in group_payments_by_account(tables).items():
        rows = sorted(rows, key=lambda r: (r.epoch_s, r.seq))
        deltas = [r.wei * ((r.receiver == key[1]) - (r.sender == key[1])) for r in rows]
        for index, (r, delta, running_total) in enumerate(
            zip(rows, deltas, accumulate(deltas), strict=True)
        ):
            yield *key, index + 1, r.seq, r.epoch_s, str(delta), str(running_total)


def top_counterparties(tables):
    for (chain_id, account), rows in group_payments_by_account(tables).items():
        by_counterparty = group_by_key(
            (a, r) for r in rows for a in r.parties[1:] if a != account
        )
        volumes = {
            counterparty: sum(r.wei for r in payments)
            for counterparty, payments in by_counterparty.items()
        }
        for rank, (_, counterparty) in enumerate(
            sorted((-v, a) for a, v in volumes.items())[:10], 1
        ):
            totals = map(
                str, sum_sent_and_received(by_counterparty[counterparty], account)
            )
            share = volumes[counterparty] / sum(volumes.values())
            yield chain_id, account, rank, counterparty, len(
                by_counterparty[counterparty]
            ), *totals, share


def payment_kpi_rollup(tables):
    for key, rows in group_by_key(key_by_period(get_payments(tables))).items():
        party_counts = len({r.sender for r in rows}), len({r.receiver for r in rows})
        amounts = [r.wei for r in rows]
        yield *key, len(rows), *party_counts, str(sum(amounts)), str(max(amounts))


def gas_fee_report(tables):
    def sum_fees(rows):
        return str(sum(int(r.gas_price) * int(r.gas_used) for r in rows))

    for key, rows in b.group_by(
        get_priced_transactions(tables), lambda r: (r.chain_id, r.ts.date())
    ).items():
        failed = [r for r in rows if r.is_error == "1"]
        prices = [int(r.gas_price) for r in rows]
        quantiles = b.exact_quantile(prices, "1/2"), b.exact_quantile(prices, "9/10")
        yield *key, len(rows), len(failed), sum_fees(rows), sum_fees(failed), *quantiles


def token_net_positions(tables):
    keyed_transfers = (
        ((r.chain_id, r.token_contract.lower(), address), r)
        for r in transfers(tables)
        if r.feed == "tokentx"
        and r.sender
        and r.receiver
        and r.token_contract
        and r.wei > 0
        for address in {r.sender, r.receiver}
    )
    for key, rows in group_by_key(keyed_transfers).items():
        sent, received = sum_sent_and_received(rows, key[2])
        n_in = sum(r.receiver == key[2] for r in rows)
        n_out = sum(r.sender == key[2] for r in rows)
        yield *key, n_in, n_out, str(received - sent)


def nft_last_owners(tables):
    keyed_transfers = (
        ((r.chain_id, r.token_contract.lower(), str(int(r.token_id))), r)
        for r in transfers(tables)
        if r.feed == "tokennfttx" and r.receiver and r.token_contract
        if b.matches("[0-9]+", r.token_id)
    )
    for key, rows in group_by_key(keyed_transfers).items():
        latest = max(
            rows, key=lambda r: (r.block_number, b.long_or_zero(r.entry_no), r.seq)
        )
        n_holders = len({r.receiver for r in rows})
        yield *key, latest.receiver, latest.seq, latest.block_number, len(
            rows
        ), n_holders


def lookup_transactions(tables):
    transfers_by_tx = b.group_by(transfers(tables), lambda r: (r.chain_id, r.tx_hash))
    for key, rows in b.group_by(
        b.activity(tables), lambda r: (r.chain_id, r.tx_hash)
    ).items():
        eth_rows = [
            r
            for r in rows
            if r.feed in ("txlist", "txlistinternal") and r.is_error != "1"
        ]
        if key[1] and any(r.wei >= 10**20 for r in eth_rows):
            activity_stats = (
                len(rows),
                len({r.account for r in rows}),
                min(r.fetched_at for r in rows),
            )
            by_feed = b.group_by(transfers_by_tx[key], lambda r: r.feed)
            counts = (
                len(by_feed[feed])
                for feed in ("txlistinternal", "tokentx", "tokennfttx")
            )
            paid_wei = str(sum(r.wei for r in transfers_by_tx[key] if r.is_payment))
            top_level_txs = (
                (r.seq, r.block_number, r.sender, r.receiver) for r in by_feed["txlist"]
            )
            yield *key, *activity_stats, *counts, paid_wei, *max(
                top_level_txs, default=[None] * 4
            )
