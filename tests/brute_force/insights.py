from collections import Counter
from itertools import combinations
from math import inf

from tests.brute_force import activity, ledger
from tests.brute_force import basics as b


def group_payments_by_chain(tables):
    return b.group_by(ledger.get_payments(tables), lambda r: r.chain_id).items()


def address_clusters(tables):
    for chain_id, payments in group_payments_by_chain(tables):
        labels = {
            address: address for r in payments for address in (r.sender, r.receiver)
        }
        while any(labels[r.sender] != labels[r.receiver] for r in payments):
            for r in payments:
                labels[r.sender] = labels[r.receiver] = min(
                    labels[r.sender], labels[r.receiver]
                )
        sizes = Counter(labels.values())
        yield from (
            (chain_id, address, label, sizes[label])
            for address, label in labels.items()
        )


def trace_funds(tables):
    for chain_id, payments in group_payments_by_chain(tables):
        counts = Counter(
            r.account.lower() for r in tables.activity if r.chain_id == chain_id
        )
        origin = min((-count, account) for account, count in counts.items())[1]
        reached_at, previous = {origin: 0}, None
        while reached_at != previous:
            previous = dict(reached_at)
            for r in payments:
                if (
                    reached_at.get(r.sender, inf)
                    <= r.epoch_s
                    < reached_at.get(r.receiver, inf)
                ):
                    reached_at[r.receiver] = r.epoch_s
        direct = {r.receiver for r in payments if r.sender == origin}
        yield from (
            (chain_id, a, origin, t, a in direct)
            for a, t in reached_at.items()
            if a != origin
        )


def address_rank(tables):
    for chain_id, payments in group_payments_by_chain(tables):
        edges = [(r.sender, r.receiver) for r in payments if r.sender != r.receiver]
        out_degree, in_degree = Counter(e[0] for e in edges), Counter(
            e[1] for e in edges
        )
        addresses = {*out_degree, *in_degree}
        scores = {address: 1 / len(addresses) for address in addresses}
        for _ in range(20):
            dangling_mass = sum(
                scores[address] for address in addresses if not out_degree[address]
            )
            contributions = {
                address: dangling_mass / len(addresses) for address in addresses
            }
            for sender, receiver in edges:
                contributions[receiver] += scores[sender] / out_degree[sender]
            scores = {
                a: 0.15 / len(addresses) + 0.85 * contributions[a] for a in addresses
            }
        yield from (
            (chain_id, a, out_degree[a], in_degree[a], scores[a]) for a in addresses
        )


def similar_accounts(tables):
    by_account = b.group_by(activity.distinct_addresses(tables), lambda row: row[:2])
    neighbors = [
        (key, {row[2] for row in by_account[key]} - {key[1]})
        for key in sorted(by_account)
    ]
    for (key_a, set_a), (key_b, set_b) in combinations(
        [item for item in neighbors if len(item[1]) >= 5], 2
    ):
        n_shared = len(set_a & set_b)
        if key_a[0] == key_b[0] and 3 * n_shared >= len(set_a) + len(set_b):
            yield *key_a, key_b[1], n_shared, n_shared / len(set_a | set_b)
