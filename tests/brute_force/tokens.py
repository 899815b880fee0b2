from collections import Counter

from tests.brute_force import basics as b
from tests.brute_force import sends


def registry(tables):
    """Return a mapping from each contract to its list of tokens, indexed by token ID."""
    contracts = b.group_by([], None)
    for mint in sorted(
        b.unique(tables.mint_log, lambda m: m.mint_seq), key=lambda m: m.mint_seq
    ):
        minted = contracts[mint.contract.lower()]
        token = b.Row(**vars(mint), token_id=len(minted), owner=mint.recipient.lower())
        token.exists = token.owner != b.ZERO_ADDRESS
        minted.append(token)
    return contracts


def get_owner_and_uri(minted, token_id):
    exists = token_id is not None and token_id < len(minted) and minted[token_id].exists
    return (
        (minted[token_id].owner, minted[token_id].token_uri) if exists else (None, None)
    )


def get_max_token_id(minted):
    return len(minted) - 1 if minted else None


def get_known_contracts(tables):
    contracts = registry(tables)
    run_contracts = {
        run.contract.lower(): [] for run in tables.runs if b.is_address(run.contract)
    }
    return run_contracts | dict(contracts)


def assign_token_ids(tables):
    for contract, minted in registry(tables).items():
        for t in minted:
            mint_fields = t.mint_seq, t.tx_hash.lower()
            yield contract, t.token_id, *mint_fields, t.owner, t.token_uri, t.exists


def lookup_tokens(tables):
    contracts = registry(tables)
    nft_transfers = [
        r
        for r in tables.activity
        if r.feed == "tokennfttx" and r.token_contract and r.token_id
    ]
    for contract, raw_id in {
        (r.token_contract.lower(), r.token_id) for r in nft_transfers
    }:
        token_id = int(raw_id) if b.matches("[0-9]+", raw_id) else None
        owner, uri = get_owner_and_uri(contracts[contract], token_id)
        yield contract, raw_id, owner is not None, owner, uri


def owner_balances(tables):
    balances = Counter(
        (contract, t.owner)
        for contract, minted in registry(tables).items()
        for t in minted
    )
    valid_runs = [
        r for r in tables.runs if b.is_address(r.contract) and b.is_address(r.recipient)
    ]
    for key in {
        *balances,
        *((r.contract.lower(), r.recipient.lower()) for r in valid_runs),
    }:
        if key[1] != b.ZERO_ADDRESS:
            yield *key, balances[key]


def token_supply(tables):
    for contract, minted in get_known_contracts(tables).items():
        n_holders = len({t.owner for t in minted if t.exists})
        latest_id = get_max_token_id(minted)
        yield contract, len(minted), n_holders, latest_id, get_owner_and_uri(
            minted, latest_id
        )[1]


def verify_tokens(tables):
    contracts = registry(tables)
    addresses_with_code = sends.get_addresses_with_code(tables)
    pinned_cids = {pin.cid for pin in tables.pins}
    for run in filter(lambda run: run.contract, tables.runs):
        contract = run.contract.lower()
        requested_id = run.check_token
        token_id = int(requested_id) if b.matches("[0-9]{1,18}", requested_id) else None
        token_id = token_id if requested_id else get_max_token_id(contracts[contract])
        owner, uri = get_owner_and_uri(contracts[contract], token_id)
        failures = {
            "no_code": contract not in addresses_with_code,
            "no_tokens": not contracts[contract],
            "no_such_token": owner is None,
            "no_uri": uri == "",
            "not_ipfs": b.parse_ipfs_uri(uri) is None,
            "content_missing": b.parse_ipfs_uri(uri) not in pinned_cids,
        }
        status = next(
            (reason for reason, failed in failures.items() if failed), "verified"
        )
        yield run.run_id, contract, token_id, owner, uri, status


def verify_minted_uris(tables):
    contracts = registry(tables)
    for mint in filter(lambda mint: mint.source, sends.mints(tables)):
        minted = contracts[b.lower(mint.contract)]
        token_id = get_max_token_id(minted) if mint.token_id is None else mint.token_id
        owner, uri = get_owner_and_uri(minted, token_id)
        status = (
            "unverifiable"
            if not uri
            else "match" if uri == mint.token_uri else "mismatch"
        )
        yield mint.submission_id, token_id, uri, owner, status


def check_references(tables):
    addresses_with_code = sends.get_addresses_with_code(tables)
    pinned_cids = {pin.cid for pin in tables.pins}
    for contract, minted in get_known_contracts(tables).items():
        uri_counts = Counter(t.token_uri for t in minted if t.exists)
        for uri, n_tokens in uri_counts.items():
            if uri.startswith("ipfs://") and b.parse_ipfs_uri(uri) not in pinned_cids:
                yield "missing_content", contract, uri, n_tokens
        if contract not in addresses_with_code:
            yield "no_code", contract, "", uri_counts.total()


def reconcile_registry(tables):
    contracts = registry(tables)
    mint_events = {
        (t[2], t[3], t[7], t[5]) for t in sends.extract_transfers(tables) if t[8]
    }
    for event in filter(lambda event: None not in event, mint_events):
        tx_hash, contract, token_id, receiver = event
        owners = {
            t.token_id: t.owner
            for t in contracts[contract]
            if t.tx_hash.lower() == tx_hash
        }
        if token_id in owners:
            yield *event, (
                "agrees" if owners[token_id] == receiver else "owner_differs"
            ), token_id
        else:
            yield *event, "id_differs" if owners else "not_logged", min(
                owners, default=None
            )


def supply_reading_drift(tables):
    contracts = registry(tables)
    for call in sends.calls(tables):
        if call.supply is not None and call.address is not None:
            contract = call.address.lower()
            mint_times = [
                t.logged_at
                for t in contracts[contract]
                if t.logged_at <= call.called_at
            ]
            supply_stats = call.supply, len(mint_times), call.supply - len(mint_times)
            yield call.call_id, contract, *supply_stats, max(mint_times, default=None)


def decode_logged_uri(transfer_log, next_log):
    def get_address_and_topics(log):
        values = [
            b.get_member(log, "address"),
            *b.list_or_empty(b.get_member(log, "topics")),
        ]
        return [b.lower(b.string(value)) for value in values]

    transfer_fields = get_address_and_topics(transfer_log)
    next_fields = get_address_and_topics(next_log)
    data = b.get_member(next_log, "data")
    if (
        len(next_fields) != 4
        or None in transfer_fields[3:5]
        or [transfer_fields[0], *transfer_fields[3:5]]
        != [next_fields[0], *next_fields[2:]]
    ):
        return None
    raw = bytes.fromhex(data[2:]) if b.matches("0x([0-9a-fA-F]{2}){64,}", data) else b""
    offset = int.from_bytes(raw[:32])
    length = int.from_bytes(raw[32:64])
    try:
        return (
            raw[64 : 64 + length].decode()
            if offset == 32 and 64 + length <= len(raw)
            else None
        )
    except UnicodeDecodeError:
        return None


def index_minted_tokens(tables):
    mint_log_keys = {
        (mint.tx_hash.lower(), mint.contract.lower()) for mint in tables.mint_log
    }
    for receipt in filter(lambda r: r.succeeded, sends.last_receipts(tables).values()):
        for (
            _,
            log_no,
            tx_hash,
            contract,
            _,
            owner,
            _,
            token_id,
            is_mint,
        ) in receipt.transfers:
            if is_mint and None not in (contract, token_id):
                uri = decode_logged_uri(*[*receipt.logs, None][log_no - 1 : log_no + 1])
                yield tx_hash, log_no, contract, token_id, owner, uri, (
                    tx_hash,
                    contract,
                ) in mint_log_keys
