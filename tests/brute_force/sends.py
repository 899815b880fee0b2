import re
from datetime import timedelta

from tests.brute_force import basics as b
from tests.brute_force.uploads import build_manifests

TRANSFER_TOPIC = "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef"
MILLISECOND = timedelta(milliseconds=1)


def triaged(submission):
    log = submission.send_log or ""
    is_deploy = submission.send_kind == "deploy"
    normalized_log = (
        log.encode().lower().decode().replace("intrinsic gas", "gas too low")
    )
    error_phrases = [
        "insufficient funds",
        "execution reverted",
        "nonce too low",
        "gas too low",
    ]
    error_phrases.remove("execution reverted" if is_deploy else "gas too low")
    failures = [phrase for phrase in error_phrases if phrase in normalized_log]
    hashes = re.findall("0x[0-9a-fA-F]{64}", log)
    send = b.Row(
        **vars(submission), is_deploy=is_deploy, tx_hash=None, address=None, reason=None
    )
    send.label = (
        failures[0].replace(" ", "_") if failures else "sent" if hashes else "no_hash"
    )
    if send.label == "sent":
        send.tx_hash = hashes[0].lower()
        addresses = re.findall("(?=(0x[0-9a-fA-F]{40})(?![0-9a-fA-F]))", log)
        send.address = addresses[-1].lower() if addresses and is_deploy else None
    if send.label == "execution_reverted" and "execution reverted: " in log:
        send.reason = re.split('["\n]', log.split("execution reverted: ", 1)[1])[0]
    return send


def receipt_in(poll):
    body = b.parse(poll.body)
    result = b.get_member(body, "result")
    if not isinstance(b.get_member(body, "logs"), list) and not isinstance(
        result, dict
    ):
        return None

    def get_field(key):
        return b.get_member(result, key) if body.get(key) is None else body[key]

    receipt = b.Row(
        poll=poll,
        succeeded=get_field("status") != "0x0",
        assumed=get_field("status") is None,
    )
    quantities = (
        b.parse_hex_quantity(get_field(key))
        for key in ("blockNumber", "gasUsed", "effectiveGasPrice")
    )
    receipt.block, receipt.gas_used, receipt.gas_price = quantities
    receipt.address = b.lower(b.string(get_field("contractAddress")) or None)
    receipt.logs, receipt.transfers = b.list_or_empty(get_field("logs")), []
    for log_no, log in enumerate(receipt.logs, 1):
        topics = [
            b.string(topic) for topic in b.list_or_empty(b.get_member(log, "topics"))
        ] + [None] * 4
        if topics[0] == TRANSFER_TOPIC:
            addresses = [
                None if t is None else "0x" + t[-40:].lower() for t in topics[1:3]
            ]
            contract = b.lower(b.string(log.get("address")))
            log_fields = poll.poll_id, log_no, poll.tx_hash.lower(), contract
            token_fields = (
                b.lower(topics[3]),
                b.parse_hex_quantity(topics[3]),
                addresses[0] == b.ZERO_ADDRESS,
            )
            receipt.transfers.append((*log_fields, *addresses, *token_fields))
    return receipt


def receipts(tables):
    return list(
        filter(None, map(receipt_in, b.unique(tables.receipts, lambda p: p.poll_id)))
    )


def last_receipts(tables):
    sorted_receipts = sorted(
        receipts(tables), key=lambda r: (r.poll.seen_at, r.poll.poll_id)
    )
    return {receipt.poll.tx_hash.lower(): receipt for receipt in sorted_receipts}


def settled(tables):
    by_hash = b.group_by(receipts(tables), lambda r: r.poll.tx_hash.lower())
    for send in map(triaged, tables.submissions):
        deadline = send.sent_at + timedelta(seconds=60 if send.is_deploy else 180)
        receipts_in_window = [
            r
            for r in by_hash[send.tx_hash]
            if send.sent_at <= r.poll.seen_at <= deadline
        ]
        receipt = min(
            receipts_in_window,
            key=lambda r: (r.poll.seen_at, r.poll.poll_id),
            default=None,
        )
        supply_increased = send.supply_after is not None and send.supply_after > (
            send.supply_before or 0
        )
        if send.label != "sent":
            send.outcome = send.label
        elif receipt:
            send.outcome = "confirmed" if receipt.succeeded else "reverted"
        else:
            send.outcome = (
                "inferred" if supply_increased and not send.is_deploy else "pending"
            )
        send.receipt, send.gas_used = receipt, receipt and receipt.gas_used
        send.poll_id = receipt and receipt.poll.poll_id
        send.latency = receipt and (receipt.poll.seen_at - send.sent_at) // MILLISECOND
        yield send


def mints(tables):
    for mint in filter(lambda send: not send.is_deploy, settled(tables)):
        mint.token_id = mint.source = None
        if mint.outcome in ("confirmed", "inferred"):
            transfers = mint.receipt and mint.receipt.transfers
            logged_token_id = transfers[0][7] if transfers else None
            if logged_token_id is not None:
                mint.token_id, mint.source = logged_token_id, "log"
            elif (mint.supply_after or 0) > 0:
                mint.token_id, mint.source = mint.supply_after - 1, "supply"
            else:
                mint.source = "unknown"
        yield mint


def latest(sends):
    return max(sends, key=lambda send: (send.sent_at, send.submission_id), default=None)


def calls(tables):
    for raw_reply in b.unique(tables.rpc_replies, lambda reply: reply.call_id):
        body = b.parse(raw_reply.body)
        call = b.Row(**vars(raw_reply), message=None, answers={})
        if raw_reply.http_status != 200:
            call.kind = "http_error"
        elif not isinstance(body, dict):
            call.kind = "bad_json"
        elif body.get("error") is not None:
            call.kind, call.message = "rpc_error", b.string(
                b.get_member(body["error"], "message")
            )
        elif not isinstance(body.get("result"), str):
            call.kind = "no_result"
        else:
            call.kind, call.answers = "ok", {raw_reply.rpc_method: body["result"]}
        code = call.answers.get("eth_getCode")
        call.has_code = None if code is None else code not in ("", "0x")
        call.supply = b.parse_hex_quantity(call.answers.get("eth_call"))
        yield call


def get_addresses_with_code(tables):
    probes = [
        call
        for call in calls(tables)
        if call.has_code is not None and call.address is not None
    ]
    probes.sort(key=lambda call: (call.called_at, call.call_id))
    latest_has_code = {call.address.lower(): call.has_code for call in probes}
    return {address for address, has_code in latest_has_code.items() if has_code}


def triage_send_logs(tables):
    for send in map(triaged, tables.submissions):
        yield send.submission_id, send.label, send.tx_hash, send.address, send.reason


def decode_receipts(tables):
    for poll in b.unique(tables.receipts, lambda poll: poll.poll_id):
        r = receipt_in(poll)
        fields = (
            (r.succeeded, r.assumed, r.block, r.gas_used, r.gas_price, r.address)
            if r
            else ()
        )
        yield poll.poll_id, poll.tx_hash.lower(), bool(r), *(fields or [None] * 6)


def extract_transfers(tables):
    for receipt in receipts(tables):
        yield from receipt.transfers


def decode_rpc_replies(tables):
    for call in calls(tables):
        block = b.parse_hex_quantity(call.answers.get("eth_blockNumber"))
        wei = b.parse_hex_quantity(call.answers.get("eth_getBalance"), 120)
        balance = None if wei is None else b.fixed(wei // 10**12, 6)
        yield call.call_id, call.kind, call.message, block, call.supply, balance, call.has_code


def node_latest_block(tables):
    probes = [call for call in calls(tables) if call.rpc_method == "eth_blockNumber"]
    probes.sort(key=lambda call: (call.called_at, call.call_id))
    last_known_block = None, None
    for day, day_calls in b.group_by(
        probes, lambda call: call.called_at.date()
    ).items():
        for call in day_calls:
            block = b.parse_hex_quantity(call.answers.get("eth_blockNumber"))
            last_known_block = (
                last_known_block if block is None else (block, call.called_at)
            )
        latest_status = call.kind, call.message, call.kind == "ok", block or 0
        yield day, len(day_calls), sum(
            call.kind != "ok" for call in day_calls
        ), *latest_status, *last_known_block


def probed_address_status(tables):
    decoded = {row[0]: (row[6], row[4], row[5]) for row in decode_rpc_replies(tables)}
    sorted_calls = sorted(
        calls(tables), key=lambda call: (call.called_at, call.call_id), reverse=True
    )
    for address, probes in b.group_by(
        sorted_calls, lambda call: b.lower(call.address)
    ).items():
        columns = zip(*(decoded[call.call_id] for call in probes), strict=True)
        latest_values = [
            next((value for value in column if value is not None), None)
            for column in columns
        ]
        if address is not None:
            yield address, *latest_values, len(probes), sum(
                c.kind != "ok" for c in probes
            ), probes[0].called_at


def confirm_submissions(tables):
    for send in settled(tables):
        if send.label == "sent":
            yield send.submission_id, send.tx_hash, send.outcome, send.poll_id, send.latency


def confirm_deployments(tables):
    deploys = b.group_by(
        (send for send in settled(tables) if send.is_deploy), lambda s: s.run_id
    )
    addresses_with_code = get_addresses_with_code(tables)
    for run in tables.runs:
        send = latest(deploys[run.run_id])
        if b.matches("(?s)0x.{40}", run.contract):
            yield run.run_id, "reused", run.contract.lower(), None, None
        elif not send:
            yield run.run_id, "not_sent", None, None, None
        elif send.outcome != "confirmed":
            yield run.run_id, send.outcome, None, send.submission_id, send.gas_used
        elif (address := send.receipt.address or send.address) in addresses_with_code:
            yield run.run_id, "deployed", address, send.submission_id, send.gas_used
        else:
            outcome = "no_code" if address else "no_address"
            yield run.run_id, outcome, None, send.submission_id, send.gas_used


def prepare_mint_requests(tables):
    deployed_contracts = {row[0]: row[2] for row in confirm_deployments(tables)}
    primary_cids = {
        run_id: manifest[-1] for run_id, manifest in build_manifests(tables).items()
    }
    addresses_with_code = get_addresses_with_code(tables)
    for run in tables.runs:
        contract = run.contract or deployed_contracts[run.run_id]
        cid = primary_cids.get(run.run_id)
        uri = run.token_uri or (cid and f"ipfs://{cid}")
        errors = {
            "missing_contract": not contract,
            "bad_contract": contract and not b.is_address(contract),
            "missing_recipient": not run.recipient,
            "bad_recipient": run.recipient and not b.is_address(run.recipient),
            "missing_uri": not uri,
            "no_code": b.is_address(contract)
            and contract.lower() not in addresses_with_code,
        }
        warnings = {
            "not_ipfs": uri and not uri.startswith("ipfs://"),
            "zero_balance": run.balance_wei in (None, "", "0"),
        }
        issue_codes = [
            ",".join(name for name in checks if checks[name])
            for checks in (errors, warnings)
        ]
        yield run.run_id, contract, uri, *issue_codes, not issue_codes[0]


def reconcile_mints(tables):
    for m in mints(tables):
        token_fields = m.token_id, m.source, m.gas_used
        yield m.submission_id, m.run_id, b.lower(
            m.contract
        ), m.outcome, m.tx_hash, *token_fields


def mint_result_links(tables):
    chains = {chain.chain_id: chain for chain in tables.chains}
    run_chains = {run.run_id: chains.get(run.chain_id) for run in tables.runs}
    for m in filter(lambda mint: mint.source, mints(tables)):
        chain = run_chains.get(m.run_id) or b.Row(explorer_url=None, gateway_url=None)
        url_parts = (
            (chain.explorer_url, "/tx/", m.tx_hash),
            (chain.explorer_url, "/token/", b.lower(m.contract), "?a=", m.token_id),
            (chain.gateway_url, "/ipfs/", b.parse_ipfs_uri(m.token_uri)),
        )
        urls = [
            None if None in parts else "".join(map(str, parts)) for parts in url_parts
        ]
        token_id_hex = None if m.token_id is None else f"0x{m.token_id:064x}"
        yield m.submission_id, m.run_id, m.token_id, token_id_hex, *urls


def contract_reuse_report(tables):
    events = [(row[2], row[1], row[4] or 0) for row in confirm_deployments(tables)]
    events += [
        (b.lower(m.contract), "mint", m.gas_used or 0)
        for m in mints(tables)
        if m.source
    ]
    for contract, contract_events in b.group_by(events, lambda event: event[0]).items():
        gas = {
            kind: [g for _, k, g in contract_events if k == kind]
            for kind in ("deployed", "reused", "mint")
        }
        totals = str(sum(gas["deployed"])), str(sum(gas["mint"]))
        if contract is not None:
            yield contract, *map(len, gas.values()), *totals


def send_cost_latency(tables):
    for key, sends in b.group_by(
        settled(tables), lambda s: (s.sent_at.date(), s.send_kind)
    ).items():
        outcomes = [s.outcome if s.label == "sent" else "unsent" for s in sends]
        counts = map(
            outcomes.count, ("unsent", "confirmed", "reverted", "inferred", "pending")
        )
        latencies = [s.latency for s in sends if s.outcome == "confirmed"]
        quantiles = b.exact_quantile(latencies, "1/2"), b.exact_quantile(
            latencies, "19/20"
        )
        unique_receipts = {s.poll_id: s.receipt for s in sends if s.receipt}.values()
        total_fee = sum((r.gas_used or 0) * (r.gas_price or 0) for r in unique_receipts)
        yield *key, len(sends), *counts, *quantiles, str(total_fee)
