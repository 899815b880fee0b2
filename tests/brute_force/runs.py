from collections import Counter

from tests.brute_force import basics as b
from tests.brute_force import exports, ranking, sends, tokens, uploads


def scan(run, replies_by_page):
    """Return a run's scan outcome, accepted pages and retry count."""
    if not b.is_address(run.account):
        return "invalid_account", [], 0
    accepted_pages, retries = [], 0
    for page_no in range(1, run.max_pages + 1):
        attempts = sorted(
            replies_by_page[run.run_id, page_no], key=lambda reply: reply.attempt
        )[:7]
        non_retryable = [
            r for r in attempts if r.http_status not in (429, 500, 502, 503, 504)
        ]
        retries += min(
            attempts.index(non_retryable[0]) if non_retryable else len(attempts), 6
        )
        body = (
            b.parse(non_retryable[0].body)
            if non_retryable and non_retryable[0].http_status == 200
            else None
        )
        if not isinstance(body, dict):
            return "failed", [], retries
        result = body.get("result")
        if result is None or result == []:
            return "empty", accepted_pages, retries
        if not isinstance(result, list):
            return "api_error", accepted_pages, retries
        accepted_pages.append(result)
        if len(result) < run.page_size:
            return "short_page", accepted_pages, retries
    return "max_pages", accepted_pages, retries


def get_unique_api_replies(tables):
    return b.unique(tables.api_pages, lambda r: (r.run_id, r.page_no, r.attempt))


def scans(tables):
    replies_by_page = b.group_by(
        get_unique_api_replies(tables), lambda r: (r.run_id, r.page_no)
    )
    return [(run, *scan(run, replies_by_page)) for run in tables.runs]


def ingested(tables):
    field_map = {
        "block_number": "blockNumber",
        "time_stamp": "timeStamp",
        "tx_hash": "hash",
    }
    field_map |= {"from_address": "from", "to_address": "to", "value_raw": "value"}
    for run, outcome, pages, _ in scans(tables):
        records = [record for page in pages for record in page]
        if not records and outcome not in ("invalid_account", "failed"):
            records = [
                {"hash": b.ZERO_HASH, "from": b.ZERO_ADDRESS, "to": b.ZERO_ADDRESS}
            ]
            records[0] |= {"timeStamp": str(b.seconds(run.started_at)), "value": "0"}
        raw_rows = [
            {name: b.field(record, key) for name, key in field_map.items()}
            for record in records
        ]
        yield run, [b.typed(b.Row(**raw, is_placeholder=not pages)) for raw in raw_rows]


def validate_addresses(tables):
    for run in tables.runs:
        for name in ("account", "contract", "recipient"):
            address = getattr(run, name) or ""
            failures = {
                "missing": not address,
                "prefix": not address.startswith("0x"),
                "length": len(address) != 42,
                "not_hex": not b.is_address(address),
            }
            reason = next(
                (reason for reason, failed in failures.items() if failed), None
            )
            yield run.run_id, name, reason is None, reason, (
                None if reason else address.lower()
            )


def scan_outcomes(tables):
    for run, outcome, pages, retries in scans(tables):
        yield run.run_id, outcome, len(pages), sum(map(len, pages)), retries


def scan_coverage(tables):
    completed_runs = [
        run for run, outcome, *_ in scans(tables) if outcome in ("short_page", "empty")
    ]
    valid_runs = [run for run in completed_runs if run.start_block <= run.end_block]
    for feed, runs in b.group_by(valid_runs, b.feed_of).items():
        merged = []
        for run in sorted(runs, key=lambda run: run.start_block):
            if not merged or run.start_block > max(r.end_block for r in merged[-1]) + 1:
                merged.append([])
            merged[-1].append(run)
        for group in merged:
            block_range = group[0].start_block, max(run.end_block for run in group)
            yield *feed, *block_range, len(group), max(run.started_at for run in group)


def build_fetched_block_predicate(run, outcome, pages):
    """Return a predicate that checks whether the run fetched a given block."""
    blocks = [
        b.long_or_zero(b.field(record, "blockNumber"))
        for page in pages
        for record in page
    ]
    valid_blocks = [
        block
        for block in blocks
        if block > 0 and run.start_block <= block <= run.end_block
    ]

    def is_fetched(block):
        is_before_cursor = valid_blocks and (
            block > valid_blocks[-1]
            if run.sort_order == "desc"
            else block < valid_blocks[-1]
        )
        is_complete = outcome in ("short_page", "empty") or is_before_cursor
        return is_complete and run.start_block <= block <= run.end_block

    return is_fetched


def plan_catch_up_scans(tables):
    valid_scans = [
        scan_result
        for scan_result in scans(tables)
        if b.is_address(scan_result[0].account)
    ]
    for feed, feed_scans in b.group_by(
        valid_scans, lambda scan_result: b.feed_of(scan_result[0])
    ).items():
        run_predicates = [
            (run, build_fetched_block_predicate(run, outcome, pages))
            for run, outcome, pages, _ in feed_scans
        ]
        records = [
            record for _, _, pages, _ in feed_scans for page in pages for record in page
        ]
        boundaries = {
            b.long_or_zero(b.field(record, "blockNumber")) for record in records
        }
        boundaries |= {
            block
            for run, *_ in feed_scans
            for block in (run.start_block, run.end_block)
        }
        gap_start, gap_runs = None, {}
        for block in sorted(boundaries | {block + 1 for block in boundaries}):
            fetch_times = [
                run.started_at
                for run, is_fetched in run_predicates
                if is_fetched(block)
            ]
            requesting_runs = [
                run
                for run, _ in run_predicates
                if run.start_block <= block <= run.end_block
            ]
            unfulfilled_runs = {
                r.run_id: r.started_at
                for r in requesting_runs
                if all(t < r.started_at for t in fetch_times)
            }
            if unfulfilled_runs:
                gap_start = gap_start if gap_runs else block
                gap_runs = gap_runs | unfulfilled_runs
            elif gap_runs:
                yield *feed, gap_start, block - 1, len(gap_runs), max(gap_runs.values())
                gap_runs = {}


def ingest_convert_chart(tables):
    for run, rows in ingested(tables):
        snapshot = sorted(rows, key=lambda r: -r.epoch_s)[:200]
        rows_with_value = [
            (position, r)
            for position, r in enumerate(snapshot, 1)
            if r.value_raw is not None
        ]
        if all(b.number(r.value_raw) is not None for _, r in rows_with_value):
            for rank, (position, r) in enumerate(
                sorted(rows_with_value, key=lambda pair: -pair[1].wei)[:10], 1
            ):
                record = r.epoch_s, r.tx_hash, str(r.wei), b.ether_label(r.wei, 4)
                yield run.run_id, rank, position, *record, len(rows), len(snapshot)


def ingest_account_activity(tables):
    for run, rows in ingested(tables):
        for position, r in enumerate(rows, 1):
            amounts = str(r.wei), r.eth, r.is_placeholder
            yield run.run_id, position, r.block_number, r.epoch_s, *r.parties, *amounts


def preview_scanned_records(tables):
    for run, rows in ingested(tables):
        scanned_rows = sorted(
            (r for r in rows if not r.is_placeholder), key=lambda r: -r.epoch_s
        )
        for position, r in enumerate(scanned_rows[:10], 1):
            yield run.run_id, position, r.block_number, r.ts, r.tx_hash, str(r.wei)


def run_all_stages(tables):
    for run, rows in ingested(tables):
        snapshot = sorted(rows, key=lambda r: -r.epoch_s)[:200]
        cid = b.cid_of(b.serialize_rows(snapshot))
        is_ready = b.is_address(run.contract) and b.is_address(run.recipient)
        if rows:
            status = "ready" if is_ready else "mint_blocked"
            yield run.run_id, status, len(rows), len(snapshot), cid, f"ipfs://{cid}"
        else:
            yield run.run_id, "ingest_failed", None, None, None, None


def run_report(tables):
    chains = {chain.chain_id: chain for chain in tables.chains}
    files = exports.get_data_files_by_run(tables)
    manifests = uploads.build_manifests(tables)
    contracts = {row[0]: row[2] for row in sends.confirm_deployments(tables)}
    registry = tokens.registry(tables)
    charted_run_ids = {image.run_id for image in tables.chart_images}
    mints = b.group_by(
        (mint for mint in sends.mints(tables) if mint.source), lambda m: m.run_id
    )
    for run, outcome, *_ in scans(tables):
        run_id, chain, contract = (
            run.run_id,
            chains.get(run.chain_id),
            contracts[run.run_id],
        )
        line_counts = [
            len(b.split_lines(file.content)) for file in files.get(run_id, [])
        ]
        cid = manifests.get(run_id, [None])[-1]
        latest_mint = sends.latest(
            mint for mint in mints[run_id] if mint.token_id is not None
        )
        token_id = (
            latest_mint.token_id
            if latest_mint
            else tokens.get_max_token_id(registry[contract])
        )
        token = (
            contract,
            token_id,
            tokens.get_owner_and_uri(registry[contract], token_id)[0],
        )
        links = (
            chain and cid and f"{chain.gateway_url}/ipfs/{cid}",
            chain and contract and f"{chain.explorer_url}/address/{contract}",
        )
        stages = {
            "ingested": outcome not in ("failed", "invalid_account"),
            "exported": bool(line_counts),
            "charted": run_id in charted_run_ids,
            "pinned": cid is not None,
            "deployed": contract is not None,
            "minted": bool(mints[run_id]),
        }
        first_incomplete_stage = next(
            (stage for stage, is_done in stages.items() if not is_done), None
        )
        yield run_id, (
            sum(line_counts) if line_counts else None
        ), cid, *token, *links, *stages.values(), first_incomplete_stage


def service_health(tables):
    def classify_status(status):
        status_class = {2: "ok", 5: "server"}.get((status or 0) // 100, "other")
        return {None: "silent", 429: "throttled"}.get(status, status_class)

    upload_replies = b.unique(
        tables.upload_replies, lambda r: (r.run_id, r.artifact_kind, r.attempt)
    )
    calls = [
        ("api", r.fetched_at.date(), r.http_status)
        for r in get_unique_api_replies(tables)
    ]
    calls += [
        (f"upload:{r.provider}", r.replied_at.date(), r.http_status)
        for r in upload_replies
    ]
    calls += [("rpc", r.called_at.date(), r.http_status) for r in sends.calls(tables)]
    for service, service_calls in b.group_by(calls, lambda call: call[0]).items():
        for day in {day for _, day, _ in service_calls}:
            day_counts = Counter(
                classify_status(status)
                for _, call_day, status in service_calls
                if call_day == day
            )
            week_counts = Counter(
                classify_status(s)
                for _, call_day, s in service_calls
                if 0 <= (day - call_day).days <= 6
            )
            counts = [
                day_counts[name]
                for name in ("ok", "throttled", "server", "silent", "other")
            ]
            yield service, day, day_counts.total(), *counts, (
                week_counts.total() - week_counts["ok"]
            ) / week_counts.total()


def split_scan_range(counts_by_block, start, end, max_records):
    """Yield the start block, end block and record count of each request."""
    total = 0
    for block in sorted(block for block in counts_by_block if start <= block <= end):
        if total + counts_by_block[block] > max_records and block > start:
            yield start, block - 1, total
            start, total = block, 0
        total += counts_by_block[block]
        if total > max_records:
            yield block, block, total
            start, total = block + 1, 0
    if start <= end:
        yield start, end, total


def plan_scan_requests(tables):
    by_feed = b.group_by((versions[-1] for versions in b.records(tables)), b.feed_of)
    for run in tables.runs:
        if b.is_address(run.account) and run.page_size > 0 and run.max_pages > 0:
            counts_by_block = Counter(
                r.block_number for r in by_feed[b.feed_of(run)] if r.block_number > 0
            )
            max_records = run.page_size * run.max_pages
            requests = split_scan_range(
                counts_by_block, run.start_block, run.end_block, max_records
            )
            for request_no, request in enumerate(requests, 1):
                yield run.run_id, request_no, *request, request[-1] > max_records


def replay_runs_as_of(tables, size=200):
    by_feed = b.group_by(b.records(tables), lambda versions: b.feed_of(versions[0]))
    for run in filter(lambda run: b.is_address(run.account), tables.runs):
        records = by_feed[b.feed_of(run)]
        as_of_versions = (
            [r for r in rows if r.fetched_at <= run.started_at] for rows in records
        )
        latest_versions = (rows[-1] for rows in as_of_versions if rows)
        available_rows = [
            r
            for r in latest_versions
            if run.start_block <= r.block_number <= run.end_block
        ]
        available_rows.sort(
            key=lambda r: (r.block_number, r.seq), reverse=run.sort_order == "desc"
        )
        returned_rows = available_rows[: max(run.page_size, 0) * max(run.max_pages, 0)]
        snapshot = ranking.snapshot(returned_rows)[:size]
        missed_seqs = {r.seq for r in ranking.snapshot(available_rows)[:size]} - {
            r.seq for r in returned_rows
        }
        cid = b.cid_of(b.serialize_rows(snapshot)) if snapshot else None
        yield run.run_id, len(available_rows), len(returned_rows), len(snapshot), len(
            missed_seqs
        ), cid
