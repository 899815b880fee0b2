from tests.brute_force import basics as b
from tests.brute_force import exports, publishing, ranking, runs, sends, tokens, uploads


def stream_live_summary(tables):
    for feed, rows in ranking.group_activity_by_feed(tables):
        snapshot = ranking.snapshot(rows)
        sample = snapshot[:5]
        addresses = sorted({a for r in sample for a in (r.sender, r.receiver) if a})
        latest = sample[0].seq, sample[0].block_number
        csv_fields = ",".join(addresses[:8]), ",".join(r.tx_hash or "" for r in sample)
        yield *feed, len(snapshot), len(sample), *latest, len(addresses), *csv_fields


def stream_hourly_volume(tables):
    rows = [r for r in b.activity(tables) if r.is_dated and r.tx_hash]
    events = b.unique(
        rows, lambda r: (r.chain_id, r.feed, r.tx_hash, r.entry_no, r.epoch_s, r.wei)
    )
    by_hour = b.group_by(
        events, lambda r: (r.chain_id, r.feed, r.ts.replace(minute=0, second=0))
    )
    for key, group in by_hour.items():
        volume = sum(max(r.wei, 0) for r in group) / 10**18
        yield *key, len(group), volume, max(r.eth for r in group)


def stream_large_transfer_alerts(tables):
    return {
        (r.chain_id, r.account, r.tx_hash, "out" if r.sender == r.account else "in")
        for r in b.activity(tables)
        if r.feed in ("txlist", "txlistinternal") and r.tx_hash
        if r.is_error != "1" and r.wei >= 10**20
    }


def stream_page_ingest(tables):
    return [
        (*row[:5], row[7])
        for row in runs.ingest_account_activity(tables)
        if not row[-1]
    ]


def stream_export_ingest(tables):
    for run_id, folder in exports.folders(tables).items():
        if files := [
            f for f in folder if b.matches(r"(?s)part-.*|.*\.jsonl", f.file_name)
        ]:
            records, n_lines = exports.records(files), len(list(exports.lines(files)))
            timestamps = [
                b.long_or_zero(b.field(line.value, "timeStamp")) for line in records
            ]
            counts = len(files), len(records), n_lines - len(records)
            yield run_id, *counts, max(timestamps, default=None), max(
                file.written_at for file in files
            )


def stream_token_balances(tables):
    for contract, minted in tokens.registry(tables).items():
        for owner, holdings in b.group_by(
            (t for t in minted if t.exists), lambda t: t.owner
        ).items():
            yield contract, owner, len(holdings), holdings[-1].mint_seq, holdings[
                -1
            ].token_uri, len(minted)


def stream_confirmations(tables):
    return sends.confirm_submissions(tables)


def stream_dashboard(tables):
    files = exports.get_data_files_by_run(tables)
    manifests = uploads.build_manifests(tables)
    summaries = {row[0]: (*row[1:3], *row[4:6]) for row in exports.live_summary(tables)}
    previews = {row[0]: row[-1] for row in publishing.check_pin_integrity(tables)}
    for run_id in (run.run_id for run in tables.runs):
        line_counts = [
            len(b.split_lines(file.content)) for file in files.get(run_id, [])
        ]
        summary = summaries.get(run_id, [None] * 4)
        cid = manifests.get(run_id, [None])[-1]
        pin_fields = cid, cid in previews, previews.get(cid)
        yield run_id, sum(line_counts) if line_counts else None, *summary, *pin_fields


def stream_send_corrections(tables):
    latest_receipts = sends.last_receipts(tables)
    for send in filter(lambda send: send.label == "sent", sends.settled(tables)):
        final_outcome = send.outcome
        details = (None, None)
        if receipt := latest_receipts.get(send.tx_hash):
            final_outcome = "confirmed" if receipt.succeeded else "reverted"
            details = receipt.poll.poll_id, receipt.block
        yield send.submission_id, send.tx_hash, send.outcome, final_outcome, *details, final_outcome != send.outcome


def stream_registry_changes(tables):
    token_ids = {}
    for day in sorted({mint.logged_at.date() for mint in tables.mint_log}):
        as_of_tables = b.Row(
            mint_log=[m for m in tables.mint_log if m.logged_at.date() <= day]
        )
        for contract, token_id, mint_seq, _, owner, uri, _ in tokens.assign_token_ids(
            as_of_tables
        ):
            if token_ids.get(mint_seq, token_id) != token_id:
                yield day, mint_seq, "retract", contract, token_ids[
                    mint_seq
                ], owner, uri
            if token_ids.get(mint_seq) != token_id:
                yield day, mint_seq, "add", contract, token_id, owner, uri
            token_ids[mint_seq] = token_id
