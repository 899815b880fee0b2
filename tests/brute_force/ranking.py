from datetime import UTC, datetime

from tests.brute_force import basics as b


def group_activity_by_feed(tables):
    return b.group_by(b.activity(tables), b.feed_of).items()


def snapshot(rows):
    return sorted(rows, key=lambda r: (-r.epoch_s, r.seq))[:200]


def get_top_ten_by_value(rows):
    return sorted(rows, key=lambda r: (-r.wei, -r.epoch_s, r.seq))[:10]


def chart_series_overall(tables):
    for rank, r in enumerate(get_top_ten_by_value(snapshot(b.activity(tables))), 1):
        yield rank, f"#{rank}", r.seq, r.tx_hash, str(r.wei), b.ether_label(r.wei, 4)


def chart_series_per_account(tables):
    for feed, rows in group_activity_by_feed(tables):
        for rank, r in enumerate(get_top_ten_by_value(snapshot(rows)), 1):
            yield *feed, rank, f"#{rank}", r.seq, r.eth, b.ether_label(r.wei, 4)


def newest_per_account(tables):
    for feed, rows in group_activity_by_feed(tables):
        for position, r in enumerate(snapshot(rows), 1):
            yield *feed, position, r.seq, r.epoch_s, r.tx_hash


def top_by_value(tables):
    for feed, rows in group_activity_by_feed(tables):
        for rank, r in enumerate(get_top_ten_by_value(rows), 1):
            yield *feed, rank, r.seq, r.tx_hash, str(r.wei), r.eth


def top_value_stats(tables):
    for feed, rows in group_activity_by_feed(tables):
        top = get_top_ten_by_value(rows)
        yield *feed, len(rows), len(top), str(top[0].wei), str(top[-1].wei), top[
            0
        ].eth, top[-1].eth


def paginate_activity(tables):
    for feed, rows in group_activity_by_feed(tables):
        for index, r in enumerate(
            sorted(rows, key=lambda r: (r.block_number, r.seq))[:10_000]
        ):
            yield r.seq, *feed, index // 100 + 1, index % 100 + 1, r.block_number


def content_address_snapshots(tables):
    for feed, rows in group_activity_by_feed(tables):
        content = b.serialize_rows(snapshot(rows))
        yield *feed, len(snapshot(rows)), len(content), b.cid_of(content)


def changed_snapshots(tables):
    published_at = datetime(2025, 2, 22, tzinfo=UTC)
    for feed, rows in group_activity_by_feed(tables):
        new_seqs = {r.seq for r in snapshot(rows)}
        old_seqs = {
            r.seq for r in snapshot(r for r in rows if r.fetched_at < published_at)
        }
        change_type = (
            "new" if not old_seqs else "changed" if new_seqs - old_seqs else "unchanged"
        )
        yield *feed, change_type, len(new_seqs - old_seqs), len(
            old_seqs - new_seqs
        ), len(old_seqs & new_seqs)
