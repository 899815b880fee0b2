from tests.brute_force import basics as b


def is_transient(status):
    return status is None or status == 429 or 500 <= status <= 599


def extract_cid(response, provider):
    body = b.parse(response.body)
    if provider == "bucket":
        return b.string(b.get_member(body, "cid")) or b.string(
            b.get_member(b.get_member(body, "value"), "cid")
        )
    return b.string(b.get_member(body, "IpfsHash" if provider == "pinner" else "Hash"))


def get_upload_outcomes(tables):
    for key, rows in b.group_by(
        tables.upload_replies, lambda r: (r.run_id, r.artifact_kind)
    ).items():
        rows = sorted(b.unique(rows, lambda r: r.attempt), key=lambda r: r.attempt)
        provider, n_attempts = rows[0].provider, 1
        max_attempts = min(len(rows), 3) if provider == "pinner" else 1
        while n_attempts < max_attempts and is_transient(
            rows[n_attempts - 1].http_status
        ):
            n_attempts += 1
        last_response = rows[n_attempts - 1]
        if is_transient(last_response.http_status):
            yield *key, provider, n_attempts, "unavailable", None
        elif not 200 <= last_response.http_status <= 299:
            yield *key, provider, n_attempts, "refused", None
        else:
            cid = extract_cid(last_response, provider) or None
            yield *key, provider, n_attempts, "pinned" if cid else "no_cid", cid


def build_manifests(tables):
    manifests = {}
    for run_id, rows in b.group_by(
        get_upload_outcomes(tables), lambda row: row[0]
    ).items():
        cids = {row[1]: row[-1] for row in rows}
        metadata_cid = cids.get("image") and cids.get("metadata")
        manifests[run_id] = (
            cids.get("image"),
            cids.get("data"),
            metadata_cid,
            metadata_cid or cids.get("data"),
        )
    return manifests
