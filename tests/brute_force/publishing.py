from collections import Counter

from tests.brute_force import basics as b
from tests.brute_force import exports, tokens, uploads


def get_chain_names_by_run(tables):
    names = {chain.chain_id: chain.chain_name for chain in tables.chains}
    return {
        run.run_id: names[run.chain_id] for run in tables.runs if run.chain_id in names
    }


def document(chain, count, image_cid, data_cid):
    description = f"On-chain transaction data visualization from {chain} testnet. "
    description += f"Contains {count} transactions with visual chart representation."
    text_fields = {"name": f"{chain} Transaction Data NFT", "description": description}
    text_fields["image"] = f"ipfs://{image_cid}"
    traits = {"Chain": chain, "Transaction Count": count, "Data CID": data_cid}
    metadata = {
        **text_fields,
        "attributes": [{"trait_type": k, "value": v} for k, v in traits.items()],
    }
    return text_fields.values(), b.compact_json(metadata)


def build_data_artifact(files):
    contents = [file.content for file in files if file.content]
    return "".join(text if text.endswith("\n") else text + "\n" for text in contents)


def get_trait_values(metadata, trait_type):
    attributes = b.list_or_empty(b.get_member(metadata, "attributes"))
    return [
        a.get("value")
        for a in attributes
        if b.get_member(a, "trait_type") == trait_type
    ]


def publish_run_artifacts(tables):
    chains = get_chain_names_by_run(tables)
    image_cids = {
        image.run_id: b.cid_of(image.content) for image in tables.chart_images
    }
    for run_id, files in exports.get_data_files_by_run(tables).items():
        data = build_data_artifact(files)
        n_lines = len(b.nonblank(data))
        data_cid = b.cid_of(data.encode())
        image_cid = image_cids.get(run_id)
        metadata_cid = None
        if image_cid:
            _, metadata_json = document(
                chains.get(run_id, "Unknown"), n_lines, image_cid, data_cid
            )
            metadata_cid = b.cid_of(metadata_json.encode())
        primary_artifact = (
            "metadata" if image_cid else "data"
        ), f"ipfs://{metadata_cid or data_cid}"
        yield run_id, n_lines, len(
            data.encode()
        ), data_cid, image_cid, metadata_cid, *primary_artifact


def upload_outcomes(tables):
    return uploads.get_upload_outcomes(tables)


def artifact_manifest(tables):
    return [
        (run_id, *manifest)
        for run_id, manifest in uploads.build_manifests(tables).items()
    ]


def build_token_metadata(tables):
    chains = get_chain_names_by_run(tables)
    files = exports.get_data_files_by_run(tables)
    for run_id, (image_cid, data_cid, *_) in uploads.build_manifests(tables).items():
        if image_cid and data_cid:
            chain = chains.get(run_id, "Unknown")
            count = sum(len(b.nonblank(file.content)) for file in files.get(run_id, []))
            text_fields, metadata_json = document(chain, count, image_cid, data_cid)
            yield run_id, chain, count, *text_fields, data_cid, metadata_json


def check_pin_integrity(tables):
    content_counts = Counter(pin.content for pin in tables.pins)
    for pin in tables.pins:
        status = "intact" if pin.cid == b.cid_of(pin.content) else "corrupt"
        status = status if pin.cid.startswith("bafkrei") else "uncheckable"
        try:
            text = pin.content.decode()
            preview = text if len(text) <= 500 else text[:500] + "..."
        except UnicodeDecodeError:
            preview = None
        yield pin.cid, status, len(pin.content), content_counts[pin.content], preview


def audit(content, pins):
    metadata = b.parse(content)
    schema = {"name": str, "description": str, "image": str, "attributes": list}
    if not all(
        isinstance(b.get_member(metadata, key), field_type)
        for key, field_type in schema.items()
    ):
        return "not_metadata", None, None
    raw_count, data_cid = (
        [*get_trait_values(metadata, name), None][0]
        for name in ("Transaction Count", "Data CID")
    )
    is_integer = isinstance(raw_count, b.JsonNumber) and b.matches(
        "-?[0-9]+", raw_count.text
    )
    declared_count = (
        int(raw_count.text)
        if is_integer and -(2**63) <= int(raw_count.text) < 2**63
        else None
    )
    data = pins.get(b.string(data_cid))
    actual_count = None if data is None else len(b.nonblank(data.decode("latin-1")))
    if b.parse_ipfs_uri(metadata["image"]) not in pins:
        return "image_missing", declared_count, actual_count
    if actual_count is None:
        return "data_missing", declared_count, actual_count
    return (
        "ok" if declared_count == actual_count else "count_differs",
        declared_count,
        actual_count,
    )


def audit_token_metadata(tables):
    pins = {pin.cid: pin.content for pin in tables.pins}
    for contract, minted in tokens.registry(tables).items():
        for token in minted:
            if token.exists and b.parse_ipfs_uri(token.token_uri) in pins:
                yield contract, token.token_id, *audit(
                    pins[b.parse_ipfs_uri(token.token_uri)], pins
                )


def reachable_pins(tables):
    pins = {pin.cid: pin.content for pin in tables.pins}
    owned_mints = [
        mint for mint in tables.mint_log if mint.recipient.lower() != b.ZERO_ADDRESS
    ]
    queue = [(b.parse_ipfs_uri(mint.token_uri), 0) for mint in owned_mints]
    depths = {}
    for cid, depth in queue:
        if cid in pins and cid not in depths:
            depths[cid], metadata = depth, b.parse(pins[cid])
            linked_cids = [
                b.parse_ipfs_uri(b.get_member(metadata, "image")),
                *get_trait_values(metadata, "Data CID"),
            ]
            queue += [(b.string(linked_cid), depth + 1) for linked_cid in linked_cids]
    return [
        (cid, cid in depths, depths.get(cid), len(content))
        for cid, content in pins.items()
    ]
