from tests.brute_force import basics as b


def folders(tables):
    sorted_files = sorted(tables.export_files, key=lambda file: file.file_name)
    return b.group_by(sorted_files, lambda file: file.run_id)


def get_data_files_by_run(tables):
    files_by_run = {}
    for run_id, files in folders(tables).items():
        parts = [file for file in files if file.file_name.startswith("part-")]
        if data_files := parts or [
            file for file in files if file.file_name.endswith(".jsonl")
        ]:
            files_by_run[run_id] = data_files
    return files_by_run


def lines(files):
    for file in files:
        for line_no, text in enumerate(b.split_lines(file.content), 1):
            if text.strip(" \t\r"):
                yield b.Row(file=file, line_no=line_no, text=text, value=b.parse(text))


def records(files):
    return [line for line in lines(files) if isinstance(line.value, dict)]


def read_folder(files):
    data_files = [file for file in files if ".json" in file.file_name]
    data_files = data_files or [
        file for file in files if file.file_name.startswith("part-")
    ]
    results = []
    for file in files:
        line_values, document = [line.value for line in lines([file])], b.parse(
            file.content
        )
        if file not in data_files:
            results.append((file, "ignored", []))
        elif all(isinstance(value, dict) for value in line_values):
            results.append((file, "lines", line_values))
        elif isinstance(document, list) and all(
            isinstance(value, dict) for value in document
        ):
            results.append((file, "document", document))
        else:
            results.append((file, "unreadable", []))
    return results, bool(data_files) and all(
        kind != "unreadable" for _, kind, _ in results
    )


def shown(record):
    tx_hash = b.field(record, "hash") or b.field(record, "transactionHash") or ""
    addresses = b.field(record, "from") or "", b.field(record, "to") or ""
    ether = b.ether_label(b.number(b.field(record, "value")) or 0, 6)
    timestamp = b.field(record, "timeStamp") or b.field(record, "timestamp")
    return tx_hash, *addresses, ether, b.field(record, "blockNumber"), timestamp


def read_export_folders(tables):
    for run_id, files in folders(tables).items():
        results, is_ok = read_folder(files)
        for file, kind, values in results:
            yield file.file_id, run_id, file.file_name, kind, len(values), is_ok


def read_export_lines(tables):
    for run_id, files in get_data_files_by_run(tables).items():
        for line in lines(files):
            status = "malformed" if line.value is b.INVALID_JSON else "not_object"
            status = "record" if isinstance(line.value, dict) else status
            yield line.file.file_id, line.line_no, run_id, status, b.field(
                line.value, "hash"
            )


def count_export_lines(tables):
    for file in tables.export_files:
        text = file.content
        invalid = [
            line.line_no for line in lines([file]) if not isinstance(line.value, dict)
        ]
        counts = len(b.split_lines(text)), text.count("\n"), len(b.nonblank(text))
        yield file.file_id, file.run_id, *counts, len(records([file])), min(
            invalid, default=None
        )


def preview_exports(tables):
    for run_id, files in get_data_files_by_run(tables).items():
        for file in files:
            head = [line for line in records([file]) if line.line_no <= 5]
            line_nos = ",".join(str(line.line_no) for line in head)
            preview = "\n".join(line.text for line in head)
            yield file.file_id, run_id, len(b.split_lines(file.content)), len(
                head
            ), line_nos, preview


def display_rows(tables):
    for files in get_data_files_by_run(tables).values():
        for line in records(files):
            yield line.file.file_id, line.line_no, *shown(line.value)


def export_field_profile(tables):
    type_names = {
        str: "string",
        b.JsonNumber: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    rows = [
        line
        for files in get_data_files_by_run(tables).values()
        for line in records(files)
    ]
    fields = [
        (k, type_names.get(type(v), "null"), r.file)
        for r in rows
        for k, v in r.value.items()
    ]
    for key, group in b.group_by(fields, lambda field: field[:2]).items():
        write_times = [file.written_at for *_, file in group]
        n_runs = len({file.run_id for *_, file in group})
        yield *key, len(group), n_runs, min(write_times), max(write_times), len(
            group
        ) / len(rows)


def union_raw_batches(tables):
    for r in tables.activity:
        text_fields = (
            r.tx_hash,
            r.time_stamp,
            r.value_raw,
            r.nonce,
            r.token_id,
            r.token_symbol,
        )
        yield "archive", r.seq, 1, *text_fields
    keys = "hash", "timeStamp", "value", "nonce", "tokenID", "tokenSymbol"
    for files in folders(tables).values():
        for file, _, values in read_folder(files)[0]:
            for record_no, record in enumerate(values, 1):
                yield "export", file.file_id, record_no, *(
                    b.field(record, key) for key in keys
                )


def convert_exports_to_snapshots(tables):
    for run_id, files in folders(tables).items():
        results, is_ok = read_folder(files)
        candidates = [
            (
                -b.long_or_zero(b.field(record, "timeStamp")),
                file.file_name,
                record_no,
                record,
            )
            for file, _, values in results
            for record_no, record in enumerate(values, 1)
            if is_ok
        ]
        for rank, (neg_ts, name, record_no, record) in enumerate(
            sorted(candidates)[:200], 1
        ):
            wei = b.number(b.field(record, "value")) or 0
            yield run_id, rank, name, record_no, -neg_ts, b.string(
                record.get("hash")
            ), str(wei)


def chart_top_transfers(tables):
    for run_id, files in get_data_files_by_run(tables).items():
        rows = records(files)
        raw_amounts = [(b.field(line.value, "value"), line) for line in rows]
        amounts = [
            (b.number(text), line) for text, line in raw_amounts if text is not None
        ]
        if all(wei is not None for wei, _ in amounts):
            for rank, (wei, line) in enumerate(
                sorted(amounts, key=lambda a: -a[0])[:10], 1
            ):
                values = wei / 10**18, b.ether_label(wei, 4)
                yield run_id, rank, f"#{rank}", line.file.file_id, line.line_no, *values, len(
                    rows
                )


def live_summary(tables):
    for run_id, files in get_data_files_by_run(tables).items():
        if sample := records(files)[:5]:
            rows = [shown(line.value) for line in sample]
            addresses = sorted(
                {text.lower() for row in rows for text in row[1:3] if text}
            )
            address_summary = len(addresses), ",".join(addresses[:8])
            joined = ",".join(row[0] for row in rows), ",".join(row[3] for row in rows)
            yield run_id, len(rows), *address_summary, rows[0][4], sample[
                0
            ].file.file_name, *joined


def audit_run_exports(tables):
    files_by_run = get_data_files_by_run(tables)
    for run in (run for run in tables.runs if run.run_id in files_by_run):
        seen, error_flags = set(), []
        for record in (line.value for line in records(files_by_run[run.run_id])):
            tx_hash, sender, receiver = (text.lower() for text in shown(record)[:3])
            block = b.long_or_zero(b.field(record, "blockNumber"))
            dedup_key = tx_hash, b.field(record, "logIndex")
            is_unrelated = (
                sender and receiver and b.lower(run.account) not in (sender, receiver)
            )
            is_out_of_range = block > 0 and (
                block < run.start_block or block > run.end_block
            )
            error_flags.append(
                (
                    bool(is_unrelated),
                    is_out_of_range,
                    bool(tx_hash) and dedup_key in seen,
                )
            )
            seen.add(dedup_key)
        counts = [sum(flags[i] for flags in error_flags) for i in range(3)]
        status = "faulty" if any(counts) else "ok" if error_flags else "empty"
        yield run.run_id, len(error_flags), *counts, sum(map(any, error_flags)), status


def backfill_growing_store(tables):
    field_names = """blockNumber timeStamp hash logIndex from to value gas gasPrice gasUsed nonce input
        isError contractAddress tokenID tokenSymbol tokenDecimal""".split()
    type_names = {
        str: "string",
        b.JsonNumber: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
    }

    def describe_fields(record):
        keys = sorted(key for key in record if record[key] is not None)
        field_types = (type_names[type(record[key])] for key in keys)
        return map(
            ",".join, (keys, field_types, (b.field(record, key) or "" for key in keys))
        )

    for row in tables.activity:
        record = dict(zip(field_names, list(vars(row).values())[5:], strict=True))
        yield "archive", row.seq, 1, *describe_fields(record)
    for files in folders(tables).values():
        for file, _, values in read_folder(files)[0]:
            for record_no, record in enumerate(values, 1):
                yield "export", file.file_id, record_no, *describe_fields(record)
