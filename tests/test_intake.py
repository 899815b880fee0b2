"""Tests for reading files of any size and compression. All records and corruption are synthetic."""

import bz2
import gzip
import json
import lzma
import random
from itertools import batched
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom import cli
from ledgerloom.operators.blocks import BLOCK_BYTES, BLOCK_SCHEMA, iter_blocks
from ledgerloom.operators.cutting import split_into_items
from ledgerloom.operators.unpacking import decompress_chunks
from ledgerloom.plans import exports
from ledgerloom.plans.convert import convert
from ledgerloom.plans.intake import import_array, unpack_exports
from ledgerloom.session import ROWS_PER_SLICE_SETTING, temporary_settings
from ledgerloom.sources import file_blocks
from ledgerloom.sources.export_folders import read_export_records
from ledgerloom.sources.file_blocks import read_blocks
from tests.helpers import lines, collect_sorted_rows

COMPRESSORS = {"gzip": gzip.compress, "bzip2": bz2.compress, "xz": lzma.compress}
EDGE_CASE_FRAGMENTS = [
    '"',
    "\\",
    '\\"',
    "},{",
    "]",
    "[",
    ",",
    "é😀",
    "\n",
    '"},{"a":"',
    " ",
]


def write_file_tree(root, files):
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


def make_edge_case_records(count):
    rng = random.Random(count)

    def make_random_text():
        return "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(9)))

    return [
        {
            "n": n,
            make_random_text(): make_random_text(),
            "in": [{"a": [make_random_text(), {}]}, 1],
        }
        for n in range(count)
    ]


@pytest.fixture
def many_tasks(spark):
    """Shrink partitions so that a file of a few kilobytes is split across dozens of tasks."""
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "4k",
        "spark.sql.files.openCostInBytes": "0",
    }
    with temporary_settings(
        spark, small_partition_conf | {ROWS_PER_SLICE_SETTING: "20"}
    ):
        yield


@settings(deadline=None, max_examples=40)
@given(
    st.sampled_from(list(COMPRESSORS)),
    st.lists(st.binary(), min_size=1),
    st.integers(1, 99),
)
def test_multi_member_decompression_yields_bounded_chunks(
    compression, members, chunk_size
):
    members = [b"\0" * 3 * BLOCK_BYTES, *members[:3]]
    compressed = b"\0\0\0\0".join(map(COMPRESSORS[compression], members))
    chunks = list(
        decompress_chunks(compression, map(bytes, batched(compressed, chunk_size)))
    )
    assert (
        b"".join(chunks) == b"".join(members) and max(map(len, chunks)) <= BLOCK_BYTES
    )
    with pytest.raises(EOFError):
        list(decompress_chunks(compression, [compressed[:-1]]))


@pytest.mark.parametrize("lead", [0, 1, BLOCK_BYTES - 1])
def test_blocks_do_not_split_escape_sequences(lead):
    content = b"a" * lead + b"\\\\" * BLOCK_BYTES + b'\\"' * BLOCK_BYTES
    blocks = list(iter_blocks([content[:5], content[5:]]))
    assert b"".join(blocks) == content
    assert not any(block.replace(b"\\\\", b"").endswith(b"\\") for block in blocks)


def test_validates_whole_files_when_split_across_tasks(spark, tmp_path, many_tasks):
    records = make_edge_case_records(150)
    long_record = [{"text": '\\"},' * BLOCK_BYTES}, {}]
    array = json.dumps(records, ensure_ascii=False)
    readable = {
        "one line": (array, "document", records),
        "indented": (
            f"\r\n {json.dumps(records[:60], indent=2)}\n",
            "document",
            records[:60],
        ),
        "long.gz": (json.dumps(long_record), "document", long_record),
        "no elements": (" [\n] ", "document", []),
        "lines": (
            lines(*records).replace("1]}\n", "1]}\r\n \n", 70).strip(),
            "lines",
            records,
        ),
        "nothing": ("", "lines", []),
    }
    unreadable = [
        array[:-1],
        array + "}",
        array + array,
        array.replace("{", '"{', 1),
        array[1:],
    ]
    unreadable += [
        "[{},]",
        "[,{}]",
        "[{},1]",
        "[[{}]]",
        "[{} {}]",
        "[{}],",
        "\ufeff[{}]",
        "[",
        "}",
    ]
    files = {name: text for name, (text, *_) in readable.items()} | dict(
        enumerate(unreadable)
    )
    input_dir = write_file_tree(
        tmp_path / "tree", {f"part-{name}": text for name, text in files.items()}
    )

    result = read_export_records(spark, input_dir)
    expected_formats = {
        f"part-{name}": readable.get(name, ("", "unreadable"))[1] for name in files
    }
    assert (
        dict(collect_sorted_rows(result.files, "file_name", "file_format"))
        == expected_formats
    )
    rows = collect_sorted_rows(
        result.records.join(result.files, "file_id"), "file_name", "record_no", "record"
    )
    assert {
        (name, record_no): json.loads(record) for name, record_no, record in rows
    } == {
        (f"part-{name}", record_no): record
        for name, (_, _, expected_records) in readable.items()
        for record_no, record in enumerate(expected_records, 1)
    }


def test_oversized_item_is_not_reassembled(spark):
    contents = [b'[{},{"a":"', *[b"x" * 100] * 50, b'"}]']
    blocks_df = spark.createDataFrame(
        [(1, 0, *block) for block in enumerate(contents)], BLOCK_SCHEMA
    )
    items = collect_sorted_rows(
        split_into_items(blocks_df.coalesce(2), arrays=True, max_bytes=1000),
        "item_no",
        "text",
    )
    assert items == [(1, "[{}"), (2, '{"a":"' + "\0" * 51)]


def test_reads_exact_bytes_from_hadoop_only_filesystem(spark, tmp_path):
    files = {
        "a/x.json": b"\xef\xbb\xbf}a}",
        "a/_y": b"hidden",
        "b/z.gz": b"plain",
        "b/c/e": b"",
    }
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set(
        "fs.viewfs.mounttable.exports.link./all",
        f"file://{write_file_tree(tmp_path, files)}",
    )
    result = read_blocks(spark, "viewfs://exports/all")
    actual_files = dict.fromkeys(files, b"")
    for block in (
        result.blocks.join(result.files, "file_id")
        .orderBy("split", "block_no")
        .collect()
    ):
        actual_files[block.path.removeprefix("viewfs://exports/all/")] += block.content
    assert actual_files == files


def test_detects_compression_from_file_content(spark, tmp_path, output, stored):
    def encode_record(timestamp, **extra_fields):
        return lines({"timeStamp": timestamp, **extra_fields}).encode()

    valid_gzip = gzip.compress(encode_record(8) * 9000)
    files = {
        "a.jsonl.gz": gzip.compress(
            encode_record(1, position="mine", note={"kept": [1]})
        ),
        "b.jsonl.gz": encode_record(2),
        "c.json": lzma.compress(b'[{"timeStamp": 3},\n{"timeStamp": 4}]'),
        "d.jsonl.gz": bz2.compress(encode_record(5)[:7])
        + bz2.compress(encode_record(5)[7:]),
        "e.jsonl.gz": valid_gzip[:-9],
        "f.jsonl.gz": valid_gzip[:-6] + b"broken",
        "g.jsonl.bz2": bz2.compress(encode_record(8)) + b"more",
        "h.jsonl.xz": lzma.compress(encode_record(8) + b"BZh is no record"),
        "notes.gz": valid_gzip,
    }
    input_dir = write_file_tree(tmp_path / "tree" / "run_id=7", files)
    cli.main(["unpack", input_dir, "--output", output])
    assert stored(
        "unpacked", "position", "_source.compression", "_source.displaced"
    ) == [
        (1, "gzip", '{"position":"mine"}'),
        (2, "none", None),
        (3, "xz", None),
        (4, "xz", None),
        (5, "bzip2", None),
    ]
    assert stored("skipped_files", "file_name", "reason") == [
        ("e.jsonl.gz", "cut_short"),
        ("f.jsonl.gz", "corrupt"),
        ("g.jsonl.bz2", "corrupt"),
        ("h.jsonl.xz", "not_json_objects"),
    ]
    snapshot = collect_sorted_rows(
        convert(f"{output}/unpacked", output), "run_id", "epoch_s", "record"
    )
    assert [row[:2] for row in snapshot] == [
        (7, timestamp) for timestamp in range(1, 6)
    ]
    assert json.loads(snapshot[0][2])["note"] == {"kept": [1]}

    lines_df = exports.load_lines(f"{input_dir}/[abe].*", output, ["time_stamp"])
    assert collect_sorted_rows(lines_df, "time_stamp") == [("1",), ("2",), (None,)]
    assert stored("rejected_lines", "line") == [("<damaged file: cut_short>",)]
    with pytest.raises(ValueError, match="holds input"):
        unpack_exports(spark, input_dir, input_dir)


def test_import_array_writes_single_file_in_source_order(spark, tmp_path, many_tasks):
    records = make_edge_case_records(300)
    target = tmp_path / "out" / "all.jsonl"
    verbatim_record = f'{{"big": {"9" * 78}, "small": 1.50e+18}}'
    dumps = {
        "dump": f"{json.dumps(records, indent=1)[:-1]}, {verbatim_record}]",
        "cut": '[{"a": 1}, {"a"',
    }
    write_file_tree(tmp_path, dumps | {"out/all.jsonl": "earlier\n"})

    assert import_array(spark, str(tmp_path / "dump"), str(target)) == str(target)
    *written_lines, last_line = target.read_text().splitlines()
    assert (list(map(json.loads, written_lines)), last_line) == (
        records,
        verbatim_record,
    )
    assert Path(f"{target}_replaced/all.jsonl").read_text() == "earlier\n"

    with pytest.raises(ValueError, match="item 2 is no whole object"):
        import_array(spark, str(tmp_path / "cut"), str(target))
    with pytest.raises(ValueError, match="holds input"):
        import_array(spark, str(target), str(target))
    assert target.read_text().splitlines() == [*written_lines, last_line]
    assert {path.name for path in target.parent.iterdir()} == {
        "all.jsonl",
        "all.jsonl_replaced",
    }


def test_output_without_extension_is_treated_as_directory(spark, tmp_path, output):
    write_file_tree(tmp_path, {"dump.json": gzip.compress(b"[]")})
    cli.main(["import-array", str(tmp_path / "dump.json"), "--output", output])
    assert [(file.name, file.read_text()) for file in Path(output).iterdir()] == [
        ("part-00000.jsonl", "")
    ]


def test_files_are_listed_and_split_on_executors(
    spark, tmp_path, many_tasks, monkeypatch
):
    monkeypatch.setattr(
        file_blocks, "scan_tree", lambda *_, **__: pytest.fail("The driver lists.")
    )
    escapes = b"a" + b'\\"' * 5000 + b"\\\\" * 5000
    files = {
        "a/x.json": b"\xef\xbb\xbf{}",
        "a/_y": b"hidden",
        "b/c/e": b"",
        "b/long": escapes,
    }
    input_dir = write_file_tree(tmp_path, files | {"a/z.json._COPYING_": b"unfinished"})
    result = read_blocks(spark, input_dir)
    assert collect_sorted_rows(
        file_blocks.list_files(spark, input_dir)
    ) == collect_sorted_rows(result.files.drop("damage"))
    blocks = (
        result.blocks.join(result.files, "file_id")
        .orderBy("split", "block_no")
        .collect()
    )
    actual_files = dict.fromkeys(files, b"")
    for block in blocks:
        actual_files[block.path.partition(f"{input_dir}/")[2]] += block.content
        assert not block.content.replace(b"\\\\", b"").endswith(b"\\")
    assert actual_files == files and len({block.split for block in blocks}) == 5


def test_import_array_limits_write_amplification(spark, tmp_path, output):
    def get_bytes_written():
        fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(
            stats.getBytesWritten() for stats in fs_stats if stats.getScheme() == "file"
        )

    rng = random.Random(0)
    null_fields = dict.fromkeys(("token_contract", "token_symbol", "call_data"))
    records = [
        {"tx_hash": rng.randbytes(16).hex(), **null_fields} for _ in range(10_000)
    ]
    write_file_tree(tmp_path, {"dump": json.dumps(records)})
    bytes_before = get_bytes_written()
    result = Path(import_array(spark, str(tmp_path / "dump"), output)).read_text()
    assert list(map(json.loads, result.splitlines())) == records
    assert get_bytes_written() - bytes_before < 2.4 * len(result)
