"""Generate small input tables with a high density of edge cases.

All data is synthetic, including the corrupted text and console logs. Values are drawn from small
pools to produce duplicate keys, tied timestamps and skew toward one hot key in each table.
"""

import json
import random

from tests.brute_force.basics import ZERO_ADDRESS, cid_of
from tests.brute_force.sends import TRANSFER_TOPIC
from tests.helpers import address, build_arrow_table, at, tx_hash, write_table

SECONDS_PER_DAY = 86_400
FEBRUARY_EPOCH_S = 1_738_368_000
FEEDS = ["txlist"] * 5 + [
    "txlistinternal",
    "tokentx",
    "tokentx",
    "tokennfttx",
    "tokennfttx",
]
EDGE_CASE_NUMBERS = [
    *(
        None,
        "",
        " ",
        "abc",
        "NaN",
        "Infinity",
        "1d",
        "1,000",
        "0x10",
        "1_0",
        "١٢",
        "12\n",
        "\t12",
    ),
    *("12.", ".5", "1e100", "1e", "--1", "0" * 101, " " * 99 + "12"),
    *(
        "0",
        "-0",
        "-0.9",
        "007",
        "+5",
        " 12 ",
        "12.7",
        "-12.7",
        "1e3",
        "1.50E+18",
        "123e-2",
        "5e-9",
    ),
    *(
        str(2**63 - 1),
        str(2**63),
        str(-(2**63)),
        "9223372036",
        "9223372037",
        "-9223372036",
    ),
    *(
        str(2**256 - 1),
        str(2**256 - 2),
        str(-(2**256)),
        "9" * 38,
        "9" * 39,
        "9" * 96 + "e99",
    ),
]
ROUNDING_EDGE_CASES = [
    *(
        "2500000000000",
        "3500000000000",
        "2500000000001",
        "-400000000000",
        "-1500000000000",
    ),
    *(
        "31250000000000000",
        "99999950000000000000",
        "99999999500000000000",
        "50000000000000",
    ),
    *(
        str(10**20),
        str(10**20 - 1),
        str(10**27),
        str(10**27 - 1),
        str(10**25),
        str(10**50),
    ),
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    'a"b\\c',
    "É\x1f\x7f\t 😀",
    "|x|",
    "true",
    "{}",
    "[1]",
    "0x",
    "x,y",
]
EDGE_CASE_JSON_VALUES = [
    "null",
    "true",
    "{}",
    '{"a":[1.0,"|"]}',
    "[]",
    "-0",
    "1.50e+18",
    "12.70",
    "9" * 60,
]
NON_OBJECT_JSON = ["null", "12", '"text"', "[]", '[{"a":1}]', "true", '"{}"']
MALFORMED_JSON = [
    *(
        '{"hash":"0x',
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":1},{"a":2}',
        "{'a':1}",
        '{"a":NaN}',
    ),
    *(
        '{"a":01}',
        '{"a":1,}',
        "{1:2}",
        '{"a":"\t"}',
        '{"a":"x\\1}',
        "<html>",
        "﻿{}",
        "\x0c",
    ),
]


class EdgeCaseTables:
    """Seeded test data generator. Each public method produces rows for the table of that name."""

    def __init__(self, seed):
        self._random = random.Random(seed)
        self._pick, self._between = self._random.choice, self._random.randint
        self._stored = self._objects()

    def _rarely(self, default, edge_cases, rate=0.15):
        return self._pick(edge_cases) if self._random.random() < rate else default

    def _skewed(self, cardinality):
        return self._rarely(self._between(1, cardinality), [1], 0.35)

    def _any_case(self, text):
        return self._rarely(text, ["0x" + text[2:].upper()], 0.3)

    def _address(self, cardinality):
        return self._any_case(address(0xABC00 + self._skewed(cardinality)))

    def _typed_address(self, cardinality):
        valid = self._address(cardinality)
        malformed = [
            valid + "\n",
            valid[2:],
            "0X" + valid[2:],
            valid[:-1] + "٣",
            valid[:-1] + "😀",
        ]
        return self._rarely(valid, [None, "", ZERO_ADDRESS, *malformed], 0.25)

    def _hash(self, cardinality):
        return self._any_case(tx_hash(0xFEE00 + self._skewed(cardinality)))

    def _moment(self):
        return at(
            self._between(0, 27) * SECONDS_PER_DAY
            + self._pick([0, 0.5, SECONDS_PER_DAY - 0.000001])
        )

    def _with_copies(self, rows):
        rows = rows + self._random.choices(rows, k=len(rows) // 8)
        return self._random.sample(rows, len(rows))

    def _object(self, fields, rate=0.15):
        """Build a JSON object string from serialized values, randomly dropping or replacing some."""
        mutated = {
            key: self._rarely(v, [None] * 6 + EDGE_CASE_JSON_VALUES, rate)
            for key, v in fields.items()
        }
        padding = self._pick(["", "", " "])
        return (
            "{"
            + f",{padding}".join(f'"{k}":{padding}{v}' for k, v in mutated.items() if v)
            + "}"
        )

    def _body(self, text, rate=0.1):
        return self._rarely(
            text, [None, "", text[:-1], *NON_OBJECT_JSON, *MALFORMED_JSON], rate
        )

    def _amount(self, edge_case_rate=0.2):
        amount = self._rarely(
            str(self._between(0, 9) * 10**17), ROUNDING_EDGE_CASES, 0.3
        )
        return self._rarely(amount, EDGE_CASE_NUMBERS, edge_case_rate)

    def _record(self, edge_case_rate):
        timestamp = FEBRUARY_EPOCH_S + self._between(0, 30)
        fields = {
            "blockNumber": self._rarely(self._between(0, 30), EDGE_CASE_NUMBERS),
            "timeStamp": self._rarely(
                self._pick([timestamp, str(timestamp)]), [0, *EDGE_CASE_NUMBERS]
            ),
            "timestamp": self._rarely(timestamp, EDGE_CASE_TEXTS),
            "hash": self._rarely(self._hash(50), EDGE_CASE_TEXTS),
            "transactionHash": self._hash(50),
            "from": self._rarely(self._address(60), EDGE_CASE_TEXTS),
            "to": self._rarely(self._address(60), EDGE_CASE_TEXTS),
            "value": self._amount(edge_case_rate),
            "tokenSymbol": self._pick(EDGE_CASE_TEXTS),
            "nonce": self._between(0, 9),
        }
        ascii_only = self._pick([True, False])
        return self._object(
            {k: json.dumps(v, ensure_ascii=ascii_only) for k, v in fields.items()}
        )

    def _uri(self):
        cid = self._pick(list(self._stored)[:-25])
        edge_cases = [
            "",
            "ipfs://",
            "ipfs://gone",
            f"IPFS://{cid}",
            f"ipfs://{cid} ",
            "https://x.example",
        ]
        return self._rarely(f"ipfs://{cid}", edge_cases, 0.3)

    def _objects(self):
        contents = [
            b"",
            b"\x89PNG\xff\n\r\n\x85\n",
            b"{}\n \n{}",
            "é".encode() * 500,
            b"x" * 501,
        ]
        content_by_cid = {cid_of(content): content for content in contents}
        content_by_cid |= {
            "Qmcopy": contents[2],
            cid_of(b"whole"): b"who",
            "Qmsurrogate": b"\xed\xa0\x80",
        }
        for _ in range(70):
            cids = [*list(content_by_cid)[:4], *list(content_by_cid)[-3:], "gone"]
            traits = [
                ("Transaction Count", self._pick([0, 1, 2, 2, "2", 2**63, -(2**63)]))
            ]
            traits += [
                ("Data CID", self._pick(cids)) for _ in range(self._between(1, 2))
            ]
            attributes = [
                self._object({"trait_type": f'"{k}"', "value": json.dumps(v)})
                for k, v in traits
            ]
            fields = {
                "name": '"n"',
                "description": '""',
                "image": f'"ipfs://{self._pick(cids)}"',
            }
            fields["attributes"] = (
                "[" + ",".join([self._pick(NON_OBJECT_JSON), *attributes]) + "]"
            )
            content = (self._body(self._object(fields, 0.05)) or "").encode()
            content_by_cid[cid_of(content)] = content
        return content_by_cid

    def chains(self):
        urls = {
            "explorer_url": "https://scan.example",
            "gateway_url": "https://gate.example",
        }
        return [
            {"chain_name": name, **urls} for name in ('Ma"in é', "Side %s", "Unused")
        ]

    def activity(self):
        for seq in self._random.sample(range(-50, 5000), 1500):
            is_hot_key = self._random.random() < 0.25
            account = self._address(1 if is_hot_key else 12)
            parties = [
                self._rarely(party, EDGE_CASE_TEXTS, 0.08)
                for party in (account, self._address(25))
            ]
            self._random.shuffle(parties)
            timestamp = (
                FEBRUARY_EPOCH_S
                + self._between(-4, 27) * SECONDS_PER_DAY
                + self._pick([0, 3600, SECONDS_PER_DAY - 1])
            )
            feed = self._rarely(self._pick(FEEDS), ["", "a/b=%", "é ~\x00"], 0.03)
            yield {
                "seq": seq,
                "fetched_at": self._moment(),
                "chain_id": 1 if is_hot_key else self._pick([1, 1, 2, 9]),
                "account": self._rarely(account, ["", "NoAddress"], 0.02),
                "feed": "txlist" if is_hot_key else feed,
                "block_number": self._rarely(
                    str(self._between(0, 40)), EDGE_CASE_NUMBERS
                ),
                "time_stamp": self._rarely(str(timestamp), EDGE_CASE_NUMBERS),
                "tx_hash": self._rarely(self._hash(900), EDGE_CASE_TEXTS, 0.05),
                "entry_no": self._rarely(None, ["0", "00", "", "2", "10", "1e1"], 0.4),
                "from_address": parties[0],
                "to_address": parties[1],
                "value_raw": self._amount(),
                "gas": self._rarely("21000", EDGE_CASE_NUMBERS),
                "gas_price": self._rarely(
                    str(self._between(0, 9)), ["9" * 15] * 20 + EDGE_CASE_NUMBERS
                ),
                "gas_used": self._rarely("21000", ["9" * 10] * 20 + EDGE_CASE_NUMBERS),
                "nonce": self._rarely(
                    str(self._between(0, 300)), ["9" * 18, *EDGE_CASE_NUMBERS]
                ),
                "call_data": self._rarely(
                    self._pick(["0x", "0x12345678ab"]), EDGE_CASE_TEXTS
                ),
                "is_error": self._rarely("0", ["1", "1", None, " 1", ""], 0.3),
                "token_contract": self._rarely(self._address(6), EDGE_CASE_TEXTS),
                "token_id": self._rarely(
                    str(self._between(0, 15)), EDGE_CASE_NUMBERS, 0.3
                ),
                "token_symbol": self._pick(EDGE_CASE_TEXTS),
            }

    def runs(self):
        for _ in range(150):
            start = self._rarely(self._between(0, 60), [-(2**63), -1, 2**63 - 1], 0.06)
            end = min(start + self._between(0, 3), 2**63 - 1)
            yield {
                "started_at": self._moment(),
                "chain_id": self._pick([1, 1, 1, 2, 9]),
                "account": self._typed_address(14),
                "feed": self._pick(FEEDS),
                "start_block": start,
                "end_block": self._rarely(end, [0, 17, 99_999_999, 2**63 - 1]),
                "page_size": self._rarely(3, [0, 1, 4]),
                "max_pages": self._rarely(5, [0, 1, 2, 2**31 - 1], 0.3),
                "contract": self._rarely(self._typed_address(8), [None, ""], 0.4),
                "recipient": self._typed_address(9),
                "token_uri": self._rarely(None, [self._uri()], 0.3),
                "balance_wei": self._pick([None, "", "0", "00", "5"]),
                "check_token": self._rarely(
                    self._pick([None, "", "0", "3", "011"]), EDGE_CASE_NUMBERS
                ),
            }

    def api_pages(self):
        rows = []
        for run_id, page_no in (
            (run_id, page) for run_id in range(155) for page in range(7)
        ):
            n_attempts = self._rarely(1, [0, 2, 3, 7, 8, 9])
            for index, attempt in enumerate(
                sorted(self._random.sample(range(1, 12), n_attempts))
            ):
                n_records = self._rarely(3, [0, 1, 2, 4] * 6 + [210], 0.25)
                records = [
                    self._rarely(self._record(0.2), NON_OBJECT_JSON, 0.05)
                    for _ in range(n_records)
                ]
                result = self._rarely(
                    f"[{','.join(records)}]", ['"[1]"', '""', "[ ]"], 0.05
                )
                is_last_attempt = index == n_attempts - 1
                status = self._rarely(
                    200 if is_last_attempt else 503, [None, 200, 204, 429, 501], 0.05
                )
                body = self._body(self._object({"result": result}, 0.05), 0.03)
                key = {"run_id": run_id, "page_no": page_no, "attempt": attempt}
                rows.append(
                    {
                        **key,
                        "fetched_at": self._moment(),
                        "http_status": status,
                        "body": body,
                    }
                )
        return self._with_copies(rows)

    def _file_content(self, is_clean):
        n_records = self._rarely(self._between(0, 8), [230], 0.03)
        lines = [self._record(0 if is_clean else 0.1) for _ in range(n_records)]
        if not is_clean:
            lines = [
                self._rarely(line, NON_OBJECT_JSON + MALFORMED_JSON, 0.3)
                for line in lines
            ]
        if self._random.random() < 0.2:
            return (
                "[" + self._pick([",", ",\n"]).join(lines) + self._pick(["]", "\n]\n"])
            )
        line_ending = self._pick(["\n", "\n", "\r\n", "\n \t\r\n"])
        return line_ending.join(lines) + self._pick(["", line_ending])

    def export_files(self):
        names = [
            "part-0",
            "part-1.jsonl",
            "a.json",
            "Z.jsonl",
            "é.jsonl",
            "b.json.gz",
            "PART-0",
        ]
        for run_id in range(20, 160):
            is_clean = self._random.random() < 0.6
            for name in self._random.sample(names, self._between(0, 4)):
                file = {
                    "run_id": run_id,
                    "file_name": name,
                    "written_at": self._moment(),
                }
                yield {**file, "content": self._file_content(is_clean)}

    def chart_images(self):
        for run_id in self._random.sample(range(165), 100):
            yield {
                "run_id": run_id,
                "content": self._pick([b"", b"blank", bytes([run_id, 255])]),
            }

    def upload_replies(self):
        rows = []
        for run_id in range(10, 160):
            for kind in self._random.sample(["image", "data", "metadata", "Image"], 3):
                for attempt in self._random.sample(range(1, 7), self._between(1, 4)):
                    cid_json = json.dumps(
                        self._rarely(f"Qm{run_id}{kind}{attempt}", EDGE_CASE_TEXTS)
                    )
                    fields = dict.fromkeys(["IpfsHash", "cid", "Hash"], cid_json)
                    fields["value"] = self._object({"cid": '"QmNested"'})
                    key = {"run_id": run_id, "artifact_kind": kind, "attempt": attempt}
                    response = {
                        "provider": self._pick(
                            ["pinner", "pinner", "bucket", "node", "Pinner"]
                        ),
                        "replied_at": self._moment(),
                        "http_status": self._rarely(
                            200, [None, 299, 300, 401, 429, 599, 600], 0.4
                        ),
                        "body": self._body(self._object(fields)),
                    }
                    rows.append(key | response)
        return self._with_copies(rows)

    def pins(self):
        return [
            {"cid": cid, "content": content} for cid, content in self._stored.items()
        ]

    def _send_moment(self):
        return at(
            self._pick([0, SECONDS_PER_DAY - 60])
            + self._pick([0, 0.0015, 60, 60.000001, 180, 181, 240])
        )

    def submissions(self):
        errors = ["Insufficient FUNDS", "nonce too low", "intrinsic gas", "gas too low"]
        errors += ["İntrinsic gas", "gas too low: insufficient funds"]
        errors += [
            'execution reverted:  no\r"x',
            "Execution Reverted: x",
            "execution reverted: ",
        ]
        for _ in range(400):
            log_lines = [
                self._hash(40) + self._pick(["", "f"]),
                self._address(8),
                "waiting",
            ]
            log_lines = [self._rarely(line, errors, 0.1) for line in log_lines]
            yield {
                "run_id": self._between(1, 155),
                "send_kind": self._pick(["deploy", "deploy", "mint", "mint", "Deploy"]),
                "sent_at": self._send_moment(),
                "contract": self._typed_address(8),
                "token_uri": self._rarely(self._uri(), [None]),
                "send_log": self._rarely(
                    "\n".join(log_lines), [None, "", log_lines[0], log_lines[0][:-2]]
                ),
                "supply_before": self._pick([None, 0, 3, -2]),
                "supply_after": self._pick([None, 0, 3, 4, -1]),
            }

    def _quantity(self):
        edge_cases = [
            "0x",
            "0X1",
            "0x1z",
            "12",
            "0x1\n",
            "0x" + "0" * 70 + "Ff",
            "",
            "0x0",
        ]
        edge_cases += [hex(2**63 - 1)] * 4 + [
            hex(2**63),
            hex(2**120 - 1),
            hex(2**120),
            hex(10**18 - 1),
        ]
        return json.dumps(self._rarely(hex(self._between(0, 12)), edge_cases, 0.3))

    def _log(self):
        sender = self._rarely(tx_hash(0), [tx_hash(7), "0xAB"])
        topics = [self._rarely(TRANSFER_TOPIC, [TRANSFER_TOPIC.upper(), None]), sender]
        topics.append("0x" + "0" * 24 + self._address(3)[2:])
        topics = [*map(json.dumps, topics), self._rarely(self._quantity(), ["5"], 0.05)]
        topics_json = "[" + ",".join(topics[: self._rarely(4, [0, 1, 3], 0.2)]) + "]"
        return self._object(
            {"address": json.dumps(self._address(6)), "topics": topics_json}, 0.08
        )

    def receipts(self):
        rows = []
        for poll_id in range(400):
            logs = [
                self._rarely(self._log(), NON_OBJECT_JSON)
                for _ in range(self._between(0, 3))
            ]
            fields = {
                key: self._quantity()
                for key in ("blockNumber", "gasUsed", "effectiveGasPrice")
            }
            fields["status"] = self._rarely(
                '"0x1"', ['"0x0"', '"0x0"', '"0x00"', "0"], 0.3
            )
            fields["contractAddress"] = json.dumps(
                self._rarely(self._address(8), [None, ""], 0.5)
            )
            fields["logs"] = f"[{','.join(logs)}]"
            top_level_fields = self._random.sample(
                list(fields.items()), self._pick([0, 0, 2])
            )
            envelope = self._object(
                {**dict(top_level_fields), "result": self._object(fields)}
            )
            poll = {
                "poll_id": poll_id,
                "tx_hash": self._hash(45),
                "seen_at": self._send_moment(),
            }
            rows.append(
                {
                    **poll,
                    "body": self._body(self._pick([envelope, self._object(fields)])),
                }
            )
        return self._with_copies(rows)

    def rpc_replies(self):
        methods = [
            "eth_blockNumber",
            "eth_getBalance",
            "eth_getCode",
            "eth_call",
            "other",
        ]
        rows = []
        for call_id in range(400):
            error = self._rarely(
                "null", [self._object({"message": '"busy"'}), '"busy"', "false"]
            )
            response = {
                "call_id": call_id,
                "called_at": self._moment(),
                "rpc_method": self._pick(methods),
                "address": self._rarely(self._address(7), [None, ""]),
                "http_status": self._rarely(200, [None, 201, 429, 500]),
                "body": self._body(
                    self._object({"result": self._quantity(), "error": error})
                ),
            }
            rows.append(response)
        return self._with_copies(rows)

    def mint_log(self):
        rows = []
        for mint_seq in self._random.sample(range(-(2**40), 2**40), 200):
            mint = {
                "mint_seq": mint_seq,
                "logged_at": self._moment(),
                "tx_hash": self._hash(10),
                "contract": self._rarely(self._address(5), ["", "NoAddress"], 0.03),
                "recipient": self._rarely(
                    self._address(4), [ZERO_ADDRESS, ZERO_ADDRESS, ""]
                ),
                "token_uri": self._uri(),
            }
            rows.append(mint)
        return self._with_copies(rows)


def write_edge_case_tables(output_dir, table_names, seed):
    """Write each table as three files so that co-locating a key's rows requires a shuffle."""
    generator = EdgeCaseTables(seed)
    for name in table_names:
        rows = build_arrow_table(name, getattr(generator, name)()).to_pylist()
        for part in range(3):
            write_table(
                output_dir / f"{name}.parquet" / f"{part}.parquet", name, rows[part::3]
            )
