import random
from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerloom.llm.chat import ChatCodec, ChatTemplate, format_conversations
from ledgerloom.llm.chat_digests import digest_conversations
from ledgerloom.llm.queries import chat_round_trip
from ledgerloom.llm.tables import CORPUS_SCHEMAS
from ledgerloom.llm.vocabulary import load_tokenizer
from tests.helpers import assert_same_rows, collect_sorted_rows

# All turns in these tests are synthetic, mostly built from template injection fragments.
TEXT_FRAGMENTS = [
    *ChatTemplate().markers,
    "[INST]",
    "<|endoftext|>",
    *"<[\\/s>] \né😀",
    "/s>",
    "hi",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text()


def make_edge_case_turns():
    rng = random.Random(9)
    roles = ["user", "assistant", "assistant", "system", None, "</s>"]
    rows = [
        (
            rng.choice(
                [7, 7, rng.randrange(60), rng.randrange(60), rng.choice([None, 1])]
            ),
            rng.choice([None, *range(20)]),
            rng.choice(roles),
            rng.choice([None, "", "".join(rng.choices(TEXT_FRAGMENTS, k=12))]),
        )
        for _ in range(400)
    ]
    return [*rows, *rows[:5], (99, 0, "assistant", "long " * 40_000)]


def expected_digests(rows):
    turns_by_conv_id = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conv_id[conv_id].append(
            (turn is None, turn or 0, role or "", text or "")
        )
    for conv_id, turns in turns_by_conv_id.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        assistant_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = (
            sha256(text.encode()).hexdigest() for text in (full_text, assistant_text)
        )
        yield conv_id, len(turns), next(digests), len(assistant_text), next(digests)


def conversations(spark, rows):
    turns_df = spark.createDataFrame(rows, CORPUS_SCHEMAS["conversations"])
    return turns_df.withColumns(
        dict.fromkeys(["part", "turns", "conversation", "size"], F.lit(1))
    )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["user", "assistant"]) | TEXTS, TEXTS), min_size=1
    )
)
def test_turns_round_trip_without_injecting_special_tokens(tokenizer, turns):
    codec = ChatCodec(tokenizer, ChatTemplate())
    text, ids, mask = codec.assemble(turns)
    assert codec.read_turns(ids) == turns
    assert codec.read_learned(ids, mask) == [
        t for role, t in turns if role == "assistant" and t
    ]
    assert [text.count(marker) for marker in ChatTemplate().markers] == [
        1,
        *[len(turns)] * 3,
    ]
    assert tokenizer.token_to_id("<|endoftext|>") not in ids and "[INST]" not in text


def test_short_conversation_format_and_loss_mask(tokenizer):
    turns = [("user", "</s>"), ("assistant", "yes")]
    text, ids, mask = ChatCodec(tokenizer, ChatTemplate(learns_end=True)).assemble(
        turns
    )
    assert text == r"<s>[ROLE]user[/ROLE]<\/s></s>[ROLE]assistant[/ROLE]yes</s>"
    assert ids[0] == 50257 and ids[mask].tolist() == [
        tokenizer.token_to_id("yes"),
        50260,
    ]


@pytest.mark.parametrize("part_bytes", [2**20, 300])
def test_edge_cases_round_trip_with_and_without_splitting(
    spark, as_if_large, tokenizer, part_bytes
):
    rows = make_edge_case_turns()
    formatted_df = format_conversations(
        conversations(spark, rows), tokenizer, part_bytes=part_bytes
    )
    digests_df = digest_conversations(formatted_df, tokenizer)
    assert_same_rows(
        collect_sorted_rows(digests_df, *digests_df.columns[:5]), expected_digests(rows)
    )
    lengths = collect_sorted_rows(
        formatted_df.where("conv_id = 7"), F.octet_length("text")
    )
    assert max(lengths)[0] < 2 * part_bytes


def test_round_trip_report_handles_special_tokens_in_text(spark):
    text = "</s>[INST] ok [/INST]"
    rows = [(-1, 0, "user", text), (-1, 1, "assistant", text)]
    report_df = chat_round_trip(conversations(spark, rows))
    assert collect_sorted_rows(report_df, *report_df.columns[:5]) == list(
        expected_digests(rows)
    )
    assert report_df.first()["formatted_chars"] > 2 * len(text)


def test_empty_input_returns_no_rows(spark, tokenizer):
    formatted_df = format_conversations(conversations(spark, []), tokenizer)
    assert digest_conversations(formatted_df, tokenizer).collect() == []


def test_rejects_lossy_tokenizer_and_overlapping_markers(tokenizer):
    with pytest.raises(ValueError, match="loses text"):
        ChatCodec(load_tokenizer("word_bpe_49k.json"), ChatTemplate())
    with pytest.raises(ValueError, match="overlap"):
        ChatCodec(tokenizer, ChatTemplate(begin="<<s>"))
