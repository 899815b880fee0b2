import random

import pytest

from ledgerloom.llm.token_counts import count_tokens
from ledgerloom.llm.vocabulary import load_tokenizer
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import documents, make_edge_case_texts

TEXT_FRAGMENTS = [
    *"a1!'s \n\t\x1c\x85\u00a0é中😀",
    "<|endoftext|>",
    "'ll",
    "  ",
    "word",
    "\U00010d4a",
]


def hard_texts():
    """Return rows with special tokens, whitespace runs and Unicode-version-dependent code points."""
    rng = random.Random(7)
    code_points = [*range(0xD800), *range(0xE000, 0x33000)]
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=30)) for _ in range(200)]
    texts += ["a".join(map(chr, rng.sample(code_points, 5))) + "'s" for _ in range(300)]
    return [*enumerate(texts), (0, "x" * 5000)]


@pytest.mark.parametrize(
    ("file", "max_common"),
    [
        ("byte_bpe_50k.json", 0),
        ("byte_bpe_50k.json", 500),
        ("word_bpe_49k.json", 100_000),
    ],
)
def test_counts_match_tokenizer_on_edge_cases(spark, as_if_large, file, max_common):
    tokenizer = load_tokenizer(file)
    rows = make_edge_case_texts() + hard_texts()
    counts_df = count_tokens(
        documents(spark, rows, clashing=True), tokenizer, max_common
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(tokenizer.encode(text, add_special_tokens=False)),
        )
        for doc_id, text in ((doc_id, text or "") for doc_id, text in rows)
    ]
    assert_same_rows(collect_sorted_rows(counts_df), expected)


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert count_tokens(documents(spark, []), tokenizer).collect() == []
