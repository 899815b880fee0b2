import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import AddedToken

from ledgerloom.llm.pre_tokens import encode_pre_tokens, pre_tokenize, token_ids
from ledgerloom.llm.queries import TOKENIZER_FILE
from ledgerloom.llm.vocabulary import decoder, load_tokenizer

WHITESPACE_CHARS = " \n\t\r\x1c\x85\u00a0\u2003\u3000"
TEXT_FRAGMENTS = [
    *WHITESPACE_CHARS,
    *"aZ1!.'s éж×中😀<|>",
    "<|endoftext|>",
    "'ll",
    " word",
    "\U00010d4a",
]
TEXTS = st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text())


def reference_encode(tokenizer, texts):
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def assert_splitting_preserves_tokens(tokenizer, texts):
    expected = reference_encode(tokenizer, texts)
    column = pa.array(["", *texts])[1:]
    assert token_ids(tokenizer, column).to_arrow().to_pylist() == expected
    vocabulary, codes = pre_tokenize(tokenizer, column)
    actual = (
        codes.expanded(encode_pre_tokens(tokenizer, vocabulary)).to_arrow().to_pylist()
    )
    assert actual == expected


@settings(deadline=None, max_examples=500)
@given(TEXTS)
def test_pre_tokenization_preserves_token_ids(tokenizer, texts):
    assert_splitting_preserves_tokens(tokenizer, texts)


def test_pre_tokenization_is_independent_of_following_rows(tokenizer):
    vocabulary, codes = pre_tokenize(tokenizer, pa.array(["a  ", "", "b", "a  "]))
    assert vocabulary.take(codes.values).to_pylist() == ["a", "  ", "b", "a", "  "]


@pytest.mark.parametrize("special", ["<a b>", "or", "d.", " "])
def test_pre_tokenization_does_not_split_special_tokens(special):
    tokenizer = load_tokenizer(TOKENIZER_FILE)
    tokenizer.add_special_tokens([AddedToken(special)])
    assert_splitting_preserves_tokens(tokenizer, ["a word.  <a b> or<a b>", " word"])


@settings(deadline=None, max_examples=20)
@given(TEXTS)
def test_lookup_table_decoding_round_trips_texts(tokenizer, texts):
    texts = [text.replace("<|endoftext|>", "|") for text in texts]
    assert (
        decoder(tokenizer)(token_ids(tokenizer, pa.array(texts, pa.string()))) == texts
    )
