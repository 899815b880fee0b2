"""Batch pre-tokenization: split texts at token boundaries so repeated parts are encoded once."""

from collections.abc import Iterator
from itertools import batched, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ledgerloom.llm.batches import Ragged, contiguous, strings
from ledgerloom.llm.vocabulary import (
    get_added_tokens,
    to_byte_level_strings,
    encode_texts,
)

# The pattern that byte-level tokenizers use to split text before applying BPE merges.
_BYTE_LEVEL_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Latin and Cyrillic words, which are one pre-token in every version of Unicode.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-џ]+$"
# UTF-8 lead bytes of all characters that any version of Unicode classifies as whitespace.
_WHITESPACE_LEAD_BYTES = b"\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3\xef"
_WORD_FRAGMENT_PATTERN = regex.compile(r" ?\p{L}*")
_ENCODE_BATCH_SIZE = 2_000


class Parts(NamedTuple):
    """Dictionary-encoded texts: each row of ``codes`` indexes a ``vocabulary`` of distinct parts."""

    vocabulary: pa.Array
    codes: Ragged

    @classmethod
    def of(cls, parts: pa.Array, parts_per_text: np.ndarray) -> "Parts":
        encoded = parts.dictionary_encode()
        return cls(
            encoded.dictionary, Ragged(encoded.indices.to_numpy(), parts_per_text)
        )


def token_ids(tokenizer: Tokenizer, texts: pa.Array) -> Ragged:
    """Encode each text as token ids, without adding special tokens."""
    if not _can_be_chunked(tokenizer):
        return _encode_texts(tokenizer, texts)
    vocabulary, codes = pre_tokenize(tokenizer, texts)
    return codes.expanded(encode_pre_tokens(tokenizer, vocabulary))


def encode_pre_tokens(tokenizer: Tokenizer, pre_tokens: pa.Array) -> Ragged:
    """Encode each pre-token as token ids. Byte-level pre-tokens are merged without re-splitting."""
    if not _is_byte_level(tokenizer):
        return _encode_texts(tokenizer, pre_tokens)
    added_token_ids = {
        token: [tokenizer.token_to_id(token)] for token in get_added_tokens(tokenizer)
    }
    tokenize = tokenizer.model.tokenize
    pairs = zip(strings(pre_tokens), to_byte_level_strings(pre_tokens), strict=True)
    return Ragged.from_lists(
        [
            added_token_ids.get(raw) or [token.id for token in tokenize(byte_level)]
            for raw, byte_level in pairs
        ]
    )


def pre_tokenize(tokenizer: Tokenizer, texts: pa.Array) -> Parts:
    """Split each text into pre-tokens, keeping each added token as a single pre-token."""
    chunks = _split_into_chunks(tokenizer, texts)
    is_word = np.asarray(
        pc.match_substring_regex(chunks.vocabulary, _PLAIN_WORD_PATTERN)
    )
    is_pre_token = is_word & _can_be_chunked(tokenizer)
    splits = list(
        _iter_pre_tokens(tokenizer, strings(chunks.vocabulary.filter(~is_pre_token)))
    )
    flat_splits = pa.array(chain.from_iterable(splits), pa.string())

    chunk_indices = np.repeat(
        np.flatnonzero(~is_pre_token), [len(split) for split in splits]
    )
    chunk_indices = np.concatenate([np.flatnonzero(is_pre_token), chunk_indices])
    encoded = pa.concat_arrays(
        [chunks.vocabulary.filter(is_pre_token), flat_splits]
    ).dictionary_encode()
    codes_by_chunk = Ragged.from_rows(
        encoded.indices.to_numpy(), chunk_indices, len(is_pre_token)
    )
    return Parts(encoded.dictionary, chunks.codes.expanded(codes_by_chunk))


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> Ragged:
    batches = batched(strings(texts), _ENCODE_BATCH_SIZE)
    return Ragged.from_lists(
        [
            encoding.ids
            for batch in batches
            for encoding in encode_texts(tokenizer, list(batch))
        ]
    )


def _is_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    uses_pattern = isinstance(pre_tokenizer, ByteLevel) and pre_tokenizer.use_regex
    return (
        uses_pattern
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
    )


def _can_be_chunked(tokenizer: Tokenizer) -> bool:
    """Check whether the tokenizer is byte-level and its input is safe to split into chunks.

    Chunking is unsafe if an added token depends on its context or can occur inside a word.
    """
    return _is_byte_level(tokenizer) and not any(
        token.lstrip
        or token.rstrip
        or token.single_word
        or _WORD_FRAGMENT_PATTERN.fullmatch(token.content)
        for token in tokenizer.get_added_tokens_decoder().values()
    )


def _split_into_chunks(tokenizer: Tokenizer, texts: pa.Array) -> Parts:
    """Split texts where two adjacent bytes guarantee a pre-token boundary in any context.

    Boundaries fall before a word's leading space, and between an ASCII letter or digit and a
    following non-alphanumeric ASCII byte. Added tokens are never split. Texts are left whole if
    the tokenizer does not support chunking.
    """
    texts = contiguous(texts).cast(pa.string())
    if not _can_be_chunked(tokenizer):
        return Parts.of(texts, np.ones(len(texts), np.int64))
    added_token_bytes = "".join(get_added_tokens(tokenizer)).encode()
    byte_values = np.arange(256)
    is_unreserved = ~np.isin(byte_values, list(added_token_bytes))
    is_alphanumeric = np.array([bytes([byte]).isalnum() for byte in byte_values])
    begins_word = (
        is_unreserved
        & ~np.isin(byte_values, list(_WHITESPACE_LEAD_BYTES))
        & is_unreserved[ord(" ")]
    )
    ends_word = is_unreserved & ~is_alphanumeric & (byte_values < 128)

    text_bytes = Ragged.from_strings(texts)
    is_boundary = np.zeros(len(text_bytes.values) + 1, bool)
    is_boundary[:-2] = (text_bytes.values[:-1] == ord(" ")) & begins_word[
        text_bytes.values[1:]
    ]
    is_boundary[text_bytes.offsets - 1] = (
        False  # A trailing space is not part of the next text.
    )
    is_boundary[1:-1] |= (
        is_alphanumeric[text_bytes.values[:-1]] & ends_word[text_bytes.values[1:]]
    )
    is_boundary[text_bytes.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = Ragged(text_bytes.values, np.diff(boundaries)).to_strings()
    return Parts.of(chunks, np.diff(np.searchsorted(boundaries, text_bytes.offsets)))


def _iter_pre_tokens(tokenizer: Tokenizer, texts: list[str]) -> Iterator[list[str]]:
    """Yield the list of pre-tokens for each text.

    The regex is several times faster than the tokenizer's own pre-tokenizer, but may use a
    different Unicode version. It is only applied to texts where both treat every character alike.
    """
    is_byte_level = _is_byte_level(tokenizer)
    added_token_pattern = regex.compile(
        r"(\L<strings>)", strings=get_added_tokens(tokenizer)
    )
    safe_chars = set(map(chr, range(128)))
    unsafe_chars = set()

    def can_use_regex(text: str) -> bool:
        chars_to_check = set() if text.isascii() else set(text) - safe_chars
        for char in chars_to_check - unsafe_chars:
            probe = f"a{char}1{char}!{char}\n{char} "
            splits_match = _BYTE_LEVEL_PATTERN.findall(probe) == _split_with_tokenizer(
                tokenizer, probe
            )
            (safe_chars if splits_match else unsafe_chars).add(char)
        return chars_to_check.isdisjoint(unsafe_chars)

    for text in texts:
        parts = (
            added_token_pattern.split(text)
            if added_token_pattern.named_lists["strings"]
            else [text]
        )
        pre_tokens = []
        for index, part in enumerate(parts):
            if index % 2:
                pre_tokens.append(part)
            elif is_byte_level and can_use_regex(part):
                pre_tokens += _BYTE_LEVEL_PATTERN.findall(part)
            else:
                pre_tokens += _split_with_tokenizer(tokenizer, part)
        yield pre_tokens


def _split_with_tokenizer(tokenizer: Tokenizer, text: str) -> list[str]:
    if tokenizer.normalizer is not None:
        text = tokenizer.normalizer.normalize_str(text)
    if tokenizer.pre_tokenizer is None:
        return [text]
    return [
        text[start:end]
        for _, (start, end) in tokenizer.pre_tokenizer.pre_tokenize_str(text)
    ]
