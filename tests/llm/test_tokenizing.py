from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tacklewise.llm import tokenizing
from tacklewise.llm.queries import FILE_TOKENIZER, PACKING_TOKENIZER
from tacklewise.llm.tokenizing import Encoder, resolve_tokenizer_path
from tests.llm.made_up import generate_text

# Whitespace variants, and characters that Unicode normalization expands, composes or reorders.
WHITESPACE = [*" \n\t\x1c\x85\xa0\u2003\u3000\ufeff", " ", "  "]
NORMALIZATION_SENSITIVE_CHARS = "\u0301\u0323\u0344\u0958\u1100\u1161\u212b\ufb2cİΣ"
TEXT_FRAGMENTS = [
    *WHITESPACE,
    *NORMALIZATION_SENSITIVE_CHARS,
    *"aZ7'.,!$\x7f日🙂",
    " a",
    "'s",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join),
    min_size=1,
)


@cache
def encoder_of(name: str) -> Encoder:
    return Encoder(Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8"))


def assert_matches_whole_text_encoding(encoder: Encoder, texts: list[str]) -> None:
    token_ids, offsets = encoder.encode(pa.array(texts), 2)
    expected = [
        [*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for text in texts
    ]
    assert [
        segment.tolist() for segment in np.split(token_ids, offsets[1:-1])
    ] == expected


@pytest.mark.parametrize("name", [FILE_TOKENIZER, PACKING_TOKENIZER])
@given(TEXTS)
@settings(deadline=None, max_examples=300)
def test_chunked_encoding_matches_whole_text_encoding(name, texts):
    assert_matches_whole_text_encoding(encoder_of(name), texts)


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 60_000)
    encoder = Encoder(encoder_of(FILE_TOKENIZER).tokenizer.to_str())
    for seed in range(3):
        assert_matches_whole_text_encoding(encoder, [generate_text(seed, 3000), ""])


def test_falls_back_to_whole_text_when_chunking_is_unsupported():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(FILE_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert_matches_whole_text_encoding(
        Encoder(tokenizer.to_str()), ["Well, that. Is it!", "", "more"]
    )
