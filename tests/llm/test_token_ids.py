"""Token ids against another library's, with the same vocabulary; all texts are made up here."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from vacancyscope.llm import token_ids


@pytest.fixture(scope="module")
def encoders():
    folder = os.environ["TOKENIZER_DIR"]
    other = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    other.encode_special_tokens = True
    return token_ids.TextEncoder(token_ids.read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken"))), other


@settings(max_examples=500, deadline=None)
@given(st.one_of(st.text(max_size=60), st.text(st.sampled_from(list("aab  \n\t'sé中.1\u2003\x1c\x85")), max_size=60)))
def test_ids_equal_another_librarys(encoders, text):
    assert encoders[0].encode(text).tolist() == encoders[1].encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("run", [" " * 999, " " * 1000, " " * 1001, " " * 5000, "\n" * 3000, " \n" * 1500, "\u3000" * 1200 + "\t", "\x1c" * 1500])
@pytest.mark.parametrize("before, after", [("", ""), ("word", ""), ("", "word"), ("a ", ", b"), ("<|endoftext|>", "\x1cb")])
def test_long_white_space(encoders, monkeypatch, run, before, after):
    monkeypatch.setattr(token_ids, "_SHORT", 900)
    text = before + run + after
    assert encoders[0].encode(text).tolist() == encoders[1].encode(text, add_special_tokens=False).ids


def test_a_million_spaces(encoders):
    text = "a" + " " * 1_000_000 + "b"
    assert encoders[0].encode(text).tolist() == encoders[1].encode(text, add_special_tokens=False).ids
