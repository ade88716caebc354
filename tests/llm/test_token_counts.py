from __future__ import annotations

import os

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from basketweave.llm import queries
from basketweave.llm.token_counts import TokenizerFile, load_counter

REPORT = queries.token_counts
BLANK_CHARS = " \n\t\r\x1c\x85\xa0᠎ ​﻿"
FRAGMENTS = [*BLANK_CHARS, *".,'́éZa1😀", "  ", "'s", "'ll", "the", "<|endoftext|>"]


def reference_token_counter(file_name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file_name)
    if file_name.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_chunked_token_count_matches_full_text_encoding():
    file = TokenizerFile(queries.TOKENIZER_FILE_NAME)
    count_chunked = load_counter(file.library, file.definition)
    count_reference = reference_token_counter(queries.TOKENIZER_FILE_NAME)

    @settings(database=None, deadline=None, max_examples=2000)
    @given(
        st.lists(
            st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=12
        ).map("".join)
    )
    def assert_counts_match(text):
        assert count_chunked(text) == count_reference(text)

    assert_counts_match()


def test_rejects_unsupported_tokenizer_formats():
    with pytest.raises(ValueError, match="is not a"):
        TokenizerFile("byte_bpe_50k.tiktoken")
