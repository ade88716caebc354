from __future__ import annotations

import re
from collections import Counter
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from basketweave.llm import queries
from basketweave.llm.quality_rules import lcp_array, suffix_array

REPORT = queries.quality_rules


def repeated_ngram_positions(tokens, ngram_size):
    ngrams = [
        tuple(tokens[start : start + ngram_size])
        for start in range(len(tokens) - ngram_size + 1)
    ]
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(ngram_size)
    }


def numbers(start, count):
    return " ".join(f"w{n:04d}" for n in range(start, start + count))


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_and_lcp_arrays_match_brute_force(symbols):
    symbols = [*symbols, -1]
    expected_order = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    expected_lcp = [
        0,
        *(
            len(commonprefix([symbols[a:], symbols[b:]]))
            for a, b in zip(expected_order, expected_order[1:])
        ),
    ]
    order = suffix_array(np.array(symbols))
    assert (order.tolist(), lcp_array(np.array(symbols), order).tolist()) == (
        expected_order,
        expected_lcp,
    )
