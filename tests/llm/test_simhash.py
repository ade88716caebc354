from __future__ import annotations

import random
import re
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash

from basketweave.llm import queries
from basketweave.llm.simhash import find_similar_fingerprints
from tests.helpers import collect_rows

REPORT = queries.simhash_dedup


@pytest.mark.parametrize(
    ("max_distance", "segment_bits"), [(0, 2), (1, 2), (2, 2), (2, 8), (3, 4), (4, 16)]
)
def test_similarity_join_finds_exactly_the_pairs_within_hamming_distance(
    spark, max_distance, segment_bits
):
    rng = random.Random(max_distance)
    fingerprints = {0, 2**64 - 1, 2**63, 2**62, rng.getrandbits(64)}
    for _ in range(300):
        fingerprints.add(
            rng.choice(sorted(fingerprints))
            ^ 1 << rng.choice([0, 1, 2, 3, 8, 31, 32, 61, 62, 63])
        )
    signed = sorted(value - (value >> 63 << 64) for value in fingerprints)
    expected = [
        (a, b)
        for a, b in combinations(signed, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    actual = find_similar_fingerprints(
        spark.createDataFrame(pa.table({"fingerprint": signed})),
        max_distance,
        segment_bits,
    )
    assert collect_rows(actual) == expected
