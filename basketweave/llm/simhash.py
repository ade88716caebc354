"""Grouping near-duplicate documents by their SimHash fingerprints (Charikar, 2002).

A fingerprint is embedded as the bit counts of its segments. Flipping a bit moves one count by one, so the
Manhattan distance between two embeddings is a lower bound of the number of differing bits. A range join on the
grid of count vectors finds all embeddings within that bound, and the bits themselves then decide.

Only different fingerprints enter the join, so any number of copies costs one point, and each point has a bounded
number of links. No text is shuffled to find the groups.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    call_function,
    col,
    greatest,
    least,
    lit,
    min_by,
    posexplode,
    shiftleft,
    struct,
    to_json,
)

from basketweave.cluster import materialize
from basketweave.llm.batches import flatten_bytes, apply_text_udf, split_words
from basketweave.llm.columns import document_key, quoted
from basketweave.llm.joins import (
    likely_members,
    materialize_for_join,
    exclude_documents,
)
from basketweave.operators.graph import connected_components
from basketweave.operators.skew import lookup

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# Narrow segments keep cells sparse. Two unrelated fingerprints share a cell with a chance of 2^-45 for segments
# of 2 bits, 2^-30 for 4 bits and 2^-19 for 8 bits, so only the first suits billions of documents.
SEGMENT_BITS = 2
HASH_SEED = 42
BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    words, owners = split_words(pc.ascii_lower(texts))
    spaced, offsets = flatten_bytes(
        pc.binary_join_element_wise(words.cast(pa.binary()), b"", b" ")
    )
    edges = np.searchsorted(owners, np.arange(len(texts) + 1))
    firsts = np.arange(len(words))
    firsts = firsts[
        (firsts + shingle_words <= edges[owners + 1]) | (firsts == edges[owners])
    ]
    ends = offsets[np.minimum(firsts + shingle_words, edges[owners[firsts] + 1])] - 1
    shingles = map(
        spaced.tobytes().__getitem__, map(slice, offsets[firsts].data, ends.data)
    )
    return (
        np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(firsts)
        ),
        owners[firsts],
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    hashes, owners = _shingle_hashes(texts, shingle_words)
    votes = [
        np.bincount(owners * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    is_set = 2 * np.hstack(votes) > np.bincount(owners, minlength=len(texts))[:, None]
    return pa.array(np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel())


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """The 64 bits that are set in over half of the XXH64 hashes of the text's shingles, repeats included.

    A to Z are lower-cased. A text with fewer words than a shingle is one shingle; one without words gives zero.
    """
    return apply_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )


def _extract_segment(packed: str, shift: int | Column, width: int) -> Column:
    return call_function("shiftrightunsigned", col(packed), lit(shift)).bitwiseAND(
        2**width - 1
    )


def _segment_popcounts(column: str, width: int) -> list[Column]:
    """The number of set bits in each segment, from the lowest."""
    return [
        bit_count(_extract_segment(column, shift, width)).cast("long")
        for shift in range(0, 64, width)
    ]


def _expand_neighbor_cells(
    points: DataFrame, n_steps: int, directions: Sequence[int], width: int
) -> DataFrame:
    """Each ``fingerprint`` with every ``cell`` that up to ``n_steps`` unit ``steps`` in those directions lead to.

    A cell is a count vector in one number: each count stands in the bits of its own segment.
    """
    moves = [
        (0, 0),
        *(
            (shift, direction)
            for shift in range(0, 64, width)
            for direction in directions
        ),
    ]
    choices = array(
        *(struct(lit(shift).alias("shift"), lit(by).alias("by")) for shift, by in moves)
    )
    count = _extract_segment("cell", col("shift"), width)
    moved = count + col("by")
    cell = col("cell").bitwiseXOR(
        call_function("shiftleft", count.bitwiseXOR(moved), col("shift"))
    )
    home = sum(
        shiftleft(n_set, n * width)
        for n, n_set in enumerate(_segment_popcounts("fingerprint", width))
    )
    cells = points.select("fingerprint").withColumns(
        {"cell": home, "steps": lit(0), "last_move": lit(0)}
    )
    for _ in range(n_steps):
        cells = (
            cells.select("*", posexplode(choices).alias("move", "choice"))
            .select("*", "choice.*")
            .filter((col("move") >= col("last_move")) & moved.between(0, width))
            .withColumns(
                {
                    "cell": cell,
                    "steps": col("steps") + F.abs("by"),
                    "last_move": col("move"),
                }
            )
            .select(cells.columns)
        )
    return cells.select("cell", "fingerprint", "steps")


def find_similar_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    segment_bits: int = SEGMENT_BITS,
) -> DataFrame:
    """``low, high``: every two of the different values of ``fingerprint`` that differ in few enough bits.

    Two points within the distance meet halfway: the one with more set bits walks up to half of it downwards, and
    the other walks the rest in any direction. A meeting counts if it lies on a shortest path between them.
    """
    if segment_bits not in (2, 4, 8, 16) or max_distance < 0:
        raise ValueError(
            "segments have 2, 4, 8 or 16 bits, and the distance is not negative"
        )
    heavier = _expand_neighbor_cells(
        fingerprints, max_distance // 2, [-1], segment_bits
    )
    lighter = _expand_neighbor_cells(
        fingerprints, max_distance - max_distance // 2, [-1, 1], segment_bits
    )
    # The optimizer sizes each side by the stored fingerprints, not by their dozens of cells, and would broadcast it.
    meetings = heavier.join(
        lighter.toDF("cell", "other", "other_steps").hint("merge"), "cell"
    )

    axes = zip(
        _segment_popcounts("fingerprint", segment_bits),
        _segment_popcounts("other", segment_bits),
    )
    manhattan = sum(F.abs(here - there) for here, there in axes)
    own, other = col("fingerprint"), col("other")
    candidates = meetings.filter(
        (own != other) & (manhattan == col("steps") + col("other_steps"))
    )
    verified = candidates.filter(bit_count(own.bitwiseXOR(other)) <= max_distance)
    return verified.select(
        least(own, other).alias("low"), greatest(own, other).alias("high")
    ).distinct()


def _assign_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """``document, fingerprint`` per row, and ``fingerprint, leader``: the first document of its group."""
    prints = materialize(
        docs.select(
            document_key().alias("document"),
            fingerprint(shingle_words).alias("fingerprint"),
        )
    )

    def first(document: str) -> Column:
        return min_by(
            document, struct(col(document)["doc_id"].isNull(), document)
        ).alias("leader")

    points = materialize(prints.groupBy("fingerprint").agg(first("document")))
    links = materialize(
        find_similar_fingerprints(points, max_distance).toDF("item_a", "item_b")
    )
    families = connected_components(links).toDF("fingerprint", "family").hint("merge")
    linked = points.join(families, "fingerprint")
    led = lookup(
        families, linked.groupBy("family").agg(first("leader")), "family"
    ).drop("family")
    return prints, led.unionByName(points.join(families, "fingerprint", "left_anti"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for each row: the smallest id that a chain of links reaches.

    Fingerprints link if they differ in at most ``max_distance`` bits. Null, empty and blank texts have the
    fingerprint zero and link like any other; long texts count whole. Repeated rows come back repeated. A null id
    never names a group, unless the group has no other. Other columns are ignored; an empty table gives no rows.
    """
    prints, leaders = _assign_representatives(docs, shingle_words, max_distance)
    component_id = col("leader.doc_id").alias("component_id")
    # Copies compress so well that the fingerprints of millions of documents can pass for a table to broadcast.
    grouped = lookup(prints, leaders.hint("merge"), "fingerprint")
    return grouped.select("document.doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """One unchanged row of each of the ``near_duplicate_groups``: that with the smallest id, nulls last.

    Rows that tie on the id are ordered by a hash of their text, and then by their other columns.
    """
    prints, leaders = _assign_representatives(docs, shingle_words, max_distance)
    tallied = lookup(
        prints.groupBy("document", "fingerprint").count(), leaders, "fingerprint"
    )
    leads = col("document") == col("leader")
    contested = materialize_for_join(
        tallied.filter(~leads | (col("count") > 1)).select(
            "document", leads.alias("leads")
        )
    )
    kept = exclude_documents(docs, contested)
    repeated_leaders = contested.filter("leads")
    if repeated_leaders.isEmpty():
        return kept
    rows = docs.select(
        document_key().alias("document"),
        struct(*map(quoted, docs.columns)).alias("row"),
        to_json(struct(*map(quoted, docs.drop("text").columns))).alias("details"),
    )
    tied = likely_members(rows, repeated_leaders, "document").groupBy("document")
    chosen = tied.agg(min_by("row", "details").alias("row")).join(
        repeated_leaders, "document"
    )
    return kept.union(chosen.select("row.*"))
