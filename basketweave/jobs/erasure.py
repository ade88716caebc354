"""Shopper data erasure: remove a shopper's baskets from the stored baskets, counts and serving lists.

Other maintenance jobs append deltas to a table, but the deltas and earlier versions would still reveal purchases.
Erasure therefore writes a new snapshot of the three tables, each with a single version and no trace of the erased
baskets. The old snapshot is never modified. Erasure is only complete once its owner has deleted that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from basketweave.cluster import materialize, temporary_scratch
from basketweave.functions.weights import Weighting
from basketweave.operators.baskets import explode_distinct_items
from basketweave.operators.bloom import likely_members
from basketweave.operators.counts import PAIR_KEY, count_pairs
from basketweave.operators.pairs import symmetrize_pairs
from basketweave.operators.recommend import top_k_neighbors, contenders
from basketweave.operators.skew import find_hot_keys, lookup
from basketweave.sources import folders
from basketweave.sources.tables import CountTable, KeyedTable


class AdviceSnapshot:
    """The ``baskets``, ``counts`` (with ``Weighting.PAIRS``) and ``lists`` tables under one folder.

    ``lists`` has the columns ``item, rank, neighbor, cnt, n_partners``. It is written last, so its presence marks
    the snapshot as complete.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folders.qualified_path(spark, folder)
        self.baskets = KeyedTable(spark, f"{folder}/baskets", key="basket_id")
        self.counts = CountTable(spark, f"{folder}/counts")
        self.lists = KeyedTable(spark, f"{folder}/lists", key="item")

    def load(self, baskets: DataFrame) -> None:
        """Build the tables from ``baskets``, which must have a unique ``basket_id``. Existing tables are skipped."""
        if not self.baskets.exists:
            self.baskets.create(baskets)
        if not self.counts.exists:
            self.counts.create(
                count_pairs(self.baskets.read()), weighting=Weighting.PAIRS
            )
        if not self.lists.exists:
            self.lists.create(_rank_neighbors(symmetrize_pairs(self.counts.read())))


def _rank_neighbors(neighbors: DataFrame) -> DataFrame:
    neighbor_counts = materialize(
        neighbors.groupBy("item").agg(count("*").alias("n_partners"))
    )
    return top_k_neighbors(
        contenders(neighbors, Weighting.PAIRS, items=neighbor_counts)
    ).join(neighbor_counts, "item")


def _find_baskets_to_erase(baskets: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the ``basket_id`` of every requested shopper's baskets. A shared card can be a hot join key."""
    shopper_baskets = baskets.select("basket_id", "shopper_id").filter(
        col("shopper_id").isNotNull()
    )
    shoppers = requests.select("shopper_id").distinct()
    return lookup(
        shopper_baskets,
        shoppers,
        "shopper_id",
        "left_semi",
        find_hot_keys(shopper_baskets, "shopper_id"),
    ).select("basket_id")


def _subtract_erased_counts(counts: DataFrame, erased_baskets: DataFrame) -> DataFrame:
    erased_counts = count_pairs(erased_baskets).withColumnRenamed("cnt", "lost")
    remaining_cnt = (col("cnt") - coalesce("lost", lit(0))).alias("cnt")
    return (
        counts.join(erased_counts.hint("shuffle_hash"), PAIR_KEY, "left")
        .select(*PAIR_KEY, remaining_cnt)
        .filter(col("cnt") != 0)
    )


def _rerank_affected_lists(
    lists: DataFrame, remaining_counts: DataFrame, erased_baskets: DataFrame
) -> DataFrame:
    """Rerank only the items in erased baskets, using all of their neighbors because any of them can move up."""
    affected_items = materialize(explode_distinct_items(erased_baskets).distinct())
    reranked = _rank_neighbors(
        likely_members(symmetrize_pairs(remaining_counts), affected_items, "item")
    ).join(affected_items, "item", "left_semi")
    return lists.join(affected_items, "item", "left_anti").unionByName(
        materialize(reranked)
    )


def erase_shoppers(
    old: AdviceSnapshot, requests: DataFrame, new: AdviceSnapshot
) -> None:
    """Build ``new`` from ``old``, excluding the baskets of every ``shopper_id`` in ``requests``.

    Only the erased baskets are counted, and the result matches a full recount of the rest. Null, unknown and
    duplicate shopper IDs have no effect. Intermediate results contain the erased baskets and are deleted at the end.

    Each table is derived from ``old`` and committed atomically, so an interrupted run resumes without subtracting
    anything twice, and a rerun is a no-op. Raises ``ValueError`` if ``new`` was derived from different tables or
    still contains a requested shopper: additional requests need another snapshot.
    """
    old.lists.require_exists()
    origin = [old.folder, old.baskets.version, old.counts.version, old.lists.version]
    with temporary_scratch(requests.sparkSession):
        old_baskets = old.baskets.read()
        if not new.baskets.exists:
            ids_to_erase = _find_baskets_to_erase(old_baskets, requests).hint("merge")
            new.baskets.create(
                old_baskets.join(ids_to_erase, "basket_id", "left_anti"), origin=origin
            )
        elif new.baskets.properties.get("origin") != origin:
            raise ValueError(
                f"{new.folder} does not stem from the present tables of {old.folder}"
            )
        elif not _find_baskets_to_erase(new.baskets.read(), requests).isEmpty():
            raise ValueError(
                f"{new.folder} was started with fewer requests; erase the others into a further folder"
            )
        if new.lists.exists:
            return
        erased_baskets = materialize(
            old_baskets.join(
                new.baskets.read().hint("merge"), "basket_id", "left_anti"
            ).select("items")
        )
        if not new.counts.exists:
            new.counts.create(
                _subtract_erased_counts(old.counts.read(), erased_baskets),
                weighting=Weighting.PAIRS,
            )
        new.lists.create(
            _rerank_affected_lists(old.lists.read(), new.counts.read(), erased_baskets)
        )
