"""Plans that run graph algorithms on the co-purchase graph of the stored baskets."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from basketweave.operators import graph
from basketweave.operators.baskets import explode_distinct_items
from basketweave.operators.counts import count_together
from basketweave.operators.measures import strong_links
from basketweave.operators.recommend import recommend_batch
from basketweave.plans import sql_parts as sql
from basketweave.plans.settings import ASKED_ITEM
from basketweave.sources.warehouse import read_table

LINK_OVERLAP = Fraction(1, 10)

_LINKS = sql.symmetrize_pairs(f"""
    SELECT item_a, item_b, cnt FROM ({sql.pairs_with_support(sql.BASKET_ITEMS)})
    WHERE cnt >= 3 AND 10 * cnt >= n_a + n_b - cnt""")


def item_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each sold item to its connected component (``family``) in the graph of strong co-purchase links."""
    baskets = read_table(spark, data_dir, "baskets")
    return graph.item_families(
        strong_links(baskets, LINK_OVERLAP), explode_distinct_items(baskets).distinct()
    )


ITEM_COMPONENTS_SQL = f"""
    WITH RECURSIVE links AS MATERIALIZED ({_LINKS}),
    reach AS (
        SELECT DISTINCT item, item AS other FROM ({sql.BASKET_ITEMS})
        UNION SELECT reach.item, neighbor FROM reach JOIN links ON links.item = other)
    SELECT item, min(other) AS family, count(*) AS family_size,
           (SELECT count(*) FROM links WHERE links.item = reach.item) AS n_links
    FROM reach GROUP BY item"""


def item_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of strongly linked items by label propagation, at a finer grain than connected components."""
    return graph.communities(
        strong_links(read_table(spark, data_dir, "baskets"), LINK_OVERLAP)
    )


ITEM_COMMUNITIES_SQL = f"""
    WITH RECURSIVE links AS MATERIALIZED ({_LINKS}),
    ballots AS MATERIALIZED (FROM links UNION ALL SELECT item, item, max(cnt) FROM links GROUP BY item),
    votes AS (
        SELECT DISTINCT 0 AS step, item, item AS community FROM links
        UNION ALL
        SELECT step + 1, b.item, community FROM ballots b JOIN votes v ON v.item = b.neighbor
        WHERE step < 10 GROUP BY step, b.item, community
        QUALIFY row_number() OVER (PARTITION BY b.item ORDER BY sum(cnt) DESC, community) = 1)
    SELECT item, community, count(*) OVER (PARTITION BY community) AS community_size FROM votes WHERE step = 10"""


def item_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's PageRank on the graph of top-ten recommendations."""
    baskets = read_table(spark, data_dir, "baskets")
    return graph.pagerank(
        recommend_batch(count_together(baskets), items=explode_distinct_items(baskets))
    )


ITEM_PAGERANK_SQL = f"""
    WITH RECURSIVE edges AS MATERIALIZED (
        SELECT item, neighbor, cnt / sum(cnt) OVER (PARTITION BY item) AS share FROM ({sql.COOCCURRENCE_LISTS})),
    scores AS (
        SELECT 0 AS step, item, 1 / count(*) OVER () AS score, count(*) OVER () AS n FROM edges GROUP BY item
        UNION ALL
        SELECT s.step + 1, s.item, 0.15::DOUBLE / s.n + 0.85 * coalesce(sum(giver.score * share), 0), s.n
        FROM scores s LEFT JOIN edges e ON e.neighbor = s.item LEFT JOIN scores giver ON giver.item = e.item
        WHERE s.step < 20 GROUP BY s.step, s.item, s.n)
    SELECT item, score FROM scores WHERE step = 20"""


def random_walk_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score items by proximity to one seed item, using a random walk with restart on the co-purchase graph."""
    return graph.random_walk(
        count_together(read_table(spark, data_dir, "baskets")), ASKED_ITEM
    )


RANDOM_WALK_ADVICE_SQL = f"""
    WITH RECURSIVE edges AS MATERIALIZED (
        SELECT item, neighbor, cnt / sum(cnt) OVER (PARTITION BY item) AS share
        FROM ({sql.symmetrize_pairs(sql.COOCCURRENCE_COUNTS)})),
    walk AS (
        SELECT DISTINCT 0::BIGINT AS step, item, 1::DOUBLE AS score FROM edges WHERE item = '{ASKED_ITEM}'
        UNION ALL
        SELECT step + 1, neighbor, sum(amount) FROM (
            SELECT step, neighbor, 0.85 * score * share AS amount FROM walk JOIN edges USING (item)
            UNION ALL SELECT step, item, 0.15 FROM walk WHERE item = '{ASKED_ITEM}')
        WHERE step < 20 GROUP BY step, neighbor)
    SELECT item, sum(if(step = 20, score, 0)) AS score, min(step) AS hops FROM walk GROUP BY item"""
