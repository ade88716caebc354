"""Co-purchase graph algorithms: connected components, label propagation and random walks.

Each iteration joins the edges to a state table with one row per item, then aggregates with a map-side combine.
Several iterations run as one job and share a single shuffle of the edges. The state is then materialized, so
losing an executor recomputes at most that job. Random walks never shuffle their materialized edges.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from basketweave.cluster import materialize, materialize_with_metrics
from basketweave.operators.counts import PAIR_KEY
from basketweave.operators.edge_grid import EdgeGrid
from basketweave.operators.measures import with_both_items
from basketweave.operators.pairs import symmetrize_pairs
from basketweave.operators.skew import lookup

ITERATIONS_PER_JOB = 5
DAMPING = 0.85
# Random walk state has at most three numbers per node, so this limits the broadcast to about 100 MB.
MAX_BROADCAST_NODES = 1_000_000


def _iterate(
    state: DataFrame, step: Callable[[DataFrame], DataFrame], iterations: int
) -> DataFrame:
    for iteration in range(1, iterations + 1):
        state = step(state)
        if iteration % ITERATIONS_PER_JOB == 0 or iteration == iterations:
            state = materialize(state)
    return state


def _join_source_state(edges: DataFrame, state: DataFrame, key: str) -> DataFrame:
    """Join each edge to its source node's state. The state is the hash join's build side, so edges are never sorted."""
    return lookup(edges, state.hint("shuffle_hash"), key)


def _with_group_size(members: DataFrame, group_col: str) -> DataFrame:
    return lookup(
        members,
        members.groupBy(group_col).agg(count("*").alias(f"{group_col}_size")),
        group_col,
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``item, family`` for every linked item, where ``family`` is the smallest item in its component.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until every component is a star. Long
    chains shrink geometrically, and adjacency lists are never collected.
    """
    item = col("item")
    neighbor = col("neighbor")
    smallest = col("smallest")
    edges = links.select(*PAIR_KEY)
    while True:
        edges_by_item = symmetrize_pairs(edges).groupBy("item")
        node_stats, metrics = materialize_with_metrics(
            edges_by_item.agg(
                F.min(least(item, neighbor)).alias("smallest"),
                count("*").alias("degree"),
            ),
            n_unsettled=count_if((smallest < item) & (col("degree") > 1)),
        )
        if metrics["n_unsettled"] == 0:
            return node_stats.select("item", smallest.alias("family"))
        # Large-star: connect each item's larger neighbors to the minimum of the item and its neighbors.
        large_star_edges = lookup(
            edges, node_stats.select(item.alias("item_a"), "smallest"), "item_a"
        )
        large_star_edges = large_star_edges.select(smallest.alias("item_a"), "item_b")
        # Small-star: connect each item and its smaller neighbors to their minimum.
        hubs = large_star_edges.groupBy("item_b").agg(F.min("item_a").alias("hub"))
        small_star_edges = lookup(large_star_edges, hubs, "item_b").select(
            "hub", explode(array(*PAIR_KEY)).alias("spoke")
        )
        edges = materialize(
            small_star_edges.filter(col("hub") != col("spoke"))
            .distinct()
            .toDF(*PAIR_KEY)
        )


def item_families(links: DataFrame, items: DataFrame) -> DataFrame:
    """Return ``item, family, family_size, n_links`` for all ``items``. Unlinked items form singleton families."""
    links = materialize(links.select(*PAIR_KEY))
    degrees = symmetrize_pairs(links).groupBy("item").agg(count("*").alias("n_links"))
    components = _with_group_size(connected_components(links), "family").join(
        degrees, "item"
    )
    return items.join(components, "item", "left").select(
        "item",
        coalesce("family", "item").alias("family"),
        coalesce("family_size", lit(1)).alias("family_size"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def communities(links: DataFrame, iterations: int = 10) -> DataFrame:
    """Return ``item, community, community_size`` using synchronous weighted label propagation.

    Each item gets a self-loop with its maximum edge weight, which prevents two items from swapping labels
    indefinitely. Ties are broken by the smallest label.
    """
    edges = symmetrize_pairs(materialize(links.select(*PAIR_KEY, "cnt")))
    self_loops = edges.groupBy("item").agg(
        col("item").alias("neighbor"), F.max("cnt").alias("cnt")
    )
    all_edges = materialize(edges.unionByName(self_loops))

    def propagate_labels(labels: DataFrame) -> DataFrame:
        votes = (
            _join_source_state(all_edges, labels, "item")
            .groupBy("neighbor", "community")
            .agg(F.sum("cnt").alias("votes"))
        )
        top_label = F.min(struct(-col("votes"), "community"))["community"]
        return votes.groupBy(col("neighbor").alias("item")).agg(
            top_label.alias("community")
        )

    initial_labels = all_edges.filter(col("item") == col("neighbor")).select(
        "item", col("item").alias("community")
    )
    labels = _iterate(initial_labels, propagate_labels, iterations)
    return _with_group_size(labels, "community").select(
        "item", "community", "community_size"
    )


class _TransitionGraph:
    """A random walk graph of ``n_items`` materialized ``item, node`` rows and ``node, target, share`` edges.

    Dangling nodes are not supported: every node must have an outgoing edge. Node ids are numeric, so the state
    size does not depend on the length of item names. Every node also gets a self-loop with share 0, which keeps
    it in the state when it has no incoming edges.
    """

    def __init__(self, items: DataFrame, edges: DataFrame, n_items: int) -> None:
        self.items, self.n_items = items, n_items
        edges = edges.unionByName(
            items.select("node", col("node").alias("target"), lit(0.0).alias("share"))
        )
        can_broadcast = self.n_items <= MAX_BROADCAST_NODES
        self._edges = (
            materialize(edges)
            if can_broadcast
            else EdgeGrid(edges, "node", "target", self.n_items)
        )

    def run(self, state: DataFrame, iterations: int, *aggregates: Column) -> DataFrame:
        """Run ``iterations`` steps and return the final state keyed by ``item``.

        Each step joins the previous state to the edges and computes ``aggregates`` per target node.
        """
        uses_grid = isinstance(self._edges, EdgeGrid)

        def step(prev_state: DataFrame) -> DataFrame:
            out_edges = (
                self._edges.leaving(prev_state)
                if uses_grid
                else self._edges.join(broadcast(prev_state), "node")
            )
            return out_edges.groupBy(col("target").alias("node")).agg(*aggregates)

        if uses_grid:
            for _ in range(iterations):
                state = self._edges.store(step(state))
        else:
            state = _iterate(state, step, iterations)
        return self.items.join(state, "node").drop("node")


def _build_graph_from_pairs(counts: DataFrame) -> _TransitionGraph:
    """Build a transition graph with an edge in each direction for every pair."""
    links = materialize(counts.select(*PAIR_KEY, "cnt"))
    totals = symmetrize_pairs(links).groupBy("item").agg(F.sum("cnt").alias("total"))
    nodes = totals.withColumn("node", monotonically_increasing_id())
    items, metrics = materialize_with_metrics(nodes, n_items=count("*"))
    edge_structs = (
        expr(
            f"struct(node_{src} AS node, node_{dst} AS target, cnt / total_{src} AS share)"
        )
        for src, dst in ("ab", "ba")
    )
    edges = with_both_items(links, items).select(inline(array(*edge_structs)))
    return _TransitionGraph(items.drop("total"), edges, metrics["n_items"])


def _build_graph_from_lists(recommendations: DataFrame) -> _TransitionGraph:
    """Build a transition graph with an edge from each item to each of its recommendations.

    Ranking already partitions the rows by item, so totals and node ids are computed within each partition.
    Only the neighbors' node ids require a join.
    """
    item_window = Window.partitionBy("item")
    # Assign ids after any shuffle required by the sum, so a task retry cannot give two items the same id.
    entries = (
        recommendations.select(
            "item", "neighbor", "cnt", F.sum("cnt").over(item_window).alias("total")
        )
        .withColumn("entry", monotonically_increasing_id())
        .withColumn("node", F.min("entry").over(item_window))
        .withColumn("is_first", col("entry") == col("node"))
    )
    entries, metrics = materialize_with_metrics(
        entries.drop("entry"), n_items=count_if("is_first")
    )
    items = entries.filter("is_first").select("item", "node")
    links = entries.dropna(subset="item").join(
        items.toDF("neighbor", "target").hint("shuffle_hash"), "neighbor"
    )
    return _TransitionGraph(
        items,
        links.selectExpr("node", "target", "cnt / total AS share"),
        metrics["n_items"],
    )


def pagerank(
    recommendations: DataFrame, iterations: int = 20, damping: float = DAMPING
) -> DataFrame:
    """Compute weighted PageRank over the recommendation graph, returning ``item, score``."""
    graph = _build_graph_from_lists(recommendations)
    uniform_score = 1.0 / max(graph.n_items, 1)
    score = (
        (1 - damping) * uniform_score + damping * F.sum(col("score") * col("share"))
    ).alias("score")
    return graph.run(
        graph.items.select("node", lit(uniform_score).alias("score")), iterations, score
    )


def random_walk(
    counts: DataFrame, start: str, iterations: int = 20, damping: float = DAMPING
) -> DataFrame:
    """Run a random walk with restart (personalized PageRank) from ``start`` over the co-purchase graph.

    Returns ``item, score, hops`` for reached items only; ``hops`` is the shortest path length from ``start``.
    """
    graph = _build_graph_from_pairs(counts)
    hops = F.min(col("hops") + (col("share") > 0).cast("long"))
    restart_score = when(hops == 0, 1 - damping).otherwise(0.0)
    aggregates = (damping * F.sum(col("score") * col("share")) + restart_score).alias(
        "score"
    ), hops.alias("hops")
    initial_state = graph.items.filter(col("item") == start).selectExpr(
        "node", "1D AS score", "0L AS hops"
    )
    return graph.run(initial_state, iterations, *aggregates)
