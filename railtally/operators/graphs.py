"""Graph algorithms implemented as iterative joins.

Each runs to convergence, with no iteration limit. Every iteration is checkpointed to the shared
scratch directory, which truncates lineage and lets a job survive executor loss. ``scope`` lists
columns that partition the rows into independent graphs, such as one per day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally.operators.joins import join_aggregate
from railtally.operators.merge import union_evolving
from railtally.operators.summaries import summarize
from railtally.sources.scratch import Scratch

# A checkpoint and a convergence check cost more than a hop, so amortize them over several hops.
_HOPS_PER_PASS = 6


def propagate_min_labels(
    seeds: DataFrame,
    edges: DataFrame,
    message: Column,
    scratch: Scratch,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Propagate labels along directed edges until every reachable node has its minimum label.

    ``seeds`` and the result have ``node`` and ``label`` columns. ``edges`` has ``source``,
    ``target`` and any columns that ``message`` references. ``message`` is the label an edge sends
    to its target given the source's ``label``, or null if the edge is unusable for that label.

    Uses Bellman-Ford: only nodes updated in the previous hop send messages, which are combined
    before the shuffle. Converged graphs are excluded from later iterations. Every iteration scans
    the edges, so they should come from a materialized table.
    """
    # On a tie the current label sorts first, so is_new is set only on a strict improvement.
    current = F.struct(
        "node", F.struct("label", F.lit(False).alias("is_new")).alias("option")
    )
    proposed = F.struct(
        F.col("target").alias("node"),
        F.struct(message.alias("label"), F.lit(True).alias("is_new")).alias("option"),
    )

    def relax_edges(labels: DataFrame, active_edges: DataFrame) -> DataFrame:
        # The outer join also preserves unchanged labels for the next hop. A union would too, but
        # it would reference the labels twice and double the plan size with each hop.
        senders = labels.withColumn("source", F.when(F.col("is_new"), F.col("node")))
        candidates = senders.join(active_edges, [*scope, "source"], "left").select(
            *scope, F.inline(F.array(current, F.when(message.isNotNull(), proposed)))
        )
        best = summarize(
            candidates.dropna(subset="node"), [*scope, "node"], best=F.min("option")
        )
        return best.select(*scope, "node", "best.*")

    labels = scratch.keep(seeds.withColumn("is_new", F.lit(True)))
    converged, active_edges = [], edges
    while not labels.filter("is_new").isEmpty():
        if scope:
            active_scopes = labels.filter("is_new").select(*scope).distinct()
            converged.append(labels.join(active_scopes, list(scope), "left_anti"))
            labels = labels.join(active_scopes, list(scope), "left_semi")
            active_edges = edges.join(active_scopes, list(scope), "left_semi")
        for _ in range(_HOPS_PER_PASS):
            labels = relax_edges(labels, active_edges)
        labels = scratch.keep(labels)
    return union_evolving(labels, *converged).drop("is_new")


def connected_components(
    edges: DataFrame, scratch: Scratch, scope: Sequence[str] = ()
) -> DataFrame:
    """Label each ``node`` in ``edges`` with the smallest node connected to it, as ``component``.

    Edges between ``source`` and ``target`` are undirected and must not be self-loops. They are
    rewired towards smaller nodes until each component is a star, which takes O(log n) iterations
    for n nodes (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
    """
    node = F.col("node")
    neighbor = F.col("other")
    min_node = F.col("least")
    node_key = [*scope, "node"]

    def symmetrize(links: DataFrame) -> DataFrame:
        return links.union(links.select(*scope, neighbor, node))

    def with_min_node(links: DataFrame) -> DataFrame:
        return join_aggregate(
            links,
            summarize(links, node_key, least=F.min(F.least(node, neighbor))),
            node_key,
            "inner",
        )

    # Invariant: each link points from the larger node to the smaller one.
    links = edges.select(
        *scope,
        F.greatest("source", "target").alias("node"),
        F.least("source", "target").alias("other"),
    )
    while True:
        links = scratch.keep(links.distinct())
        # Convergence check: in a star, any node with a smaller neighbor has degree 1.
        node_roles = summarize(
            symmetrize(links),
            node_key,
            is_inner=(F.count("*") > 1) & F.bool_or(neighbor < node),
        )
        if node_roles.filter("is_inner").isEmpty():
            roots = links.select(*scope, neighbor, neighbor).distinct()
            return links.union(roots).withColumnRenamed("other", "component")
        # Large-star links each node's larger neighbors to the minimum of its neighborhood.
        # Small-star then does the same for its smaller neighbors.
        larger_neighbors = with_min_node(symmetrize(links)).filter(neighbor > node)
        links = larger_neighbors.select(
            *scope, neighbor.alias("node"), min_node.alias("other")
        )
        links = with_min_node(links).select(
            *scope,
            F.when(neighbor == min_node, node).otherwise(neighbor).alias("node"),
            min_node.alias("other"),
        )


def resolve_roots(forest: DataFrame, scratch: Scratch) -> DataFrame:
    """Replace each ``node``'s ``parent`` with its ``root`` and its ``depth`` below that root.

    Roots have a null parent, and every parent must also appear as a node. Uses pointer jumping,
    so a chain of length n takes log2(n) iterations.
    """
    pending = scratch.keep(
        forest.withColumns(
            {
                "root": F.coalesce("parent", "node"),
                "depth": F.col("parent").isNotNull().cast("long"),
                "done": F.col("parent").isNull(),
            }
        ).drop("parent")
    )
    resolved = pending.limit(0)
    while not pending.filter(~F.col("done")).isEmpty():
        ancestors = resolved.unionByName(pending).select(
            F.col("node").alias("root"), F.struct("root", "depth", "done").alias("up")
        )
        with_ancestors = pending.filter(~F.col("done")).join(ancestors, "root")
        resolved = resolved.unionByName(pending.filter("done"))
        pending = scratch.keep(
            with_ancestors.withColumns(
                {
                    "root": F.col("up.root"),
                    "depth": F.col("depth") + F.col("up.depth"),
                    "done": F.col("up.done"),
                }
            ).drop("up")
        )
    return resolved.unionByName(pending).drop("done")
