"""Graph operators over an edge table: adjacency lists, degrees, breadth-first distances and
connected groups.

Traversals are iterative DataFrame jobs. Each round joins the current frontier (or labels) with
the edge list, and the result is written with ``checkpoint()`` to the session's checkpoint folder,
so lineage stays one round deep and a lost executor only repeats the current round.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.session import ensure_checkpoint_dir

# A frontier with at most this many heroes is broadcast to the edge scan instead of shuffled.
FRONTIER_BROADCAST_ROWS = 200_000


def distinct_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Directed edges once each; the shuffle is on the (src, dst) pair, so a hub's edges spread."""
    return edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).distinct()


def adjacency_sets(edges: DataFrame, src: str, dst: str, node_name: str = "node", list_name: str = "neighbours") -> DataFrame:
    """Distinct out-neighbours of every source node, sorted ascending by code point."""
    pairs = distinct_edges(edges, src, dst)
    return pairs.groupBy(F.col("src").alias(node_name)).agg(F.sort_array(F.collect_list("dst")).alias(list_name))


def node_degree(edges: DataFrame, src: str, dst: str, node_name: str = "node", degree_name: str = "degree") -> DataFrame:
    """Number of distinct out-neighbours per source node (no list is built)."""
    pairs = distinct_edges(edges, src, dst)
    return pairs.groupBy(F.col("src").alias(node_name)).agg(F.count(F.lit(1)).alias(degree_name))


def undirected_edges(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Both directions of every link, once each, without self loops."""
    fwd = edges.select(F.col(a).alias("src"), F.col(b).alias("dst"))
    back = edges.select(F.col(b).alias("src"), F.col(a).alias("dst"))
    return fwd.unionByName(back).where(F.col("src") != F.col("dst")).distinct()


def _checkpoint(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def bfs_distances(
    edges: DataFrame, a: str, b: str, source: str, node_name: str = "node", degree_name: str = "degree",
) -> DataFrame:
    """Least number of links from ``source`` to every reachable node (0 for the source itself).

    Rounds expand the frontier by one link until no new node appears. In an undirected graph a
    neighbour of a level-k node lies on level k - 1, k or k + 1, so each round only removes the
    current and previous levels instead of everything visited so far; the work per round follows
    the frontier, not the graph. A frontier small enough is broadcast into the edge scan, a larger
    one is shuffle-joined. Each level is checkpointed, so lineage stays one round deep.
    """
    spark = edges.sparkSession
    schema = f"{node_name} string, {degree_name} int"
    present = edges.where((F.col(a) == F.lit(source)) | (F.col(b) == F.lit(source))).limit(1).count() > 0
    if not present:
        return spark.createDataFrame([], schema)
    links = _checkpoint(undirected_edges(edges, a, b))
    current = _checkpoint(spark.createDataFrame([(source,)], "node string"))
    previous = spark.createDataFrame([], "node string")
    levels = [current.select(F.col("node").alias(node_name), F.lit(0).alias(degree_name))]
    depth, current_rows = 0, 1
    while True:
        depth += 1
        frontier = current.withColumnRenamed("node", "src")
        if current_rows <= FRONTIER_BROADCAST_ROWS:
            frontier = F.broadcast(frontier)
        reached = (
            links.join(frontier, "src")
            .select(F.col("dst").alias("node"))
            .distinct()
            .join(current, "node", "left_anti")
            .join(previous, "node", "left_anti")
        )
        reached = _checkpoint(reached)
        current_rows = reached.count()
        if current_rows == 0:
            break
        levels.append(reached.select(F.col("node").alias(node_name), F.lit(depth).alias(degree_name)))
        previous, current = current, reached
    result = levels[0]
    for level in levels[1:]:
        result = result.unionByName(level)
    return result


# Rounds of influence between two checkpoints.
INFLUENCE_ROUNDS = 5


def influence(
    edges: DataFrame, src: str, dst: str, node_name: str = "node", value_name: str = "influence",
    damping: float = 0.85, tolerance: float = 1e-4,
) -> DataFrame:
    """PageRank of every node over the distinct directed edges; the values sum to 1.

    A node without outgoing edges spreads its influence over all nodes. That raises all values by the
    same factor, so it is left out of the rounds and made up for at the end. Values are checkpointed every
    few rounds, which then share one shuffle of the edges, until none has changed by more than
    ``tolerance`` of itself since the last checkpoint.

    What is still missing shrinks by nearly the same factor from one checkpoint to the next. So the values
    are moved ahead to where the changes since the last two checkpoints would cancel out, and further
    rounds start from there. They are moved only if the changes have halved since the last move; otherwise
    plain rounds go on, which always get closer.
    """
    links = distinct_edges(edges, src, dst)
    out_degree = links.groupBy("src").agg(F.count(F.lit(1)).alias("degree"))
    links = _checkpoint(links.join(out_degree, "src").select("src", "dst", (F.lit(damping) / F.col("degree")).alias("weight")))
    nodes = _checkpoint(links.select(F.explode(F.array("src", "dst")).alias("node")).distinct())
    share = 1.0 / max(nodes.count(), 1)
    start = nodes.withColumn("value", F.lit(share))
    unknown = F.lit(None).cast("double")
    before = nodes.withColumns({"before": F.lit(share / (1 - damping)), "last": unknown, "last_step": unknown})
    value, step = F.col("value"), F.col("value") - F.col("before")
    bend = step - F.col("last_step")
    least = math.inf
    while True:
        ranks = before.select("node", F.col("before").alias("value"))
        for _ in range(INFLUENCE_ROUNDS):
            # Names repeat in the edges' files, so Spark takes the edges for much smaller than they are.
            passed_on = links.hint("merge").join(ranks.withColumnRenamed("node", "src"), "src").select(
                F.col("dst").alias("node"), (F.col("value") * F.col("weight")).alias("value")
            )
            ranks = passed_on.unionByName(start).groupBy("node").agg(F.sum("value").alias("value"))
        ranks = _checkpoint(ranks.join(before, "node"))
        total, change, along, bent = ranks.agg(
            F.sum(value), F.max(F.abs(step / value)), F.sum(step * bend / value), F.sum(bend * bend / value)
        ).first()
        if (change or 0.0) <= tolerance:
            return ranks.select(F.col("node").alias(node_name), (value / F.lit(total)).alias(value_name))
        ahead = 0.0
        if bent and change <= least / 2:
            ahead, least = along / bent, change
        moved = value - F.lit(ahead) * (value - F.coalesce("last", "value"))
        before = ranks.select("node", F.greatest(moved, F.lit(share)).alias("before"), value.alias("last"), step.alias("last_step"))


def connected_groups(edges: DataFrame, a: str, b: str, node_name: str = "node", group_name: str = "group_id") -> DataFrame:
    """Label every node with the smallest node name in its connected group.

    Alternating large-star and small-star rounds (Kiveris et al., "Connected Components in
    MapReduce and Beyond", SoCC 2014) rewrite the edge set into stars around the group minimum in
    O(log^2 n) rounds. Every step is a min-aggregation per node plus a join back to the edges.
    """
    nodes = edges.select(F.col(a).alias("v")).unionByName(edges.select(F.col(b).alias("v"))).distinct()
    e = edges.select(F.greatest(F.col(a), F.col(b)).alias("u"), F.least(F.col(a), F.col(b)).alias("v"))
    e = _checkpoint(e.where(F.col("u") != F.col("v")).distinct())

    def min_neighbour(edges_uv: DataFrame) -> DataFrame:
        return edges_uv.groupBy("u").agg(F.min("v").alias("m"))

    def large_star(edges_uv: DataFrame) -> DataFrame:
        # For each u: m = min(u, N(u)); link every neighbour v > u to m.
        both = edges_uv.unionByName(edges_uv.select(F.col("v").alias("u"), F.col("u").alias("v")))
        m = min_neighbour(both).withColumn("m", F.least(F.col("m"), F.col("u")))
        out = both.where(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        return out.where(F.col("u") != F.col("v")).distinct()

    def small_star(edges_uv: DataFrame) -> DataFrame:
        # Orient each edge from the larger to the smaller end; for each u: m = min(u, smaller nbrs);
        # link u and every smaller neighbour v (v != m) to m.
        down = edges_uv.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
        m = min_neighbour(down).withColumn("m", F.least(F.col("m"), F.col("u")))
        moved = down.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        own = m.select(F.col("u"), F.col("m").alias("v"))
        return moved.unionByName(own).where(F.col("u") != F.col("v")).distinct()

    while True:
        e = _checkpoint(small_star(large_star(e)))
        # Small-star output is oriented u > v. It is a forest of stars, each centred on its group
        # minimum, exactly when every node points at one other node and none of those points further.
        split = e.groupBy("u").count().where("count > 1").select("u")
        pointing_on = e.join(e.select(F.col("u").alias("v")).distinct(), "v", "left_semi").select("u")
        if split.unionByName(pointing_on).isEmpty():
            break
    # Every non-minimum node u now has exactly one edge (u, m) with m its group minimum.
    labels = e.groupBy("u").agg(F.min("v").alias("m"))
    out = nodes.join(labels, nodes["v"] == labels["u"], "left").select(
        F.col("v").alias(node_name), F.least(F.coalesce(F.col("m"), F.col("v")), F.col("v")).alias(group_name)
    )
    return out


def triangle_counts(edges: DataFrame, a: str, b: str, node_name: str = "node") -> DataFrame:
    """Per node: ``neighbours``, ``triangles`` it belongs to, and ``clustering``, the share of pairs of its
    neighbours that are linked (NULL with fewer than two). Direction, repeats and self loops have no
    influence, but a node with nothing else stays in the result.

    Each link points from the node with fewer neighbours to the one with more. Triangles are looked for
    at their lowest node only, and no node points at more than about the square root of twice the
    number of links, so a hub doesn't pair all of its neighbours.
    """
    nodes = edges.select(F.explode(F.array(a, b)).alias("node")).distinct()
    links = edges.where(F.col(a) != F.col(b)).select(F.least(a, b).alias("x"), F.greatest(a, b).alias("y")).distinct().checkpoint()
    degrees = links.select(F.explode(F.array("x", "y")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("neighbours")).checkpoint()

    def place(node: str) -> DataFrame:
        return degrees.select(F.col("node").alias(node), F.struct("neighbours", "node").alias(f"{node}_place"))

    placed = links.join(place("x"), "x").join(place("y"), "y")
    directed = placed.select(F.least("x_place", "y_place").alias("low"), F.greatest("x_place", "y_place").alias("high")).checkpoint()
    one = directed.select(F.col("low.node").alias("low"), F.col("high").alias("one"))
    two = directed.select(F.col("low.node").alias("low"), F.col("high").alias("two"))
    corners = one.join(two, "low").where(F.col("one") < F.col("two")).select("low", F.col("one.node").alias("one"), F.col("two.node").alias("two"))
    closing = directed.select(F.col("low.node").alias("one"), F.col("high.node").alias("two"))
    found = corners.join(closing, ["one", "two"]).select(F.explode(F.array("low", "one", "two")).alias("node"))
    triangles = found.groupBy("node").agg(F.count(F.lit(1)).alias("triangles"))

    counted = nodes.join(degrees, "node", "left").join(triangles, "node", "left").na.fill(0, ["neighbours", "triangles"])
    pairs = F.col("neighbours") * (F.col("neighbours") - 1) / 2
    return counted.select(
        F.col("node").alias(node_name), "neighbours", "triangles", F.when(pairs > 0, F.col("triangles") / pairs).alias("clustering")
    )
