"""Graph algorithms as iterative joins. Checkpointing limits recomputation after executor loss to one iteration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.joins import MAX_BROADCAST_ROWS, lookup_join
from tillworks.operators.rows import union_all
from tillworks.sources.scratch import cached, checkpoint_eagerly, checkpointed_with

EDGES_PER_TASK = 250_000


def build_star_edges(members: DataFrame, group_col: str, node_col: str) -> DataFrame:
    """Connect each group with one edge from each member to its smallest node, avoiding all-pairs edges."""
    hubs = members.groupBy(group_col).agg(
        F.min(node_col).alias("hub"), F.max(node_col).alias("largest")
    )
    members_with_hub = lookup_join(
        members, hubs.filter(F.col("hub") < F.col("largest")), group_col, "inner"
    )
    return members_with_hub.filter(F.col(node_col) != F.col("hub")).select(
        node_col, "hub"
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each connected ``node`` with the smallest node in its ``component``. That root node has no row.

    ``input_edges`` must have two columns. Iterations alternate the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never grows,
    and a chain of length n converges in about log(n) iterations.
    """
    src_col, dst_col = input_edges.columns
    edges = input_edges.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    while True:
        edges = checkpoint_eagerly(
            edges.filter(F.col("high") != F.col("low")).distinct()
        )
        neighbours = edges.selectExpr(
            "stack(2, high, low, low, high) AS (node, neighbour)"
        )
        min_neighbours, stats = checkpointed_with(
            neighbours.groupBy("node")
            .agg(F.min("neighbour").alias("smallest"), F.count("*").alias("degree"))
            .filter(F.col("smallest") < F.col("node")),
            inner_nodes=F.count_if(F.col("degree") > 1),
        )
        if not stats["inner_nodes"]:
            return edges.toDF("node", "component")
        edges = _small_star(_large_star(edges, min_neighbours))


def _large_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if smaller."""
    joined = lookup_join(
        edges, min_neighbours.select(F.col("node").alias("low"), "smallest"), "low"
    )
    return joined.select("high", F.least("low", "smallest").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum lower neighbour, and reconnect its other lower neighbours to that one."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return lookup_join(edges, min_neighbours, "high").select(
        new_high.alias("high"), F.col("smallest").alias("low")
    )


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    passes: int,
    damping: float = 0.85,
    max_broadcast: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Add a PageRank ``score`` to each integer ``node``, given edges (``origin``, ``node``, ``weight``).

    Runs ``passes`` iterations. Scores start uniform and always sum to 1: rank mass lost to damping or
    dangling nodes is redistributed uniformly over all nodes. Each redistribution then propagates just
    like the initial distribution. It is therefore enough to propagate one uniform vector and take a
    weighted sum of its states, which avoids a global aggregation after each iteration.
    """
    nodes, stats = checkpointed_with(nodes, count=F.count("*"))
    history = _propagate_scores(
        nodes, edges, passes, damping, few_nodes=stats["count"] <= max_broadcast
    )
    mass_by_step = dict(history.groupBy("age").sum("amount").collect())
    # Rank mass distributed to every node in each iteration, most recent first.
    teleport_weights: list[float] = []
    for _ in range(passes + 1):
        propagated_mass = sum(
            weight * mass_by_step.get(step, 0.0)
            for step, weight in enumerate(teleport_weights, start=1)
        )
        teleport_weights.insert(0, (1 - propagated_mass) / max(stats["count"], 1))
    scores = history.groupBy("node").agg(
        F.sum(F.col("amount") * F.lit(teleport_weights)[F.col("age")]).alias("score")
    )
    return nodes.join(scores, "node")


def _propagate_scores(
    nodes: DataFrame, edges: DataFrame, passes: int, damping: float, few_nodes: bool
) -> DataFrame:
    """Return each node's rank mass (``amount``) per iteration (``age``), starting from 1 on every node.

    With ``few_nodes``, the rank vector is broadcast to edges partitioned by destination, so iterations
    need no shuffle. Otherwise each is a regular join, in which Spark can split a high-degree node's edges.
    """

    def broadcast_if_small(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if few_nodes else df

    out_weights = edges.groupBy("origin").agg(F.sum("weight").alias("leaving"))
    transitions = lookup_join(edges, broadcast_if_small(out_weights), "origin").select(
        "origin", "node", (damping * F.col("weight") / F.col("leaving")).alias("share")
    )
    if few_nodes:
        transitions = transitions.repartition(
            edges.count() // EDGES_PER_TASK + 1, "node"
        )
    states = [nodes.select("node", F.lit(1.0).alias("amount"))]
    with cached(transitions):
        for _ in range(passes):
            contributions = transitions.join(
                broadcast_if_small(states[-1].toDF("origin", "amount")), "origin"
            )
            states.append(
                checkpoint_eagerly(
                    contributions.groupBy("node").agg(
                        F.expr("sum(amount * share) AS amount")
                    )
                )
            )
    return union_all(
        state.withColumn("age", F.lit(step)) for step, state in enumerate(states)
    )
