"""Connected components by alternating large-star and small-star.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Both steps
preserve connectivity and never increase the edge count. They converge, in a number of steps
polylogarithmic in the component size, with every node linked directly to its component's minimum.

An edge is a row (high, low) with high > low.
"""

from pyspark.sql import DataFrame

from lanewatch.llm.groups import with_group_aggregates
from lanewatch.operators.frames import explode_rows, project
from lanewatch.workspace import observe_metrics, scratch_table


def _large_star(edges: DataFrame) -> tuple[DataFrame, bool]:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours.

    Also return whether the input had already converged to stars, meaning that every node with a
    smaller neighbour had degree 1.
    """
    bidirectional_edges = explode_rows(
        edges, [], [{"node": "high", "other": "low"}, {"node": "low", "other": "high"}]
    )
    neighbours, get_metrics = observe_metrics(
        with_group_aggregates(
            bidirectional_edges,
            ["node"],
            "other",
            smallest="min(least(node, other))",
            degree="count(*)",
        ),
        n_unsettled="count_if(smallest < node AND degree > 1)",
    )
    new_edges = scratch_table(
        project(neighbours.where("other > node"), high="other", low="smallest")
    )
    return new_edges, not get_metrics()["n_unsettled"]


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    neighbours = with_group_aggregates(edges, ["high"], "low", smallest="min(low)")
    new_edges = neighbours.selectExpr("IF(low = smallest, high, low)", "smallest").toDF(
        "high", "low"
    )
    return scratch_table(new_edges.distinct())


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component`` (the smallest reachable id), given two id columns.

    The smallest node of each component is omitted. Pairs are undirected and may be duplicated;
    self-loops and pairs with a null id are ignored. ``pairs`` is read more than once. Each step
    writes a scratch table, and the result reads from the last one.
    """
    valid_pairs = pairs.toDF("a", "b").where("a != b")
    edges = project(valid_pairs, high="greatest(a, b)", low="least(a, b)")
    if not edges.isEmpty():
        edges, converged = _large_star(edges)
        while not converged:
            edges, converged = _large_star(_small_star(edges))
    return project(edges, node="high", component="low")
