"""Connected components using joins and aggregations, with salting to handle skew from high-degree nodes."""

from pyspark.sql import DataFrame

from reelhouse.functions.sql import to_aliased_columns
from reelhouse.operators.skew import salted_join
from reelhouse.storage import InterimTable, materialize_step


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node of undirected ``(a, b)`` edges; a component's minimum is its root.

    Alternates the large-star and small-star steps of Kiveris et al. (2014). They never add edges,
    and they shorten paths by a constant factor per iteration. Only the last iteration is kept on disk.
    """
    links = InterimTable(
        edges.filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
        .distinct()
    )
    while True:
        n_links, n_unconverged = _measure_convergence(links.rows)
        if not n_unconverged:
            return links.rows
        with links as previous_links:
            links = materialize_step(_contract, previous_links, n_links)


def _contract(links: DataFrame, n_links: int) -> DataFrame:
    return _small_star(_large_star(links, n_links), n_links).distinct()


def _measure_convergence(links: DataFrame) -> tuple[int, int]:
    """Count the links and the unconverged nodes, which either have several roots or both have and are a root."""
    endpoints = links.selectExpr("stack(2, node, 1, root, 0) AS (id, points_down)")
    degrees = endpoints.groupBy("id").agg(
        *to_aliased_columns(n_roots="sum(points_down)", n_ends="count(*)")
    )
    return degrees.selectExpr(
        "sum(n_roots)", "count_if(n_roots > 0 AND n_ends > 1)"
    ).first()


def _with_lowest_neighbour(links: DataFrame, join_key: str, n_links: int) -> DataFrame:
    min_neighbours = (
        links.groupBy("node")
        .agg(*to_aliased_columns(lowest="min(root)"))
        .withColumnRenamed("node", join_key)
    )
    return salted_join(
        links,
        min_neighbours,
        join_key,
        spread_by="node, root",
        max_rows=n_links,
        how="left",
    )


def _large_star(links: DataFrame, n_links: int) -> DataFrame:
    return _with_lowest_neighbour(links, "root", n_links).selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(links: DataFrame, n_links: int) -> DataFrame:
    return _with_lowest_neighbour(links, "node", n_links).selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    )
