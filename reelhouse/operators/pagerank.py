"""Weighted PageRank for undirected graphs, given as edges or as teams whose members form a clique.

A team of n members has O(n^2) edges, so only small teams are expanded into edges. For a large
team, contributions are summed once and each member receives the total minus its own contribution.
This gives the same ranks using only n rows.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from reelhouse.functions.sql import to_aliased_columns
from reelhouse.operators.columns import union_all
from reelhouse.operators.skew import (
    Salting,
    fits_one_task,
    salted_join,
    get_shuffle_partitions,
)
from reelhouse.storage import InterimTable, materialize

_ITERATIONS_PER_CHECKPOINT = 5


def weighted_pagerank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return ``(node, degree, rank)`` for every node after a fixed number of iterations from uniform ranks.

    ``edges`` must contain each undirected edge in both directions, as ``(source, node, weight)``.
    """
    edges = materialize(edges)
    return _compute_edge_degrees(edges).join(
        _run_power_iteration([_build_edge_channel(edges)], iterations, damping), "node"
    )


def team_pagerank(
    teams: DataFrame, iterations: int, damping: float, max_paired_size: int = 32
) -> DataFrame:
    """Like ``weighted_pagerank``, for the graph in which each team adds its weight to every pair of its members.

    ``teams`` has a unique ``team``, a ``weight`` and ``members``: two or more distinct 64-bit integers.
    """
    teams = materialize(teams)
    edges = (
        teams.filter(f"size(members) <= {max_paired_size}")
        .selectExpr("*", "explode(members) AS source")
        .selectExpr(
            "source", "weight", "explode(array_remove(members, source)) AS node"
        )
        .groupBy("source", "node")
        .agg(*to_aliased_columns(weight="sum(weight)"))
    )
    large_teams = teams.filter(f"size(members) > {max_paired_size}")
    if large_teams.isEmpty():
        return weighted_pagerank(edges, iterations, damping)

    edges = materialize(edges)
    memberships = materialize(
        large_teams.selectExpr(
            "team",
            "members",
            "weight AS team_weight",
            "weight * (size(members) - 1L) AS weight",
        )
        .selectExpr("* EXCEPT (members)", "explode(members) AS node")
        .selectExpr("*", "node AS source")
    )
    ranks = _run_power_iteration(
        [_build_edge_channel(edges), _build_team_channel(memberships)],
        iterations,
        damping,
    )
    return _compute_combined_degrees(edges, memberships).join(ranks, "node")


class _MessageChannel:
    """Links that pass rank from ``source`` to ``node``. ``inflow`` is computed from the source's ``share``.

    Large link tables are repartitioned once and cached, so only the contributions are shuffled for the join.
    Small ones are not, since a cache would retain its nearly empty partitions through every iteration.
    """

    def __init__(self, links: DataFrame, inflow_expr: str):
        spark, n_links = links.sparkSession, links.count()
        self._inflow = inflow_expr
        self._salting = Salting(links, "source", n_links)
        self.links = self._salting.spread(links, by=", ".join(links.columns))
        if not fits_one_task(spark, math.ceil(n_links / get_shuffle_partitions(spark))):
            self.links = self.links.repartition(*self._salting.join_on).persist()

    def carry(self, contributions: DataFrame) -> DataFrame:
        """Propagate rank contributions, returning one ``(node, weight, inflow)`` row per link."""
        messages = self.links.join(
            self._salting.copy(contributions).hint("shuffle_hash"),
            self._salting.join_on,
        )
        return messages.selectExpr("node", "weight", f"{self._inflow} AS inflow")


def _build_edge_channel(edges: DataFrame) -> _MessageChannel:
    return _MessageChannel(edges, "weight * share")


def _build_team_channel(memberships: DataFrame) -> _MessageChannel:
    # Each team was a single input row, so its window partition fits in one task.
    return _MessageChannel(
        memberships, "team_weight * (sum(share) OVER (PARTITION BY team) - share)"
    )


def _run_power_iteration(
    channels: Sequence[_MessageChannel], iterations: int, damping: float
) -> DataFrame:
    # Every channel reads the previous ranks, so with multiple channels the query plan would double each iteration.
    checkpoint_interval = _ITERATIONS_PER_CHECKPOINT if len(channels) == 1 else 1
    try:
        # By symmetry a node's incoming weight equals its outgoing weight, so no join is needed to look it up.
        weights = union_all(
            channel.links.select("node", "weight") for channel in channels
        )
        nodes = weights.groupBy("node").agg(*to_aliased_columns(strength="sum(weight)"))
        uniform_rank = 1 / max(nodes.count(), 1)
        aggregates = to_aliased_columns(
            strength="sum(weight)",
            rank=f"{(1 - damping) * uniform_rank}D + {damping}D * sum(inflow)",
        )

        ranks = nodes.selectExpr("*", f"{uniform_rank}D AS rank")
        checkpoint = None
        for iteration in range(1, iterations + 1):
            contributions = ranks.selectExpr(
                "node AS source", "rank / strength AS share"
            )
            ranks = (
                union_all(channel.carry(contributions) for channel in channels)
                .groupBy("node")
                .agg(*aggregates)
            )
            if iteration % checkpoint_interval == 0 or iteration == iterations:
                previous_checkpoint, checkpoint = checkpoint, InterimTable(ranks)
                ranks = checkpoint.rows
                if previous_checkpoint:
                    previous_checkpoint.free()
        return ranks.drop("strength")
    finally:
        for channel in channels:
            channel.links.unpersist()


def _compute_edge_degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(*to_aliased_columns(degree="count(*)"))


def _compute_combined_degrees(edges: DataFrame, memberships: DataFrame) -> DataFrame:
    """Compute each node's ``degree``: its edge neighbours plus its large-team neighbours, minus the overlap.

    Nodes in the same set of large teams share a ``circle`` fingerprint and the same team neighbours. These
    are aggregated once per fingerprint, as a bitset with one row per 64-bit word.
    """
    fingerprint_expr = "struct(bit_xor(xxhash64(team, 1)), bit_xor(xxhash64(team, 2)))"
    fingerprints = materialize(
        memberships.groupBy("node").agg(*to_aliased_columns(circle=fingerprint_expr))
    )
    team_bitsets = memberships.groupBy(
        "team", *to_aliased_columns(word=_word_index_expr("node"))
    ).agg(*to_aliased_columns(bits=f"bit_or({_bit_mask_expr('node')})"))
    neighbour_bitsets = materialize(
        salted_join(
            memberships,
            fingerprints,
            "node",
            spread_by="team",
            max_rows=memberships.count(),
        )
        .select("circle", "team")
        .distinct()
        .join(team_bitsets, "team")
        .groupBy("circle", "word")
        .agg(*to_aliased_columns(bits="bit_or(bits)"))
    )
    team_degrees = fingerprints.join(
        neighbour_bitsets.groupBy("circle").agg(
            *to_aliased_columns(degree="sum(bit_count(bits)) - 1")
        ),
        "circle",
    )
    overlap = (
        salted_join(
            edges, fingerprints, "node", spread_by="source", max_rows=edges.count()
        )
        .selectExpr("*", f"{_word_index_expr('source')} AS word")
        .join(neighbour_bitsets, ["circle", "word"])
        .filter(f"bits & {_bit_mask_expr('source')} != 0")
    )
    partial_degrees = union_all(
        [
            _compute_edge_degrees(edges),
            team_degrees.drop("circle"),
            overlap.selectExpr("node", "-1L AS degree"),
        ]
    )
    return partial_degrees.groupBy("node").agg(
        *to_aliased_columns(degree="sum(degree)")
    )


def _word_index_expr(node: str) -> str:
    return f"shiftright({node}, 6)"


def _bit_mask_expr(node: str) -> str:
    return f"shiftleft(1L, int({node} & 63))"
