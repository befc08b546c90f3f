"""Exact k-nearest neighbours by Jaccard similarity of small sets, without an all-pairs comparison.

Items with identical sets have the same neighbours, and only the top ``k + 1`` of them can be a
neighbour of any item, so the search runs over distinct sets. Among candidates whose intersection
with a query set is exactly S, the smallest sets are the most similar. An inverted index therefore
only needs the top ``k + 1`` items containing each subset, ranked by set size and then merit: any
other item is outranked by at least that many. Each query set then looks up its own subsets.

Large sets have too many subsets, so only some of their members are indexed. The index matches give
a similarity threshold, and a second pass covers the few set sizes that could still reach it. The
threshold also implies a minimum overlap, so that pass probes only the rarest members (prefix filtering).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from reelhouse.functions.sql import to_aliased_columns
from reelhouse.operators.ranking import top_k_per_group
from reelhouse.operators.skew import salted_join
from reelhouse.storage import materialize

_SIMILARITY_ORDER = ("similarity DESC", "merit")
_CANDIDATES_PER_SALT = 256
# All non-empty subsets of the indexed members.
_SUBSETS_EXPR = """slice(
    aggregate(
        indexed, array(slice(indexed, 1, 0)),
        (sets, member) -> concat(sets, transform(sets, subset -> concat(subset, array(member))))),
    2, shiftleft(1, size(indexed)))"""


def find_nearest_neighbours(
    items: DataFrame, k: int, max_indexed_size: int = 10
) -> DataFrame:
    """Return each item's ``k`` nearest neighbours, excluding itself, as ``(item, place, neighbour, similarity)``.

    ``items`` must have a unique ``item``, ``members`` (a sorted, non-empty array without duplicates)
    and a unique ``merit`` that breaks similarity ties, lowest first. Sets with more than
    ``max_indexed_size`` members are treated as large; this setting does not affect the result.
    """
    items = materialize(items)
    n_items, set_sizes = items.selectExpr(
        "count(*)", "collect_set(size(members))"
    ).first()
    distinct_sets = materialize(
        top_k_per_group(items, ["members"], ["merit"], k + 1)
        .groupBy("members")
        .agg(
            *to_aliased_columns(
                set_id="min(item)",
                best="collect_list(struct(merit, item AS neighbour))",
            )
        )
        .selectExpr("*", f"slice(members, 1, {max_indexed_size}) AS indexed")
    )
    # A set shared by k + 1 items already has enough exact matches and needs no search.
    exact_matches = distinct_sets.filter(f"size(best) > {k}").selectExpr(
        "members", "1D AS similarity", "inline(best)"
    )
    query_sets = distinct_sets.filter(f"size(best) <= {k}").drop("best")
    matches = _match_by_subset_index(query_sets, distinct_sets, k)
    if max(set_sizes, default=0) > max_indexed_size:
        matches = materialize(
            top_k_per_group(matches, ["members"], _SIMILARITY_ORDER, k + 1)
        )
        thresholds = matches.groupBy("members").agg(
            *to_aliased_columns(bar=f"if(count(*) > {k}, min(similarity), 0)")
        )
        pending_queries = _explode_candidate_sizes(
            query_sets.join(thresholds, "members"), set_sizes, max_indexed_size
        )
        prefix_matches = _match_by_prefix_filter(pending_queries, distinct_sets, k)
        matches = (
            matches.select(exact_matches.columns)
            .union(prefix_matches.select(exact_matches.columns))
            .distinct()
        )

    neighbours = (
        top_k_per_group(
            exact_matches.union(matches), ["members"], _SIMILARITY_ORDER, k + 1
        )
        .groupBy("members")
        .agg(
            *to_aliased_columns(
                nearest="sort_array(collect_list(struct(place, neighbour, similarity)))"
            )
        )
    )
    return (
        salted_join(
            items.drop("merit"),
            neighbours,
            "members",
            spread_by="item",
            max_rows=n_items,
        )
        .selectExpr(
            "item",
            f"posexplode(slice(filter(nearest, n -> n.neighbour != item), 1, {k})) AS (position, n)",
        )
        .selectExpr("item", "position + 1 AS place", "n.neighbour", "n.similarity")
    )


def _match_by_subset_index(
    query_sets: DataFrame, candidate_sets: DataFrame, k: int
) -> DataFrame:
    candidate_subsets = candidate_sets.selectExpr(
        "members AS other",
        "indexed AS other_indexed",
        "best",
        f"explode({_SUBSETS_EXPR}) AS subset",
    )
    candidates = candidate_subsets.selectExpr("* EXCEPT (best)", "inline(best)")
    subset_index = top_k_per_group(
        candidates, ["subset"], ["size(other)", "merit"], k + 1
    )
    query_subsets = query_sets.selectExpr(
        "members", "indexed", f"explode({_SUBSETS_EXPR}) AS subset"
    )
    similarity = (
        "size(array_intersect(members, other)) / size(array_union(members, other))"
    )
    return (
        query_subsets.join(_hint_sort_merge_join(subset_index), "subset")
        # A candidate matches once per shared subset; deduplicate by keeping the largest.
        .filter(
            "size(array_intersect(indexed, other_indexed)) = size(subset)"
        ).selectExpr("members", f"{similarity} AS similarity", "merit", "neighbour")
    )


def _explode_candidate_sizes(
    query_sets: DataFrame, set_sizes: Sequence[int], max_indexed_size: int
) -> DataFrame:
    """Emit a row per query set and size ``n_other`` that the index does not cover and that could reach ``bar``."""
    size_pairs = query_sets.selectExpr(
        "*",
        "size(members) AS n_own",
        f"explode(array({', '.join(map(str, set_sizes))})) AS n_other",
    )
    # For given sizes, Jaccard similarity is highest when one set contains the other.
    max_similarity = "least(n_own, n_other) / greatest(n_own, n_other)"
    return size_pairs.filter(
        f"greatest(n_own, n_other) > {max_indexed_size} AND {max_similarity} >= bar"
    )


def _match_by_prefix_filter(
    query_sets: DataFrame, candidate_sets: DataFrame, k: int
) -> DataFrame:
    """Find each query set's nearest items among sets of the requested sizes that meet its threshold ``bar``.

    A candidate that shares m of a query set's n members must contain at least one of any n - m + 1 of them.
    """
    postings = candidate_sets.selectExpr(
        "best",
        "members AS other",
        "size(members) AS n_other",
        "explode(members) AS member",
    )
    frequencies = materialize(
        postings.groupBy("member", "n_other").agg(
            *to_aliased_columns(n_offers="count(*)")
        )
    )
    n_salts = f"(n_offers DIV {_CANDIDATES_PER_SALT} + 1)"

    min_overlap = "greatest(ceil(bar * (n_own + n_other) / (1 + bar) - 1e-9), 1)"
    probes = (
        query_sets.selectExpr(
            "members",
            "n_other",
            f"{min_overlap} AS n_needed",
            "explode(members) AS member",
        )
        .join(frequencies, ["member", "n_other"])
        .groupBy("members", "n_other", "n_needed")
        .agg(
            *to_aliased_columns(
                by_rarity="sort_array(collect_list(struct(n_offers, member)))"
            )
        )
        .selectExpr(
            "* EXCEPT (by_rarity)",
            "filter(by_rarity, (m, i) -> i <= size(by_rarity) - n_needed) AS probes",
        )
        .selectExpr("* EXCEPT (probes)", "probes.member AS probed", "inline(probes)")
        .selectExpr(
            "* EXCEPT (n_offers)", f"explode(sequence(0L, {n_salts} - 1)) AS salt"
        )
    )
    salted = postings.join(frequencies, ["member", "n_other"]).selectExpr(
        "*", f"pmod(xxhash64(other), {n_salts}) AS salt"
    )
    overlap = "size(array_intersect(members, other))"
    scored = (
        probes.join(_hint_sort_merge_join(salted), ["member", "n_other", "salt"])
        # A candidate matches once per probed member it contains; deduplicate by keeping the first.
        .filter(
            f"member = get(array_intersect(probed, other), 0) AND {overlap} >= n_needed"
        ).selectExpr(
            "members",
            f"{overlap} / (size(members) + n_other - {overlap}) AS similarity",
            "inline(best)",
        )
    )
    return top_k_per_group(scored, ["members"], _SIMILARITY_ORDER, k + 1)


def _hint_sort_merge_join(exploded: DataFrame) -> DataFrame:
    # Prevent a broadcast join: the optimizer's size estimate ignores the rows added by explode.
    return exploded.hint("merge")
