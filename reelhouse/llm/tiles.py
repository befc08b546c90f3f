"""Run pairwise comparisons within groups of any size using tasks of bounded size.

A small group is a single tile. A large group is hash-partitioned into blocks, and each pair of blocks
to compare forms a tile. Members of a clique are known to be connected, so blocks of the same clique are
never compared: a group dominated by one clique, such as a heavily duplicated record, has linear cost.
Tasks return a spanning forest of the edges they find rather than every matching pair.
"""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelhouse.functions.sql import to_aliased_columns
from reelhouse.operators.skew import join_stored, get_shuffle_partitions
from reelhouse.storage import InterimTable

TileComparator = Callable[[pa.RecordBatch, int], Mapping[str, np.ndarray]]

NO_CLIQUE = -1

_TILES_PER_BATCH = 256


def map_tiles(members: DataFrame, compare: TileComparator, schema: str) -> DataFrame:
    """Assign each pair of group members that do not share a clique to exactly one tile, and compare each tile.

    ``members`` has ``group``, ``id``, ``clique`` (a low-cardinality number, or ``NO_CLIQUE``) and ``load``,
    the fraction of a block that the member occupies. It is read more than once. ``compare(rows, n_left)``
    is called for each tile: if ``n_left`` equals the row count, it should compare all pairs of rows,
    and otherwise each of the first ``n_left`` rows with each of the remaining rows.
    """
    clique_stats = members.groupBy("group", "clique").agg(
        *to_aliased_columns(n_blocks="int(ceil(sum(load)))", n_members="count(*)")
    )
    groups = clique_stats.groupBy("group").agg(
        *to_aliased_columns(
            parts="collect_list(struct(clique, n_blocks))", size="sum(n_members)"
        )
    )
    layout = InterimTable(
        groups.filter(
            f"size > 1 AND (size(parts) > 1 OR parts[0].clique = {NO_CLIQUE})"
        ).drop("size")
    )

    n_clique_blocks = "filter(parts, p -> p.clique = clique)[0].n_blocks"
    blocks_to_compare = (
        f"flatten(transform(filter(parts, p -> p.clique != clique OR clique = {NO_CLIQUE}), "
        "p -> transform(sequence(0, p.n_blocks - 1), block -> struct(p.clique, block))))"
    )
    replicated = join_stored(members, layout, "group", spread_by="id").selectExpr(
        "* EXCEPT (parts, load)",
        f"struct(clique, int(pmod(xxhash64(id), {n_clique_blocks})) AS block) AS own",
        f"explode({blocks_to_compare}) AS other",
    )
    tiled = replicated.selectExpr(
        "* EXCEPT (own, other)",
        "xxhash64(least(own, other), greatest(own, other)) AS tile",
        "own <= other AS is_first",
        "own = other AS is_one_block",
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = []
        for rows in iter_key_groups(batches, "group", "tile"):
            n_left = rows["is_first"].true_count
            if n_left and (n_left < len(rows) or rows["is_one_block"][0].as_py()):
                results.append(compare(rows, n_left))
            if len(results) == _TILES_PER_BATCH:
                yield _concat_results(results)
                results = []
        if results:
            yield _concat_results(results)

    partitioned = tiled.repartition(
        get_shuffle_partitions(members.sparkSession), "group", "tile"
    )
    return partitioned.sortWithinPartitions(
        "group", "tile", partitioned["is_first"].desc(), "id"
    ).mapInArrow(compare_tiles, schema)


def iter_key_groups(
    batches: Iterator[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Yield groups of consecutive rows with equal integer keys, merging groups that span batches."""
    pending = None
    for batch in filter(len, batches):
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        columns = np.stack([rows[key].to_numpy() for key in keys])
        starts = [
            0,
            *(
                np.flatnonzero((columns[:, 1:] != columns[:, :-1]).any(axis=0)) + 1
            ).tolist(),
        ]
        for start, end in zip(starts, starts[1:]):
            yield rows[start:end]
        pending = rows[starts[-1] :]
    if pending is not None:
        yield pending


def get_tile_slices(n_rows: int, n_left: int) -> tuple[slice, slice]:
    """Return the slices of a tile that form the rows and the columns of its comparison matrix."""
    return slice(0, n_left), slice(n_left % n_rows, n_rows)


def find_component_roots(
    candidates: np.ndarray,
    n_rows: int,
    verify: Callable[[int, np.ndarray], np.ndarray] | None = None,
) -> np.ndarray:
    """Return the lowest row index in each tile row's connected component, using true ``candidates`` cells as edges.

    If ``verify(row, neighbors)`` is given, only the edges it accepts count. It is not called for
    pairs of rows that are already connected.
    """
    roots = np.arange(n_rows)
    column_offset = n_rows - candidates.shape[1]
    for row in np.flatnonzero(candidates.any(axis=1)):
        neighbors = (
            np.flatnonzero(candidates[row] & (roots[column_offset:] != roots[row]))
            + column_offset
        )
        if verify and len(neighbors):
            neighbors = neighbors[verify(row, neighbors)]
        if len(neighbors):
            merge_mask = np.zeros(n_rows, bool)
            merge_mask[roots[neighbors]] = merge_mask[roots[row]] = True
            roots[merge_mask[roots]] = merge_mask.argmax()
    return roots


def min_id_per_component(ids: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """Return the minimum id in each row's connected component."""
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    return min_ids[roots]


def _concat_results(results: list[Mapping[str, np.ndarray]]) -> pa.RecordBatch:
    return pa.record_batch(
        {
            name: np.concatenate([result[name] for result in results])
            for name in results[0]
        }
    )
