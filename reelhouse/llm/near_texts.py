"""Near-duplicate text detection using MinHash LSH, odd sketch filtering and exact Jaccard verification.

1. Documents with identical shingle sets form one equivalence class, so exact duplicates add no further cost.
2. Classes that share an LSH bucket and have matching odd sketches are merged into candidate groups.
3. Within each group, edges are verified on the full shingle sets and merged into connected components.

Steps 2 and 3 first compare each group's members with a single leader. This resolves almost every group
and collapses large sets of near-duplicates into one clique. Unmatched members are compared with all others
in tiles, so no edges are lost and no pairs are shuffled. If they exceed one block in a bucket, as happens
with widely shared passages, the bucket is first pruned by rare shingles (``crowds``), which also loses no edges.

Classes, buckets and candidate groups can be arbitrarily skewed. Their summary rows are therefore joined to
the members with a size-checked broadcast or a salted join, so the members never end up in a single task.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.sql import to_aliased_columns
from reelhouse.llm.crowds import thin_crowds
from reelhouse.llm.links import EDGE_SCHEMA, resolve_components
from reelhouse.llm.odd_sketches import (
    SKETCH_WORDS,
    compute_band_keys,
    compute_hamming_distances,
    max_hamming_distance,
    compute_odd_sketches,
    build_shingle_sets,
)
from reelhouse.llm.text import (
    lengths_to_offsets,
    iter_text_chunks,
    to_list_array,
    sum_segments,
)
from reelhouse.llm.tiles import (
    NO_CLIQUE,
    TileComparator,
    min_id_per_component,
    map_tiles,
    get_tile_slices,
    find_component_roots,
)
from reelhouse.llm.vectors import to_padded_matrix
from reelhouse.operators.skew import join_stored
from reelhouse.storage import InterimTable, materialize, materialize_step

_BLOCK_ROWS = 1024
_BLOCK_BYTES = 2**22


def cluster_near_duplicate_texts(
    docs: DataFrame, *, shingle_words: int = 5, min_percent: int = 80, seed: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the cluster's minimum id) and ``kept`` for each input row.

    A document's shingle set holds the 64-bit hashes of all distinct ``shingle_words``-word sequences in its
    full ``text``, with ASCII letters lowercased. Two documents are linked only if their Jaccard similarity is
    at least ``min_percent`` percent. The false negative rate is about 1 in 10,000 for pairs exactly at the
    threshold and much lower for more similar pairs.

    A text with fewer words forms a single shingle. Null or wordless texts have no shingles and match nothing.
    Rows with a null id also match nothing; they are kept with a null component. Rows with the same id count as
    one document, linked through any of its texts. Other columns are ignored. Empty input returns no rows.
    """
    return materialize_step(
        _cluster_texts,
        docs.selectExpr("bigint(doc_id) AS id", "text"),
        shingle_words,
        min_percent,
        seed,
    ).rows


def drop_near_duplicate_texts(
    docs: DataFrame, *, shingle_words: int = 5, min_percent: int = 80, seed: int = 0
) -> DataFrame:
    """Return the full rows of ``docs`` that ``cluster_near_duplicate_texts`` keeps, deduplicated by non-null id."""
    clusters = cluster_near_duplicate_texts(
        docs, shingle_words=shingle_words, min_percent=min_percent, seed=seed
    )
    keyed_docs = docs.selectExpr("bigint(doc_id) AS doc_id", "struct(*) AS document")
    canonical_docs = keyed_docs.filter("doc_id IS NOT NULL").join(
        clusters.filter("kept"), "doc_id", "semi"
    )
    row_number = "row_number() OVER (PARTITION BY doc_id ORDER BY document.text NULLS LAST) AS place"
    deduplicated = canonical_docs.selectExpr("document", row_number).filter("place = 1")
    return deduplicated.select("document.*").union(docs.filter("doc_id IS NULL"))


def _cluster_texts(
    texts: DataFrame, shingle_words: int, min_percent: int, seed: int
) -> DataFrame:
    max_bits = max_hamming_distance(min_percent / 100)
    sketches = materialize(
        _compute_sketches(texts, shingle_words, min_percent / 100, seed)
    )
    by_fingerprint = sketches.filter("id IS NOT NULL AND n_shingles > 0").groupBy(
        "fingerprint"
    )
    classes = materialize(
        by_fingerprint.agg(
            *to_aliased_columns(
                id="min(id)", bands="first(bands)", sketch="first(sketch)"
            )
        )
    )
    prune_buckets = partial(
        thin_crowds,
        texts=texts,
        shingle_words=shingle_words,
        min_percent=min_percent,
        rare=_BLOCK_ROWS,
    )
    candidates = materialize_step(
        _find_candidate_groups, classes, max_bits, prune_buckets
    ).rows
    roots = _verify_candidates(
        candidates, texts, shingle_words, min_percent, max_bits
    ).toDF("id", "root")
    labels = InterimTable(
        classes.join(roots, "id", "left").selectExpr(
            "fingerprint", "coalesce(root, id) AS root"
        )
    )
    return join_stored(
        sketches, labels, "fingerprint", spread_by="id", how="left"
    ).selectExpr(
        "id AS doc_id",
        "n_shingles",
        "if(id IS NULL, NULL, coalesce(root, id)) AS component_id",
        "id <=> component_id AS kept",
    )


def _compute_sketches(
    texts: DataFrame, shingle_words: int, similarity: float, seed: int
) -> DataFrame:
    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for chunk in iter_text_chunks(batch["text"]):
                sets = build_shingle_sets(chunk, shingle_words)
                samples = sets.samples(seed)
                parts.append(
                    (
                        sets.sizes,
                        sets.fingerprints(),
                        compute_band_keys(samples, similarity),
                        compute_odd_sketches(samples),
                    )
                )
            sizes, fingerprints, bands, sketches = map(np.concatenate, zip(*parts))
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "n_shingles": sizes,
                    "fingerprint": pa.array(
                        [fingerprint.tobytes() for fingerprint in fingerprints],
                        pa.binary(),
                    ),
                    "bands": _to_list_array(bands),
                    "sketch": _to_list_array(sketches),
                }
            )

    schema = "id bigint, n_shingles bigint, fingerprint binary, bands array<bigint>, sketch array<bigint>"
    return texts.mapInArrow(sketch_partition, schema)


def _find_candidate_groups(
    classes: DataFrame, max_bits: int, thin: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return ``(id, sketch, group, centrality)`` for classes that may have a near-duplicate; no edge crosses groups."""

    def compare_tile(rows: pa.RecordBatch, n_first: int) -> dict[str, np.ndarray]:
        return _build_spanning_edges(
            rows,
            find_component_roots(_match_sketches(rows, n_first, max_bits), len(rows)),
        )

    sketches = classes.select("id", "sketch")
    members = _assign_leader_cliques(
        classes.selectExpr("id", "explode(bands) AS group"), sketches, max_bits
    )
    unmatched_counts = (
        members.filter(f"clique = {NO_CLIQUE}")
        .groupBy("group")
        .agg(*to_aliased_columns(n_loose="count(*)"))
    )
    skewed_buckets = InterimTable(unmatched_counts.filter(f"n_loose > {_BLOCK_ROWS}"))
    if not skewed_buckets.rows.isEmpty():
        flagged_members = join_stored(
            members, skewed_buckets, "group", spread_by="id", how="left"
        )
        pruned_members = materialize_step(
            thin, flagged_members.filter("n_loose IS NOT NULL").select("id", "group")
        ).rows
        unskewed_members = flagged_members.filter("n_loose IS NULL").drop("n_loose")
        members = unskewed_members.unionByName(
            _assign_leader_cliques(pruned_members, sketches, max_bits)
        )

    roots = resolve_components(
        _build_edges(members.withColumn("load", F.lit(1 / _BLOCK_ROWS)), compare_tile)
    )
    centrality = members.groupBy("id").agg(*to_aliased_columns(centrality="sum(size)"))
    candidates = roots.selectExpr(
        "explode(array(node, root)) AS id", "root AS group"
    ).distinct()
    return candidates.join(centrality, "id").join(sketches, "id")


def _assign_leader_cliques(
    members: DataFrame, sketches: DataFrame, max_bits: int
) -> DataFrame:
    """Join sketches to members of shared buckets, assigning those that match their leader's sketch to one clique."""
    buckets = members.groupBy("group").agg(
        *to_aliased_columns(size="count(*)", leader="min_by(id, xxhash64(id))")
    )
    hamming_distance = " + ".join(
        f"bit_count(sketch[{word}] ^ leader_sketch[{word}])"
        for word in range(SKETCH_WORDS)
    )
    clique = f"if({hamming_distance} <= {max_bits}, 0, {NO_CLIQUE}) AS clique"
    shared_buckets = InterimTable(
        buckets.filter("size > 1").join(
            sketches.toDF("leader", "leader_sketch"), "leader"
        )
    )
    members_with_leader = join_stored(
        members, shared_buckets, "group", spread_by="id"
    ).join(sketches, "id")
    return materialize(
        members_with_leader.selectExpr("* EXCEPT (leader_sketch)", clique)
    )


def _verify_candidates(
    candidates: DataFrame,
    texts: DataFrame,
    shingle_words: int,
    min_percent: int,
    max_bits: int,
) -> DataFrame:
    def iter_shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
        return (
            shingles
            for chunk in iter_text_chunks(column)
            for shingles in build_shingle_sets(chunk, shingle_words).each()
        )

    def meets_threshold(n_shared: np.ndarray, n_total: np.ndarray) -> np.ndarray:
        return 100 * n_shared >= min_percent * (n_total - n_shared)

    @F.arrow_udf("int")
    def assign_clique(text: pa.Array, leader_text: pa.Array) -> pa.Array:
        pairs = zip(iter_shingle_sets(text), iter_shingle_sets(leader_text))
        matches = (
            meets_threshold(
                len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b)
            )
            for a, b in pairs
        )
        return pa.array(
            [0 if is_match else NO_CLIQUE for is_match in matches], pa.int32()
        )

    def compare_tile(rows: pa.RecordBatch, n_first: int) -> dict[str, np.ndarray]:
        sets = list(iter_shingle_sets(rows["text"]))
        sizes = np.array([len(shingles) for shingles in sets])
        vocabulary, shingle_ids = np.unique(np.concatenate(sets), return_inverse=True)
        encoded_sets = np.split(shingle_ids, lengths_to_offsets(sizes)[1:-1])
        last_seen_row = np.full(len(vocabulary), -1, np.int32)

        def verify_pairs(row: int, others: np.ndarray) -> np.ndarray:
            last_seen_row[encoded_sets[row]] = row
            is_shared = (
                last_seen_row[
                    np.concatenate([encoded_sets[other] for other in others.tolist()])
                ]
                == row
            )
            return meets_threshold(
                sum_segments(
                    is_shared.astype(np.int32), lengths_to_offsets(sizes[others])
                ),
                sizes[row] + sizes[others],
            )

        return _build_spanning_edges(
            rows,
            find_component_roots(
                _match_sketches(rows, n_first, max_bits), len(rows), verify_pairs
            ),
        )

    members = materialize(
        candidates.hint("shuffle_hash").join(texts.filter("text IS NOT NULL"), "id")
    )
    # Use the member that shares the most buckets as the leader, since it is most likely the original.
    most_central = members.groupBy("group").agg(
        *to_aliased_columns(best="max_by(struct(id, text), struct(centrality, id))")
    )
    leaders = InterimTable(
        most_central.selectExpr(
            "group", "best.id AS leader", "best.text AS leader_text"
        )
    )
    members_with_leader = join_stored(members, leaders, "group", spread_by="id")
    members_with_clique = members_with_leader.withColumn(
        "clique", assign_clique("text", "leader_text")
    )
    load = f"greatest(1D / {_BLOCK_ROWS}, least(octet_length(text) / {_BLOCK_BYTES}, 0.5D)) AS load"
    members_with_load = materialize(
        members_with_clique.selectExpr("* EXCEPT (leader_text, centrality)", load)
    )
    return resolve_components(_build_edges(members_with_load, compare_tile))


def _build_edges(members: DataFrame, compare_tile: TileComparator) -> DataFrame:
    """Return edges from clique members to their leader, plus those found by tiled comparison of unmatched members."""
    leader_edges = members.filter(f"clique != {NO_CLIQUE}").selectExpr(
        "id AS a", "leader AS b"
    )
    return leader_edges.union(
        map_tiles(members.drop("leader", "size"), compare_tile, EDGE_SCHEMA)
    )


def _match_sketches(rows: pa.RecordBatch, n_first: int, max_bits: int) -> np.ndarray:
    sketches = to_padded_matrix(rows["sketch"], SKETCH_WORDS).view(np.uint64)
    first, second = get_tile_slices(len(rows), n_first)
    matches = compute_hamming_distances(sketches[first], sketches[second]) <= max_bits
    return np.triu(matches, 1) if first == second else matches


def _build_spanning_edges(
    rows: pa.RecordBatch, roots: np.ndarray
) -> dict[str, np.ndarray]:
    ids = rows["id"].to_numpy()
    min_ids = min_id_per_component(ids, roots)
    return {"a": ids[ids != min_ids], "b": min_ids[ids != min_ids]}


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(
        matrix.view(np.int64).ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )
