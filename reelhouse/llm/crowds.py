"""Prefix filtering for oversized buckets caused by boilerplate shared across otherwise dissimilar texts.

Order all shingles by ascending document frequency. Two matching texts must share a shingle in their
prefixes, since neither can have many shingles that the other lacks (Chaudhuri, Ganti and Kaushik, 2006).
If a text's prefix contains only rare shingles, all its matches are among the few texts containing them,
so it can be removed from its oversized buckets. Only texts made up almost entirely of common shingles remain.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelhouse.functions.sql import to_aliased_columns
from reelhouse.llm.odd_sketches import build_shingle_sets
from reelhouse.llm.text import iter_text_chunks, to_list_array
from reelhouse.operators.skew import salted_join
from reelhouse.storage import materialize


def thin_crowds(
    entries: DataFrame,
    texts: DataFrame,
    *,
    shingle_words: int,
    min_percent: int,
    rare: int,
) -> DataFrame:
    """Prune ``(id, group)`` buckets while ensuring that matching texts that shared a bucket still share one.

    ``texts`` has ``id`` and ``text`` columns. A shingle is rare if it occurs in at most ``rare`` of the texts in
    ``entries``, which also caps the size of new buckets. Rows with duplicate ids count as separate texts.
    """
    shingle_sets_df = materialize(
        _build_shingle_sets(
            texts.join(entries.select("id").distinct(), "id"), shingle_words
        )
    )
    # Slack is the maximum number of a text's shingles that a matching text can be missing.
    slack_df = shingle_sets_df.selectExpr(
        "row", "id", f"n_shingles * {100 - min_percent} DIV 100 AS slack"
    )
    rare_groups_df = _group_rare_shingles(shingle_sets_df, rare)

    offset_expr = "sum(n_shared) OVER (PARTITION BY row ORDER BY n_holders, group ROWS UNBOUNDED PRECEDING) - n_shared"
    offsets_df = rare_groups_df.join(slack_df, "row").selectExpr(
        "*", f"{offset_expr} AS n_earlier"
    )
    prefix_buckets_df = (
        offsets_df.filter("n_holders > 1 AND n_earlier <= slack")
        .select("id", "group")
        .distinct()
    )

    rare_counts_df = rare_groups_df.groupBy("row").agg(
        *to_aliased_columns(n_rare="sum(n_shared)")
    )
    unpruned_df = slack_df.join(rare_counts_df, "row", "left").filter(
        "coalesce(n_rare, 0) <= slack"
    )
    return prefix_buckets_df.unionByName(entries.join(unpruned_df, "id", "semi"))


def _build_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for chunk in iter_text_chunks(batch["text"]):
                ids = batch["id"].slice(offset, chunk.n_texts)
                shingle_sets = build_shingle_sets(chunk, shingle_words)
                shingles = to_list_array(
                    shingle_sets.hashes.view(np.int64), shingle_sets.bounds
                )
                yield pa.record_batch(
                    {"id": ids, "n_shingles": shingle_sets.sizes, "shingles": shingles}
                )
                offset += chunk.n_texts

    shingle_sets_df = texts.mapInArrow(
        extract_shingles, "id bigint, n_shingles bigint, shingles array<bigint>"
    )
    return shingle_sets_df.selectExpr("monotonically_increasing_id() AS row", "*")


def _group_rare_shingles(shingle_sets_df: DataFrame, rare: int) -> DataFrame:
    """Group rare shingles by posting list, returning one row per text and ``group`` with text and shingle counts."""
    postings_df = shingle_sets_df.selectExpr("row", "explode(shingles) AS shingle")
    common_shingles_df = materialize(
        postings_df.groupBy("shingle").count().filter(f"count > {rare}")
    )
    (n_postings,) = shingle_sets_df.selectExpr("coalesce(sum(n_shingles), 0)").first()
    joined_df = salted_join(
        postings_df,
        common_shingles_df,
        "shingle",
        spread_by="row",
        max_rows=n_postings,
        how="left",
    )
    posting_lists_df = (
        joined_df.filter("count IS NULL")
        .groupBy("shingle")
        .agg(*to_aliased_columns(rows="sort_array(collect_list(row))"))
    )
    groups_df = posting_lists_df.groupBy("rows").agg(
        *to_aliased_columns(n_shared="count(*)")
    )
    keyed_groups_df = groups_df.selectExpr(
        "*", "xxhash64(rows) AS group", "size(rows) AS n_holders"
    )
    return materialize(
        keyed_groups_df.selectExpr(
            "explode(rows) AS row", "group", "n_holders", "n_shared"
        )
    )
