"""Mix sources to target weights using weighted random sampling (Efraimidis and Spirakis, 2006).

Each source first contributes as many full epochs as fit in its target size. To fill the remainder,
each document gets an exponential random key divided by its quality, and documents are selected in key
order until their cumulative size covers it. This is quality-weighted sampling without replacement.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.sql import literal, to_aliased_columns
from reelhouse.llm.ordering import with_prefix_sum
from reelhouse.llm.text import WORD_PATTERN
from reelhouse.operators.skew import salted_join
from reelhouse.storage import InterimTable, materialize

MIN_QUALITY = 0.01

# Non-null join key that sorts sources by code point, with the null source last.
_SOURCE_KEY = "coalesce('0' || source, '1')"


def with_size_and_quality(docs: DataFrame) -> DataFrame:
    """Add ``size`` (the word count of ``text``) and a ``quality`` score from 0 to 1; both are 0 if there are no words.

    Quality is the fraction of characters that are letters or whitespace times the ratio of distinct
    words to total words, so both symbol noise and repetition lower it.
    """
    words = f"regexp_extract_all(coalesce(text, ''), {literal(WORD_PATTERN)}, 0)"
    noise_pattern = literal(r"[^\p{L}\s]")
    distinct_ratio = f"try_divide(size(array_distinct({words})), size({words}))"
    quality = f"coalesce({distinct_ratio} * (1 - try_divide(regexp_count(text, {noise_pattern}), length(text))), 0)"
    return docs.withColumns(
        {"size": F.expr(f"bigint(size({words}))"), "quality": F.expr(quality)}
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` (the number of times a document appears in the mix).

    ``docs`` must have ``doc_id``, ``source``, ``size`` and ``quality``. ``weights`` is either a mapping
    from source to weight (default 0) or a sequence assigned round-robin to the sources in code point
    order, nulls last. The overall budget is ``share`` of the total size. Each target is capped at
    ``max_epochs`` times its source's size, and the excess is redistributed to the other sources by
    weight. Documents are never split, so each source ends up within half a document of its target.
    The result is deterministic for a given seed, regardless of partitioning.

    Only the sampling keys are sorted, in range partitions that split large sources. This yields one
    cutoff per source to compare with each document's key, which avoids sorting the texts.

    A null source is treated as a separate source. A null or negative size counts as 0. A quality that is
    null, NaN or below ``MIN_QUALITY`` counts as ``MIN_QUALITY``. Rows equal in all four columns get the same
    key and are selected or skipped together; a null ``doc_id`` is an ordinary value. Other columns pass
    through unchanged unless an added column replaces them. Empty input returns an empty DataFrame.
    """
    doc_hash = f"xxhash64({seed}L, doc_id, size, quality)"
    uniform = f"(shiftrightunsigned({doc_hash}, 12) + 0.5D) / {2**52}"
    sampling_key = f"-ln({uniform}) / greatest(nanvl(quality, 0), {MIN_QUALITY}D)"
    keyed_docs = docs.select(
        F.struct("*").alias("document"),
        *to_aliased_columns(
            source_key=_SOURCE_KEY,
            key=sampling_key,
            draw=doc_hash,
            size="greatest(bigint(size), 0)",
        ),
    )
    with InterimTable(keyed_docs.drop("document")) as keys:
        sizes = materialize(
            keys.groupBy("source_key").agg(*to_aliased_columns(source_size="sum(size)"))
        )
        targets = _compute_target_sizes(
            materialize(_with_source_weights(sizes, weights)), share, max_epochs
        )
        n_docs = keys.count()
        sampling_plan = materialize(_with_cutoffs(materialize(targets), keys, n_docs))

    docs_with_plan = salted_join(
        keyed_docs, sampling_plan, "source_key", spread_by="draw", max_rows=n_docs
    )
    copies = "int(epochs + if(struct(key, draw) <= cutoff, 1, 0))"
    document = (
        F.col("document")
        .dropFields("source_size", "target", "copies")
        .alias("document")
    )
    mixed_docs = docs_with_plan.select(
        document, "source_size", "target", *to_aliased_columns(copies=copies)
    )
    return mixed_docs.select("document.*", "source_size", "target", "copies")


def repeat_documents(mixed_docs: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, replacing that column with a zero-based ``epoch``."""
    epochs = F.expr("explode(sequence(0, copies - 1))")
    return mixed_docs.filter("copies > 0").withColumn("epoch", epochs).drop("copies")


def _with_source_weights(
    sizes: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    """Add each source's ``weight`` and ``source_start``, the cumulative size of the preceding sources."""
    if isinstance(weights, Mapping):
        source_keys = ["1" if source is None else f"0{source}" for source in weights]
        weight_map = F.map_from_arrays(
            F.lit(source_keys), F.lit([float(weight) for weight in weights.values()])
        )
        sources = sizes.withColumn(
            "weight", F.coalesce(F.try_element_at(weight_map, "source_key"), F.lit(0.0))
        )
    else:
        round_robin_weight = F.get(
            F.lit([float(weight) for weight in weights]),
            F.expr(f"int(place % {len(weights)})"),
        )
        sources = (
            with_prefix_sum(sizes, ["source_key"], "1", "place")
            .withColumn("weight", round_robin_weight)
            .drop("place")
        )
    return with_prefix_sum(sources, ["source_key"], "source_size", "source_start")


def _compute_target_sizes(
    sources: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Allocate target sizes by water-filling: raise the size per unit weight until no more sources hit their cap."""
    max_size = f"source_size * {max_epochs}"
    size_per_weight = 0.0
    while True:
        is_capped = f"{max_size} <= weight * {size_per_weight!r}D"
        remaining_budget, uncapped_weight = sources.selectExpr(
            f"sum(source_size) * {share!r}D - sum(if({is_capped}, {max_size}, 0))",
            f"sum(if({is_capped}, 0, weight))",
        ).first()
        if not uncapped_weight or remaining_budget / uncapped_weight <= size_per_weight:
            break
        size_per_weight = remaining_budget / uncapped_weight
    return sources.selectExpr(
        "* EXCEPT (weight)",
        f"least(weight * {size_per_weight!r}D, {max_size}) AS target",
        "coalesce(floor(try_divide(target, source_size)), 0) AS epochs",
    )


def _with_cutoffs(targets: DataFrame, keys: DataFrame, n_docs: int) -> DataFrame:
    """Add ``cutoff``, the sampling key of the last document in the partial epoch, or null if that epoch is empty."""
    ordered_keys = with_prefix_sum(
        keys, ["source_key", "key", "draw"], "size", "before"
    )
    keys_with_targets = salted_join(
        ordered_keys, targets, "source_key", spread_by="draw", max_rows=n_docs
    )
    sampled_keys = keys_with_targets.filter(
        "before - source_start + size / 2 < target - epochs * source_size"
    )
    cutoffs = sampled_keys.groupBy("source_key").agg(
        *to_aliased_columns(cutoff="max(struct(key, draw))")
    )
    return targets.join(cutoffs, "source_key", "left").drop("source_start")
