"""Main text extraction from web pages by two-pass, rule-based block classification (based on Pomikalek, 2011).

The first pass classifies each block independently as good (content), bad (boilerplate) or undecided,
using its link density, length, stop-word density and markup. In the second pass, undecided blocks
inherit a label from their nearest classified neighbours. The detected article container is only a
hint for those blocks; good prose outside it is also kept. Both passes are SQL expressions over each
page's array of blocks, so no shuffle is needed.
"""

from collections.abc import Collection
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from reelhouse.llm.expressions import let
from reelhouse.llm.html_blocks import BLOCK_TYPE, extract_blocks

# The most common function words in English, French, German and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be but by for from had has have he in is it not of on or she that the they this to was we "
    "were which with you "
    "au aux avec ce dans de des du elle en est et il la le les mais ne par pas plus pour que qui se sont sur un une "
    "als auch auf aus das dem den der die ein eine er es für im ist mit nicht sich sie und von wird zu "
    "al como con del el las lo los más no para pero por su una y".split()
)


@dataclass(frozen=True)
class BlockThresholds:
    """Thresholds for the first classification pass. Lengths are in characters."""

    bad_link_density: float = 0.5
    good_link_density: float = 0.2
    good_stop_density: float = 0.2
    likely_length: int = 70
    good_length: int = 160


def extract_main_text(
    pages: DataFrame,
    *,
    rules: BlockThresholds = BlockThresholds(),
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add a ``text`` column with the main content of the full ``html``, one line per block in page order.

    HTML entities are decoded, and whitespace within a block, including ``<br>``, collapses to one space.
    Null, empty and boilerplate-only pages produce an empty string. Malformed markup of any length is parsed
    on a best-effort basis. All rows are preserved, including duplicates. An existing ``text`` column is
    replaced; other columns pass through unchanged, including nulls. Empty input returns an empty DataFrame.
    """
    result_type = DataType.fromDDL(f"array<{BLOCK_TYPE}>")
    arrow_type = to_arrow_type(result_type)
    stop_word_set = frozenset(stop_words)

    @F.arrow_udf(result_type)
    def parse_blocks(html: pa.Array) -> pa.Array:
        return pa.array(
            [extract_blocks(page.as_py() or "", stop_word_set) for page in html],
            arrow_type,
        )

    parsed_pages = pages.select(
        F.struct("*").alias("page"),
        parse_blocks(F.make_valid_utf8("html")).alias("blocks"),
    )
    text = F.expr(
        f"array_join({let(_resolve_undecided_blocks('judged'), judged=_classify_blocks('blocks', rules))}, '\\n')"
    )
    return parsed_pages.select(
        F.col("page").withField("text", text).alias("page")
    ).select("page.*")


def _classify_blocks(blocks: str, rules: BlockThresholds) -> str:
    """Build SQL that labels blocks with ``is_good`` (null if undecided) and adds an empty bad sentinel at each end.

    Within the article, the title and paragraphs that end a sentence are not rejected for link density, and
    boilerplate is dropped up front so that text around an advertisement does not inherit its label.
    """
    is_prose = f"b.link_density <= {rules.good_link_density} AND b.stop_density >= {rules.good_stop_density}"
    allows_links = "b.in_article AND (b.tag = 'h1' OR b.tag = 'p' AND b.is_sentence)"
    is_bad = f"b.in_furniture OR b.link_density > {rules.bad_link_density} AND NOT ({allows_links})"
    is_good = f"CASE WHEN {is_bad} THEN false WHEN {is_prose} AND length(b.text) >= {rules.good_length} THEN true END"
    is_long = f"length(b.text) >= {rules.likely_length}"
    is_likely_content = f"b.in_article OR {is_prose} AND {is_long}"
    is_body_text = (
        f"b.in_article AND b.is_sentence OR (b.is_sentence OR {is_prose}) AND {is_long}"
    )
    is_fragment = f"b.tag IN ('', 'body', 'center', 'div', 'form', 'section') AND NOT ({is_body_text})"
    labels = f"{is_likely_content} AS is_likely, {is_fragment} AS is_scrap, {is_good} AS is_good"
    # If the article starts with dropped boilerplate, carry its gap over to the next remaining block.
    gap = f"if(i = entry, least(b.gap, {blocks}[i].gap), b.gap)"
    classified = let(
        f"transform(filter({blocks}, b -> NOT (b.in_article AND b.in_furniture)), "
        f"(b, i) -> struct(b.text, b.tag, b.depth, {gap} AS gap, b.in_article, {labels}))",
        entry=f"array_position({blocks}.in_article, true) - 1",
    )
    sentinel_labels = (
        "false AS in_article, false AS is_likely, false AS is_scrap, false AS is_good"
    )
    sentinel = (
        f"array(struct('' AS text, '' AS tag, 0 AS depth, 0 AS gap, {sentinel_labels}))"
    )
    return f"concat({sentinel}, {_promote_fallback_block(classified)}, {sentinel})"


def _promote_fallback_block(blocks: str) -> str:
    """Build SQL that marks the longest undecided block as good if the article (or page, if none) has no good block."""
    in_scope = "b.in_article = has_article"
    lengths = f"transform(whole, b -> if({in_scope} AND b.is_good IS NULL, length(b.text), 0))"
    is_good = (
        f"coalesce(b.is_good, if({in_scope} AND length(b.text) = longest, true, NULL))"
    )
    other_fields = (
        "b.text, b.tag, b.depth, b.gap, b.in_article, b.is_likely, b.is_scrap"
    )
    promoted = f"transform(whole, b -> struct({other_fields}, {is_good} AS is_good))"
    max_length = f"if(exists(whole, b -> {in_scope} AND b.is_good IS TRUE), 0, array_max({lengths}))"
    return let(
        promoted,
        longest=max_length,
        has_article="exists(whole, b -> b.in_article)",
        whole=blocks,
    )


def _resolve_undecided_blocks(blocks: str) -> str:
    """Build SQL that labels each run of undecided blocks from its two neighbours and returns the good blocks' text.

    Proximity follows the DOM tree: a run is split at its shallowest gap. A block between two such gaps is
    equally close to both neighbours. If their labels differ, a subheading takes the next neighbour's label,
    and any other block is good if it is likely content or a paragraph without its own wrapper element.

    When a run crosses the article boundary, blocks inside are kept unless they are bare text fragments or
    headings of a bad block. Fragments outside cannot inherit a good label from the article alone.
    """
    decided_indices = f"filter(sequence(0, size({blocks}) - 1), at -> {blocks}[at].is_good IS NOT NULL)"
    prev_good = f"{blocks}[start].is_good"
    next_good = f"{blocks}[decided[n + 1]].is_good"
    inherited_label = (
        f"CASE WHEN i < first_cut THEN {prev_good} WHEN i >= last_cut OR {prev_good} = {next_good} OR b.tag RLIKE '^h[2-6]' "
        f"THEN {next_good} ELSE b.is_likely OR b.tag IN ('p', 'h1') AND b.depth = level + 1 END"
    )
    prev_in_article = f"{blocks}[start].in_article"
    next_in_article = f"{blocks}[decided[n + 1]].in_article"
    is_at_boundary = (
        f"NOT {next_in_article} OR NOT {prev_in_article} AND b.tag NOT RLIKE '^h[2-6]'"
    )
    has_good_outside = f"{prev_good} AND NOT {prev_in_article} OR {next_good} AND NOT {next_in_article}"
    should_keep = (
        f"CASE WHEN i = 0 THEN b.is_good WHEN b.in_article AND NOT b.is_scrap AND ({is_at_boundary}) THEN true "
        f"WHEN NOT b.in_article AND b.is_scrap AND NOT ({has_good_outside}) THEN false ELSE {inherited_label} END"
    )
    run_length = "decided[n + 1] - start"
    good_texts = let(
        f"filter(slice({blocks}, start + 1, {run_length}), (b, i) -> {should_keep}).text",
        first_cut="array_position(gaps, level)",
        last_cut="size(gaps) + 1 - array_position(reverse(gaps), level)",
    )
    run_texts = let(
        good_texts,
        level="array_min(gaps)",
        gaps=f"slice({blocks}, start + 2, {run_length}).gap",
    )
    return let(
        f"flatten(transform(slice(decided, 1, size(decided) - 1), (start, n) -> {run_texts}))",
        decided=decided_indices,
    )
