"""Detect and mask credentials in text using only Spark SQL expressions.

Three regexes detect secrets with a known format. In addition, every long string of key characters
is a candidate unless it matches an allowlist pattern. A window slides over each run of one character
class in the candidate, and the run is a secret if the Shannon entropy of any window reaches the class's
threshold. The scan is a single projection, so it needs no shuffle and is unaffected by key skew.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_letters, digits, hexdigits

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.sql import any_of, literal, matches
from reelhouse.llm.expressions import let, prefix_scan


@dataclass(frozen=True)
class SecretPattern:
    """A regex whose ``group`` captures a secret of at least ``min_length`` characters. The group must end the match."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """An ASCII alphabet with its sliding window size and entropy threshold, in bits per character."""

    kind: str
    alphabet: str
    window: int
    min_entropy: float


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

SECRET_PATTERNS = (
    SecretPattern("assign", _ASSIGNMENT_PATTERN, group=2, min_length=8),
    SecretPattern("access", "AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", "[0-9a-f]{32,}"),
)

# Ordered from narrowest to widest. A run is checked against the first class that contains all its characters.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", hexdigits, window=20, min_entropy=3.0),
    CharacterClass("entropy_alnum", ascii_letters + digits, window=20, min_entropy=3.6),
    CharacterClass(
        "entropy_base64", ascii_letters + digits + "+/_-", window=20, min_entropy=3.8
    ),
)

_UUID_PATTERN = r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}"
_CONSONANTS_PATTERN = "[b-df-hj-np-tv-xz]{0,4}+"
# Identifier parts: pronounceable words and fillers (acronyms, short words or numbers).
_SYLLABLES_PATTERN = f"(?:[AEIOUY]|[A-Z]?+{_CONSONANTS_PATTERN}[aeiouy])(?:{_CONSONANTS_PATTERN}[aeiouy])*+{_CONSONANTS_PATTERN}"
_WORD_PATTERN = f"(?=[A-Z]?+[a-z]{{3}}){_SYLLABLES_PATTERN}(?![a-z])[-_/]*+"
_FILLER_PATTERN = "(?>[A-Z]{2,5}(?![a-z])|(?:[A-Z]|(?<![A-Za-z0-9]))[a-z]{1,4}+(?![a-z])|[0-9]{1,4}+)[-_/]*+"

ALLOWLIST_PATTERNS = (
    # Words, numbers and UUIDs, alone or joined into a path, slug or constant name.
    f"^(?:(?:{_UUID_PATTERN}|[A-Z]?[a-z]++|[A-Z]++|[0-9]++)[0-9]{{0,4}}+(?:[-_/+]++|$)|[-_/+])++$",
    # Camel-case identifiers: either words only, or at least three words with a few fillers between them.
    "^(?:[a-z]{2,}+)?+(?:[A-Z][a-z]{2,}+|[-_/][a-z]*+)++[0-9]{0,4}$",
    f"^[-_/]*+(?:(?:(?!{_WORD_PATTERN}){_FILLER_PATTERN}){{0,2}}+{_WORD_PATTERN}){{3,}}+(?:{_FILLER_PATTERN}){{0,2}}+$",
    # Subresource integrity hashes.
    "^sha(?:256|384|512)-",
)

# Sequential characters and sample-key markers. These suppress only the matching run, not the rest of its path.
PLACEHOLDER_PATTERNS = ("(?i)abcdefghij|0123456789|example|placeholder|redacted|x{8}",)

_EMPTY_SPANS = (
    "CAST(array() AS array<struct<start: bigint, end: bigint, kind: string>>)"
)


def find_secrets(
    docs: DataFrame,
    *,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: Sequence[str] = ALLOWLIST_PATTERNS,
    placeholders: Sequence[str] = PLACEHOLDER_PATTERNS,
    whole_matches: bool = False,
) -> DataFrame:
    """Add a ``secrets`` column with the ``(start, end, kind)`` spans of the secrets in ``text``.

    Offsets are zero-based code points and ``end`` is exclusive. Spans are sorted by start, then by the
    position of their kind in ``patterns`` and ``classes``. Only spans of different kinds can overlap.
    ``allowed`` holds Java regexes that suppress a matching entropy candidate or run, while
    ``placeholders`` suppress only a matching run. Neither suppresses a match of ``patterns``.

    The span of a pattern match covers only the secret, so masking leaves a name like ``password=``
    readable. With ``whole_matches`` it covers the entire match, including the name.

    Null or empty text has no spans, and text of any length is scanned in full. Rows are scanned
    independently and all are kept, including duplicates. Other columns pass through unchanged, even if
    null, but an existing ``secrets`` column is replaced. Empty input gives empty output.
    """
    span_exprs = [_find_pattern_spans(rule, whole_matches) for rule in patterns]
    if classes:
        span_exprs.append(_find_high_entropy_spans(classes, allowed, placeholders))
    kinds = f"array({', '.join(literal(rule.kind) for rule in (*patterns, *classes))})"
    spans = f"concat({', '.join([_EMPTY_SPANS, *span_exprs])})"
    sortable_spans = f"transform({spans}, s -> struct(s.start, array_position({kinds}, s.kind) AS place, s))"
    return docs.withColumn("secrets", F.expr(f"sort_array({sortable_spans}).s"))


def mask_secrets(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Replace each contiguous range of ``text`` covered by ``secrets`` with ``mask``, leaving the rest unchanged."""
    slice_template = (
        "array_join(slice(characters, int({start}) + 1, int({end} - {start})), '')"
    )
    previous_end = "coalesce(get(covered, i - 1), 0)"
    gap = slice_template.format(start=previous_end, end="s.start")
    gap_and_mask = (
        f"if(i = 0 OR s.start > {previous_end}, {gap} || {literal(mask)}, '')"
    )
    suffix = slice_template.format(
        start="element_at(covered, -1)", end="size(characters)"
    )
    masked = let(
        f"array_join(transform(secrets, (s, i) -> {gap_and_mask}), '') || {suffix}",
        characters="split(text, '')",
        covered=prefix_scan("secrets.end", "greatest({}, {})"),
    )
    return docs.withColumn("text", F.expr(f"if(size(secrets) > 0, {masked}, text)"))


def max_window_entropy(
    run: str, char_class: CharacterClass, enough: float = 8.0
) -> str:
    """Build SQL for the maximum window entropy, in bits per character, of a run at least one window long.

    With counts c in a window of w characters, the entropy is log2(w) - sum(c log2 c) / w. Each step
    updates only two terms, for the characters entering and leaving the window. The computation stops
    early once the entropy reaches ``enough``, so a long encoded blob costs little more than its prefix.
    """
    terms = [
        count * math.log2(count) if count else 0.0
        for count in range(char_class.window + 2)
    ]
    term_deltas = f"array({', '.join(f'{current - previous!r}D' for previous, current in zip(terms, terms[1:]))})"
    codes = f"transform(split({run}, ''), c -> instr({literal(char_class.alphabet)}, c) - 1)"
    steps = f"transform(codes, (c, i) -> struct(i, c AS enters, coalesce(get(codes, i - {char_class.window}), -1) AS leaves))"

    delta = f"{term_deltas}[w.counts[step.enters]] - if(step.leaves < 0, 0, {term_deltas}[w.counts[step.leaves] - 1])"
    total = f"w.total + if(step.enters = step.leaves, 0, {delta})"
    counts = (
        "transform(w.counts, (n, c) -> n + int(c = step.enters) - int(c = step.leaves))"
    )
    min_total = f"if(step.i < {char_class.window}, {total}, least(w.lowest, {total}))"
    initial_state = f"struct(array_repeat(0, {len(char_class.alphabet)}) AS counts, 0D AS total, 0D AS lowest)"
    max_entropy = f"log2({char_class.window}) - w.lowest / {char_class.window}"
    next_state = f"struct({counts} AS counts, {total} AS total, {min_total} AS lowest)"
    update_state = f"(w, step) -> if(step.i >= {char_class.window} AND {max_entropy} >= {enough!r}D, w, {next_state})"
    return let(
        f"aggregate({steps}, {initial_state}, {update_state}, w -> {max_entropy})",
        codes=codes,
    )


def _find_pattern_spans(rule: SecretPattern, whole_matches: bool) -> str:
    all_matches = _find_matches(
        "text", rule.pattern, 0 if whole_matches else rule.group
    )
    valid_matches = let(
        f"filter({all_matches}, (m, i) -> length(captured[i]) >= {rule.min_length})",
        captured=f"regexp_extract_all(text, {literal(rule.pattern)}, {rule.group})",
    )
    return f"if({matches('text', rule.pattern)}, {_as_spans(valid_matches, rule.kind)}, {_EMPTY_SPANS})"


def _find_high_entropy_spans(
    classes: Sequence[CharacterClass],
    allowed: Sequence[str],
    placeholders: Sequence[str],
) -> str:
    """Build SQL for the spans of each class's high-entropy runs, skipping allowlisted candidates."""
    spans_by_class = []
    for index, char_class in enumerate(classes):
        narrower_patterns = [
            f"^{_build_char_class(other.alphabet)}+$" for other in classes[:index]
        ]
        is_excluded = any_of(
            matches("m.value", pattern)
            for pattern in (*narrower_patterns, *placeholders, *allowed)
        )
        entropy = max_window_entropy(
            "m.value", char_class, enough=char_class.min_entropy
        )
        is_secret = f"if({is_excluded}, false, {entropy} >= {char_class.min_entropy}D)"
        runs = _find_matches(
            "candidate.value",
            _build_run_pattern(char_class.alphabet, char_class.window),
        )
        spans_by_class.append(
            _as_spans(
                f"filter({runs}, m -> {is_secret})",
                char_class.kind,
                offset="candidate.start",
            )
        )

    pattern = _build_run_pattern(
        "".join(c.alphabet for c in classes), min(c.window for c in classes)
    )
    is_allowed = any_of(
        matches("candidate.value", allowed_pattern) for allowed_pattern in allowed
    )
    candidates = (
        f"filter({_find_matches('text', pattern)}, candidate -> NOT {is_allowed})"
    )
    spans = f"flatten(transform({candidates}, candidate -> concat({', '.join(spans_by_class)})))"
    return f"if({matches('text', pattern)}, {spans}, {_EMPTY_SPANS})"


def _find_matches(text: str, pattern: str, group: int = 0) -> str:
    """Build SQL for the ``(value, start)`` of ``group`` in each leftmost match. The group must end the match.

    Spark does not report match positions, so they are computed as a running sum of match and gap lengths.
    """
    regex = literal(pattern)
    lengths = f"zip_with(regexp_extract_all({text}, {regex}, 0), split({text}, {regex}), (m, gap) -> length(gap || m))"
    values = f"regexp_extract_all({text}, {regex}, {group})"
    ends = prefix_scan(lengths, "{} + {}")
    match_structs = f"zip_with({values}, {ends}, (value, stop) -> struct(value, bigint(stop - length(value)) AS start))"
    return f"filter({match_structs}, m -> m.value IS NOT NULL)"


def _as_spans(match_structs: str, kind: str, offset: str = "0") -> str:
    start = f"{offset} + m.start"
    span = f"struct({start} AS start, {start} + length(m.value) AS end, {literal(kind)} AS kind)"
    return f"transform({match_structs}, m -> {span})"


def _build_run_pattern(alphabet: str, min_length: int) -> str:
    return f"(?<!{_build_char_class(alphabet)}){_build_char_class(alphabet)}{{{min_length},}}"


def _build_char_class(alphabet: str) -> str:
    return (
        "["
        + "".join(c if c.isalnum() else f"\\{c}" for c in sorted(set(alphabet)))
        + "]"
    )
