"""Detection of benchmark contamination in training text using spaced seeds, in pure Spark SQL.

A seed hashes the tokens at the ``#`` positions of a mask and skips the ``-`` positions, so it tolerates
substitutions that would break every contiguous n-gram. Documents and benchmark items are joined on
their seeds, and each hit is verified by comparing the surrounding tokens.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame

from tierfold.frames import aggregate, with_columns, require_columns
from tierfold.llm.corpus import select_texts, exclude_ids
from tierfold.operators.joins import skew_aware_join

# Hash lower-cased alphanumeric tokens so that matching ignores case, punctuation and whitespace.
_TOKEN_HASHES_SQL = r"transform(regexp_extract_all(lower(text), r'[\p{L}\p{M}\p{N}]+', 0), token -> xxhash64(token))"


def _hashed_positions(mask: str) -> list[int]:
    return [i for i, char in enumerate(mask) if char == "#"]


@dataclass(frozen=True)
class OverlapRule:
    """Two texts overlap if ``window`` aligned tokens match with at most ``substitutions`` mismatches.

    Positions outside either text count as substitutions. Items too short to meet this threshold must
    match in full, and items shorter than the shortest mask are skipped as too common to indicate
    contamination. The masks are rejected unless at least one matches for every placement of substitutions.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("##-####", "##--#-###")

    def __post_init__(self) -> None:
        if not 0 <= self.substitutions < self.window <= 24:
            raise ValueError(
                "the window must hold at most 24 tokens, and more than the substitutions"
            )
        mask_placements = [
            {shift + i for i in _hashed_positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(
                positions.isdisjoint(mismatches) for positions in mask_placements
            ):
                raise ValueError(
                    f"the masks would miss an overlap with substitutions at {mismatches}"
                )

    @property
    def shortest_item(self) -> int:
        """The minimum length, in tokens, of a searchable benchmark item."""
        return min(map(len, self.masks))

    @property
    def surroundings(self) -> range:
        """The token offsets, relative to a seed, covered by all windows that can contain it."""
        return range(self.shortest_item - self.window, self.window)


DEFAULT_RULE = OverlapRule()


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Return one row per overlapping pair of document and benchmark item.

    The columns are ``doc_id``, ``item_id``, the zero-based ``first_token`` and ``last_token`` matched in
    the document, and the number of ``matches`` in the best window. Items with an identical passage are
    reported under the smallest ``item_id``. If the benchmark seeds are measured to be small, they are
    broadcast and no text is shuffled; otherwise seeds are prefiltered and hot keys are salted.
    """
    require_columns(benchmark, ["item_id", "text"], "the benchmark")
    indices = range(len(rule.surroundings))
    items = _spaced_seeds(
        benchmark.filter("text IS NOT NULL"), "item_id", "wanted", rule
    )
    min_matches = f"least(n_tokens, {rule.window - rule.substitutions})"
    items = with_columns(
        items.filter(f"n_tokens >= {rule.shortest_item}"), required=min_matches
    )
    item_seeds = aggregate(
        items,
        ["seed", "required", *(f"wanted_{i}" for i in indices)],
        item_id="min(item_id)",
    )
    hits = skew_aware_join(
        _spaced_seeds(select_texts(docs), "doc_id", "found", rule).drop("n_tokens"),
        item_seeds,
        ["seed"],
    )

    # Build a bitmask of the matching tokens around each seed, then extract the bits of each window.
    hits = with_columns(
        hits,
        equal=" | ".join(f"IF(found_{i} = wanted_{i}, {1 << i}L, 0L)" for i in indices),
    )
    windows = (
        f"equal & {(2**rule.window - 1) << shift}L"
        for shift in range(len(indices) - rule.window + 1)
    )
    verified = with_columns(hits, equal=f"explode(array({', '.join(windows)}))").filter(
        "bit_count(equal) >= required"
    )
    context_start = f"position + {rule.surroundings.start}"
    return aggregate(
        verified,
        ["doc_id", "item_id"],
        first_token=f"min({context_start} + bit_count((equal & -equal) - 1))",
        last_token=f"max({context_start} + length(bin(equal)) - 1)",
        matches="max(bit_count(equal))",
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and ``overlap_tokens`` for every document.

    ``n_items`` counts the overlapping items, and ``overlap_tokens`` is the longest span from the first to
    the last matching token of any one item. Documents and items with null or empty text never match,
    and long texts are not truncated. Rows with the same id get the same result, and duplicate items
    count once. Rows with a null ``doc_id`` and all other columns are dropped. If the benchmark is
    empty, no document is contaminated.
    """
    overlaps = find_overlaps(docs, benchmark, rule)
    stats = aggregate(
        overlaps,
        ["doc_id"],
        n_items="count(*)",
        overlap_tokens="max(last_token - first_token + 1L)",
    )
    report = (
        select_texts(docs)
        .select("doc_id")
        .join(stats.hint("merge"), "doc_id", "left")
        .fillna(0)
    )
    return report.selectExpr(
        "doc_id", "n_items > 0 AS contaminated", "n_items", "overlap_tokens"
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Return the documents that ``contamination_report`` marks as uncontaminated, keeping all columns."""
    return exclude_ids(docs, find_overlaps(docs, benchmark, rule))


def _spaced_seeds(
    texts: DataFrame, id_column: str, side: str, rule: OverlapRule
) -> DataFrame:
    """Return one row per token and mask: ``id_column``, ``n_tokens``, ``position``, ``seed`` and context tokens.

    Spark's generated code reads the context tokens only for seeds that match in the join.
    """
    # Pad each side of the join with a different sentinel so that out-of-range positions never match.
    padding = f"array_repeat(xxhash64('<{side}>'), {rule.window})"
    tokens = texts.selectExpr(
        id_column, f"concat({padding}, {_TOKEN_HASHES_SQL}, {padding}) AS tokens"
    )
    n_tokens = f"size(tokens) - {2 * rule.window}"
    positions = with_columns(
        tokens,
        position=f"explode(sequence(0, greatest(0, {n_tokens} - {rule.shortest_item})))",
    )

    def get_token(offset: int) -> str:
        return f"get(tokens, position + {rule.window + offset})"

    seeds = (
        f"xxhash64({i}, {', '.join(map(get_token, _hashed_positions(mask)))})"
        for i, mask in enumerate(rule.masks)
    )
    return with_columns(
        positions, seed=f"explode(array({', '.join(seeds)}))"
    ).selectExpr(
        id_column,
        f"{n_tokens} AS n_tokens",
        "position",
        "seed",
        *(
            f"{get_token(offset)} AS {side}_{i}"
            for i, offset in enumerate(rule.surroundings)
        ),
    )
