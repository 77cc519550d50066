"""SQL expressions for computing, rounding and merging summary statistics."""

from collections.abc import Iterable, Mapping

from tierfold.schemas import ROUNDED_STATISTICS

NOISE_DECIMALS = 9
ZERO_TOLERANCE = 1e-5


def round_half_up(value: str, decimals: int = 1) -> str:
    """Round ``value``, breaking ties away from zero.

    Means of one-decimal values often fall exactly on a tie, where summation order would decide the
    result. Rounding to nine decimals first removes that floating-point noise.
    """
    return f"round(round({value}, {NOISE_DECIMALS}), {decimals})"


def zero_if_negligible(value: str) -> str:
    """Replace a fitted value with 0 if it is small enough to be floating-point noise."""
    return f"IF(abs({value}) < {ZERO_TOLERANCE}D, 0D, {value})"


def moments(value: str) -> dict[str, str]:
    """Return aggregate expressions for the statistics that need only constant state per group."""
    return {
        "average": f"avg({value})",
        "variance": f"var_samp({value})",
        "minimum": f"min({value})",
        "maximum": f"max({value})",
    }


def quantile_of_sorted(values: str, fraction: float) -> str:
    """Interpolate a sorted array at zero-based rank ``fraction * (size - 1)``; null if empty."""
    rank = f"({fraction}D * (size({values}) - 1))"
    lower = f"get({values}, int(floor({rank})))"
    upper = f"get({values}, int(ceil({rank})))"
    return f"({lower} + ({upper} - {lower}) * ({rank} - floor({rank})))"


def fractions_array(fractions: Mapping[str, float]) -> str:
    """Convert named percentiles to the array literal that Spark's percentile functions expect."""
    return f"array({', '.join(f'{fraction}D' for fraction in fractions.values())})"


def unpack_array(array: str, names: Iterable[str]) -> dict[str, str]:
    """Map each name to an expression for the array element at the same position."""
    return {name: f"{array}[{position}]" for position, name in enumerate(names)}


def rounded_statistics() -> dict[str, str]:
    """Map each statistic except the minimum and maximum to an expression rounding it to one decimal."""
    return {name: round_half_up(name) for name in ROUNDED_STATISTICS}


def merged_statistics(condition: str = "true") -> dict[str, str]:
    """Return aggregate expressions that merge the child summaries matching ``condition``.

    The minimum and maximum are taken across those children. Every other statistic is an unweighted
    mean of the child values, so the merged variance excludes variance between children.
    """
    filter_clause = f"FILTER (WHERE {condition})"
    return {
        **{
            name: round_half_up(f"avg({name}) {filter_clause}")
            for name in ROUNDED_STATISTICS
        },
        "minimum": f"min(minimum) {filter_clause}",
        "maximum": f"max(maximum) {filter_clause}",
    }
