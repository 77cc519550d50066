"""Sigma clipping: window statistics that are robust to error codes and spikes.

Each iteration removes all values more than ``sigmas`` sample standard deviations from the mean
of the remaining values. Clipping converges when an iteration removes nothing.
"""

from itertools import count

from pyspark.sql import DataFrame

from tierfold.frames import aggregate, with_columns, union
from tierfold.functions.statistics import moments, round_half_up
from tierfold.operators.groups import profile_group_sizes
from tierfold.operators.joins import skew_aware_join
from tierfold.operators.rollup import MEMBER_TEMPERATURE
from tierfold.operators.windows import WINDOW_COUNTS, close_windows, assign_tier_windows
from tierfold.policy import FIVE_MINUTES, Tier
from tierfold.schemas import WINDOW_KEY
from tierfold.workspace import (
    SizedDataFrame,
    materialise,
    materialise_with_metrics,
    row_bytes_sql,
)

# Prevents floating-point error in the mean from clipping a window of identical values.
TOLERANCE = 1e-6


def clip_windows(
    readings: DataFrame, tier: Tier = FIVE_MINUTES, sigmas: float = 3.0
) -> DataFrame:
    """Compute the sigma-clipped mean, variance, minimum and maximum of each accepted window.

    ``rounds`` counts the iterations that removed a value; ``kept`` and ``removed`` count values.
    """
    if sigmas < 1:
        raise ValueError(
            "clipping at less than one standard deviation could remove every value"
        )
    windowed = with_columns(
        assign_tier_windows(readings, tier), value=MEMBER_TEMPERATURE
    )
    oversized = profile_group_sizes(windowed, WINDOW_KEY).oversized
    if oversized is None:
        clipped = _clip_in_memory(windowed, sigmas)
    else:
        clipped = _clip_in_memory(
            skew_aware_join(windowed, oversized, WINDOW_KEY, "left_anti"), sigmas
        )
        clipped = clipped.unionByName(
            _clip_distributed(
                skew_aware_join(windowed, oversized, WINDOW_KEY, "left_semi"), sigmas
            )
        )
    return (
        close_windows(clipped, tier)
        .filter("accepted")
        .selectExpr(
            *WINDOW_KEY,
            "steps AS rounds",
            "kept",
            "n_values - kept AS removed",
            f"{round_half_up('average')} AS average",
            f"{round_half_up('variance')} AS variance",
            "minimum",
            "maximum",
        )
    )


def _clip_threshold_sql(variance: str, sigmas: float) -> str:
    return f"({sigmas}D * sqrt({variance}) + {TOLERANCE}D)"


def _let_sql(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _state(values_sql: str, iterations_sql: str) -> str:
    """Build SQL for the clipping state: a struct of a sorted array's statistics and the iteration count."""
    sum_of_squares_sql = (
        "aggregate(kept, 0D, (total, x) -> total + (x - mean) * (x - mean))"
    )
    fields = {
        "steps": iterations_sql,
        "kept": "bigint(size(kept))",
        "average": "mean",
        "variance": f"IF(size(kept) > 1, {sum_of_squares_sql} / (size(kept) - 1), NULL)",
        "minimum": "get(kept, 0)",
        "maximum": "get(kept, size(kept) - 1)",
    }
    struct_sql = (
        f"struct({', '.join(f'{expr} AS {name}' for name, expr in fields.items())})"
    )
    mean_sql = "try_divide(aggregate(kept, 0D, (total, x) -> total + x), size(kept))"
    return _let_sql("kept", values_sql, _let_sql("mean", mean_sql, struct_sql))


def _clip_in_memory(df: DataFrame, sigmas: float) -> DataFrame:
    """Clip each window's values as a sorted array, so that all iterations share one shuffle."""
    collected = aggregate(
        df,
        WINDOW_KEY,
        **WINDOW_COUNTS,
        n_values="count(value)",
        sorted="sort_array(collect_list(value))",
    )
    threshold = _clip_threshold_sql("state.variance", sigmas)
    max_deviation = (
        "greatest(state.average - state.minimum, state.maximum - state.average)"
    )
    inliers = f"filter(sorted, x -> x >= state.minimum AND x <= state.maximum AND abs(x - state.average) <= {threshold})"
    next_state = f"IF({max_deviation} > {threshold}, {_state(inliers, 'state.steps + 1')}, state)"
    # Until convergence, each iteration removes at least one distinct value, so the distinct values bound the loop.
    final_state = f"aggregate(array_distinct(sorted), {_state('sorted', '0')}, (state, _) -> {next_state})"
    return collected.selectExpr("* EXCEPT (sorted)", f"inline(array({final_state}))")


def _clip_distributed(df: DataFrame, sigmas: float) -> DataFrame:
    """Clip oversized windows by narrowing their bounds, with one distributed aggregation per iteration."""
    df = materialise(df.select(*WINDOW_KEY, "datetime", "is_member", "value"))
    values = df.select(*WINDOW_KEY, "value")
    inliers = with_columns(values, low="double(NULL)", high="double(NULL)")
    threshold = _clip_threshold_sql("variance", sigmas)
    converged = []
    for iteration in count():
        stats = with_columns(
            aggregate(
                inliers,
                WINDOW_KEY,
                kept="count(value)",
                **moments("value"),
                low="max(low)",
                high="min(high)",
            ),
            steps=str(iteration),
            low=f"greatest(low, average - {threshold})",
            high=f"least(high, average + {threshold})",
        ).selectExpr("*", "(minimum < low OR maximum > high) IS TRUE AS unsettled")
        stats, metrics = materialise_with_metrics(
            stats, size=f"sum(IF(unsettled, {row_bytes_sql(stats.schema)}, 0))"
        )
        converged.append(stats.filter("NOT unsettled").drop("low", "high", "unsettled"))
        if not metrics["size"]:
            break
        bounds = SizedDataFrame(
            stats.filter("unsettled").select(*WINDOW_KEY, "low", "high"),
            metrics["size"],
        )
        inliers = skew_aware_join(values, bounds, WINDOW_KEY).filter(
            "value BETWEEN low AND high"
        )
    counts = aggregate(df, WINDOW_KEY, **WINDOW_COUNTS, n_values="count(value)")
    return counts.join(union(converged), list(WINDOW_KEY))
