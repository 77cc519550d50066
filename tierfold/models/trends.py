"""Per-series least-squares fits, solved in closed form from a single aggregation."""

from pyspark.sql import DataFrame

from tierfold.frames import aggregate, with_columns
from tierfold.functions.statistics import zero_if_negligible
from tierfold.functions.time import time_window
from tierfold.operators.days import get_latest_daily_summaries
from tierfold.operators.repeats import get_latest_records
from tierfold.operators.windows import filter_by_tier
from tierfold.policy import HOUR


def fit_drift(summaries: DataFrame, min_days: int = 14) -> DataFrame:
    """Fit a linear trend to each series' daily averages, in degrees per day, with the intercept at its first day."""
    moments_df = aggregate(
        with_columns(get_latest_daily_summaries(summaries), x="unix_date(day)"),
        ["id"],
        first_day="min(day)",
        days="count(*)",
        mean_x="avg(x) - min(x)",
        mean_y="avg(average)",
        xx="var_pop(x)",
        xy="covar_pop(x, average)",
        yy="var_pop(average)",
    ).filter(f"days >= {min_days}")
    fitted_df = with_columns(moments_df, slope="try_divide(xy, xx)")
    result_exprs = {
        "intercept": "mean_y - slope * mean_x",
        "slope": "slope",
        "rmse": _safe_sqrt_sql("yy - slope * xy"),
    }
    return _select_fit_results(fitted_df, ["id", "first_day", "days"], result_exprs)


def fit_daily_cycle(summaries: DataFrame, min_hours_of_day: int = 12) -> DataFrame:
    """Fit a 24-hour sinusoid to each series' hourly averages, which are only available until the daily rollup."""
    bucketed_df = with_columns(
        filter_by_tier(summaries, HOUR),
        hour_start=f"{time_window('datetime', HOUR.width)}.start",
    )
    hourly_df = get_latest_records(
        bucketed_df, ["id", "hour_start"], ["average"]
    ).filter("average IS NOT NULL")
    angle_sql = "2 * pi() * hour(hour_start) / 24"
    moments_df = aggregate(
        with_columns(
            hourly_df, c=f"cos({angle_sql})", s=f"sin({angle_sql})", y="average"
        ),
        ["id"],
        hours="count(*)",
        hours_of_day="bit_count(bit_or(shiftleft(1, hour(hour_start))))",
        **{f"mean_{name}": f"avg({name})" for name in "csy"},
        **{
            left + right: f"covar_pop({left}, {right})"
            for left, right in ("cc", "ss", "cs", "cy", "sy", "yy")
        },
    ).filter(f"hours_of_day >= {min_hours_of_day}")
    determinant_sql = "cc * ss - cs * cs"
    fitted_df = with_columns(
        moments_df,
        cos_weight=f"try_divide(cy * ss - sy * cs, {determinant_sql})",
        sin_weight=f"try_divide(sy * cc - cy * cs, {determinant_sql})",
    )
    result_exprs = {
        "level": "mean_y - cos_weight * mean_c - sin_weight * mean_s",
        "cos_weight": "cos_weight",
        "sin_weight": "sin_weight",
        "amplitude": "hypot(cos_weight, sin_weight)",
        "rmse": _safe_sqrt_sql("yy - cos_weight * cy - sin_weight * sy"),
    }
    return _select_fit_results(fitted_df, ["id", "hours"], result_exprs)


def _safe_sqrt_sql(residual_variance: str) -> str:
    """Return SQL for the square root, clamping at zero because a perfect fit can give a slightly negative variance."""
    return f"sqrt(greatest({residual_variance}, 0D))"


def _select_fit_results(
    fitted_df: DataFrame, passthrough_cols: list[str], result_exprs: dict[str, str]
) -> DataFrame:
    return fitted_df.selectExpr(
        *passthrough_cols,
        *(
            f"{zero_if_negligible(expr)} AS {name}"
            for name, expr in result_exprs.items()
        ),
    )
