"""One-day-ahead forecasts from a single fleet-wide linear model, backtested on held-out days.

To avoid leakage, each day's features use only earlier days of the same series, and the weights
are fitted only on days before the test period.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tierfold.frames import aggregate, with_columns, single_row_frame
from tierfold.functions.statistics import quantile_of_sorted
from tierfold.operators.days import (
    DAILY_WINDOW_SPEC,
    get_latest_daily_summaries,
    get_days_with_summaries,
)
from tierfold.sources.store import TableStore
from tierfold.workspace import materialise_with_metrics

log = logging.getLogger(__name__)

TEST_DAYS = 28

# Lookback in days for each forecast feature: the rolling median minus the previous day's average.
RECENT_MEDIANS = {"towards_3_days": 3, "towards_14_days": 14}

# Smoothing prior for a series' missing-day rate, as a pseudo-count of non-missing days.
PRIOR_DAYS = 10

# Ridge penalty: with few examples the weights shrink towards 0.
RIDGE_PENALTY = 1.0

# Weights are rounded for reproducibility, because summation order varies between runs.
WEIGHT_DECIMALS = 6


@dataclass(frozen=True)
class BacktestResult:
    """A fitted model's ``weights``, with its ``predictions`` and ``errors`` for the test period."""

    weights: dict[str, float]
    predictions: DataFrame
    errors: DataFrame

    def save(self, store: TableStore) -> None:
        """Write the weights to the single-row ``model`` table, and write and log ``test_errors``."""
        model_df = single_row_frame(store.spark, self.weights)
        store.begin().replace("model", model_df).replace(
            "test_errors", self.errors
        ).commit()
        log.info(
            "saved the model in %s; test errors: %s",
            store.folder.location,
            store.read("test_errors").first(),
        )


def fit_ridge_regression(
    train_df: DataFrame, features: Sequence[str], target: str
) -> dict[str, float]:
    """Fit a ridge regression. Spark aggregates the normal equations, whose size depends only on ``features``."""
    products_sql = ", ".join(
        f"coalesce(sum({row} * ({column})), 0D)"
        for row in features
        for column in [*features, target]
    )
    sums = aggregate(train_df, [], sums=f"array({products_sql})").first()["sums"]
    equations = np.array(sums).reshape(len(features), -1)
    weights = np.linalg.lstsq(
        equations[:, :-1] + RIDGE_PENALTY * np.eye(len(features)), equations[:, -1]
    )[0]
    return dict(zip(features, weights.round(WEIGHT_DECIMALS).tolist(), strict=True))


def forecast_averages(
    summaries: DataFrame, min_training_days: int = 14
) -> BacktestResult:
    """Forecast each daily average as the previous one, adjusted towards the series' rolling medians.

    Medians make the forecast robust to single-day outliers while still tracking lasting level shifts.
    The error metrics compare it with a naive baseline that repeats the previous day.
    """
    max_lookback = max(RECENT_MEDIANS.values())
    recent_sql = f"collect_list(average) OVER ({DAILY_WINDOW_SPEC} ROWS BETWEEN {max_lookback} PRECEDING AND 1 PRECEDING)"
    daily_df = get_latest_daily_summaries(summaries).selectExpr(
        "id",
        "day",
        "average AS actual",
        f"lag(average) OVER ({DAILY_WINDOW_SPEC}) AS previous",
        f"row_number() OVER ({DAILY_WINDOW_SPEC}) - 1 AS earlier_days",
        f"reverse({recent_sql}) AS recent",
    )
    daily_df = with_columns(
        daily_df,
        **{
            name: f"sort_array(slice(recent, 1, {lookback}))"
            for name, lookback in RECENT_MEDIANS.items()
        },
    )
    daily_df = with_columns(
        daily_df,
        **{
            name: f"{quantile_of_sorted(name, 0.5)} - previous"
            for name in RECENT_MEDIANS
        },
    )
    train_df, test_df = _train_test_split(daily_df.drop("recent"))

    weights = fit_ridge_regression(train_df, list(RECENT_MEDIANS), "actual - previous")
    predictions_df = (
        with_columns(test_df, training_days="min(earlier_days) OVER (PARTITION BY id)")
        .filter(f"training_days >= {min_training_days}")
        .selectExpr(
            "id",
            "day",
            "actual",
            "previous",
            f"previous + {_weighted_sum_sql(weights)} AS predicted",
        )
    )
    return BacktestResult(
        weights,
        predictions_df,
        _compute_error_metrics(
            predictions_df, "actual", model="predicted", previous="previous"
        ),
    )


def predict_missing_days(summaries: DataFrame) -> BacktestResult:
    """Estimate the probability of a missing daily summary for each day in a series' date range.

    Outages tend to persist and failure rates vary by sensor, so the risk depends on whether the
    previous day is missing and, if it is not, on the series' missing-day rate so far. The error
    metrics compare it with a constant baseline: the missing-day rate of the training period.
    """
    present_df = with_columns(
        get_days_with_summaries(summaries),
        hole=f"coalesce(datediff(lead(day) OVER ({DAILY_WINDOW_SPEC}), day) - 1, 0)",
    )
    calendar_df = present_df.selectExpr(
        "id", "day", "explode(sequence(0, hole)) AS offset"
    ).selectExpr(
        "id",
        "date_add(day, offset) AS day",
        "offset > 0 AS missing",
        "double(offset > 0) AS outcome",
    )
    history_df = with_columns(
        calendar_df,
        after_missing=f"lag(outcome) OVER ({DAILY_WINDOW_SPEC})",
        share=f"(sum(outcome) OVER ({DAILY_WINDOW_SPEC}) - outcome) / (row_number() OVER ({DAILY_WINDOW_SPEC}) - 1 + {PRIOR_DAYS})",
    )
    features_df = with_columns(
        history_df,
        after_present="1 - after_missing",
        missing_share="(1 - after_missing) * share",
    )
    train_df, test_df = (
        df.filter("after_missing IS NOT NULL") for df in _train_test_split(features_df)
    )

    weights = fit_ridge_regression(
        train_df, ["after_missing", "after_present", "missing_share"], "outcome"
    )
    base_rate = aggregate(train_df, [], share="coalesce(avg(outcome), 0D)").first()[
        "share"
    ]
    scored_df = with_columns(
        test_df, risk=f"least(greatest({_weighted_sum_sql(weights)}, 0D), 1D)"
    )
    errors_df = _compute_error_metrics(
        scored_df, "outcome", model="risk", constant=f"{base_rate}D"
    )
    return BacktestResult(
        weights, scored_df.select("id", "day", "missing", "risk"), errors_df
    )


def _train_test_split(daily_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split by date into training and test sets, holding out the last ``TEST_DAYS`` of the whole dataset."""
    daily_df, metrics = materialise_with_metrics(
        daily_df, last_day="coalesce(max(unix_date(day)), 0)"
    )
    is_test = f"unix_date(day) > {metrics['last_day'] - TEST_DAYS}"
    return daily_df.filter(f"NOT ({is_test})"), daily_df.filter(is_test)


def _weighted_sum_sql(weights: Mapping[str, float]) -> str:
    return " + ".join(f"{weight}D * {name}" for name, weight in weights.items())


def _compute_error_metrics(
    predictions_df: DataFrame, target: str, **prediction_exprs: str
) -> DataFrame:
    mse_exprs = {
        f"{name}_mse": f"avg(pow({prediction} - {target}, 2))"
        for name, prediction in prediction_exprs.items()
    }
    return aggregate(predictions_df, [], examples="count(*)", **mse_exprs)
