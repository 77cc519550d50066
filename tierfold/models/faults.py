"""Probe fault detection: scores each series against fleet-wide outlier thresholds."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from tierfold.frames import aggregate, with_columns
from tierfold.functions.statistics import moments
from tierfold.functions.tiers import period_end, period_start, type_literal
from tierfold.operators.joins import skew_aware_join
from tierfold.operators.rollup import MEMBER_TEMPERATURE
from tierfold.operators.windows import SERIES_WINDOW_SPEC, count_windows
from tierfold.policy import STANDARD_POLICY, Policy
from tierfold.schemas import WINDOW_KEY
from tierfold.workspace import materialise, materialise_with_size

LEVEL_COLUMNS = ("average", "minimum", "maximum")

# Resolution of a stored average, in degrees. Smaller differences carry no information.
RESOLUTION = 0.1

# Log-scale features are quantized to this step size, which keeps exact quartiles cheap to compute.
FEATURE_STEP = 0.01

# A window is an outlier if it lies this many interquartile ranges (IQR) beyond the fleet's quartiles.
# The IQR is floored at ``MIN_IQR``; otherwise a very uniform fleet would have everything flagged.
IQR_MULTIPLIER = 3.0
MIN_IQR = 0.25

# The fault score is the lower bound of a Wilson interval with this z-score.
CONFIDENCE_Z_SCORE = 1.96


class FaultScores(NamedTuple):
    """Per-series ``scores`` and the fleet-wide outlier thresholds (``fences``), one row per resolution."""

    scores: DataFrame
    fences: DataFrame


def score_faults(
    readings: DataFrame, summaries: DataFrame, policy: Policy = STANDARD_POLICY
) -> FaultScores:
    """Score each series by its fraction of abnormal windows, across raw readings and summaries of any resolution.

    A window is ``thin`` if it closed with too few readings, ``blank`` if it has no temperature, ``flat`` if
    its range is zero or far below the fleet's, ``noisy`` if its range is far above, and ``jumpy`` if its average
    is abnormally far from the previous window's. ``score`` ranges from 0 to 1 and is conservative for
    series with few windows. ``main_symptom`` is the series' most frequent symptom, if any.

    Returns every series with a valid row in either table. First and open windows can be incomplete even
    for a healthy probe, so a series with only such incomplete windows has 0 ``windows`` and a null score.
    """
    windows_df = materialise(_build_window_features(readings, summaries, policy))
    thresholds = materialise_with_size(_fit_outlier_thresholds(windows_df))
    symptom_conditions = {
        "thin": "is_thin",
        "blank": "is_full AND average IS NULL",
        "flat": "minimum = maximum OR log_range < least_range",
        "noisy": "log_range > most_range",
        "jumpy": "log_jump > most_jump",
    }
    counts_df = aggregate(
        skew_aware_join(windows_df, thresholds, ["type"]),
        ["id"],
        windows="count_if(is_full OR is_thin)",
        abnormal=f"count_if({' OR '.join(symptom_conditions.values())})",
        **{
            name: f"count_if({condition})"
            for name, condition in symptom_conditions.items()
        },
    )
    symptom_structs = ", ".join(
        f"struct({name} AS windows, '{name}' AS symptom)" for name in symptom_conditions
    )
    scores_df = with_columns(
        counts_df,
        main_symptom=f"IF(abnormal > 0, greatest({symptom_structs}).symptom, NULL)",
        score=_wilson_lower_bound_sql("abnormal", "nullif(windows, 0)"),
    )
    return FaultScores(scores_df, thresholds.frame)


def _build_window_features(
    readings: DataFrame, summaries: DataFrame, policy: Policy
) -> DataFrame:
    """Return one feature row per series, type and window. A stored summary takes precedence over raw readings."""
    tier = policy.first
    stat_exprs = moments(MEMBER_TEMPERATURE)
    is_full = f"n >= {tier.gate}"
    raw_df = count_windows(
        readings, tier, **{name: stat_exprs[name] for name in LEVEL_COLUMNS}
    ).selectExpr(
        *WINDOW_KEY,
        f"{type_literal(tier.code)} AS type",
        "bigint(NULL) AS reference",
        f"{is_full} AS is_full",
        f"closed AND NOT {is_full} AND row_number() OVER ({SERIES_WINDOW_SPEC}) > 1 AS is_thin",
        *(f"IF({is_full}, {name}, NULL) AS {name}" for name in LEVEL_COLUMNS),
    )
    stored_df = with_columns(
        summaries,
        window_start=period_start("datetime", policy),
        is_full="true",
        is_thin="false",
    )
    windows_df = aggregate(
        raw_df.unionByName(stored_df.select(*raw_df.columns)),
        ["type", *WINDOW_KEY],
        **{
            name: f"max_by({name}, coalesce(reference, {-(2**63)}L))"
            for name in ("is_full", "is_thin", *LEVEL_COLUMNS)
        },
    )

    over_clause = "OVER (PARTITION BY id, type ORDER BY window_start)"
    is_consecutive = (
        f"{period_end(f'lag(window_start) {over_clause}', policy)} = window_start"
    )
    delta_sql = f"IF({is_consecutive}, average - lag(average) {over_clause}, NULL)"
    return with_columns(
        windows_df,
        log_range=_quantized_log_sql("maximum - minimum"),
        log_jump=_quantized_log_sql(delta_sql),
    )


def _fit_outlier_thresholds(windows_df: DataFrame) -> DataFrame:
    features = ("log_range", "log_jump")
    quartiles_df = aggregate(
        windows_df,
        ["type"],
        **{name: f"percentile({name}, array(0.25D, 0.75D))" for name in features},
    )

    def iqr_margin_sql(feature: str) -> str:
        return f"{IQR_MULTIPLIER}D * greatest({feature}[1] - {feature}[0], {MIN_IQR}D)"

    return quartiles_df.selectExpr(
        "type",
        f"log_range[0] - {iqr_margin_sql('log_range')} AS least_range",
        f"log_range[1] + {iqr_margin_sql('log_range')} AS most_range",
        f"log_jump[1] + {iqr_margin_sql('log_jump')} AS most_jump",
    )


def _quantized_log_sql(difference: str) -> str:
    return f"rint(ln(abs({difference}) + {RESOLUTION}D) / {FEATURE_STEP}D) * {FEATURE_STEP}D"


def _wilson_lower_bound_sql(successes: str, trials: str) -> str:
    margin_sql = f"{CONFIDENCE_Z_SCORE}D * sqrt({successes} * (1 - {successes} / {trials}) + {CONFIDENCE_Z_SCORE**2 / 4}D)"
    return f"round(({successes} + {CONFIDENCE_Z_SCORE**2 / 2}D - {margin_sql}) / ({trials} + {CONFIDENCE_Z_SCORE**2}D), 6)"
