"""Predict the probability that a coin's next tick alerts, using data known at the current tick."""

import logging
import math
from datetime import datetime
from itertools import pairwise

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickwatch.operators.groups import Groups
from tickwatch.operators.ordered import with_rolling_columns
from tickwatch.plans.detection import is_alert, score_ticks
from tickwatch.schemas import create_combinations_df
from tickwatch.session import checkpoint, materialize_scratch_table
from tickwatch.settings import DEFAULT_RULE, AnomalyRule

_RECENT_TICKS = 12
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-5

_log = logging.getLogger(__name__)

# Model inputs, as SQL expressions over the columns added by `_with_features`.
_FEATURES = (
    "score",
    "offset",
    "roughness",
    "coverage",
    "offset * coverage",
    "score * coverage",
    "offset * offset * coverage",
    "offset * roughness",
)


def _with_features(df: DataFrame) -> DataFrame:
    """Summarize a tick's `recent` values as four unitless features, so one model fits all coins.

    Values tend to persist unless the series is noisy. The next tick is therefore likely to alert if
    the current one deviates from the recent ticks, especially when those make up its entire
    history. Each feature is capped and rounded to one decimal, giving under 500,000 combinations.
    """
    values = [f"recent[{lag}]" for lag in range(_RECENT_TICKS)]

    def mean_squared_diff(pairs: list[tuple[str, str]]) -> str:
        squares = " + ".join(
            f"({left} - {right}) * ({left} - {right})" for left, right in pairs
        )
        return f"({squares}) / {len(pairs)}"

    feature_exprs = {
        "score": "least(z_score, 5)",
        "offset": "least(zeroifnull(try_divide(abs(recent[0] - level), spread)), 4)",
        "roughness": f"least(try_divide(sqrt({mean_squared_diff(list(pairwise(values)))}), spread), 2)",
        "coverage": f"least({_RECENT_TICKS} / history_size, 1)",
    }
    return (
        df.withColumn("level", F.expr(f"({' + '.join(values)}) / {_RECENT_TICKS}"))
        .withColumn(
            "spread",
            F.expr(f"sqrt({mean_squared_diff([(v, 'level') for v in values])})"),
        )
        .withColumns(
            {
                name: F.expr(f"rint({expr} * 10) / 10")
                for name, expr in feature_exprs.items()
            }
        )
        .drop("recent", "level", "spread")
    )


def build_labelled_examples(
    events: DataFrame, rule: AnomalyRule = DEFAULT_RULE
) -> DataFrame:
    """Return features and a `label` for each scored tick whose next tick is also scored.

    The label indicates whether the next tick alerted, and `label_ts` is when that became known.
    """

    def build_lag_columns(window_spec: WindowSpec) -> dict[str, Column]:
        tick = F.struct("event_ts", "history_size", "z_score")
        recent = [
            F.lag("curr_val", lag + 1).over(window_spec) for lag in range(_RECENT_TICKS)
        ]
        return {"tick": F.lag(tick).over(window_spec), "recent": F.array(*recent)}

    scored = materialize_scratch_table(
        score_ticks(events, rule).drop("event_id", "mean", "std")
    )
    order_cols = ["event_ts", "history_size"]
    label_cols = [is_alert(rule).alias("label"), F.col("event_ts").alias("label_ts")]
    return _with_features(
        with_rolling_columns(
            scored,
            Groups.measure(scored, "id"),
            order_cols,
            _RECENT_TICKS,
            build_lag_columns,
        )
        .filter("tick.z_score IS NOT NULL AND z_score IS NOT NULL")
        .select("id", "tick.*", "recent", *label_cols)
    )


def fit(examples: DataFrame, split: datetime) -> DataFrame:
    """Fit a logistic regression and return its `intercept` and `weights` as a single row.

    Trains on examples whose label was known before `split`. If either class is missing, the model
    has no weights and predicts the smoothed positive rate. Identical examples are aggregated into
    weighted rows first, so the cost of a solver iteration does not grow with the history length.
    """
    features = [
        F.expr(feature).alias(f"x{index}") for index, feature in enumerate(_FEATURES)
    ]
    training = examples.filter(F.col("label_ts") < split)
    weighted = checkpoint(training.groupBy(*features, "label").count())
    class_counts = dict(weighted.groupBy("label").sum("count").collect())
    intercept = math.log(
        (class_counts.get(True, 0) + 1) / (class_counts.get(False, 0) + 1)
    )
    weights = []
    if len(class_counts) == 2:
        vector = array_to_vector(F.array(*weighted.columns[: len(features)])).alias(
            "features"
        )
        estimator = LogisticRegression(
            regParam=0.001, maxIter=_MAX_ITERATIONS, tol=_TOLERANCE, weightCol="count"
        )
        model = estimator.fit(
            weighted.select(vector, F.col("label").cast("double"), "count")
        )
        if model.summary.totalIterations >= _MAX_ITERATIONS:
            _log.warning(
                "the early-warning model has not converged in %d passes",
                _MAX_ITERATIONS,
            )
        intercept = model.intercept
        weights = model.coefficients.toArray().tolist()
    return create_combinations_df(examples.sparkSession).select(
        F.lit(intercept).alias("intercept"),
        F.lit(weights).cast("array<double>").alias("weights"),
    )


def with_probability(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Add the `probability` predicted by a stored model for each example."""
    intercept, weights = model.first()
    terms = (weight * F.expr(feature) for weight, feature in zip(weights, _FEATURES))
    probability = 1 / (1 + F.exp(-sum(terms, F.lit(intercept))))
    return examples.withColumn("probability", probability)
