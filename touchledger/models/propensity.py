"""Purchase propensity model for selecting retargeting audiences from known users.

The model trains on point-in-time snapshots: each user's features one and two horizons before the
cutoff, labelled by whether they converted in the following horizon. No data at or after the cutoff
leaks into training or scoring.
"""

from datetime import datetime, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.functions.numbers import sum_or_zero
from touchledger.functions.times import DAY, micros_between, wall_clock
from touchledger.operators.cleaning import filter_timed_touches
from touchledger.operators.frames import create_local_dataframe, union_by_name
from touchledger.operators.journeys import is_touch, journey_events
from touchledger.sources.storage import materialize
from touchledger.taxonomy import CHANNELS

HORIZON_DAYS = 30
SNAPSHOTS = 2

_RECENT_DAYS = 7
_PRIOR_STRENGTH = 20.0
_SCORE_DECIMALS = 6


def user_snapshots(
    log: DataFrame,
    conversions: DataFrame,
    snapshot_times: list[datetime],
    horizon_days: int,
) -> DataFrame:
    """Build features and a ``converted`` label for each user seen before each snapshot time."""
    age = F.col("age")
    is_past_touch = is_touch() & (age > 0)
    is_past_order = F.col("is_conversion") & (age > 0)
    # Use integer weights so that the sums don't depend on row order.
    recency_weight = (1000 * F.pow(0.5, F.greatest(age, F.lit(0)) / _RECENT_DAYS)).cast(
        "bigint"
    )
    users = (
        journey_events(filter_timed_touches(log), conversions)
        .withColumn("moment", F.explode(F.array(*map(wall_clock, snapshot_times))))
        .withColumn("age", micros_between("time", "moment") / DAY)
        .where(is_past_touch | (F.col("is_conversion") & (age > -horizon_days)))
        .groupBy("user_id", "moment")
        .agg(
            F.bool_or(age <= 0).alias("converted"),
            F.count_if(is_past_touch).alias("touches"),
            F.count_if(is_past_order).alias("orders"),
            F.min(F.when(is_past_touch, age)).alias("days_silent"),
            F.max(F.when(is_past_touch, age)).alias("days_known"),
            F.min(F.when(is_past_order, age)).alias("days_since_order"),
            *(
                sum_or_zero(F.when(F.col("channel") == name, recency_weight)).alias(
                    f"fresh_{i}"
                )
                for i, name in enumerate(CHANNELS)
            ),
        )
        .where(F.col("touches") > 0)
    )
    ordered_since_last_touch = F.coalesce(
        F.col("days_since_order") <= F.col("days_silent"), F.lit(False)
    )
    return users.select(
        "user_id",
        "converted",
        F.least("days_silent", F.lit(4 * horizon_days)).alias("capped_days_silent"),
        ordered_since_last_touch.cast("double").alias("bought_since_last_touch"),
        *(
            F.log1p(n).alias(f"log_{n}")
            for n in ("touches", "orders", "days_silent", "days_known")
        ),
        *(
            F.log1p(F.col(f"fresh_{i}") / 1000).alias(f"fresh_{i}")
            for i in range(len(CHANNELS))
        ),
    )


def fit_propensity(
    log: DataFrame,
    conversions: DataFrame,
    cutoff: datetime,
    horizon_days: int = HORIZON_DAYS,
    max_snapshots: int = SNAPSHOTS,
) -> PipelineModel:
    """Fit a ridge logistic regression to the snapshots whose outcome is known by the cutoff.

    ``max_snapshots`` limits the labelled rows per user. Snapshots are spaced one horizon apart.
    """
    snapshot_times = [
        cutoff - timedelta(days=horizon_days * (i + 1)) for i in range(max_snapshots)
    ]
    snapshots = user_snapshots(log, conversions, snapshot_times, horizon_days).drop(
        "user_id"
    )
    feature_cols = snapshots.drop("converted").columns
    # Pseudo-observations of both classes keep the fit finite on short or single-class history.
    prior = create_local_dataframe(
        log.sparkSession,
        {
            "converted": [False, True] * 2,
            **{name: [0.0, 0.0, 1.0, 1.0] for name in feature_cols},
        },
        snapshots.schema,
    )
    training_data = materialize(
        union_by_name([snapshots, prior.coalesce(1)]).withColumn(
            "label", F.col("converted").cast("double")
        )
    )
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=_PRIOR_STRENGTH / training_data.count(), tol=1e-4
    )
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    return Pipeline(stages=[assembler, regression]).fit(training_data)


def score_propensity(
    model: PipelineModel,
    log: DataFrame,
    conversions: DataFrame,
    cutoff: datetime,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Return the ``score`` and ``converted`` label for each user seen before the cutoff."""
    scored = model.transform(user_snapshots(log, conversions, [cutoff], horizon_days))
    epsilon = 10**-_SCORE_DECIMALS
    score = F.round(epsilon + (1 - 2 * epsilon) * F.col("prediction"), _SCORE_DECIMALS)
    return scored.select("user_id", "converted", score.alias("score"))
