"""Predict which protocols will move up their category's TVL ranking."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, exp, isnotnull, lit, log

from rankdrift.models.features import (
    MOMENTUM_COLUMNS,
    clip,
    weighted_sum,
    with_momentum,
)
from rankdrift.operators.latest import filter_to_daily_close
from rankdrift.operators.series import value_at_day_offset
from rankdrift.plans.charts import STUDY_END
from rankdrift.plans.protocols import SNAPSHOT_TIME, read_protocols
from rankdrift.plans.ranks import TVL_IN_CATEGORY, rank_protocols
from rankdrift.runtime import checkpoint

# Provider-reported TVL changes (percent) and their clipping bounds; larger values are noise.
REPORTED_CHANGES = {"change_1d": 10.0, "change_7d": 40.0}

TREND_FEATURES = [*MOMENTUM_COLUMNS, *REPORTED_CHANGES]
FEATURES = [*TREND_FEATURES, "log_rank", "place", "place_squared", "holds_money"]


def rank_riser_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = STUDY_END, horizon_days: int = 7
) -> DataFrame:
    """Return the probability that each protocol's rank improves, along with the actual outcome.

    Trains a logistic regression on examples whose horizon ends by ``cutoff`` and scores the days
    after the cutoff.
    """
    examples = build_rise_examples(read_protocols(spark, data_dir), horizon_days)
    train_df = examples.filter(col("day") <= cutoff - timedelta(days=horizon_days))
    return examples.filter(col("day") > cutoff).select(
        "id",
        "day",
        "category",
        "rose",
        _fit_rise_probability(train_df).alias("probability"),
    )


def build_rise_examples(protocols: DataFrame, horizon_days: int) -> DataFrame:
    """Build the ``FEATURES`` and the ``rose`` label for each protocol at each daily close.

    ``rose`` is true if the protocol ranks higher ``horizon_days`` later. Ranks are relative, so
    trend features are centred on the category's mean for that day.
    """
    rank = col(TVL_IN_CATEGORY.name)
    daily_closes = filter_to_daily_close(protocols, SNAPSHOT_TIME).dropna(
        subset=["category", "native_tvl"]
    )
    columns = ["day", "category", "native_tvl", *REPORTED_CHANGES]
    clipped_changes = {
        name: clip(col(name), bound) for name, bound in REPORTED_CHANGES.items()
    }
    daily_df = checkpoint(
        with_momentum(
            rank_protocols(daily_closes, columns, [TVL_IN_CATEGORY]), "id", "native_tvl"
        )
        .withColumns(clipped_changes)
        .fillna(0.0, list(clipped_changes))
        .withColumn(
            "rose", value_at_day_offset(rank, ["id", "category"], horizon_days) < rank
        )
    )
    category_stats = daily_df.groupBy("day", "category").agg(
        F.max(rank).alias("last_rank"),
        *(avg(name).alias(f"usual_{name}") for name in TREND_FEATURES),
    )
    relative_rank = rank / col("last_rank")
    features = {name: col(name) - col(f"usual_{name}") for name in TREND_FEATURES} | {
        "log_rank": log(rank),
        "place": relative_rank,
        "place_squared": relative_rank * relative_rank,
        "holds_money": (col("native_tvl") > 0).cast("double"),
    }
    labelled_df = daily_df.filter(isnotnull("rose"))
    return labelled_df.join(
        checkpoint(category_stats), ["day", "category"]
    ).withColumns(features)


def _fit_rise_probability(train_df: DataFrame) -> Column:
    labelled_df = train_df.select(
        array_to_vector(array(*FEATURES)).alias("features"),
        col("rose").cast("double").alias("label"),
    )
    positive_rate = labelled_df.agg(avg("label")).first()[0]
    if positive_rate in (None, 0.0, 1.0):
        return lit(0.5 if positive_rate is None else positive_rate)
    model = LogisticRegression(maxIter=20, regParam=0.01, tol=1e-4).fit(labelled_df)
    log_odds = weighted_sum(FEATURES, model.coefficients) + model.intercept
    return 1 / (1 + exp(-log_odds))
