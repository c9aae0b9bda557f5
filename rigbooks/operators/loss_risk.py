"""Predict whether a fleet is unprofitable next month, using one logistic model for all fleets."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    date_add,
    dayofmonth,
    expr,
    get,
    last_day,
    lit,
    tanh,
    try_divide,
    zeroifnull,
)

from rigbooks.functions.mining import block_reward
from rigbooks.functions.numeric import exact_sum, finite_or_null
from rigbooks.functions.periods import month_index, month_start, year_and_month
from rigbooks.terms import FLEET_KEY, STANDARD_TERMS, MiningTerms

FIRST_SCORED_DAY = date(2027, 1, 1)

FEATURES = ("cushion", "closing_cushion", "closing_verdict", "losing_share")

# Beyond this cushion (normalized profit margin), next month's outcome is almost certain, because
# revenue rarely changes by more in a month.
_DECISIVE_CUSHION_THRESHOLD = 0.1

# Day-over-day weight multiplier for the exponentially weighted mean in `closing_cushion`.
_DAILY_WEIGHT_GROWTH = 1.25


def _next_month_cushion(terms: MiningTerms) -> Column:
    """Return the daily profit margin at next month's block reward, normalized to [-1, 1].

    Total cost is used as a proxy for null revenue. If both are null, the result is 0.
    """
    mid_next_month = date_add(last_day("date"), 15)
    reward_ratio = try_divide(
        block_reward(mid_next_month, terms), block_reward(terms=terms)
    )
    net_revenue = (
        F.abs(coalesce("daily_revenue_usd", "total_cost_usd")) * terms.net_share
    )
    elec_cost = net_revenue - col("gross_profit_usd")
    expected_revenue = net_revenue * reward_ratio
    return zeroifnull(
        finite_or_null(
            try_divide(
                expected_revenue - elec_cost, expected_revenue + F.abs(elec_cost)
            )
        )
    )


def fleet_months(ledger: DataFrame, terms: MiningTerms = STANDARD_TERMS) -> DataFrame:
    """Build the features and label for each fleet and month with a non-null profit.

    To avoid data leakage, features use only that month's rows and the published reward schedule.
    """
    monthly_features = (
        ledger.filter(col("gross_profit_usd").isNotNull())
        .withColumn("cushion", _next_month_cushion(terms))
        .withColumn("recency", F.pow(_DAILY_WEIGHT_GROWTH, dayofmonth("date")))
        .groupBy(*FLEET_KEY, *year_and_month())
        .agg(
            exact_sum("gross_profit_usd").alias("month_profit"),
            avg("cushion").alias("cushion"),
            expr("sum(cushion * recency) / sum(recency)").alias("closing_cushion"),
            avg((col("gross_profit_usd") <= 0).cast("int")).alias("losing_share"),
        )
    )
    next_month_window = (
        Window.partitionBy(*FLEET_KEY).orderBy(month_index()).rangeBetween(1, 1)
    )
    return monthly_features.withColumns(
        {
            "closing_verdict": tanh(
                col("closing_cushion") / _DECISIVE_CUSHION_THRESHOLD
            ),
            "next_month_loss": (
                F.max("month_profit").over(next_month_window) <= 0
            ).cast("int"),
        }
    )


def _with_feature_vector(monthly_features: DataFrame) -> DataFrame:
    return monthly_features.withColumn("features", array_to_vector(array(*FEATURES)))


def train_loss_model(
    monthly_features: DataFrame, cutoff_date: date = FIRST_SCORED_DAY
) -> LogisticRegressionModel:
    """Train on :func:`fleet_months` rows whose label month ended before ``cutoff_date``.

    As in Laplace smoothing, one neutral example per class is added, so the model can be fitted even
    if the training data is empty or contains no losses.
    """
    is_label_complete = add_months(month_start(), 2) <= lit(cutoff_date)
    history = monthly_features.filter(
        is_label_complete & col("next_month_loss").isNotNull()
    )
    prior_examples = monthly_features.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("int").alias("next_month_loss"),
        *(lit(0.0).alias(name) for name in FEATURES),
    )
    training_data = history.select(*prior_examples.columns).unionByName(prior_examples)
    estimator = LogisticRegression(
        labelCol="next_month_loss", regParam=1e-3, maxIter=30, tol=1e-4
    )
    return estimator.fit(_with_feature_vector(training_data))


def score(
    monthly_features: DataFrame,
    model: LogisticRegressionModel,
    start_date: date = FIRST_SCORED_DAY,
) -> DataFrame:
    """Predict the probability of a loss in the following month.

    Scores the :func:`fleet_months` rows whose month starts on or after ``start_date``.
    """
    scored = model.transform(
        _with_feature_vector(monthly_features.filter(month_start() >= lit(start_date)))
    )
    probability = get(vector_to_array(col("probability")), 1).alias("loss_probability")
    return scored.select(
        *FLEET_KEY, "year", "month", "month_profit", "next_month_loss", probability
    )
