"""Statistical jobs: revenue forecasts, price sensitivity of profit, and loss risk."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession

from rigbooks.operators import forecasts, loss_risk, price_response
from rigbooks.sources.files import Outputs
from rigbooks.sources.tables import read_ledger


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extrapolate the linear trend of each fleet's daily revenue 180 days ahead."""
    return forecasts.revenue_forecast(read_ledger(spark, data_dir))


def dashboard_forecast_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast six months of daily revenue per fleet, with a forecast band and known halvings."""
    return forecasts.forecast_curve(read_ledger(spark, data_dir))


def revenue_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each fleet's next daily revenue by exponential smoothing with its best-fit alpha."""
    return forecasts.revenue_smoothing(read_ledger(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the linear trend against a 30-day average baseline on each fleet's last 90 days."""
    return forecasts.forecast_backtest(read_ledger(spark, data_dir))


def price_profit_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each fleet's daily profit and the BTC price."""
    return price_response.price_profit_correlation(read_ledger(spark, data_dir))


def robust_price_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an outlier-robust regression of profit on BTC price per fleet and block reward era."""
    return price_response.robust_price_sensitivity(read_ledger(spark, data_dir))


def loss_risk_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a monthly loss risk classifier on data before 2027 and score the later months.

    Scoring reloads the saved model, so the scores can be reproduced from it.
    """
    out = Outputs(spark, out_dir)
    features = out.parquet(
        "loss_risk_examples", loss_risk.fleet_months(read_ledger(spark, data_dir))
    )
    loss_risk.train_loss_model(features).write().overwrite().save(
        out.path("loss_risk_model")
    )
    return loss_risk.score(
        features, LogisticRegressionModel.load(out.path("loss_risk_model"))
    )
