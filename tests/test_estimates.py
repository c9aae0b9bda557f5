"""Tests for sketches, fitted models and forecasts against brute-force results or held-out data."""

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, date_sub, length, lit

from rigbooks.functions.median_line import fit_median_line
from rigbooks.operators import benchmarks, forecasts, loss_risk, peers, price_response
from rigbooks.plans import comparisons, fleets, outlook
from rigbooks.sources.tables import read_ledger
from tests.support import (
    parse_date,
    make_ledger_rows,
    make_input_df,
    collect_tuples,
    write_tables,
)

DATA_DIR_FIXTURES = ["sample_dir", "awkward_dir", "empty_dir"]


def read_ledger_as_pandas(spark, data_dir):
    pdf = read_ledger(spark, data_dir).toArrow().to_pandas()
    return pdf.assign(date=pd.to_datetime(pdf.date))


def group_by_period(pdf, *frequencies):
    groups = (
        group
        for freq in frequencies
        for group in pdf.groupby(pdf.date.dt.to_period(freq))
    )
    return {str(period): period_pdf for period, period_pdf in groups} | (
        {"All": pdf} if len(pdf) else {}
    )


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_quantiles_are_observed_values_within_half_percent_rank_error(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    periods = group_by_period(
        read_ledger_as_pandas(spark, data_dir).dropna(subset="breakeven_btc_price"), "M"
    )
    estimates = comparisons.breakeven_quantiles(spark, data_dir).collect()
    assert sorted(row.period for row in estimates) == sorted(periods)
    for row in estimates:
        prices = periods[row.period].breakeven_btc_price.to_numpy()
        assert row.n == len(prices)
        for name, quantile in benchmarks.QUANTILES.items():
            assert row[name] in prices
            assert (prices < row[name]).sum() <= (quantile + 0.005) * row.n + 1
            assert (prices <= row[name]).sum() >= (quantile - 0.005) * row.n - 1


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_fleet_counts_are_exact_at_low_cardinality(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    ledger_pdf = read_ledger_as_pandas(spark, data_dir)
    ledger_pdf["losing"] = ledger_pdf.fleet_id.where(ledger_pdf.gross_profit_usd <= 0)
    expected = [
        (
            period,
            len(period_pdf),
            period_pdf.fleet_id.nunique(),
            period_pdf.losing.nunique(),
        )
        for period, period_pdf in group_by_period(ledger_pdf, "M", "Q", "Y").items()
    ]
    assert collect_tuples(comparisons.active_fleet_counts(spark, data_dir)) == sorted(
        expected
    )


def test_fleet_sketches_stay_accurate_and_small_at_high_cardinality(spark):
    ledger_df = spark.range(600_000).select(
        (col("id") % 250_000).alias("fleet_id"),
        add_months(
            lit(parse_date("2024-01-15")), (col("id") / 200_000).cast("int")
        ).alias("date"),
        (col("id") % 2).alias("gross_profit_usd"),
    )
    sketches_df = benchmarks.build_monthly_fleet_sketches(ledger_df).checkpoint()
    assert sketches_df.agg(F.max(length("active_fleets"))).first()[0] < 17_000
    for period, _, active_count, losing_count in benchmarks.estimate_active_fleets(
        sketches_df
    ).collect():
        fleets_in_period = 200_000 if "-" in period else 250_000
        assert (active_count, losing_count * 2) == pytest.approx(
            (fleets_in_period,) * 2, rel=0.03
        )


def least_absolute_error(x, y, weight=1):
    """Return the minimum weighted absolute error of a linear fit, by brute force.

    At least one optimal line passes through two of the points, so only those lines are evaluated.
    """
    errors = []
    for pivot in range(len(x)):
        dx, dy = x - x[pivot], y - y[pivot]
        slopes = dy[dx != 0] / dx[dx != 0]
        errors.append((np.abs(dy - slopes[:, None] * dx) * weight).sum(axis=1).min())
    return min(errors)


POINTS = st.tuples(
    st.integers(1, 6), st.sampled_from([-3, 0, 0, 1, 2, 7, 1e6]), st.integers(1, 4)
)


@settings(max_examples=300)
@given(
    st.lists(POINTS, min_size=2, max_size=14).filter(
        lambda p: len({x for x, _, _ in p}) > 1
    )
)
def test_median_line_is_optimal_with_ties_and_collinear_points(points):
    x, y, weight = np.array(points, dtype=float).T
    intercept, slope, error = fit_median_line(x + 50_000, y, weight)
    assert error == pytest.approx(
        least_absolute_error(x, y, weight), rel=1e-7, abs=1e-7
    )
    assert error == pytest.approx(
        weight @ abs(y - intercept - slope * (x + 50_000)), abs=1e-3
    )


def assert_near_optimal(fits_df, pdf, min_error_func):
    pdf = pdf[(pdf.btc_price_usd > 0) & pdf.gross_profit_usd.notna()]
    eras = 1 + (pdf.date >= "2024-04-20").astype(int) + (pdf.date >= "2028-03-01")
    groups = dict(iter(pdf.groupby(["fleet_id", eras])))
    fits_by_key = {(fit.fleet_id, fit.era): fit for fit in fits_df.collect()}
    assert fits_by_key.keys() == {
        key for key in groups if groups[key].btc_price_usd.nunique() > 1
    }
    for key, fit in fits_by_key.items():
        x = groups[key].btc_price_usd.to_numpy()
        y = groups[key].gross_profit_usd.to_numpy()
        assert fit.observations == len(x)
        error = abs(y - fit.intercept - fit.slope * x).sum()
        assert fit.abs_error == pytest.approx(error, rel=1e-9, abs=1e-7)
        assert error <= 1.001 * min_error_func(x, y) + 0.001 * len(x)


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_robust_regression_matches_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    fits_df = outlook.robust_price_sensitivity(spark, data_dir)
    assert_near_optimal(
        fits_df, read_ledger_as_pandas(spark, data_dir), least_absolute_error
    )


def test_robust_regression_fits_two_points_exactly_and_isolates_extreme_groups(spark):
    profits_by_fleet = {
        1: [5, 7],
        2: [5, 7, math.inf],
        3: [1e200, 3e200, -2e200],
        4: [1e18, 2e18, 3e18],
    }
    rows = (
        {
            "date": "2023-01-01",
            "fleet_id": fleet_id,
            "btc_price_usd": price,
            "gross_profit_usd": profit,
        }
        for fleet_id, profits in profits_by_fleet.items()
        for price, profit in enumerate(profits, start=1)
    )
    fits_df = price_response.robust_price_sensitivity(
        make_input_df(spark, "daily_ledger", make_ledger_rows(*rows))
    )
    exact_fit, inf_fit, *other_fits = collect_tuples(
        fits_df, "fleet_id", "intercept", "slope", "abs_error"
    )
    assert exact_fit == pytest.approx((1, 3, 2, 0)) and inf_fit == pytest.approx(
        (2, 3, 2, math.inf)
    )
    assert [slope for _, _, slope, _ in other_fits] == pytest.approx([-1.5e200, 1e18])


def test_robust_regression_handles_outliers_in_fleet_too_large_for_one_task(spark):
    rng = np.random.default_rng(5)
    price = rng.uniform(2e4, 9e4, 60_000) * rng.choice(
        [1, 10], 60_000, p=[0.999, 0.001]
    )
    profit = (0.02 * price - 700 + rng.normal(0, 40, 60_000)) * rng.choice(
        [1] * 9 + [100], 60_000
    )
    pdf = pd.DataFrame(
        {"fleet_id": 1, "btc_price_usd": price, "gross_profit_usd": profit}
    )
    ledger_df = spark.createDataFrame(pdf).withColumn(
        "date", lit(parse_date("2023-01-01"))
    )
    fits_df = price_response.robust_price_sensitivity(ledger_df)
    pdf["date"] = pd.Timestamp("2023-01-01")
    assert_near_optimal(
        fits_df, pdf, lambda x, y: fit_median_line(x, y, np.ones(len(x)))[2]
    )
    assert fits_df.first().slope == pytest.approx(0.02, rel=0.1)


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES[:2])
def test_peer_groups_are_compact_converged_and_numbered_by_efficiency(
    spark, request, tables
):
    clustered_pdf = (
        fleets.fleet_peer_groups(spark, request.getfixturevalue(tables))
        .toArrow()
        .to_pandas()
    )
    features = clustered_pdf[list(peers.FEATURE_COLUMNS)]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(clustered_pdf.peer_group).mean()
    distances = ((scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_distances = distances[
        np.arange(len(scaled_features)), clustered_pdf.peer_group - 1
    ]
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert centroids.efficiency_w_th.is_monotonic_increasing
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.98
    assert assigned_distances.sum() <= 0.5 * (scaled_features**2).to_numpy().sum()


@pytest.mark.parametrize(
    "watts, groups",
    [
        ([], []),
        ([9, 9], [1, 1]),
        ([9, 3, 9, 5], [3, 1, 3, 2]),
        ([1] * 40 + [2, 3, 4, 1e5, 1e9], None),
    ],
)
def test_peer_group_count_is_capped_by_distinct_feature_vectors(spark, watts, groups):
    machines = [
        {
            "fleet_id": fleet_id,
            "hashrate_ths": 0.1,
            "power_watts": power,
            "elec_cost_kwh": 0.05,
        }
        for fleet_id, power in enumerate(watts)
    ]
    assignments = collect_tuples(
        peers.fleet_peer_groups(make_input_df(spark, "miners", machines))
    )
    assert len({row[-1] for row in assignments}) == min(5, len(set(watts)))
    assert groups is None or [row[-1] for row in assignments] == groups


def test_clustering_handles_infinite_values(spark):
    machines = [
        {
            "fleet_id": fleet_id,
            "hashrate_ths": 1,
            "power_watts": power,
            "elec_cost_kwh": 0.05,
        }
        for fleet_id, power in enumerate([1, 2, 4, 8, 16, 32, math.inf])
    ]
    assignments = collect_tuples(
        peers.fleet_peer_groups(make_input_df(spark, "miners", machines)), "peer_group"
    )
    assert (len(assignments), len(set(assignments))) == (7, 5)


def test_loss_model_is_accurate_on_held_out_months_without_lookahead(
    spark, sample_dir, tmp_path
):
    scores_df = outlook.loss_risk_model(spark, sample_dir, tmp_path)
    labelled_pdf = scores_df.dropna().toArrow().to_pandas()
    probability = labelled_pdf.loss_probability.to_numpy()
    is_loss = labelled_pdf.next_month_loss.to_numpy() == 1
    assert (probability[is_loss][:, None] > probability[~is_loss]).mean() >= 0.9
    assert ((probability - is_loss) ** 2).mean() < 0.6 * is_loss.var()

    model = LogisticRegressionModel.load(str(tmp_path / "loss_risk_model"))
    truncated_df = loss_risk.fleet_months(
        read_ledger(spark, sample_dir).where("date < '2028-01-01'")
    )
    columns = ["fleet_id", "month", F.round("loss_probability", 9)]
    rescored_df = loss_risk.score(truncated_df, model)
    assert collect_tuples(rescored_df, *columns) == collect_tuples(
        scores_df.where("year = 2027"), *columns
    )


def test_loss_model_training_excludes_scored_years(spark, sample_dir):
    ledger_df = read_ledger(spark, sample_dir)
    full_coefficients, truncated_coefficients = (
        loss_risk.train_loss_model(loss_risk.fleet_months(df)).coefficients.toArray()
        for df in (ledger_df, ledger_df.where("date < '2027-01-01'"))
    )
    assert full_coefficients == pytest.approx(truncated_coefficients, rel=1e-6)


def test_loss_model_scores_and_labels_without_training_data(spark, tmp_path):
    profits = [
        ("01", 5),
        ("02", 0.1),
        ("02", 0.2),
        ("02", -0.3),
        ("03", math.nan),
        ("04", 1),
    ]
    ledger_rows = make_ledger_rows(
        *({"date": f"2027-{m}-01", "gross_profit_usd": profit} for m, profit in profits)
    )
    scores_df = outlook.loss_risk_model(
        spark, write_tables(tmp_path, daily_ledger=ledger_rows)
    )
    assert collect_tuples(
        scores_df, "month", "month_profit", "next_month_loss", "loss_probability"
    ) == [
        (1, 5, 1, 0.5),
        (2, 0, None, 0.5),
        (4, 1, None, 0.5),
    ]


def test_forecast_curve_outperforms_trend_on_held_out_months(spark, sample_dir):
    cutoff = date_sub(F.max("date").over(Window.partitionBy("fleet_id")), 180)
    ledger_df = read_ledger(spark, sample_dir).withColumn("cutoff", cutoff)
    train_df = ledger_df.where("date <= cutoff")
    join_keys = ["fleet_id", "date"]
    trend_df = forecasts.revenue_forecast(train_df).select(
        *join_keys, col("forecast_revenue").alias("trend")
    )
    actual_df = forecasts.daily_revenue(ledger_df).where("revenue > 0")
    pdf = (
        forecasts.forecast_curve(train_df)
        .join(trend_df, join_keys)
        .join(actual_df, join_keys)
        .toArrow()
        .to_pandas()
    )
    curve_mape = (pdf.forecast_revenue / pdf.revenue - 1).abs().mean()
    assert curve_mape < min(0.2, (pdf.trend / pdf.revenue - 1).abs().mean())
    assert pdf.revenue.between(pdf.lower_bound, pdf.upper_bound).mean() >= 0.85


def test_forecast_curve_ignores_outlier_and_applies_halving(spark):
    revenues = [100, 100, None, 100, 100, 9_999]
    dates = [
        parse_date("2028-02-20") + timedelta(offset) for offset in range(len(revenues))
    ]
    rows = [
        {"date": date, "daily_revenue_usd": revenue}
        for date, revenue in zip(dates, revenues)
    ]
    ledger_df = make_input_df(
        spark, "daily_ledger", make_ledger_rows(*rows, rows[-1] | {"fleet_id": 2})
    )
    curve_df = (
        forecasts.forecast_curve(ledger_df, horizon_days=5)
        .where("horizon > 3")
        .drop("horizon")
    )
    assert collect_tuples(curve_df) == [
        (1, parse_date("2028-02-29"), 100, 100, 100),
        (1, parse_date("2028-03-01"), 50, 50, 50),
        (2, parse_date("2028-02-29"), 9_999, None, None),
        (2, parse_date("2028-03-01"), 4_999.5, None, None),
    ]
