"""Per-machine economics, computed at each machine's own electricity tariff.

Machines are never cross joined with market days. A machine is profitable exactly when the day's
net yield exceeds its break-even threshold, so a binary search over the sorted yields is enough.
``market`` is always the output of :func:`rigbooks.operators.market.market_days`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_size,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    last_day,
    lead,
    lit,
    nullif,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from rigbooks.cluster.distribution import (
    expand_by_periods,
    with_join_hint,
    broadcast_or_salted_join,
    repartition_for_explode,
)
from rigbooks.cluster.folders import checkpoint
from rigbooks.cluster.running import with_running_totals
from rigbooks.functions.arrays import array_sum, count_leading
from rigbooks.functions.mining import WATTS_PER_MEGAWATT, block_reward, expected_blocks
from rigbooks.functions.numeric import exact_mean, exact_sum, percent_of, rounded
from rigbooks.functions.periods import year_and_month
from rigbooks.operators.inventory import (
    normalize_name,
    with_rated_specs,
    filter_working_miners,
)
from rigbooks.operators.market import (
    to_sorted_array_literal,
    daily_difficulty,
    collect_days_to_array,
    latest_net_yield,
    with_position,
)
from rigbooks.terms import FLEET_KEY, MACHINE_KEY, STANDARD_TERMS, MiningTerms


def _period_profit(net_yield: Column, num_days: Column | int = 1) -> Column:
    """Return a row's profit over ``num_days`` days, given the sum of their net yields."""
    return col("hashrate_ths") * net_yield - col("elec_cost") * num_days


def _cumulative_miner_totals(
    machines: DataFrame, days: DataFrame, sum_cols: Sequence[str]
) -> DataFrame:
    """Compute running totals per fleet and day over the machines with ``start <= position``.

    Machines are pre-aggregated by ``start``, which bounds each fleet's window partition by the
    number of days. Each running total is then forward-filled up to the next ``start``.
    """
    increments = machines.groupBy(*FLEET_KEY, "start").agg(
        count("*").alias("machines"),
        *(exact_sum(name).alias(name) for name in sum_cols),
    )
    window = Window.partitionBy(*FLEET_KEY).orderBy("start")
    running_totals = {
        name: F.sum(name).over(window) for name in ("machines", *sum_cols)
    }
    end = coalesce(
        lead("start").over(window), days.agg(count("*")).scalar().cast("int")
    )
    intervals = increments.withColumns(running_totals | {"end": end}).filter(
        col("start") < col("end")
    )
    positions = explode(sequence("start", col("end") - 1))
    return (
        repartition_for_explode(intervals, FLEET_KEY)
        .withColumn("position", positions)
        .join(days, "position")
    )


def _with_start_position(machines: DataFrame, days: DataFrame) -> DataFrame:
    """Add the sorted ``dates`` array and ``start``, the index of the machine's first active date."""
    with_dates = machines.withColumn("dates", to_sorted_array_literal(days, "date"))
    return with_dates.withColumn(
        "start", count_leading("dates", lambda d: d < col("install_date"))
    )


def installed_capacity_profit(miners: DataFrame, market: DataFrame) -> DataFrame:
    """Compute capacity and profit per fleet and market day, over the machines installed by then.

    A machine with a null install date is treated as installed from the start.
    """
    days = with_join_hint(with_position(market, col("date")))
    machines = _with_start_position(filter_working_miners(miners), days)
    sum_cols = ["hashrate_ths", "elec_cost"]
    return _cumulative_miner_totals(machines, days, sum_cols).select(
        *FLEET_KEY,
        "date",
        "machines",
        *sum_cols,
        _period_profit(col("net_yield")).alias("gross_profit"),
    )


def _daily_curtailment_savings(machines: DataFrame, days: DataFrame) -> DataFrame:
    """Compute each fleet's daily savings from curtailing its unprofitable machines.

    ``days`` must be indexed by descending net yield, so each machine idles from some position on.
    """
    indexed = machines.withColumn(
        "yields", reverse(to_sorted_array_literal(days, "net_yield"))
    )
    indexed = indexed.withColumn(
        "start", count_leading("yields", lambda y: _period_profit(y) >= 0)
    )
    return _cumulative_miner_totals(
        indexed, days, ["hashrate_ths", "elec_cost", "kwh"]
    ).select(
        *FLEET_KEY,
        "date",
        col("machines").alias("idle_machine_days"),
        (-_period_profit(col("net_yield"))).alias("avoided_loss"),
        col("kwh").alias("saved_kwh"),
    )


def _monthly_baseline_profit(machines: DataFrame, days: DataFrame) -> DataFrame:
    fleets = machines.groupBy(*FLEET_KEY).agg(
        count("*").alias("machines"),
        exact_sum("hashrate_ths").alias("hashrate_ths"),
        exact_sum("elec_cost").alias("elec_cost"),
    )
    months = days.groupBy(trunc("date", "month").alias("date")).agg(
        count("*").alias("days"), F.sum("net_yield").alias("net_yield")
    )
    return expand_by_periods(fleets, months, FLEET_KEY).select(
        *FLEET_KEY,
        "date",
        (col("machines") * col("days")).alias("machine_days"),
        _period_profit(col("net_yield"), col("days")).alias("always_on_profit"),
    )


def curtailment_gain(miners: DataFrame, market: DataFrame) -> DataFrame:
    """Compute each fleet's monthly savings from switching machines off on unprofitable days."""
    days = with_join_hint(with_position(market, -col("net_yield")))
    machines = filter_working_miners(miners)
    metrics = [
        "machine_days",
        "idle_machine_days",
        "always_on_profit",
        "avoided_loss",
        "saved_kwh",
    ]
    return (
        _monthly_baseline_profit(machines, days)
        .unionByName(
            _daily_curtailment_savings(machines, days), allowMissingColumns=True
        )
        .groupBy(*FLEET_KEY, *year_and_month())
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in metrics))
    )


def _remaining_yields_by_month(market: DataFrame) -> DataFrame:
    """Return one row per market month with its dates and yields, and all later yields sorted."""
    month_starts = array_distinct(
        transform("days.date", lambda day: trunc(day, "month"))
    )
    month_end = last_day("month_start")
    month_days = F.filter(
        "days", lambda day: day["date"].between(col("month_start"), month_end)
    )
    later_yields = F.filter("days", lambda day: day["date"] > month_end)["net_yield"]
    months = collect_days_to_array(market, col("date")).withColumn(
        "month_start", explode(month_starts)
    )
    return months.select(
        "month_start",
        month_days["date"].alias("own_dates"),
        month_days["net_yield"].alias("own_yields"),
        sort_array(later_yields, asc=False).alias("later_yields"),
        array_sum(later_yields).alias("later_total"),
    )


def _suffix_max_yield_days(market: DataFrame) -> Column:
    """Return the days whose yield is a suffix maximum, so yields are non-increasing by date.

    A machine's last profitable day is always one of these.
    """

    def is_suffix_max(day: Column, index: Column) -> Column:
        return day["net_yield"] >= array_max(
            F.slice("days.net_yield", index + 1, size("days"))
        )

    return (
        collect_days_to_array(market, col("date"))
        .select(F.filter("days", is_suffix_max))
        .scalar()
    )


def miner_profitability(miners: DataFrame, market: DataFrame) -> DataFrame:
    """Compute each machine's profitable days, last profitable date and profit since installation.

    The machine's first month is scanned linearly; all later days are binary searched.
    """
    market = checkpoint(market)
    machines = (
        _with_start_position(filter_working_miners(miners), market)
        .withColumn("first_day", get("dates", "start"))
        .withColumn("month_start", trunc("first_day", "month"))
    )
    machines = broadcast_or_salted_join(
        machines,
        _remaining_yields_by_month(market),
        ["month_start"],
        MACHINE_KEY,
        "left",
    )

    def is_profitable(net_yield: Column) -> Column:
        return _period_profit(net_yield) > 0

    first_month_yields = F.filter(
        "own_yields", lambda _, i: get("own_dates", i) >= col("first_day")
    )
    num_days = array_size("own_yields") + array_size("later_yields")
    profitable_days = array_size(F.filter("own_yields", is_profitable)) + count_leading(
        "later_yields", is_profitable
    )
    last_profitable_day = get(
        "chances",
        count_leading("chances", lambda day: is_profitable(day["net_yield"])) - 1,
    )
    total_profit = _period_profit(
        array_sum("own_yields") + col("later_total"), num_days
    )
    return (
        machines.withColumns(
            {
                "own_yields": first_month_yields,
                "chances": _suffix_max_yield_days(market),
            }
        )
        .withColumn("profitable_days", zeroifnull(profitable_days).cast("bigint"))
        .select(
            *FLEET_KEY,
            "miner_id",
            zeroifnull(num_days).cast("bigint").alias("days"),
            "profitable_days",
            when(col("profitable_days") > 0, last_profitable_day["date"]).alias(
                "last_profitable_date"
            ),
            zeroifnull(total_profit).alias("total_profit"),
        )
    )


def location_economics(miners: DataFrame, market: DataFrame) -> DataFrame:
    """Aggregate capacity, tariffs and the latest daily profit by location, across all fleets."""
    location = nullif(normalize_name("location"), lit(""))
    locations = (
        filter_working_miners(miners)
        .withColumn("location", location)
        .groupBy("location")
        .agg(
            count_distinct("fleet_id").alias("fleets"),
            count("*").alias("machines"),
            exact_sum("hashrate_ths").alias("hashrate_ths"),
            (exact_sum("power_watts") / WATTS_PER_MEGAWATT).alias("power_mw"),
            exact_mean("elec_cost_kwh").alias("plain_tariff"),
            try_divide(exact_sum("elec_cost"), exact_sum("kwh")).alias(
                "weighted_tariff"
            ),
            exact_sum("elec_cost").alias("elec_cost"),
        )
    )
    return locations.withColumn(
        "daily_profit", _period_profit(latest_net_yield(market))
    ).drop("elec_cost")


def model_economics(
    miners: DataFrame, catalogue: DataFrame, market: DataFrame
) -> DataFrame:
    """Aggregate observed performance and the latest daily profit by catalogue model.

    Machines whose model is not in the catalogue are grouped under a null model.
    """
    machines = with_rated_specs(filter_working_miners(miners), catalogue).withColumn(
        "profit", _period_profit(latest_net_yield(market))
    )
    hashrate = exact_sum("hashrate_ths")
    return machines.groupBy(col("listed_model").alias("model")).agg(
        count("*").alias("machines"),
        hashrate.alias("hashrate_ths"),
        percent_of(hashrate, exact_sum("hashrate_th")).alias("pct_of_rated_hashrate"),
        try_divide(exact_sum("power_watts"), hashrate).alias("efficiency_w_th"),
        count_if(col("profit") < 0).alias("losing_machines"),
        avg("profit").alias("daily_profit_per_machine"),
    )


def hashrate_cost_curve(
    miners: DataFrame, network: DataFrame, terms: MiningTerms = STANDARD_TERMS
) -> DataFrame:
    """Compute each machine's shutdown price and the cumulative hashrate running at that price.

    The shutdown price is the coin price below which the machine loses money. It is based on the
    latest valid difficulty; if there is none, the result is empty.
    """
    latest_difficulty = (
        daily_difficulty(network).agg(F.max(struct("date", "difficulty"))).scalar()
    )
    daily_coins = expected_blocks("hashrate_ths") * block_reward(terms=terms)
    shutdown_price = rounded(try_divide("elec_cost", daily_coins * terms.net_share))
    machines = (
        filter_working_miners(miners)
        .withColumn("latest", latest_difficulty)
        .select("*", "latest.*")
        .filter(col("date").isNotNull())
        .select(
            *FLEET_KEY,
            "miner_id",
            "date",
            "hashrate_ths",
            shutdown_price.alias("shutdown_price"),
        )
        .withColumn("machines", lit(1))
    )
    curve = with_running_totals(
        machines, "shutdown_price", ["date"], sums=["hashrate_ths", "machines"]
    )
    # Floating-point summation order can make the last running total differ from the grand total.
    is_last = col("machines_through") == col("machines_overall")
    cumulative_pct = percent_of("hashrate_ths_through", "hashrate_ths_overall")
    return curve.select(
        *FLEET_KEY,
        "miner_id",
        "shutdown_price",
        col("hashrate_ths_through").alias("cumulative_ths"),
        when(is_last, 100.0).otherwise(cumulative_pct).alias("cumulative_pct"),
    )
