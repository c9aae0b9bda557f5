"""Plain-text reports for each fleet, rendered in parallel from the published summaries."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    format_string,
    lit,
    regexp_count,
    sort_array,
    struct,
    when,
)

from rigbooks.functions.numeric import as_column
from rigbooks.operators.network_effects import halving_revenue_change
from rigbooks.operators.summaries import top_price_bands
from rigbooks.terms import FLEET_KEY

_NULL_PLACEHOLDER = "n/a"
_BANDS_TITLE = "Best price bands"
_SECTION_SEPARATOR = "\n\n"


def _format_value(pattern: str, value: Column | str) -> Column:
    return when(as_column(value).isNotNull(), format_string(pattern, value)).otherwise(
        _NULL_PLACEHOLDER
    )


def _format_usd(col_name: str) -> Column:
    amount = col(col_name)
    return when(amount < 0, _format_value("-$%,.2f", -amount)).otherwise(
        _format_value("$%,.2f", amount)
    )


def _format_percent(col_name: str) -> Column:
    return _format_value("%,.1f%%", col_name)


def _format_date_suffix(date_col: str) -> Column:
    return concat(lit("on "), col(date_col).cast("string"))


def _format_line(
    label: Column | str, value: Column, suffix: Column | None = None
) -> Column:
    line = format_string("  %-28s%18s", lit(label), value)
    return line if suffix is None else concat_ws("  ", line, suffix)


def _format_section(title: str, *lines: Column) -> Column:
    return concat_ws("\n", lit(title), *lines)


def _kpi_section() -> Column:
    rate_suffix = format_string(
        "of %,d (%s)", "total_days", _format_percent("profitability_rate")
    )
    return _format_section(
        "Headline figures",
        _format_line("Revenue", _format_usd("total_revenue_usd")),
        _format_line("Cost", _format_usd("total_cost_usd")),
        _format_line("Gross profit", _format_usd("gross_profit_usd")),
        _format_line("Margin", _format_percent("avg_profit_margin_pct")),
        _format_line("Coins mined", _format_value("%,.4f BTC", "total_btc_mined")),
        _format_line(
            "Profitable days", _format_value("%,d", "profitable_days"), rate_suffix
        ),
    )


def _breakeven_section() -> Column:
    return _format_section(
        "Coin price and break-even",
        _format_line("Mean price", _format_usd("avg_btc_price_usd")),
        _format_line("Mean break-even price", _format_usd("avg_breakeven_price")),
        _format_line("Cushion above break-even", _format_percent("breakeven_gap_pct")),
        _format_line(
            "Highest price",
            _format_usd("peak_btc_price"),
            _format_date_suffix("peak_price_date"),
        ),
        _format_line(
            "Lowest price",
            _format_usd("lowest_btc_price"),
            _format_date_suffix("lowest_price_date"),
        ),
    )


def _extreme_days_section() -> Column:
    return _format_section(
        "Best and worst days",
        _format_line(
            "Profit on the best day",
            _format_usd("best_day_profit"),
            _format_date_suffix("best_day"),
        ),
        _format_line(
            "Profit on the worst day",
            _format_usd("worst_day_profit"),
            _format_date_suffix("worst_day"),
        ),
    )


def _halving_section() -> Column:
    return _format_section(
        "Effect of the halving",
        _format_line("Daily revenue before", _format_usd("pre_avg_revenue")),
        _format_line("Daily revenue since", _format_usd("post_avg_revenue")),
        _format_line("Change", _format_percent("revenue_change_pct")),
    )


def _top_bands_section() -> Column:
    """Return an aggregate expression that renders a fleet's top price bands as a section."""
    suffix = format_string(
        "a day, margin %s, profitable on %s of days",
        _format_percent("avg_margin"),
        _format_percent("profitability_rate_pct"),
    )
    line = _format_line(
        col("price_band_label"), _format_usd("avg_profit"), suffix
    ).alias("line")
    lines = sort_array(collect_list(struct("position", line)))["line"]
    return _format_section(_BANDS_TITLE, lines)


def fleet_reports(
    kpis: DataFrame,
    comparison: DataFrame,
    bands: DataFrame,
    keys: Sequence[str] = FLEET_KEY,
) -> DataFrame:
    """Render one ``report`` per key from its KPIs, halving comparison and price bands.

    The halving section requires data both before and after the halving. Nulls render as ``n/a``.
    """
    key_labels = (format_string(f"{key.removesuffix('_id')} %s", key) for key in keys)
    title = concat_ws(", ", lit("Mining profitability report"), *key_labels, "period")
    summary = concat_ws(
        _SECTION_SEPARATOR,
        title,
        _kpi_section(),
        _breakeven_section(),
        _extreme_days_section(),
    )
    section_dfs = [
        kpis.select(*keys, summary.alias("opening")),
        halving_revenue_change(comparison, keys).select(
            *keys, _halving_section().alias("halving")
        ),
        top_price_bands(bands, keys)
        .groupBy(*keys)
        .agg(_top_bands_section().alias("bands")),
    ]
    bands_section = coalesce(
        F.max("bands"), _format_section(_BANDS_TITLE, lit(f"  {_NULL_PLACEHOLDER}"))
    )
    sections = concat_ws(
        _SECTION_SEPARATOR, F.max("opening"), F.max("halving"), bands_section
    )
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), section_dfs
    )
    return combined.groupBy(*keys).agg(concat(sections, lit("\n")).alias("report"))


def section_count(report: Column | str = "report") -> Column:
    """Count the sections in a report, excluding the title."""
    return regexp_count(report, lit(_SECTION_SEPARATOR))
