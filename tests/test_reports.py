"""Tests for the plain-text reports."""

from rigbooks.plans import analysis
from tests.support import (
    make_ledger_rows,
    read_part_lines,
    collect_tuples,
    write_tables,
)

EXPECTED_REPORT = """\
Mining profitability report, fleet 1, 2024-04-19 to 2024-04-20

Headline figures
  Revenue                              $4,000.00
  Cost                                 $3,000.00
  Gross profit                         $1,000.00
  Margin                                   25.0%
  Coins mined                         0.1000 BTC
  Profitable days                              1  of 2 (50.0%)

Coin price and break-even
  Mean price                          $40,000.00
  Mean break-even price               $30,000.00
  Cushion above break-even                 33.3%
  Highest price                       $60,000.00  on 2024-04-19
  Lowest price                        $20,000.00  on 2024-04-20

Best and worst days
  Profit on the best day               $1,500.00  on 2024-04-19
  Profit on the worst day               -$500.00  on 2024-04-20

Effect of the halving
  Daily revenue before                 $3,000.00
  Daily revenue since                  $1,000.00
  Change                                  -66.7%

Best price bands
  $60,000–$65,000                      $1,500.00  a day, margin 50.0%, profitable on 100.0% of days
  $20,000–$25,000                       -$500.00  a day, margin -50.0%, profitable on 0.0% of days
"""


def make_daily_record(date, price):
    revenue, cost = price / 20, 1_500
    return {
        "date": date,
        "btc_price_usd": price,
        "btc_mined_daily": 0.05,
        "daily_revenue_usd": revenue,
        "total_cost_usd": cost,
        "gross_profit_usd": revenue - cost,
        "profit_margin_pct": (revenue - cost) / revenue * 100,
        "is_profitable": int(revenue > cost),
        "breakeven_btc_price": 30_000,
    }


def test_reports_handle_null_metrics_and_are_written_in_fleet_order(spark, tmp_path):
    null_metrics_row = {"date": "2024-01-01", "fleet_id": 2}
    ledger_rows = make_ledger_rows(
        null_metrics_row,
        make_daily_record("2024-04-19", 60_000),
        make_daily_record("2024-04-20", 20_000),
    )
    data_dir = write_tables(tmp_path / "in", daily_ledger=ledger_rows)
    reports = dict(collect_tuples(analysis.fleet_reports(spark, data_dir, tmp_path)))
    assert reports[1] == EXPECTED_REPORT
    assert "n/a" in reports[2]
    assert not any(word in reports[2] for word in ("null", "halving"))
    assert reports[2].endswith("Best price bands\n  n/a\n")
    output_lines = [
        line for part in read_part_lines(tmp_path / "reports_text") for line in part
    ]
    assert "\n".join(output_lines) == f"{reports[1]}\n{reports[2]}"
