"""Tests for the command-line interface."""

import pytest

from rigbooks import cli
from tests.support import read_part_lines

pytestmark = pytest.mark.usefixtures("spark")


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert {"collect_master_data", "stream_fleet_kpis"} < cli.discover_jobs().keys()
    assert all(name in help_text for name in cli.discover_jobs())


def test_result_is_written_and_printed(awkward_dir, tmp_path, capsys):
    assert (
        cli.main(["cost_mix", awkward_dir, "--out", str(tmp_path), "--show", "3"]) == 0
    )
    assert (
        read_part_lines(tmp_path / "cost_mix")[0][0]
        == "fleet_id,cost_type,amount_usd,share_pct"
    )
    assert "pool_fees" in capsys.readouterr().out


def test_job_specific_options_are_forwarded(awkward_dir, tmp_path, capsys):
    assert cli.main(
        ["feeds_to_kpis", awkward_dir, "--out", str(tmp_path), "--phase", "summarize"]
    )
    assert "master is absent" in capsys.readouterr().err
