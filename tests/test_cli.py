"""The command-line entry finds every job and runs one."""

from __future__ import annotations

from marketframe.__main__ import jobs, main


def test_lists_the_jobs(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    for name in ("ticks_to_bars", "supertrend", "option_chain", "signal_log", "feed_decode"):
        assert name in out
    assert len(jobs()) >= 80


def test_runs_a_job(spark, sf0001, capsys):
    assert main(["strike_step_min_gap", sf0001, "--show", "3"]) == 0
    assert "min_gap" in capsys.readouterr().out
