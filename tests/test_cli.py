"""The command-line runner finds every job and runs one."""

from feedmart.cli import available_jobs, main


def test_jobs_are_found():
    jobs = available_jobs()
    for name in ("hourly_exchange_metrics", "trades_load", "matches_load", "stream_trades", "scan_trades"):
        assert name in jobs
    assert "open_tables" not in jobs and "trade_store" not in jobs


def test_runs_a_job_and_writes_parquet(spark, data_root, tmp_path):
    out = str(tmp_path / "daily")
    main(["daily_trade_stats", f"{data_root}/sf0.001", "--out", out])
    assert spark.read.parquet(out).count() > 0
