from tickvault.__main__ import job_names, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == job_names()
    assert {"mart_ohlcv", "warehouse_refresh", "trade_ingest_stream"} <= set(listed)
    assert "dashboard_extract" in listed and len(listed) == 67
