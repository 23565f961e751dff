"""The command-line runner lists jobs, prints results and writes Parquet."""

from optlake.__main__ import available_jobs, main


def test_runner(spark, data_dir, scratch, capsys):
    assert "option_fetch_plan" in available_jobs() and "index_price_at" in available_jobs()
    assert main(["--list"]) == 0
    assert "index_gaps:" in capsys.readouterr().out
    out = f"{scratch}/candles"
    assert main(["resample_index_candles", f"{data_dir}/sf0.001", "--param", "interval=4h", "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.count() > 0 and "bucket_start" in written.columns
