"""The command-line runner lists jobs and stores a job's result."""

import os

from ordersight.__main__ import main
from ordersight.catalog import jobs


def test_catalog_names_every_job():
    names = jobs()
    assert len(names) >= 76
    assert "customer_favourites" in names and "hourly_volume_stream" in names


def test_run_and_store(spark, sf001, scratch_dir, capsys):
    out = os.path.join(scratch_dir, "favourites")
    assert main(["customer_favourites", sf001, "--output", out, "--show", "2"]) == 0
    stored = spark.read.parquet(out)
    assert stored.columns == ["customer_id", "product_name", "times_ordered"]
    assert stored.count() > 0
    assert "customer_id" in capsys.readouterr().out
