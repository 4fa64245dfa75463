"""The command-line runner lists the jobs and writes a job's rows."""

from __future__ import annotations

from statsilo.__main__ import main


def test_a_job_writes_its_rows(spark, small, fresh_dir):
    out = f"{fresh_dir}/freshness"
    assert main(["load_freshness", small, "--output", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{small}/stored_cells.parquet") \
        .select("dataset_id", "tab_code").distinct().count()
