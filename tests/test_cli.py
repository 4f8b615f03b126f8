"""The command-line runner writes a job's result and runs the refresh."""

from farewell import cli
from farewell.plans import summary
from tests.conftest import rows_of


def test_runs_a_job_to_parquet(spark, small, tmp_path):
    out = str(tmp_path / "summary")
    assert cli.main(["summary.season_summary", small, out]) == 0
    assert rows_of(spark.read.parquet(out)) == rows_of(summary.season_summary(spark, small))
