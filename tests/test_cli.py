import os

from statlake.__main__ import available_jobs, main


def test_cli_lists_jobs():
    jobs = available_jobs()
    assert "model_roc_curve" in jobs and "deal_stream_ingest" in jobs
    assert all(callable(f) for f in jobs.values())


def test_cli_runs_a_job(spark, sf0001, scratch_dir):
    assert main(["churn_describe", sf0001, scratch_dir]) == 0
    assert os.path.exists(os.path.join(scratch_dir, "churn_describe", "_SUCCESS"))
