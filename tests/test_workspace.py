"""The shared working folder comes from the session's checkpoint setting."""

from sonicat.workspace import materialize, run_dir, shared_dir


def test_shared_dir_is_the_session_checkpoint_dir(spark):
    assert shared_dir(spark) == spark.sparkContext.getCheckpointDir().rstrip("/")


def test_run_dirs_are_fresh_and_below_the_shared_dir(spark):
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(shared_dir(spark) + "/job/")


def test_materialize_reads_back_what_it_wrote(spark):
    import contextlib
    import io

    out = materialize(spark.range(100).selectExpr("id", "id * 2 AS twice"), run_dir(spark, "materialize") + "/t")
    assert sorted(r.twice for r in out.collect()) == [2 * i for i in range(100)]
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        out.explain()
    assert "Scan parquet" in plan.getvalue() and "Range" not in plan.getvalue()
