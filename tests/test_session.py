"""Checkpoint folder set-up for sessions with and without a configured folder."""

from __future__ import annotations

from feedwright import session


def test_checkpoint_root_reads_the_session_setting(spark):
    root = session.checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir")
    assert spark.sparkContext.getCheckpointDir() is not None


def test_scratch_folders_are_new_each_time(spark):
    a = session.scratch_folder(spark, "job")
    b = session.scratch_folder(spark, "job")
    assert a != b and a.startswith(session.checkpoint_root(spark))


def test_tasks_read_small_shares_unless_the_caller_has_chosen(spark):
    files, shuffled = session.TASK_CONF
    old = {key: spark.conf.get(key, None) for key in session.TASK_CONF}
    try:
        spark.conf.unset(files)
        spark.conf.set(shuffled, "5m")
        session.prepare(spark)
        assert (spark.conf.get(files), spark.conf.get(shuffled)) == ("32m", "5m")
    finally:
        for key, value in old.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
