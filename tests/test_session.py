"""Session helpers: the shared checkpoint folder and per-run folders under it."""

from __future__ import annotations

from podiumcart.session import RECOMMENDED_CONF, checkpoint_root, run_folder


def test_run_folders_are_new_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    first, second = run_folder(spark, "job"), run_folder(spark, "job")
    assert first != second
    assert first.startswith(f"{root}/podiumcart/job/") and second.startswith(f"{root}/podiumcart/job/")
    assert checkpoint_root(spark) == root


def test_recommended_settings_keep_adaptive_execution_on():
    assert RECOMMENDED_CONF["spark.sql.adaptive.enabled"] == "true"
    assert RECOMMENDED_CONF["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert RECOMMENDED_CONF["spark.ui.enabled"] == "false"
