"""Storage locations come from the session's settings."""

from __future__ import annotations

from ledgermarts.session import ensure_checkpoint_dir, new_run_dir, shared_root


def test_runs_live_under_the_checkpoint_folder(spark):
    root = shared_root(spark)
    assert root.rstrip("/").endswith("checkpoints")
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
    assert ensure_checkpoint_dir(spark)
