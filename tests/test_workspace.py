"""Job outputs and checkpoints go under the shared folder the session names."""

from __future__ import annotations

from vellum.sources.workspace import ensure_checkpoint_dir, fresh_path, shared_dir


def test_paths_live_under_the_checkpoint_dir(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert shared_dir(spark) == root.rstrip("/")
    a, b = fresh_path(spark, "x"), fresh_path(spark, "x")
    assert a != b and a.startswith(root.rstrip("/") + "/x-")
    ensure_checkpoint_dir(spark)
    assert spark.sparkContext.getCheckpointDir() is not None
