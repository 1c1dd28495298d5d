"""Where jobs write: under the session's checkpoint folder, a fresh folder per run."""

from murmur.session import checkpoint_root, run_dir


def test_run_dirs_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(root + "/murmur/job/") and b.startswith(root + "/murmur/job/")
