"""Scratch tables: written under the checkpoint folder and released on request."""

from __future__ import annotations

import os
from urllib.parse import urlparse

from riskloom.session import artifact_dir, checkpoint_root, materialize, release_scratch


def test_release_removes_only_own_scratch(spark, tmp_path):
    keep = str(tmp_path / "user_table")
    spark.range(3).write.parquet(keep)
    df = materialize(spark.range(5), "probe")
    path = urlparse(df.inputFiles()[0].rsplit("/", 1)[0]).path
    assert path.startswith(urlparse(checkpoint_root(spark)).path) and os.path.exists(path)
    assert release_scratch(spark) >= 1
    assert not os.path.exists(path)
    assert os.path.exists(keep)


def test_changed_tables_get_a_new_folder(spark, tmp_path):
    table = str(tmp_path / "loan_origination.parquet")
    spark.range(5).write.parquet(table)
    first, same = (artifact_dir(spark, str(tmp_path), "model") for _ in range(2))
    spark.range(6).write.mode("append").parquet(table)
    assert first == same != artifact_dir(spark, str(tmp_path), "model")
