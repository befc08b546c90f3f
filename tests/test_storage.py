"""Tests for the storage location and cleanup of interim tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from reelhouse.operators.components import connected_components
from reelhouse.session import default_settings
from reelhouse.sinks.published import register_external_table
from reelhouse.storage import InterimTable, interim_scope, get_checkpoint_root


def make_fake_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_cluster_session_requires_checkpoint_dir():
    assert (
        get_checkpoint_root(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_root(make_fake_cluster_session({}))


def test_interim_table_uses_checkpoint_root_and_deletes_only_its_own_directory(spark):
    table = InterimTable(spark.range(3))
    table_dir = Path(table.path.removeprefix("file:"))
    with table as df:
        assert df.count() == 3
        assert table_dir.parent == Path(
            get_checkpoint_root(spark).removeprefix("file:")
        )
    assert not table_dir.exists() and table_dir.parent.exists()


def test_iterative_job_retains_only_last_interim_table(spark, as_if_large):
    edges_df = spark.range(9).selectExpr("id AS a", "id + 1 AS b")
    with interim_scope() as interim_tables:
        assert connected_components(edges_df).filter("root = 0").count() == 9
        exists_flags = [table.has("") for table in interim_tables]
        assert len(exists_flags) > 2 and exists_flags == [False] * (
            len(exists_flags) - 1
        ) + [True]
    assert not any(table.has("") for table in interim_tables)


def test_default_settings_preserve_caller_config_and_are_unset_on_exit(
    spark, configure
):
    def get_conf_values() -> list:
        return [spark.conf.get(key, None) for key in ("example.chosen", "example.open")]

    configure("example.chosen", "by the caller")
    with default_settings(
        spark, {"example.chosen": "default", "example.open": "default"}
    ):
        assert get_conf_values() == ["by the caller", "default"]
    assert get_conf_values() == ["by the caller", None]


def test_register_external_table_rejects_existing_managed_table(spark, tmp_path):
    spark.range(1).write.saveAsTable("someone_elses")
    with pytest.raises(ValueError, match="not an external table"):
        register_external_table(spark, "someone_elses", str(tmp_path), "id bigint")
