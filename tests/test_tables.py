"""Tests for atomic working table writes and scratch output in the cluster's shared directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from skyledger.schemas import CATALOG
from skyledger.sources.archive import Archive
from skyledger.sources.scratch import shared_folder
from skyledger.sources.storage import qualify_path
from skyledger.sources.tables import ConcurrentWriteError, Table
from tests.support.comparing import collect_sorted_rows
from tests.support.samples import make_catalog_row, read_tree


def test_table_supports_self_overwrite_and_append(spark, work_dir):
    table = Table(spark, work_dir)
    table.replace(spark.range(2), {"step": 1, "kept": "yes"})
    table.replace(table.read().select((col("id") + 10).alias("id")))
    for step in range(3, 8):
        assert collect_sorted_rows(
            table.append(spark.range(step, step + 1), {"step": step})
        ) == [(step,)]
        assert Table(spark, work_dir).version == step
    reopened = Table(spark, work_dir)
    assert collect_sorted_rows(reopened.read()) == [
        (3,),
        (4,),
        (5,),
        (6,),
        (7,),
        (10,),
        (11,),
    ]
    assert reopened.notes == {"step": 7, "kept": "yes"}


@pytest.mark.parametrize("write", [Table.replace, Table.append])
def test_failed_write_leaves_table_unchanged(spark, work_dir, write):
    Table(spark, work_dir).replace(spark.range(2))
    failing_df = spark.range(100).filter(assert_true(col("id") < 99).isNull())
    with pytest.raises(PySparkException):
        write(Table(spark, work_dir), failing_df, {"written": 1})
    assert collect_sorted_rows(Table(spark, work_dir).read()) == [(0,), (1,)]
    assert Table(spark, work_dir).notes == {}


def test_concurrent_write_is_rejected(spark, work_dir):
    first_writer = Table(spark, work_dir)
    second_writer = Table(spark, work_dir)
    first_writer.append(spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        second_writer.append(spark.range(5))
    assert Table(spark, work_dir).read().count() == 1


def test_missing_table_reads_as_empty_only_with_declared_schema(spark, work_dir):
    assert Table(spark, work_dir, CATALOG).read().isEmpty()
    with pytest.raises(FileNotFoundError):
        Table(spark, work_dir).read()


def test_writes_only_modify_working_copy(spark, archive_of, work_dir):
    data_dir = archive_of(frame_catalog=[make_catalog_row(1)])
    original_files = read_tree(data_dir)
    Archive(spark, data_dir, work_dir).table("frame_catalog").append(spark.range(2, 3))
    working_copy_df = Archive(spark, data_dir, work_dir).catalog()
    assert collect_sorted_rows(working_copy_df, "id", "x") == [(1, 4656), (2, None)]
    assert collect_sorted_rows(Archive(spark, data_dir).catalog(), "id") == [(1,)]
    assert read_tree(data_dir) == original_files


def test_default_work_dir_is_under_checkpoint_dir(spark, archive_of):
    work_dir = Path(Archive(spark, archive_of()).work_dir)
    assert work_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))


def test_qualify_path_adds_scheme_for_non_local_default_fs(spark, tmp_path):
    hadoop_conf = spark._jsc.hadoopConfiguration()
    original_default_fs = hadoop_conf.get("fs.defaultFS")
    hadoop_conf.set("fs.viewfs.mounttable.cluster.link./shared", tmp_path.as_uri())
    hadoop_conf.set("fs.defaultFS", "viewfs://cluster")
    try:
        assert qualify_path(spark, "/shared/") == "viewfs://cluster/shared"
        assert qualify_path(spark, "file:///shared") == "file:/shared"
    finally:
        hadoop_conf.set("fs.defaultFS", original_default_fs)
    assert qualify_path(spark, "/shared/") == "/shared"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
