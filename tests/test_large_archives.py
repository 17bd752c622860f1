"""Jobs on a large archive read and rewrite only the data they need, without task skew."""

import random
import re
import statistics
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit

from skyledger.catalog.checksums import ChecksumIndex, index_checksums
from skyledger.catalog.duplicates import mark_duplicates
from skyledger.catalog.staging import merge_staged_edits, update_catalog
from skyledger.functions.paths import frame_file_pattern, is_frame_file
from skyledger.ingest.triage import list_new_frames, list_new_frames_by_index
from skyledger.integrity.repair import backfill_checksums
from skyledger.plain_sql import load_plain_sql
from skyledger.sources import folder_tree, tables
from skyledger.sources.archive import Archive
from tests.support.comparing import assert_same_rows, collect_sorted_rows, run_sql
from tests.support.samples import (
    file,
    make_catalog_row,
    make_image_bytes,
    path,
    make_staged_row,
    write_tree,
)


@pytest.fixture
def small_ranges(monkeypatch):
    monkeypatch.setattr(tables, "ID_RANGE_BITS", 4)


def test_single_row_backfill_rewrites_one_id_range(
    spark, archive_of, work_dir, small_ranges
):
    rows = [make_catalog_row(frame_id) for frame_id in range(1, 100)]
    input_rows = [row | dict(md5sum=None) if row["id"] == 40 else row for row in rows]
    data_dir = archive_of(
        frame_catalog=input_rows,
        library_files=[file(path(rows[39]), make_image_bytes(40))],
    )
    backfill_checksums(spark, data_dir, work_dir)
    (parquet_path,) = Path(work_dir).rglob("*.parquet")
    assert sorted(pq.ParquetFile(parquet_path).read()["id"].to_pylist()) == list(
        range(32, 48)
    )
    catalog_df = Archive(spark, data_dir, work_dir).catalog()
    assert collect_sorted_rows(catalog_df, "id", "md5sum") == [
        (row["id"], row["md5sum"]) for row in rows
    ]


def read_written_ids(work_dir):
    """Return the sorted IDs of all catalog rows written to the work directory, across versions."""
    parquet_paths = Path(work_dir, "frame_catalog").rglob("*.parquet")
    return sorted(
        n
        for parquet_path in parquet_paths
        for n in pq.ParquetFile(parquet_path).read()["id"].to_pylist()
    )


def test_merge_rewrites_only_changed_ranges(spark, archive_of, work_dir, small_ranges):
    unchanged = [make_staged_row(1, frame_id) for frame_id in range(1, 90)]
    edits = [
        *unchanged,
        make_staged_row(2, 40, object_name=None),
        make_staged_row(2, 200),
        make_staged_row(2, None),
    ]
    data_dir = archive_of(
        frame_catalog=[make_catalog_row(n) for n in range(1, 100)], staged_frames=edits
    )
    expected = [(n, "M31", "updated" if n < 90 else "kept") for n in range(1, 100)]
    expected[39] = (40, None, "updated")
    for action in ("inserted", "updated"):
        merged_df = merge_staged_edits(spark, data_dir, work_dir)
        assert collect_sorted_rows(merged_df, "id", "object_name", "action") == [
            *expected,
            (200, "M31", action),
        ]
        assert read_written_ids(work_dir) == [*range(32, 48), 200]
    conflicts_df = Archive(spark, data_dir, work_dir).read("merge_conflicts")
    assert collect_sorted_rows(conflicts_df, "batch_id", "id") == [(2, None)]


def make_single_row_df(spark, frame_id, **values):
    return spark.range(frame_id, frame_id + 1).withColumns(
        {k: lit(v) for k, v in values.items()}
    )


def test_mark_duplicates_rerun_rewrites_only_changed_ranges(
    spark, archive_of, work_dir, small_ranges
):
    checksums = {n: str(n) for n in range(1, 80)} | {20: None, 50: "40"}
    data_dir = archive_of(
        frame_catalog=[
            make_catalog_row(n, md5sum=checksum) for n, checksum in checksums.items()
        ]
    )
    mark_duplicates(spark, data_dir, work_dir)
    catalog = Archive(spark, data_dir, work_dir).table("frame_catalog")
    catalog.append(make_single_row_df(spark, 99, md5sum="3"))
    expected = {n: (1, False, n, False) for n in checksums} | {20: (None,) * 4}
    for keep_id, duplicate_id in [(3, 99), (40, 50)]:
        expected |= {
            keep_id: (2, True, keep_id, False),
            duplicate_id: (2, True, keep_id, True),
        }
    for _ in range(2):
        marked_df = mark_duplicates(spark, data_dir, work_dir).drop("md5sum")
        assert collect_sorted_rows(marked_df) == [
            (n, *values) for n, values in sorted(expected.items())
        ]
        assert read_written_ids(work_dir) == sorted([*checksums, 99, *range(1, 16), 99])


def test_interleaved_writes_keep_table_consistent(
    spark, archive_of, work_dir, small_ranges
):
    data_dir = archive_of(
        frame_catalog=[make_catalog_row(frame_id, x=0) for frame_id in range(0, 90, 3)]
    )
    expected, rng = dict.fromkeys(range(0, 90, 3), 0), random.Random(0)
    for version, action in enumerate(
        "change append change drop append replace drop append".split(), 1
    ):
        archive = Archive(spark, data_dir, work_dir)
        table = archive.table("frame_catalog")
        sampled_ids = rng.sample(
            [n for n in range(120) if (n in expected) != (action == "append")], 3
        )
        batch_df = (
            spark.range(120)
            .filter(col("id").isin(sampled_ids))
            .withColumn("x", lit(version))
        )
        expected |= dict.fromkeys(
            sampled_ids * (action != "replace"), None if action == "drop" else version
        )
        if action == "change":
            update_catalog(archive, batch_df)
        elif action == "append":
            table.append(batch_df)
        elif action == "drop":
            table.rewrite(
                batch_df,
                lambda existing_df, deletes_df=batch_df: existing_df.join(
                    deletes_df, "id", "anti"
                ),
            )
        else:
            table.replace(table.read())
        actual = collect_sorted_rows(
            Archive(spark, data_dir, work_dir).catalog(), "id", "x"
        )
        assert actual == sorted(
            item for item in expected.items() if item[1] is not None
        )
        assert (table.appended_since(version - 1) is None) == (action != "append")


def test_new_frames_match_with_and_without_index(spark, data_dir, work_dir):
    expected = run_sql(data_dir, load_plain_sql(index_checksums)).to_pylist()
    assert_same_rows(index_checksums(spark, data_dir, work_dir), expected)
    by_index_df = list_new_frames_by_index(spark, data_dir)
    assert collect_sorted_rows(by_index_df) == collect_sorted_rows(
        list_new_frames(spark, data_dir)
    )


def test_index_lookup_uses_bucketed_join_or_bucket_pruning(
    spread_out, archive_of, tmp_path, capsys
):
    spark = spread_out
    work_dir = str(tmp_path / "Jo's work")
    data_dir = archive_of(
        frame_catalog=[make_catalog_row(n, md5sum=str(n % 500)) for n in range(1, 2000)]
    )
    assert index_checksums(spark, data_dir, work_dir).count() == 500
    # Simulate a new session, where the table is not registered in the Spark catalog.
    for table in spark.catalog.listTables(pattern="skyledger_checksums_*"):
        spark.sql(f"DROP TABLE {table.name}")
    index = ChecksumIndex(Archive(spark, data_dir, work_dir))

    def get_index_subplan(n_files):
        matched_df = index.known_among(
            spark.range(n_files).selectExpr("string(2 * id) AS md5sum")
        )
        matched_df.explain()
        assert matched_df.count() == min(n_files, 250)
        return re.search(
            r"(?s)Union(.*?FileScan parquet[^\n]*)", capsys.readouterr().out
        )[1]

    index._catalog.append(spark.range(3000, 3001))
    bulk_plan = get_index_subplan(1000)
    assert (
        "SortMergeJoin" in bulk_plan
        and "Bucketed: true" in bulk_plan
        and "Exchange" not in bulk_plan
    )
    assert "SelectedBucketsCount: 1 out of 8" in get_index_subplan(1)


def test_scan_skips_lookups_for_non_matching_file_names(
    spark, tmp_path, storage, monkeypatch
):
    monkeypatch.setattr(folder_tree, "_FILES_PER_WALK", 5)
    matching_paths = [f"/night {n % 3}/m{n}.fits" for n in range(20)]
    replacements = [(".fits", ".log"), ("/m", "/n")]
    excluded_paths = [
        file_path.replace(*replacement)
        for file_path in matching_paths
        for replacement in replacements
    ]
    root = write_tree(
        tmp_path / "volume",
        [file(file_path, b"") for file_path in matching_paths + excluded_paths],
    )
    assert folder_tree.scan_frame_files(spark, root, prefix="m").count() == len(
        matching_paths
    )
    assert sorted(storage.paths("look up")) == sorted(["", *matching_paths])


@pytest.mark.parametrize(
    "glob", [("", "fit*"), ("m?", "fit"), (".", "*"), ("[a]+%_\\", "f*s")]
)
def test_scan_regex_and_column_filter_match_same_names(spark, glob):
    names = [
        "a.fit",
        ".a.fit",
        "a.FIT",
        "m1.fit",
        "m.fit",
        "m1.fits.gz",
        "a\n.fit",
        "afit",
    ]
    names += ["[a]+%_\\x.fits", "aa%_\\x.fits"]
    names_df = spark.createDataFrame([(name,) for name in names], "file_name string")
    expected = [
        (name,)
        for name in sorted(names)
        if re.fullmatch(frame_file_pattern(*glob), name, re.S)
    ]
    assert (
        expected
        and collect_sorted_rows(names_df.filter(is_frame_file(*glob))) == expected
    )


def test_partitions_are_balanced_by_bytes_with_skewed_file_sizes(spark, tmp_path):
    rng = random.Random(0)
    n_large = 8 * spark.sparkContext.defaultParallelism
    sizes = [3_000] * 3000 + [rng.randrange(1, 51) * 10**6 for _ in range(n_large)]
    rows = [(str(n // 2 if size == 3_000 else n), size) for n, size in enumerate(sizes)]
    files_df = spark.createDataFrame(rows, "name string, size_bytes long")

    def add_partition_id(_, row):
        yield row | {"task": TaskContext.get().partitionId()}

    schema = folder_tree.extend_schema(files_df.schema, "task int")
    listing_df = folder_tree.with_root(files_df, str(tmp_path))
    partitioned_df = folder_tree.flat_map_rows(
        listing_df, add_partition_id, schema, ["name"]
    )
    bytes_per_task = [
        n_bytes
        for _, n_bytes in partitioned_df.groupBy("task").sum("size_bytes").collect()
    ]
    assert sum(bytes_per_task) == sum(sizes) and len(bytes_per_task) > 1
    assert max(bytes_per_task) <= 1.5 * statistics.median(bytes_per_task)
    assert partitioned_df.select("name", "task").distinct().count() == len(dict(rows))


def test_many_small_files_use_one_partition_per_core(spark, tmp_path):
    n_cores = spark.sparkContext.defaultParallelism
    files_df = folder_tree.with_root(spark.range(5000 * n_cores), str(tmp_path))

    def count_partitions(df):
        partitioned_df = folder_tree.flat_map_rows(
            df, lambda _, row: [row], df.schema, ["id"]
        )
        return partitioned_df.rdd.getNumPartitions()

    assert (
        count_partitions(files_df)
        == count_partitions(files_df.withColumn("size_bytes", lit(3000)))
        == n_cores
    )
    assert (
        count_partitions(files_df.withColumn("size_bytes", lit(1 << 20))) == 6 * n_cores
    )
