"""Test that a storage error on one file fails no job, and the file is processed after recovery."""

import errno
from pathlib import Path
from unittest.mock import Mock

import pytest
from skyledger.integrity.audit import audit_library
from skyledger.sources import file_errors
from skyledger.sources.file_access import Volume
from skyledger.sources.folder_tree import list_files
from tests.support.comparing import collect_sorted_rows
from tests.support.samples import file, md5, path, read_tree, write_tree


@pytest.fixture
def volume(tmp_path, monkeypatch):
    monkeypatch.setattr(file_errors, "_SECONDS_BEFORE_RETRIES", (0, 0))
    return Volume(write_tree(tmp_path / "volume", [file("/a", b"a"), file("/b", b"b")]))


@pytest.mark.parametrize(
    ("code", "problem", "n_tries"),
    [
        (errno.EACCES, "forbidden", 1),
        (errno.EPERM, "forbidden", 1),
        (errno.EROFS, "read_only", 1),
        (errno.ENOSPC, "no_space", 1),
        (errno.EIO, "io_error", 3),
        (errno.ESTALE, "io_error", 3),
    ],
)
def test_copy_reports_failure_reason_after_bounded_retries(
    volume, storage, code, problem, n_tries
):
    storage.fail("write", "/new", code)
    assert volume.copy("/a", "/new") == ("failed", None, problem)
    assert len(storage.paths("write")) == n_tries


def test_copy_recovers_from_transient_failure(volume, storage):
    storage.fail("open", "/a", errno.EIO, n_times=2)
    assert volume.copy("/a", "/new") == ("copied", md5(b"a"), None)
    assert read_tree(volume.locate("")) == {"/a": b"a", "/b": b"b", "/new": b"a"}


@pytest.mark.parametrize("access", ["open", "look up"])
def test_unreadable_file_is_not_reported_missing_or_overwritten(
    volume, storage, access
):
    storage.fail(access, "/b", errno.EACCES)
    assert (
        volume.copy("/a", "/b")
        == volume.copy("/b", "/new")
        == ("failed", None, "forbidden")
    )
    assert read_tree(volume.locate("")) == {"/a": b"a", "/b": b"b"}


def test_outage_disables_retries_until_an_operation_succeeds(volume, storage):
    def count_read_attempts():
        previous_attempts = len(storage.paths("open"))
        with pytest.raises(file_errors.StorageError, match="io_error"):
            volume.read("/a", len)
        return len(storage.paths("open")) - previous_attempts

    storage.fail("open", "/a", errno.EIO)
    assert [count_read_attempts() for _ in range(20)] == [3] * 16 + [1] * 4
    assert volume.content_at("/b").md5sum == md5(b"b")
    assert count_read_attempts() == 3


def test_list_files_warns_about_inaccessible_folders(spark, tmp_path, storage):
    root = write_tree(tmp_path / "volume", [file("/open/a", b""), file("/shut/b", b"")])
    storage.fail("list", "/shut", errno.EACCES)
    with pytest.warns(UserWarning, match=r"/shut \(forbidden\)"):
        assert collect_sorted_rows(list_files(spark, root), "file_name") == [("a",)]


def test_copy_creates_folder_once_and_deletes_only_rejected_temp_files(
    volume, tmp_path
):
    volume._files = filesystem_spy = Mock(wraps=volume._files)
    assert [
        volume.copy(source, f"/new{source}").outcome for source in ("/a", "/b")
    ] == ["copied"] * 2
    assert (
        filesystem_spy.create_dir.call_count,
        filesystem_spy.delete_file.call_count,
    ) == (1, 0)
    assert volume.copy("/a", "/new/c", md5(b"c")).outcome == "source_changed"
    assert read_tree(tmp_path / "volume/new") == {"/a": b"a", "/b": b"b"}
