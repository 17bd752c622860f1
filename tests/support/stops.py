"""Fault injection helpers that simulate a job crashing at a chosen point."""

from contextlib import contextmanager
from pathlib import Path

import pytest

from skyledger.sources.storage import Storage


@contextmanager
def stopping_at(table, after_commit=False):
    """Inject a failure just before or after a commit to `table`, and assert that the job raises it."""
    original_publish = Storage.publish_text

    def publish_with_failure(storage, path, text):
        is_target = f"/{table}/versions/" in path
        if after_commit or not is_target:
            original_publish(storage, path, text)
        if is_target:
            raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Storage, "publish_text", publish_with_failure)
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


def remove_last_commit(work_dir):
    """Delete each stream's latest checkpoint commit to simulate a crash between write and commit."""
    for commits_dir in Path(work_dir).glob("streams/*/commits"):
        last_batch_id = max(
            int(commit_file.name) for commit_file in commits_dir.glob("[0-9]*")
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
