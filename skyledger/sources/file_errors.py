"""Error classification and retry policy for per-file storage operations."""

import errno
import time
from collections.abc import Callable
from typing import TypeVar

from pyarrow import ArrowInvalid

VANISHED = "vanished"
BAD_PATH = "bad_path"
IO_ERROR = "io_error"

# Errors that an immediate retry cannot fix. All others are classified as IO_ERROR.
_PERMANENT_ERRNOS = {
    VANISHED: {errno.ENOENT},
    "forbidden": {errno.EACCES, errno.EPERM},
    "read_only": {errno.EROFS},
    "no_space": {errno.ENOSPC, errno.EDQUOT},
    BAD_PATH: {
        errno.ENAMETOOLONG,
        errno.ENOTDIR,
        errno.EISDIR,
        errno.EEXIST,
        errno.ELOOP,
    },
}

# These errors are unrelated to file content, so a later run retries the file.
STORAGE_PROBLEMS = (*_PERMANENT_ERRNOS, IO_ERROR)

_SECONDS_BEFORE_RETRIES = (0.05, 0.4)
_OUTAGE_FAILURE_THRESHOLD = 16

Result = TypeVar("Result")


class StorageError(Exception):
    """A storage operation failed for one file or folder. `reason` is one of `STORAGE_PROBLEMS`."""

    def __init__(self, reason: str):
        super().__init__(reason)
        self.reason = reason


class RetryPolicy:
    """Retries transient I/O errors with backoff, suspending retries after consecutive failures.

    A bad sector costs about half a second, but a volume outage does not add that delay per file.
    """

    def __init__(self):
        self._n_failed_in_a_row = 0

    def attempt(self, action: Callable[[], Result]) -> Result:
        """Run `action` with retries and return its result. Raises `StorageError` on I/O failure."""
        is_outage = self._n_failed_in_a_row >= _OUTAGE_FAILURE_THRESHOLD
        delays = [] if is_outage else list(_SECONDS_BEFORE_RETRIES)
        while True:
            try:
                result = action()
            except (OSError, ArrowInvalid) as error:
                if (reason := classify_error(error)) != IO_ERROR or not delays:
                    self._n_failed_in_a_row += reason == IO_ERROR
                    raise StorageError(reason) from error
                time.sleep(delays.pop(0))
            else:
                self._n_failed_in_a_row = 0
                return result


def classify_error(error: OSError | ArrowInvalid) -> str:
    if isinstance(error, ArrowInvalid):
        return BAD_PATH
    return next(
        (name for name, codes in _PERMANENT_ERRNOS.items() if error.errno in codes),
        IO_ERROR,
    )
