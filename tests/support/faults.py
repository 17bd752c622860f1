"""Make storage fail on purpose, inside the tasks that use it."""

import json
import os

from skyledger.sources.file_access import Volume

# For each kind of access, the method of a volume that makes it and which argument is the path.
_STORAGE_OPERATIONS = {
    "open": ("open", 0),
    "look up": ("info", 0),
    "list": ("_local_entries", 0),
    "write": ("_put", 1),
}


class FailingStorage:
    """Rules and a record of all accesses are kept in files, which tasks see as well."""

    def __init__(self, folder, monkeypatch):
        self._rules = folder / "faults.json"
        self._record = folder / "accesses.jsonl"
        self.mend()
        for access, (method, place) in _STORAGE_OPERATIONS.items():
            watched = self._watched(access, getattr(Volume, method), place)
            monkeypatch.setattr(Volume, method, watched)

    def fail(self, access, ending, code, n_times=10**9):
        """The first `n_times` such accesses to a path with this ending give the error `code`."""
        rules = json.loads(self._rules.read_text())
        self._rules.write_text(json.dumps([*rules, [access, ending, code, n_times]]))

    def mend(self):
        self._rules.write_text("[]")
        self._record.write_text("")

    def paths(self, access):
        """Of every such access since storage was last mended."""
        records = map(json.loads, self._record.read_text().splitlines())
        return [path for kind, path in records if kind == access]

    def _watched(self, access, method, place):
        rules, record = self._rules, self._record

        def watched(volume, *arguments):
            line = json.dumps([access, path := arguments[place]]) + "\n"
            with record.open("a") as lines:
                lines.write(line)
            for kind, ending, code, n_times in json.loads(rules.read_text()):
                applies = kind == access and path.endswith(ending)
                if applies and record.read_text().count(line) <= n_times:
                    raise OSError(code, os.strerror(code))
            return method(volume, *arguments)

        return watched
