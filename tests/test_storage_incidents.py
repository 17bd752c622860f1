"""The storage incident report tracks each failure until it is resolved."""

import errno
from skyledger.ingest.incidents import summarize_file_incidents, storage_incidents
from skyledger.schemas import COPY_LOG, LEDGER
from tests.support.comparing import collect_sorted_rows


def test_incident_status_uses_latest_record_per_file(spark):
    def make_ledger_row(name, entry_no, **fields):
        return dict(orig_folder="", orig_file=name, entry_no=entry_no, **fields)

    def make_copy_row(name, frame_id, outcome):
        return dict(src_path=f"/{name}", id=frame_id, outcome=outcome)

    ledger_rows = [
        *(make_ledger_row("flaky", entry_no, reason="io_error") for entry_no in (1, 2)),
        make_ledger_row("flaky", 3, id=5, status="accepted"),
        make_ledger_row("known", 1, reason="forbidden"),
        make_ledger_row("known", 2, status="duplicate"),
        *(
            make_ledger_row("resent", entry_no, id=entry_no, status="accepted")
            for entry_no in (1, 2)
        ),
        make_ledger_row("undone", 2, id=3, status="withdrawn"),
    ]
    copy_rows = [
        make_copy_row("resent", 1, "source_changed"),
        make_copy_row("resent", 2, "copied"),
    ]
    copy_rows += [
        make_copy_row("undone", 3, "occupied"),
        make_copy_row("of another job", 9, "occupied"),
    ]
    log_dfs = spark.createDataFrame(ledger_rows, LEDGER), spark.createDataFrame(
        copy_rows, COPY_LOG
    )
    assert collect_sorted_rows(summarize_file_incidents(*log_dfs)) == [
        ("copy", "/resent", "source_changed", 2, True),
        ("copy", "/undone", "occupied", 3, True),
        ("open", "/flaky", "io_error", 5, False),
        ("open", "/known", "forbidden", None, True),
    ]
