"""WARC read and write tests. All pages and corrupt archives are synthetic test data."""

import gzip
import hashlib
import io
import re
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest
from pyspark.sql import datasource

from skyledger.llm import warc_records, warc_source, web_archive
from tests.llm.support import generate_text, read_table_rows
from tests.support.comparing import collect_sorted_rows

RECORD_HEADERS = [
    {"WARC-Type": "warcinfo"},
    {
        "WARC-Type": "response",
        "WARC-Target-URI": "https://a.example/",
        "Language": "en",
    },
    {"WARC-Type": "response", "WARC-Target-URI": "http://b.example/", "Language": "fr"},
    {"WARC-Type": "request", "WARC-Target-URI": "http://b.example/"},
]


def build_warc_records(pack):
    return [
        warc_records.serialize_record(
            headers, generate_text(str(headers), 900).encode(), pack
        )
        for headers in RECORD_HEADERS
    ]


def make_expected_page_row(page_id, html, refers_to=None):
    payload = (html or "").encode()
    record_type = "response" if refers_to is None else "revisit"
    return (
        page_id,
        len(payload),
        hashlib.sha256(payload).hexdigest(),
        record_type,
        refers_to,
    )


def test_round_trip_returns_all_pages(spark, sample_dir):
    actual = [
        row[:5]
        for row in collect_sorted_rows(web_archive.warc_round_trip(spark, sample_dir))
    ]
    pages = read_table_rows(sample_dir, "pages")
    assert actual == sorted(
        make_expected_page_row(page["page_id"], page["html"]) for page in pages
    )


def test_round_trip_supports_new_threads_and_reused_output_dir(
    spark, sample_dir, tmp_path
):
    def run():
        return collect_sorted_rows(
            web_archive.warc_round_trip(spark, sample_dir, str(tmp_path)), "page_id"
        )

    expected = sorted(
        (page["page_id"],) for page in read_table_rows(sample_dir, "pages")
    )
    for _ in range(2):
        with ThreadPoolExecutor(1) as pool:
            assert pool.submit(run).result() == expected


def test_edge_case_pages_round_trip_and_duplicates_become_revisits(
    spread_out, tmp_path
):
    nested_record = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" + generate_text(
        0, 200_000
    )
    pages = [(1, None, None), (2, "", None), (3, "x" * 99, None), (4, "x" * 99, None)]
    pages += [
        (5, "é" * 50, None),
        (None, "é" * 50, 5),
        (6, nested_record, None),
        (6, nested_record, None),
    ]
    pages += [(page_id, "é" * 50, 5) for page_id in range(10, 200)]
    rows = [
        (page_id, "https://a.example/\r\nPage-ID: 0" if html else None, html)
        for page_id, html, _ in pages
    ]
    pages_df = spread_out.createDataFrame(rows, "page_id long, url string, html string")
    web_archive.write_pages(
        pages_df.selectExpr("*", "0 AS payload", "0 AS copies"), str(tmp_path)
    )
    # Simulate a partial file left by a failed task attempt.
    (tmp_path / "skyledger-attempt.warc.gz").write_bytes(
        build_warc_records(pack=True)[1][:50]
    )
    actual = collect_sorted_rows(
        web_archive.read_pages(spread_out, f"file://{tmp_path}").drop("url")
    )
    assert sorted(actual, key=str) == sorted(
        ((*make_expected_page_row(*p), p[1] or "") for p in pages), key=str
    )
    archive_bytes = b"".join(
        gzip.decompress(f.read_bytes()) for f in tmp_path.glob("*[0-9a-f].warc.gz")
    )
    assert archive_bytes.count(("é" * 50).encode()) == 1


def test_empty_input_round_trips(spark, tmp_path):
    pages_df = spark.createDataFrame([], "page_id long, url string, html string")
    web_archive.write_pages(pages_df, str(tmp_path / "new"))
    assert web_archive.read_pages(spark, str(tmp_path / "new")).collect() == []


def test_predicate_pushdown_matches_spark_filter_for_all_file_formats(
    spark, tmp_path, capsys
):
    (tmp_path / "plain.warc").write_bytes(b"".join(build_warc_records(pack=False)))
    (tmp_path / "sized.warc.gz").write_bytes(b"".join(build_warc_records(pack=True)))
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, build_warc_records(pack=False)))
    )
    read = partial(
        warc_source.read_records, spark, str(tmp_path), fields="lang=Language"
    )
    records_df = read(partition_bytes=1)
    assert records_df.filter("lang = 'en'").count() == 3
    checkpointed_df = records_df.checkpoint()
    assert (checkpointed_df.count(), checkpointed_df.rdd.getNumPartitions()) == (12, 3)
    for condition in [
        "record_type = 'response' AND target_uri LIKE 'https%'",
        "lang NOT IN ('en', 'de') AND length(payload) > 0",
        "NOT lang <=> 'fr' AND record_type > 'request'",
        "record_type = 'request' OR lang = 'en'",
    ]:
        expected = collect_sorted_rows(
            checkpointed_df.filter(condition).drop("headers")
        )
        assert collect_sorted_rows(read(condition).drop("headers")) == expected != []
    read("lang = 'en'").filter("record_type = 'response'").explain("formatted")
    (pushed_filters,) = re.findall(r"PushedFilters: \[.*?\]", capsys.readouterr().out)
    assert "EqualTo(lang,en)" in pushed_filters and "record_type" not in pushed_filters


def test_reader_pushes_down_header_predicates_and_skips_excluded_payloads(tmp_path):
    members = build_warc_records(pack=True)
    members[1] = members[1][:-200] + bytes(200)
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    source = warc_source.WarcDataSource({"path": str(tmp_path), "pushdown": "true"})

    def count_rows(*filters):
        reader = source.reader(source.schema())
        assert reader.pushFilters([*filters, payload_filter]) == [payload_filter]
        return sum(
            batch.num_rows
            for partition in reader.partitions()
            for batch in reader.read(partition)
        )

    payload_filter = datasource.IsNotNull(("payload",))
    assert count_rows(datasource.StringEndsWith(("target_uri",), "b.example/")) == 2
    with pytest.raises(ValueError, match="damaged"):
        count_rows()


@pytest.mark.parametrize("pack", [True, False])
def test_truncated_archive_raises_on_header_only_scan(pack):
    with pytest.raises(EOFError):
        list(
            warc_records.scan_records(
                io.BytesIO(b"".join(build_warc_records(pack))[:-100])
            )
        )


def test_parses_folded_and_repeated_header_fields():
    record = (
        b"WARC/1.0\r\nA: one\r\n two\r\na:three\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    )
    actual = [
        (fields["a"], read_block())
        for fields, read_block in warc_records.scan_records(io.BytesIO(record))
    ]
    assert actual == [("one two, three", b"hi")]
