"""All credentials in this module are synthetic test data."""

import hashlib
import random
import re

from pyspark.sql.functions import inline

from skyledger.llm import credentials
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    read_table_rows,
)
from tests.support.comparing import collect_sorted_rows

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
BASE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
HEX_SECRET = "0123456789abcdef01234567"
ACCESS_KEY = "AKIA" + "MADEUPFORTESTS12"
OPAQUE_TOKEN = "madeUp1ForThe2Tests3AndNothing4Else"


def find_base_spans(text):
    spans = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            BASE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(spans)]


def test_secret_scan_matches_regex_reference(spark, sample_dir):
    def build_expected_row(doc):
        spans = find_base_spans(doc["text"])
        counts = (sum(span.startswith(kind) for span in spans) for kind in BASE_RULES)
        serialized_spans = ",".join(spans)
        return (
            doc["doc_id"],
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    actual = [
        row[:6]
        for row in collect_sorted_rows(credentials.secret_scan(spark, sample_dir))
    ]
    assert actual == sorted(
        map(build_expected_row, read_table_rows(sample_dir, "documents"))
    )
    assert any(spans for *_, spans in actual)


def test_base_spans_match_reference_on_edge_cases(spark):
    texts = [
        f'😀 API_KEY\' : "{HEX_SECRET}" x{ACCESS_KEY}y {ACCESS_KEY[:-1]} {HEX_SECRET[1:]}',
        "token=short token: token = longenough",
        "paſſword=folded-letters secret=secret=twice",
        f"{HEX_SECRET} " * 5000,
    ]
    rows = make_edge_case_rows() + [(None, text, None) for text in texts] * 2
    result_rows = credentials.find_secrets(
        documents(spark, rows, clashing=True)
    ).collect()
    assert len(result_rows) == len(rows)
    assert_extra_columns_preserved(result_rows)
    for row in result_rows:
        assert [
            f"{span.kind}:{span.start}:{span.end}" for span in row.findings
        ] == find_base_spans(row.text)


def test_ownership_distinguishes_examples_from_live_credentials(spread_out):
    rows = [(n, f"{ACCESS_KEY} {OPAQUE_TOKEN}", f"owner{n % 6}") for n in range(200)]
    rows += [
        (n, f"{HEX_SECRET} {OPAQUE_TOKEN[::-1]} db://me:n0t-real@host", "one")
        for n in range(200, 230)
    ]
    rows += [(230, "password=changeme token=aaaaaaaa", "one")]
    findings_df = credentials.find_secrets(documents(spread_out, rows)).select(
        inline("findings")
    )
    assert set(
        collect_sorted_rows(
            findings_df, "kind", "n_repositories", "n_owners", "verdict"
        )
    ) == {
        ("access", 200, 6, "example"),
        ("hex", 30, 1, "live"),
        ("opaque", 30, 1, "live"),
        ("login", 30, 1, "live"),
        ("assign", 1, 1, "placeholder"),
    }


def test_redaction_masks_overlapping_secrets_once(spark):
    expected_by_text = {
        f'é token = "{HEX_SECRET}" and 😀{ACCESS_KEY}': 'é token = "[SECRET]" and 😀[SECRET]',
        f"secret=x{HEX_SECRET}x{ACCESS_KEY}x, rest": "secret=[SECRET], rest",
        f"{HEX_SECRET} db://me:n0t-real@host": "[SECRET] db://me:[SECRET]@host",
        "nothing here": "nothing here",
        None: None,
    }
    scanned_df = credentials.find_secrets(documents(spark, enumerate(expected_by_text)))
    redacted_df = scanned_df.select(
        "text", credentials.redact_findings(scanned_df.text, scanned_df.findings)
    )
    assert dict(redacted_df.collect()) == expected_by_text


def test_empty_input_returns_no_rows(spark):
    assert credentials.find_secrets(documents(spark, [])).collect() == []


def test_ownership_counts_and_additional_spans_match_reference(spark):
    rng = random.Random(0)
    templates = [
        ("hex", HEX_SECRET + "{:x}"),
        ("opaque", OPAQUE_TOKEN + "{}"),
        ("login", "://user:made-up{}"),
    ]
    secrets = [
        (kind, template.format(suffix))
        for suffix in range(12)
        for kind, template in templates
    ]
    owners = [*"abcdefg", None]
    weights = [1 / (1 + n // 3) ** 2 for n in range(len(secrets))]
    docs = [(rng.randrange(90), rng.choices(secrets, weights, k=3)) for _ in range(120)]
    rows = [
        (n, "".join(f"{text}@ " for _, text in doc_secrets), owners[n % 8])
        for n, doc_secrets in docs
    ]

    def compute_expected_findings(doc_id, doc_secrets):
        start = 0
        for kind, text in doc_secrets:
            repositories = {
                n for n, other_secrets in docs if (kind, text) in other_secrets
            }
            n_owners = len({n % 8 for n in repositories})
            verdict = "example" if n_owners >= 5 and len(repositories) >= 10 else "live"
            if kind == "hex" or verdict == "live":
                yield doc_id, kind, start, start + len(text), len(
                    repositories
                ), n_owners, verdict
            start += len(text) + 2

    findings_df = credentials.find_secrets(documents(spark, rows)).select(
        "doc_id", inline("findings")
    )
    expected = sorted(
        finding for doc in docs for finding in compute_expected_findings(*doc)
    )
    assert (
        collect_sorted_rows(findings_df.drop("secret_start", "secret_hash")) == expected
    )
    assert len({(finding[1], finding[-1]) for finding in expected}) == 4
