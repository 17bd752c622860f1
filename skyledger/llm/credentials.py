"""Detect secrets in text and use ownership counts to separate leaked credentials from examples.

A key from documentation appears under many owners, while a real one has a single owner however
often it is copied. Candidates are therefore hashed and classified by the number of distinct
repositories and owners per hash across the corpus. Uses only built-in Spark functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    element_at,
    get,
    greatest,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from skyledger.functions.evaluation import let
from skyledger.llm.corpus import unpack_input_row, input_row, read_table
from skyledger.llm.text import locate_all, prefix_scan, text_or_empty
from skyledger.operators.skew import lookup_join
from skyledger.sources.scratch import materialize_to_parquet

EXAMPLE = "example"
PLACEHOLDER = "placeholder"
LIVE = "live"

# Common placeholders used instead of real credentials.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|placeholder|change_?me|redacted|your[_-]|x{5}"
)
_MIN_DISTINCT_CHARS = 4


@dataclass(frozen=True)
class Detector:
    """A regex rule for detecting one kind of secret.

    Capture group `group` holds the secret. It must end the match and have at least `min_length`
    characters. Matches from base detectors are always reported. The other detectors produce too
    many false positives, so their matches are reported only when classified as live.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 6
    requires: str = ""
    is_base: bool = True


DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
    ),
    Detector("access", "AKIA[A-Z0-9]{16,}"),
    Detector("hex", "[0-9a-f]{24,}"),
    Detector("login", r"://[^\s:/@]++:([^\s/@]++)(?=@)", group=1, is_base=False),
    Detector(
        "opaque",
        r"(?<!\w)\w{32,}",
        requires=r"^(?=.*[a-z])(?=.*[A-Z])(?:\D*+\d++){3}",
        is_base=False,
    ),
)
BASE_KINDS = [detector.kind for detector in DETECTORS if detector.is_base]


def find_secret_candidates(text: Column) -> Column:
    """Return every detector's leftmost, non-overlapping matches, with the hash of each secret."""

    def run_detector(index: int, detector: Detector) -> Column:
        def build_candidate(match: Column, secret: Column) -> Column:
            has_varied_chars = (
                size(array_distinct(split(secret, ""))) >= _MIN_DISTINCT_CHARS
            )
            fields = struct(
                match["start"].alias("start"),
                lit(index).alias("detector"),
                lit(detector.kind).alias("kind"),
                match["end"].alias("end"),
                (match["end"] - length(secret)).alias("secret_start"),
                sha2(secret, 256).alias("secret_hash"),
                (has_varied_chars & ~secret.rlike(_PLACEHOLDER_PATTERN)).alias(
                    "looks_live"
                ),
            )
            is_long_enough = length(secret) >= detector.min_length
            return when(is_long_enough & secret.rlike(detector.requires), fields)

        def parse_match(match: Column) -> Column:
            # Append the "@" that the login pattern's lookahead requires but does not consume.
            padded_match = concat(match["value"], lit("@"))
            secret = regexp_extract(padded_match, detector.pattern, detector.group)
            return let(secret, lambda value: build_candidate(match, value))

        return transform(locate_all(text, detector.pattern), parse_match)

    candidates = concat(
        *(run_detector(index, detector) for index, detector in enumerate(DETECTORS))
    )
    return F.filter(candidates, lambda candidate: candidate.isNotNull())


def count_secret_owners(occurrences: DataFrame) -> DataFrame:
    """Compute `n_repositories` and `n_owners` per `secret_hash`. Null counts as a distinct value.

    Each step uses map-side partial aggregation, so a very common secret does not cause skew.
    """
    return (
        occurrences.select("secret_hash", "owner", "repository")
        .distinct()
        .groupBy("secret_hash", "owner")
        .count()
        .groupBy("secret_hash")
        .agg(F.sum("count").alias("n_repositories"), count("*").alias("n_owners"))
    )


def find_secrets(
    docs: DataFrame,
    repository_col: str = "doc_id",
    owner_col: str = "source",
    min_example_owners: int = 5,
    min_example_repositories: int = 10,
    keep_text: bool = True,
) -> DataFrame:
    """Add a `findings` array to each row, sorted by start offset and then by `DETECTORS` order.

    A finding has a `kind`, a `start` and `end` (zero-based code point offsets, end exclusive), the
    `secret_start` and `secret_hash`, the secret's `n_repositories` and `n_owners`, and a `verdict`:
    `example` if both counts reach their thresholds, otherwise `placeholder` or `live` depending on
    the value. By default, each document is treated as a repository owned by its source.

    Null or empty text has no findings, and all null owners count as one owner. All rows are
    preserved, and duplicates do not affect the counts. Empty input produces empty output. Other
    columns pass through unless named `findings`. Each text is scanned once, in full, and the
    intermediate rows are materialized, so set `keep_text=False` if the text is not needed.
    """
    scanned = materialize_to_parquet(
        docs.select(
            input_row(docs, without=() if keep_text else ["text"]),
            monotonically_increasing_id().alias("row_id"),
            col(repository_col).alias("repository"),
            col(owner_col).alias("owner"),
            find_secret_candidates(text_or_empty()).alias("candidates"),
        )
    )
    occurrences = scanned.select("row_id", "repository", "owner", inline("candidates"))
    is_example = (col("n_owners") >= min_example_owners) & (
        col("n_repositories") >= min_example_repositories
    )
    verdict = (
        when(is_example, EXAMPLE).when(col("looks_live"), LIVE).otherwise(PLACEHOLDER)
    )
    secret_cols = (
        "secret_start",
        "secret_hash",
        "n_repositories",
        "n_owners",
        "verdict",
    )
    finding = struct("kind", "start", "end", *secret_cols).alias("finding")
    sorted_findings = sort_array(collect_list(struct("start", "detector", finding)))
    findings = (
        lookup_join(
            occurrences,
            count_secret_owners(occurrences),
            ["secret_hash"],
            spread_by=["row_id"],
        )
        .withColumn("verdict", verdict)
        .filter(col("kind").isin(BASE_KINDS) | (col("verdict") == LIVE))
        .groupBy("row_id")
        .agg(sorted_findings["finding"].alias("findings"))
    )
    # Join only the few rows that have candidates.
    has_candidates = size("candidates") > 0
    result = (
        scanned.filter(has_candidates)
        .join(findings, "row_id", "left")
        .unionByName(scanned.filter(~has_candidates), allowMissingColumns=True)
    )
    return unpack_input_row(
        result.withColumn("findings", coalesce("findings", array())), "findings"
    )


def redact_findings(
    text: Column, findings: Column, replacement: str = "[SECRET]"
) -> Column:
    """Replace each finding's secret with `replacement`, merging overlapping secrets."""

    def build_redacted_text(spans: Column, chars: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            selected_chars = transform(sequence(start, end - 1), lambda i: chars[i])
            return when(start < end, array_join(selected_chars, "")).otherwise("")

        def redact_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            start = span["secret_start"]
            return when(
                start >= prev_end, concat(slice_text(prev_end, start), lit(replacement))
            )

        suffix = slice_text(element_at(max_ends, -1), size(chars))
        return concat(array_join(transform(spans, redact_segment), ""), suffix)

    def redact_spans(spans: Column) -> Column:
        max_ends = prefix_scan(spans["end"], lambda a, b: greatest(a, b))
        # Index into an array, because each substring call would rescan the text from the start.
        char_array = split(text, "")
        return let(
            char_array,
            lambda chars: let(
                max_ends, lambda ends: build_redacted_text(spans, chars, ends)
            ),
        )

    def get_secret_span(finding: Column) -> Column:
        return struct(
            finding["secret_start"].alias("secret_start"), finding["end"].alias("end")
        )

    sorted_spans = sort_array(transform(findings, get_secret_span))
    return when(size(findings) > 0, let(sorted_spans, redact_spans)).otherwise(text)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret locations and counts by base kind and by verdict.

    `spans` lists all findings as `kind:start:end`, and `base_sha256` is the digest of that list for
    the base kinds only. The output contains no secret values.
    """

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def count_findings(field: str, value: str) -> Column:
        return size(filter_findings(field, value)).cast("long").alias(f"n_{value}")

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return find_secrets(docs, keep_text=False).select(
        "doc_id",
        *(count_findings("kind", kind) for kind in BASE_KINDS),
        sha2(format_spans(filter_findings("kind", *BASE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("findings")).alias("spans"),
        *(
            count_findings("verdict", verdict)
            for verdict in (LIVE, EXAMPLE, PLACEHOLDER)
        ),
    )
