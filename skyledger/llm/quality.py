"""Document quality rules and host-level quality filtering.

A host where most documents fail a rule is a poor source even for the documents that pass. Failure
rates of small hosts are dominated by sampling noise, so each rate is shrunk towards a beta prior
fitted to all hosts (empirical Bayes) before thresholding. Uses only built-in Spark functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    concat_ws,
    count_if,
    flatten,
    get,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_parse_url,
    var_samp,
    when,
)

from skyledger.functions.evaluation import let, evaluation_barrier
from skyledger.llm.corpus import (
    INPUT_ROW_COLUMN,
    unpack_input_row,
    input_row,
    read_table,
)
from skyledger.llm.text import WORD_PATTERN, text_or_empty, words
from skyledger.operators.skew import lookup_join
from skyledger.sources.scratch import materialize_to_parquet

SYMBOL = "[#*$%&|<>]"
SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WINDOW_WORDS = 3

# Bounds on the prior's effective sample size in documents, regardless of between-host variance.
_MIN_PRIOR_DOCS, _MAX_PRIOR_DOCS = 2.0, 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the document quality rules.

    The first two are the base rules, which reject a document. Every rule counts towards the host's
    failure rate.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 30
    min_word_length: int = 3
    max_word_length: int = 10

    def base_failed(self) -> Column:
        n_words = col("n_words")
        is_repetitive = 100 * col("n_repeat_words") > self.max_repeat_percent * n_words
        return (n_words < self.min_words) | is_repetitive

    def any_failed(self) -> Column:
        n_words = col("n_words")
        word_chars = col("word_chars")
        return (
            self.base_failed()
            | (100 * col("n_symbols") > self.max_symbol_percent * n_words)
            | (100 * col("n_dup_lines") > self.max_dup_line_percent * col("n_lines"))
            | (word_chars < self.min_word_length * n_words)
            | (word_chars > self.max_word_length * n_words)
        )


def extract_domain(url: Column) -> Column:
    """Return the lowercase host of a URL without `www.`. Non-URLs are treated as host names."""
    host = coalesce(try_parse_url(url, lit("HOST")), url)
    return regexp_replace(lower(host), r"^www\.", "")


def compute_text_signals(text: Column) -> Column:
    """Return a struct of the `SIGNALS` counts and `n_lines`. Blank lines are ignored."""

    def build_signals(tokens: Column, lines: Column) -> Column:
        signals = {
            "n_words": size(tokens),
            "word_chars": length(array_join(tokens, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_ngram_words(tokens),
            "n_lines": size(lines),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in signals.items())
        )

    nonblank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        words(text),
        lambda tokens: let(nonblank_lines, lambda lines: build_signals(tokens, lines)),
    )


def fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to host failure rates and return its mean and its weight in documents.

    Uses the method of moments: between-host variance is the observed variance minus the sampling
    variance implied by `n_docs`. Hosts are weighted equally so a large one cannot dominate.
    """
    rate = col("n_failed") / col("n_docs")
    moments = host_stats.agg(avg(rate), var_samp(rate), avg(1 / col("n_docs"))).first()
    # Round off floating-point differences caused by task completion order.
    mean, variance, mean_inv_docs = (round(moment or 0.0, 12) for moment in moments)
    excess_var = variance - mean * (1 - mean) * mean_inv_docs
    weight = (
        mean * (1 - mean) * (1 - mean_inv_docs) / excess_var - 1
        if excess_var > 0
        else _MAX_PRIOR_DOCS
    )
    return mean, min(max(weight, _MIN_PRIOR_DOCS), _MAX_PRIOR_DOCS)


def evaluate_hosts(host_stats: DataFrame, max_failure_rate: float = 0.5) -> DataFrame:
    """Add `host_failure_rate` and `host_rejected`, computed from `n_docs` and `n_failed`.

    The rate is the posterior mean. A host is rejected if it is more than two standard deviations
    above both `max_failure_rate` and the prior mean, so an average host is never rejected.
    """
    prior_mean, prior_weight = fit_beta_prior(host_stats)
    posterior_weight = col("n_docs") + prior_weight
    rate = (col("n_failed") + prior_mean * prior_weight) / posterior_weight
    lower_bound = rate - 2 * sqrt(rate * (1 - rate) / (posterior_weight + 1))
    return host_stats.withColumns(
        {
            "host_failure_rate": rate,
            "host_rejected": lower_bound > max(max_failure_rate, prior_mean),
        }
    )


def evaluate_documents(
    docs: DataFrame,
    url_column: str = "source",
    rules: QualityRules = QualityRules(),
    max_host_failure_rate: float = 0.5,
    keep_text: bool = True,
) -> DataFrame:
    """Add `SIGNALS`, rule failure flags, host-level results and `kept` to each row.

    `url_column` names a column of URLs or host names. A row is kept unless it fails a base rule or
    its host is rejected. Null or empty text has zero counts and fails. A row with a null URL has no
    host and is evaluated on its own. Duplicate rows are all counted and returned, and empty input
    gives empty output. Other columns pass through unless they collide with an output column.

    Signals are computed once over the full text, whatever its length. The intermediate rows are
    materialized, so set `keep_text=False` if the text is not needed.
    """
    doc_signals = materialize_to_parquet(
        docs.select(
            input_row(docs, without=() if keep_text else ["text"]),
            extract_domain(col(url_column)).alias("host"),
            evaluation_barrier(compute_text_signals(text_or_empty())).alias("signals"),
        )
        .select(INPUT_ROW_COLUMN, "host", "signals.*")
        .withColumns(
            {"base_failed": rules.base_failed(), "rule_failed": rules.any_failed()}
        )
    )
    host_stats = materialize_to_parquet(
        doc_signals.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(F.count("*").alias("n_docs"), count_if("rule_failed").alias("n_failed"))
    )
    evaluated_hosts = evaluate_hosts(host_stats, max_host_failure_rate)
    evaluated_docs = (
        lookup_join(
            doc_signals,
            evaluated_hosts,
            ["host"],
            spread_by=[f"{INPUT_ROW_COLUMN}.doc_id", *SIGNALS],
        )
        .fillna(False, ["host_rejected"])
        .withColumn("kept", ~col("base_failed") & ~col("host_rejected"))
    )
    host_columns = ("host", "host_failure_rate", "host_rejected")
    return unpack_input_row(
        evaluated_docs, *SIGNALS, "base_failed", "kept", "rule_failed", *host_columns
    )


def _count_repeated_ngram_words(tokens: Column) -> Column:
    """Count the word positions covered by repeated n-grams, sorting to make duplicates adjacent."""

    def ngram_at(start: Column) -> Column:
        phrase = concat_ws(" ", *(tokens[start + i] for i in range(_WINDOW_WORDS)))
        return struct(phrase.alias("phrase"), start.alias("start"))

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            previous = get(sorted_ngrams, i - 1)
            following = get(sorted_ngrams, i + 1)
            return (ngram["phrase"] == previous["phrase"]) | (
                ngram["phrase"] == following["phrase"]
            )

        starts = F.filter(sorted_ngrams, is_duplicate)["start"]
        positions = transform(
            starts, lambda start: sequence(start, start + _WINDOW_WORDS - 1)
        )
        return size(array_distinct(flatten(positions)))

    last_start = size(tokens) - _WINDOW_WORDS
    ngrams = transform(sequence(lit(0), last_start), ngram_at)
    return when(last_start > 0, let(sort_array(ngrams), count_covered_words)).otherwise(
        0
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and `kept` flag, using `source` as the host."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return evaluate_documents(docs, keep_text=False).drop("source")
