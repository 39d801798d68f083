"""Quality filtering with document-level rules and host-level failure rates."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    transform,
    trim,
    when,
)

from tallyloom.llm.documents import (
    WORD_PATTERN,
    document_key,
    evaluate_once,
    text_or_empty,
    exclude_documents,
)
from tallyloom.llm.tables import store
from tallyloom.operators.skew import join_dimension

# A document that fails any of these rules is rejected, regardless of its host.
BASE_RULES = {
    "too_short": lambda n_words, _: n_words < 50,
    "repetitive": lambda n_words, n_repeated: 2 * n_repeated > n_words,
}
# These rules also flag tables, code and verse, so they only count towards the host's failure rate.
HOST_RULES = {
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
}
# Minimum and maximum weight of the prior, as an equivalent number of documents.
PRIOR_WEIGHTS = (2, 10_000)
DOMAIN_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:(?:www\d*|m)\.(?=[^/?#:]*\.))?([^/?#:]*)"


def evaluate_quality(
    docs: DataFrame, host: str = "source", min_pass_ratio: float = 0.5
) -> DataFrame:
    """Return each row's `doc_id`, quality metrics, `failed_rules`, domain-level result and `kept` flag.

    The `host` column contains a URL or site name. Each domain's failure rate (the fraction of its documents
    that fail any rule) is shrunk towards the corpus rate using a beta prior fitted to all domains, so a small
    site is not rejected for a few bad pages. The smoothed rate is returned as `host_failure_rate`. A domain
    and all its documents are rejected if its smoothed pass rate is below `min_pass_ratio` times the corpus
    pass rate. If all domains have similar rates, none is rejected, however many documents fail.

    Null or empty texts have no words and fail as too short. Rows with a null or empty host have no domain,
    so only the base rules can reject them. Duplicate rows are each counted and returned. Other columns are
    ignored, and empty input gives empty output. Runs in O(n log n) time in the text length.
    """
    return _apply_quality_rules(docs, host, min_pass_ratio).drop("key")


def filter_by_quality(
    docs: DataFrame, host: str = "source", min_pass_ratio: float = 0.5
) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as `kept`, with all their columns."""
    return exclude_documents(
        docs, _apply_quality_rules(docs, host, min_pass_ratio).filter("NOT kept")
    )


def passes_base_rules(text: Column) -> Column:
    """Check a text against the length and repetition rules, e.g. after removing content. Null text fails."""

    def check_words(words: Column) -> Column:
        return ~reduce(
            or_,
            (
                rule(size(words), _count_repeated_words(words))
                for rule in BASE_RULES.values()
            ),
        )

    return evaluate_once(
        regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0), check_words
    )


def fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Estimate the alpha and beta of a beta prior from per-host `failures` and `documents` counts.

    Uses the method of moments for the beta-binomial. Only variance beyond the sampling noise expected for
    these host sizes (overdispersion) counts, so hosts with similar rates yield the maximum prior weight.
    """
    n_hosts, n_docs, n_failures, failure_squares, size_squares = host_stats.selectExpr(
        "count(*)",
        "sum(documents)",
        "sum(failures)",
        "sum(pow(failures, 2) / documents)",
        "sum(pow(documents, 2))",
    ).first()
    if not n_hosts:
        return 1.0, 1.0
    min_weight, weight = PRIOR_WEIGHTS
    mean = n_failures / n_docs
    effective_dof = n_docs - size_squares / n_docs - (n_hosts - 1)
    if 0 < mean < 1 and n_hosts > 1 and effective_dof > 0:
        overdispersion = (failure_squares - n_docs * mean**2) / (
            mean * (1 - mean)
        ) - (n_hosts - 1)
        if overdispersion > 0:
            weight = min(max(effective_dof / overdispersion - 1, min_weight), weight)
    return mean * weight, (1 - mean) * weight


def _apply_quality_rules(
    docs: DataFrame, host: str, min_pass_ratio: float
) -> DataFrame:
    base_rules = {
        name: rule(col("n_words"), col("n_repeat_words"))
        for name, rule in BASE_RULES.items()
    }
    rules = base_rules | {name: F.expr(rule) for name, rule in HOST_RULES.items()}
    failed_rules = array_compact(
        array(*(when(condition, name) for name, condition in rules.items()))
    )
    results = store(_compute_quality_metrics(docs, host)).withColumns(
        {"failed_rules": failed_rules, "base_failed": reduce(or_, base_rules.values())}
    )
    agg_exprs = [
        F.expr("count(*) AS documents"),
        F.expr("count_if(size(failed_rules) > 0) AS failures"),
    ]
    host_stats = store(
        results.filter("domain IS NOT NULL").groupBy("domain").agg(*agg_exprs)
    )
    alpha, beta = fit_beta_prior(host_stats)
    smoothed_rate = (col("failures") + alpha) / (col("documents") + alpha + beta)
    joined = join_dimension(
        results,
        host_stats.select("domain", smoothed_rate.alias("host_failure_rate")),
        "domain",
        "left",
    )
    host_rejected = coalesce(
        1 - col("host_failure_rate") < min_pass_ratio * beta / (alpha + beta),
        lit(False),
    )
    is_kept = ~col("base_failed") & ~host_rejected
    return joined.select(
        *results.columns,
        "host_failure_rate",
        host_rejected.alias("host_rejected"),
        is_kept.alias("kept"),
    )


def _compute_quality_metrics(docs: DataFrame, host: str) -> DataFrame:
    tokenized = docs.select(
        document_key(),
        "doc_id",
        nullif(regexp_extract(lower(trim(host)), DOMAIN_PATTERN, 1), lit("")).alias(
            "domain"
        ),
        regexp_extract_all(text_or_empty(), lit(WORD_PATTERN), 0).alias("words"),
        F.filter(
            split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
        ).alias("lines"),
        regexp_count(text_or_empty(), lit("[#*$%&|<>]")).alias("symbols"),
    )
    metrics = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": col("symbols"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
    }
    return tokenized.select(
        "key",
        "doc_id",
        "domain",
        *(expr.cast("long").alias(name) for name, expr in metrics.items()),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once. Sorting makes equal trigrams adjacent."""
    n_trigrams = size(words) - 2
    shifted_words = [
        F.slice(words, offset + 1, n_trigrams).alias(name)
        for offset, name in enumerate("abc")
    ]
    sorted_trigrams = sort_array(
        arrays_zip(*shifted_words, sequence(lit(1), n_trigrams).alias("start"))
    )

    def is_equal(left: Column, right: Column) -> Column:
        return (
            (left["c"] == right["c"])
            & (left["b"] == right["b"])
            & (left["a"] == right["a"])
        )

    def count_covered_words(trigrams: Column) -> Column:
        repeated = F.filter(
            trigrams,
            lambda t, i: is_equal(t, get(trigrams, i - 1))
            | is_equal(t, get(trigrams, i + 1)),
        )
        return size(
            array_distinct(
                flatten(
                    transform(repeated["start"], lambda pos: sequence(pos, pos + 2))
                )
            )
        )

    return when(
        n_trigrams > 1, evaluate_once(sorted_trigrams, count_covered_words)
    ).otherwise(0)
