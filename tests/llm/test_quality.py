import random
from importlib import resources

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyloom.llm.quality import (
    fit_beta_prior,
    evaluate_quality,
    filter_by_quality,
    passes_base_rules,
)
from tallyloom.llm.queries import quality_verdicts
from tallyloom.llm.tables import SCHEMAS
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_untouched,
    assert_no_python_udfs,
    make_documents_df,
    generate_text,
)
from tests.support import (
    make_arrow_table,
    assert_same_result,
    make_df,
    run_sql,
    collect_sorted_tuples,
)

SCHEMA = "doc_id long, text string, source string"
COUNTS_SQL = (resources.files("tallyloom.llm") / "sql/quality_counts.sql").read_text()


def assert_counts_match_sql(spark, data_dir):
    expected = run_sql(data_dir, COUNTS_SQL)
    assert_same_result(
        quality_verdicts(spark, data_dir).select(expected.column_names), expected
    )


def test_counts_match_sql_without_python_udfs(spark, sample_dir, stored_plans):
    assert_counts_match_sql(spark, sample_dir)
    assert_no_python_udfs(stored_plans)


def test_counts_match_sql_on_edge_cases_and_long_text(spark, tmp_path):
    rng = random.Random(1)
    rows = [(n, "".join(rng.choices("aab#  \n\r|é", k=n))) for n in range(120)]
    rows += [*EDGE_CASE_ROWS, (200, "so " * 100_000), (201, generate_text(1, 100_000))]
    table = make_arrow_table(
        SCHEMAS["documents"],
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows],
    )
    pq.write_table(table, tmp_path / "documents.parquet")
    assert_counts_match_sql(spark, str(tmp_path))


def test_base_rules_fail_just_past_thresholds(spark):
    half_repeated_text = (
        f"{generate_text(1, 15)} {generate_text(2, 30)} {generate_text(1, 15)}"
    )
    texts = [
        generate_text(0, 49),
        generate_text(0, 50),
        half_repeated_text,
        f"{generate_text(1, 15)} {generate_text(2, 29)} {generate_text(1, 15)}",
    ]
    result = evaluate_quality(
        make_documents_df(
            spark, [(n, text, None) for n, text in enumerate(texts)], SCHEMA
        )
    )
    assert collect_sorted_tuples(
        result.select("doc_id", "n_repeat_words", "failed_rules", "kept")
    ) == [
        (0, 0, ["too_short"], False),
        (1, 0, [], True),
        (2, 30, [], True),
        (3, 30, ["repetitive"], False),
    ]


def test_rejects_clean_documents_only_from_large_failing_domains(spark):
    def make_pages(host, n_clean, n_short=0, n_symbol_heavy=0):
        return (
            [(generate_text(0, 60), host)] * n_clean
            + [("brief", host)] * n_short
            + [(generate_text(0, 60) + "|" * 7, host)] * n_symbol_heavy
        )

    pages = [
        page for n in range(40) for page in make_pages(f"site{n}", 20, n_short=n % 4)
    ]
    pages += make_pages(
        "https://WWW.Farm.example:8080/a?b", 5, n_short=15
    ) + make_pages("http://m.farm.example/c", 5, n_symbol_heavy=15)
    pages += (
        make_pages("tiny", 1, n_short=2)
        + make_pages(None, 1, n_short=30)
        + make_pages(" ", 1, n_short=30)
    )
    docs = make_documents_df(
        spark, [(n, *page) for n, page in enumerate(pages)], SCHEMA
    )

    result = evaluate_quality(docs).toArrow().to_pandas()
    assert set(result[result.host_rejected].domain) == {"farm.example"}
    assert (result.kept == ~(result.base_failed | result.host_rejected)).all()
    failure_rates = result.groupby("domain").host_failure_rate.first()
    assert (
        0
        < failure_rates["site0"]
        < failure_rates["tiny"]
        < 0.5
        < failure_rates["farm.example"]
        < 0.75
    )

    filtered_df = filter_by_quality(docs)
    assert collect_sorted_tuples(filtered_df.select("doc_id")) == [
        (n,) for n in sorted(result[result.kept].doc_id)
    ]
    assert_columns_untouched(filtered_df, docs)


def test_keeps_clean_documents_when_domain_failure_rates_are_uniform(spark):
    rows = [
        (n, generate_text(n, 60 if n % 5 == 0 else 5), f"site{n % 3}")
        for n in range(100)
    ]
    assert collect_sorted_tuples(
        filter_by_quality(make_documents_df(spark, rows, SCHEMA)).select("doc_id")
    ) == [(n,) for n in range(0, 100, 5)]


@pytest.mark.parametrize(("alpha", "beta"), [(2, 8), (30, 70)])
def test_recovers_beta_prior_from_hosts_of_varying_size(spark, alpha, beta):
    rng = np.random.default_rng(1)
    doc_counts = rng.integers(1, 300, 4000)
    hosts = zip(
        doc_counts.tolist(),
        rng.binomial(doc_counts, rng.beta(alpha, beta, 4000)).tolist(),
        strict=True,
    )
    assert fit_beta_prior(
        make_df(spark, "documents long, failures long", hosts)
    ) == pytest.approx((alpha, beta), rel=0.1)


@pytest.mark.parametrize(
    "hosts", [[(9, 3)], [(1, 0), (1, 1)], [(5, 0), (7, 0)], [(5, 5), (7, 7)]]
)
def test_prior_mean_equals_pooled_rate_without_overdispersion(spark, hosts):
    alpha, beta = fit_beta_prior(make_df(spark, "documents long, failures long", hosts))
    assert alpha / (alpha + beta) == pytest.approx(
        sum(failures for _, failures in hosts)
        / sum(doc_count for doc_count, _ in hosts)
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_tuples(evaluate_quality(make_documents_df(spark, [], SCHEMA)))
        == []
    )


def test_evaluate_quality_matches_reference(spark):
    rng, texts = random.Random(3), {
        "good": generate_text(1, 60),
        "short": generate_text(1, 49),
        "symbols": generate_text(1, 60) + " #" * 9,
    }
    hosts = {
        f"host{n}": (rng.randint(1, 40), rng.betavariate(0.6, 1.2)) for n in range(60)
    }
    labels_by_host = {
        host: rng.choices(list(texts), [2 - 2 * rate, rate, rate], k=n)
        for host, (n, rate) in hosts.items()
    }
    doc_counts = np.array([len(labels) for labels in labels_by_host.values()])
    failures = doc_counts - [labels.count("good") for labels in labels_by_host.values()]
    pooled_rate = failures.sum() / doc_counts.sum()
    chi_squared = (doc_counts * (failures / doc_counts - pooled_rate) ** 2).sum() / (
        pooled_rate * (1 - pooled_rate)
    )
    correlation = (chi_squared - len(doc_counts) + 1) / (
        (doc_counts * (1 - doc_counts / doc_counts.sum())).sum() - len(doc_counts) + 1
    )
    prior_strength = max(1 / correlation - 1, 2)
    host_accepted = dict(
        zip(
            labels_by_host,
            1
            - (failures + pooled_rate * prior_strength) / (doc_counts + prior_strength)
            >= (1 - pooled_rate) / 2,
            strict=True,
        )
    )

    rows = list(
        enumerate(
            (label, host) for host, labels in labels_by_host.items() for label in labels
        )
    )
    result = evaluate_quality(
        make_documents_df(
            spark, [(n, texts[label], host) for n, (label, host) in rows], SCHEMA
        )
    )
    assert 3 < sum(host_accepted.values()) < len(hosts) - 3
    assert collect_sorted_tuples(result.select("doc_id", "kept")) == [
        (n, label != "short" and host_accepted[host]) for n, (label, host) in rows
    ]


def test_passes_base_rules_matches_evaluate_quality(spark):
    rows = [*EDGE_CASE_ROWS, (1, generate_text(1, 49)), (2, generate_text(2, 50))]
    rows += [
        (
            size,
            f"{generate_text(3, 15)} {generate_text(4, size)} {generate_text(3, 15)}",
        )
        for size in (29, 30)
    ]
    docs = make_documents_df(spark, [(*row, None) for row in rows], SCHEMA)
    expected = collect_sorted_tuples(
        evaluate_quality(docs).selectExpr("doc_id", "NOT base_failed")
    )
    assert (
        collect_sorted_tuples(docs.select("doc_id", passes_base_rules(docs.text)))
        == expected
    )
    assert {(1, False), (2, True), (29, False), (30, True)} <= set(expected)
