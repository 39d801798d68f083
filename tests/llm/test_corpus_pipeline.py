import hashlib

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyloom.llm.tables import SCHEMAS, store
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_untouched,
    make_documents_df,
    sort_rows,
    generate_text,
)
from tests.support import make_arrow_table, collect_sorted_tuples

FOOTER = generate_text("footer", 20)
LEAK = generate_text("leak", 30)


@pytest.fixture
def folder(tmp_path):
    pq.write_table(
        make_arrow_table(SCHEMAS["benchmark"], [(1, LEAK)]),
        tmp_path / "benchmark.parquet",
    )
    return tmp_path


def run_pipeline(spark, data_dir, rows):
    table = make_arrow_table(
        SCHEMAS["documents"],
        [(doc_id, text, "xx", "site", len(text)) for doc_id, text in rows],
    )
    pq.write_table(table, data_dir / "documents.parquet")
    return corpus_pipeline.run(spark, str(data_dir))


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, folder):
    rows = [
        (1, f"{generate_text(1, 80)}\n{FOOTER}"),
        (2, "too short"),
        (3, f"{generate_text(3, 80)}\n{FOOTER}!"),
        (4, generate_text(4, 80)),
        (5, generate_text(4, 80).replace(" ", "\t")),
        (6, f"{generate_text(6, 80)} {LEAK}"),
        (7, f"{generate_text(7, 40)}\n{FOOTER}"),
        (8, generate_text(4, 80)),
        (9, f"{generate_text(1, 80)}\n{'over and over ' * 20}"),
    ]
    expected = [(1, rows[0][1]), (3, generate_text(3, 80)), (4, generate_text(4, 80))]
    result_df = run_pipeline(spark, folder, rows).filter(
        "n_tokens = size(ids) AND n_tokens > 80"
    )
    digests = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest()) for doc_id, text in expected
    ]
    assert (
        collect_sorted_tuples(result_df.select("doc_id", "decoded_sha256")) == digests
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [None, 9004, 9004, 9005, 9005]),
        ("line_dedup", [doc_id for doc_id, _ in EDGE_CASE_ROWS]),
        ("near_dedup", [None, -9006, 9001, 9004, 9005, 9005]),
        ("decontamination", [doc_id for doc_id, _ in EDGE_CASE_ROWS]),
        ("byte_bpe", [doc_id for doc_id, _ in EDGE_CASE_ROWS]),
    ],
)
def test_stage_handles_edge_cases_long_text_and_extra_columns(
    spark, folder, name, kept
):
    rows = [
        *EDGE_CASE_ROWS,
        (1, f"{generate_text('long', 100_000)}\n{generate_text('end', 9)}"),
    ]
    docs_df = make_documents_df(
        spark, [(*row, None, None, None) for row in rows], SCHEMAS["documents"]
    )
    result_df = store(dict(corpus_pipeline.STAGES)[name](spark, docs_df, str(folder)))
    assert collect_sorted_tuples(result_df.select("doc_id")) == sort_rows(
        (doc_id,) for doc_id in [1, *kept]
    )
    if name != "byte_bpe":
        assert_columns_untouched(result_df, docs_df)


def test_pipeline_handles_empty_input(spark, folder):
    assert collect_sorted_tuples(run_pipeline(spark, folder, [])) == []
