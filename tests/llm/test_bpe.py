import hashlib
import os
import random
import sys
import unicodedata
from unittest.mock import MagicMock

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm import bpe
from tallyloom.llm.bpe import (
    SPLIT_PATTERN,
    Encoder,
    decode_documents,
    encode_documents,
    read_ranks,
)
from tallyloom.llm.queries import get_multilingual_ranks_path, token_round_trips
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    generate_text,
)
from tests.support import run_sql, collect_sorted_tuples


def make_reference_encoder(ranks):
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module", params=["byte_bpe_multi_50k", "byte_bpe_50k"])
def encoders(request):
    ranks = read_ranks(
        os.path.join(os.environ["TOKENIZER_DIR"], f"{request.param}.tiktoken")
    )
    return Encoder(ranks), make_reference_encoder(ranks)


@settings(max_examples=300)
@given(st.text() | st.text("aeinst' \n\t\r\x1c\x85\xa0.-=1é漢😀", max_size=200))
def test_encoder_matches_tiktoken_on_arbitrary_text(encoders, text):
    encoder, reference_encode = encoders
    assert encoder.encode(text).tolist() == reference_encode(text)


def test_encoder_matches_tiktoken_on_all_assigned_unicode_characters(encoders):
    encoder, reference_encode = encoders
    assigned_chars = (
        c
        for c in map(chr, range(sys.maxunicode))
        if unicodedata.category(c) not in ("Cn", "Cs", "Co")
    )
    text = "".join(f"{character}'s" for character in assigned_chars)
    assert encoder.encode(text).tolist() == reference_encode(text)


@pytest.mark.parametrize("seed", range(10))
def test_encoder_supports_arbitrary_rank_order(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(80)
    )
    ranks = {
        token: rank
        for rank, token in enumerate([*(bytes([byte]) for byte in range(256)), *tokens])
    }
    text = "\n".join(
        "".join(rng.choices("abc", k=rng.randint(1, 30))) for _ in range(400)
    )
    assert Encoder(ranks).encode(text).tolist() == make_reference_encoder(ranks)(text)


def test_encodes_long_word_in_linear_steps(encoders, monkeypatch):
    encoder, reference_encode = encoders
    word = "a" * 5001 + generate_text(1, 3000).replace(" ", "")
    lookup_spy = MagicMock(
        **{"__getitem__.side_effect": encoder.compatible.__getitem__}
    )
    monkeypatch.setattr(encoder, "compatible", lookup_spy)
    assert encoder.encode(word).tolist() == reference_encode(word)
    assert 0 < lookup_spy.__getitem__.call_count < 3 * len(word)


def test_cache_resets_when_full(encoders, monkeypatch):
    encoder, reference_encode = encoders
    monkeypatch.setattr("tallyloom.llm.bpe.MEMO_ENTRIES", 10)
    assert encoder.encode(generate_text("memo", 500)).tolist() == reference_encode(
        generate_text("memo", 500)
    )
    assert len(encoder.encoded) <= 10


def test_edge_case_rows_round_trip(spark):
    rows = [*EDGE_CASE_ROWS, (1, "<|endoftext|>"), (2, generate_text(2, 100_000))]
    encoded_df = encode_documents(
        make_documents_df(spark, rows), get_multilingual_ranks_path()
    )
    expected = sort_rows((doc_id, (text or "").encode()) for doc_id, text in rows)
    assert (
        collect_sorted_tuples(
            decode_documents(encoded_df, get_multilingual_ranks_path())
        )
        == expected
    )


def test_invalid_token_ids_decode_to_null(spark):
    token_ids_df = spark.sql(
        "VALUES (1, array()), (2, NULL), (3, array(1, NULL)), (4, array(-1)), (5, array(999999))"
    )
    decoded_df = decode_documents(
        token_ids_df.toDF("doc_id", "ids").coalesce(1), get_multilingual_ranks_path()
    )
    assert collect_sorted_tuples(decoded_df) == [
        (1, b""),
        (2, None),
        (3, None),
        (4, None),
        (5, None),
    ]


def test_round_trip_query_reports_token_counts_and_digests(spark, tiny_dir):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    reference_encode = make_reference_encoder(read_ranks(get_multilingual_ranks_path()))
    rows = collect_sorted_tuples(
        run_sql(tiny_dir, "SELECT doc_id, text FROM documents")
    )
    expected = [
        (
            doc_id,
            len(reference_encode(text)),
            sha256_hex(",".join(map(str, reference_encode(text)))),
            sha256_hex(text),
        )
        for doc_id, text in rows
    ]
    assert collect_sorted_tuples(token_round_trips(spark, tiny_dir)) == expected


def test_rejects_vocabulary_missing_single_byte_tokens(tmp_path):
    (tmp_path / "short.tiktoken").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="single byte"):
        read_ranks(str(tmp_path / "short.tiktoken"))


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_tuples(
            encode_documents(
                make_documents_df(spark, []), get_multilingual_ranks_path()
            )
        )
        == []
    )


def test_worker_reuses_encoder_across_tasks(spark, monkeypatch):
    shared_vocab = bpe._share(spark.range(0), get_multilingual_ranks_path())
    batch = pa.record_batch({"doc_id": [1], "text": [b"lum"]})
    monkeypatch.setattr(bpe, "Encoder", MagicMock(wraps=Encoder))
    first, second = (
        list(bpe._encode_batches(shared_vocab, SPLIT_PATTERN, True, [batch]))
        for _ in range(2)
    )
    assert first == second and bpe.Encoder.call_count == 1
