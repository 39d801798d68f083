"""Linear-time byte-level BPE using longest-prefix matching on an Aho-Corasick automaton, with backtracking.

Two tokens are compatible if applying BPE merges to their concatenated bytes yields the same two tokens. A token
sequence is the BPE encoding of its bytes if and only if all adjacent pairs are compatible. Instead of replaying
the merges over a text, the encoder therefore searches for that unique sequence, trying longer tokens first.
"""

import base64
from array import array
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate, pairwise
from pathlib import Path
from types import SimpleNamespace

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyloom.llm.batches import split_batches_by_size
from tallyloom.llm.documents import text_or_empty

# Pre-tokenizes text into contractions, words, numbers, punctuation and whitespace. Merges never span two pieces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_VOCABULARY_BYTES = 64 << 20
MEMO_ENTRIES = 600_000
NO_MERGE = 1 << 31
# Separator between two tokens in a string. This is the first character that no byte maps to.
BETWEEN = chr(256)


def encode_documents(
    docs: DataFrame,
    ranks_file: str,
    pattern: str = SPLIT_PATTERN,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each row's text using the ranks in a `.tiktoken` file, returning `doc_id` and token `ids`.

    Special tokens are not recognized and are encoded as ordinary text. With `round_trip`, the ids are also
    decoded in the same task into the binary column `decoded`.

    Null or empty text yields no ids, and invalid UTF-8 is replaced with U+FFFD. Rows are encoded independently,
    so null ids and duplicate rows pass through, and empty input yields empty output. Other columns are ignored.
    Merges of equal rank are applied leftmost first. Runtime is linear even for a single very long word.
    """
    texts = docs.select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    encode = partial(_encode_batches, _share(docs, ranks_file), pattern, round_trip)
    return texts.mapInArrow(
        encode,
        "doc_id long, ids array<int>" + (", decoded binary" if round_trip else ""),
    )


def decode_documents(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Decode each row's token `ids`, returning `doc_id` and the binary column `decoded`.

    The result is null if the array is null or contains a null or out-of-vocabulary id, and empty if the array is
    empty. Rows of any length are decoded independently, so null document ids and duplicate rows pass through,
    and empty input yields empty output. Other columns are ignored.
    """
    ids = encoded.select(col("doc_id").cast("long"), col("ids").cast("array<long>"))
    return ids.mapInArrow(
        partial(_decode_batches, _share(encoded, ranks_file)),
        "doc_id long, decoded binary",
    )


def read_ranks(ranks_file: str) -> dict[bytes, int]:
    """Read a vocabulary file with one base64-encoded token and its rank per line. The rank is also the token id."""
    if Path(ranks_file).stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(
            f"{ranks_file} is too large for a vocabulary that every task must hold."
        )
    entries = (
        line.split() for line in Path(ranks_file).read_bytes().splitlines() if line
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{ranks_file} lacks a token for some single byte.")
    return ranks


class _BoundedCache(dict):
    """Memoization cache for a function. It is cleared when full, which is cheaper than LRU eviction."""

    def __init__(self, compute: Callable):
        self.compute = compute

    def __missing__(self, key):
        if len(self) >= MEMO_ENTRIES:
            self.clear()
        result = self[key] = self.compute(key)
        return result


class Encoder:
    """Encodes text as token ids. Bytes are stored as Latin-1 strings, one character per byte, for the automaton."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.pieces = regex.compile(pattern)
        if self.pieces.groups:
            raise ValueError("The split pattern must have no capturing groups.")
        self.ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self.automaton = ahocorasick.Automaton()
        # Maps each token prefix to the longest token that the prefix starts with.
        self.token_within = {"": ""}
        for token in self.ranks:
            self.automaton.add_word(token, token)
            for prefix in accumulate(token):
                self.token_within.setdefault(
                    prefix,
                    prefix if prefix in self.ranks else self.token_within[prefix[:-1]],
                )
        self.automaton.make_automaton()
        self.reach = max(map(len, self.ranks))
        self.compatible, self.encoded = _BoundedCache(self._compatible), _BoundedCache(
            self._encode_piece
        )

    def encode(self, text: str) -> np.ndarray:
        pieces = self.pieces.findall(text, concurrent=False)
        return np.frombuffer(b"".join(map(self.encoded.__getitem__, pieces)), np.int32)

    def _encode_piece(self, text: str) -> bytes:
        piece = text if text.isascii() else text.encode().decode("latin-1")
        return array(
            "i",
            map(
                self.ranks.get, [piece] if piece in self.ranks else self._search(piece)
            ),
        ).tobytes()

    def _search(self, piece: str) -> list[str]:
        match_length = self.automaton.longest_prefix
        longest_token = self.token_within
        compatible = self.compatible
        # Only one compatible sequence leads to any position, so a position that failed is never
        # revisited. This keeps the search linear.
        tokens = [""]
        position = 0
        failed_positions = set()
        while lookahead := piece[position : position + self.reach]:
            token = longest_token[lookahead[: match_length(lookahead)]]
            while (
                position + len(token) in failed_positions
                or not compatible[f"{tokens[-1]}{BETWEEN}{token}"]
            ):
                while not (token := longest_token[token[:-1]]):
                    failed_positions.add(position)
                    token = tokens.pop()
                    position -= len(token)
            tokens.append(token)
            position += len(token)
        return tokens[1:]

    def _compatible(self, pair: str) -> bool:
        """Check whether merging a pair's bytes reproduces its tokens. The left token is empty at a piece's start."""
        left, right = pair.split(BETWEEN)
        parts = list(left + right)
        get_rank = self.ranks.get
        while ranks := [
            get_rank(first + second, NO_MERGE) for first, second in pairwise(parts)
        ]:
            if (min_rank := min(ranks)) == NO_MERGE:
                break
            merge_idx = ranks.index(min_rank)
            parts[merge_idx] += parts.pop(merge_idx + 1)
        return parts == ([left, right] if left else [right])


class Decoder:
    """Decodes lists of token ids to bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        id_to_token = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self.tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.tokens)))
        )
        offsets = np.cumsum([0, *id_lists.value_lengths().fill_null(0).to_numpy()])
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()), b""
        )


def _share(df: DataFrame, ranks_file: str) -> Broadcast:
    """Broadcast the `ranks`, with a placeholder for the `encoder` that each Python worker builds lazily.

    A worker caches a broadcast variable until it runs a task that does not use it. The automaton is therefore
    built once per worker, and the encoder's caches are reused across that worker's tasks.
    """
    return df.sparkSession.sparkContext.broadcast(
        SimpleNamespace(ranks=read_ranks(ranks_file), encoder=None)
    )


def _encode_batches(
    shared: Broadcast, pattern: str, round_trip: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabulary = shared.value
    encoder = vocabulary.encoder = vocabulary.encoder or Encoder(
        vocabulary.ranks, pattern
    )
    decoder = Decoder(vocabulary.ranks)
    for batch in split_batches_by_size(batches, "text", 2 << 20):
        encoded = [
            encoder.encode(text.decode(errors="replace"))
            for text in batch["text"].to_pylist()
        ]
        ids = pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, encoded)]), np.concatenate(encoded)
        )
        columns = {"doc_id": batch["doc_id"], "ids": ids}
        yield pa.record_batch(
            columns | {"decoded": decoder.decode(ids)} if round_trip else columns
        )


def _decode_batches(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    decoder = Decoder(shared.value.ranks)
    for batch in batches:
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "decoded": decoder.decode(batch["ids"])}
        )
