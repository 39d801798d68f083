"""Jaccard similarity of lines over character shingles: MinHash LSH candidate generation and exact verification."""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa

from tallyloom.llm.batches import reduce_sliding_windows

# Up to this many lines, comparing each pair directly is faster than setting up a matrix product.
FEW_LINES = 6
SHINGLES_PER_PRODUCT = 2048
UNSET_HASH = np.uint32(0xFFFFFFFF)
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class LineSimilarity:
    """Lines are similar if their sets of character n-grams (n = `shingle`) have a Jaccard index of at least `threshold`.

    A line shorter than `shingle` is treated as a single shingle. Lines with Jaccard index j share at least one band
    with a probability of about 1 - (1 - j ** band_rows) ** bands: by default 0.998 at 0.8, and 0.9999 at 0.85.
    """

    shingle: int = 8
    threshold: float = 0.8
    bands: int = 20
    band_rows: int = 6

    def buckets(self, lines: list[str]) -> np.ndarray:
        """Return the LSH bucket for each line and band: a 64-bit hash of that band of the MinHash signature."""
        signatures = _compute_signatures(
            *self._shingles(lines, np.uint32), self.bands * self.band_rows
        )
        buckets = np.arange(self.bands, dtype=np.uint64)[:, None].repeat(
            len(lines), axis=1
        )
        for values in signatures.T.reshape(self.band_rows, self.bands, -1):
            buckets = _mix_hashes(buckets, values)
        return buckets.view(np.int64).T

    def similar_pairs(self, lines: list[str], bounds: Iterable[int]) -> np.ndarray:
        """Return the index pairs of similar lines, one pair per row, within each block delimited by `bounds`.

        The Jaccard index is computed over the full shingle sets, with each shingle represented by a 64-bit hash.
        """
        sets = self.shingle_sets(lines)
        direct_pairs, matrix_pairs = [], []
        for start, end in pairwise(bounds):
            if end - start > FEW_LINES:
                matrix_pairs.append(
                    np.argwhere(
                        np.triu(_pairwise_jaccard(sets[start:end]) >= self.threshold, 1)
                    )
                    + start
                )
            else:
                candidates = combinations(range(start, end), 2)
                direct_pairs += [
                    (a, b)
                    for a, b in candidates
                    if _jaccard_index(sets[a], sets[b]) >= self.threshold
                ]
        return np.vstack([np.array(direct_pairs, int).reshape(-1, 2), *matrix_pairs])

    def shingle_sets(self, lines: list[str]) -> list[np.ndarray]:
        """Return the distinct shingles of each line as sorted 64-bit hashes."""
        return _build_sorted_sets(*self._shingles(lines, np.uint64))

    def _shingles(
        self, lines: list[str], hash_type: type
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated shingle hashes of all lines and the shingle count per line."""
        padded = [line.ljust(self.shingle, "\n") for line in lines]
        lengths = np.array([len(line) for line in padded])
        code_points = np.frombuffer(
            "".join(padded).encode("utf-32-le"), np.uint32
        ).astype(hash_type, copy=False)
        hashes = reduce_sliding_windows(code_points, self.shingle, _mix_hashes)
        cross_line_indices = np.cumsum(lengths)[:-1, None] - np.arange(1, self.shingle)
        return np.delete(hashes, cross_line_indices.ravel()), lengths - (
            self.shingle - 1
        )


def _mix_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    bits = 8 * left.itemsize
    mixed = left * left.dtype.type(HASH_MULTIPLIER >> (64 - bits))
    mixed ^= mixed >> (bits // 2)
    mixed += right
    return mixed


def _compute_signatures(
    hashes: np.ndarray, counts: np.ndarray, num_bins: int
) -> np.ndarray:
    """Compute the MinHash signature of each set of `counts` consecutive hashes using fast similarity sketching.

    Rehashing every shingle for every signature bin is mostly wasted work, since only the minimum is kept.
    Instead, each round assigns every shingle to one random bin, with a value greater than any from earlier
    rounds, so a line is complete once all its bins are filled. The final rounds target each bin in turn.
    The probability that two lines agree in a bin still equals their Jaccard index.
    """
    signatures = np.full((len(counts), num_bins), UNSET_HASH)
    pending = np.arange(len(counts))
    round_bits = (2 * num_bins).bit_length()
    all_rounds = np.arange(2 * num_bins, dtype=np.uint32)[:, None]
    # Only short lines need many rounds, so later rounds are batched.
    split_points = [
        point for point in (1, 2, 3, 4, 6, 8, 12, 16, 24, 40, 64) if point < num_bins
    ]
    for rounds in np.split(all_rounds, [*split_points, num_bins]):
        values = hashes * (_mix_hashes(rounds + 1, rounds) | 1)
        bins = (
            (values >> 16) * num_bins >> 16
            if rounds[0] < num_bins
            else rounds - num_bins
        )
        values >>= round_bits
        values |= rounds << (32 - round_bits)
        np.minimum.at(
            signatures.reshape(-1),
            (np.repeat(pending * num_bins, counts) + bins).ravel(),
            values.ravel(),
        )

        incomplete = signatures[pending].max(axis=1) == UNSET_HASH
        hashes = hashes[np.repeat(incomplete, counts)]
        pending = pending[incomplete]
        counts = counts[incomplete]
    return signatures


def _build_sorted_sets(hashes: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    starts = np.cumsum(counts) - counts
    line_slices = [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(hashes)])
    ]
    for line_slice in line_slices:
        hashes[line_slice].sort()
    is_first = hashes != np.roll(hashes, 1)
    is_first[starts] = True
    return [hashes[line_slice][is_first[line_slice]] for line_slice in line_slices]


def _jaccard_index(left: np.ndarray, right: np.ndarray) -> float:
    merged = np.concatenate((left, right))
    merged.sort(kind="stable")
    intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
    return intersection_size / (len(merged) - intersection_size)


def _pairwise_jaccard(sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise Jaccard indices from the incidence matrix times its transpose. The diagonal is not meaningful."""
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    shingle_ids = pa.array(np.concatenate(sets)).dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(shingle_ids) > 1
    mask = is_shared[shingle_ids]
    columns = np.cumsum(is_shared)[shingle_ids[mask]] - 1
    rows = np.repeat(np.arange(len(sets)), sizes)[mask]

    intersection_sizes = np.zeros((len(sets), len(sets)), np.float32)
    num_columns = np.count_nonzero(is_shared)
    for start in range(0, num_columns, SHINGLES_PER_PRODUCT):
        in_chunk = (start <= columns) & (columns < start + SHINGLES_PER_PRODUCT)
        incidence = np.zeros(
            (len(sets), min(num_columns - start, SHINGLES_PER_PRODUCT)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersection_sizes += incidence @ incidence.T
    return intersection_sizes / (sizes[:, None] + sizes - intersection_sizes)
