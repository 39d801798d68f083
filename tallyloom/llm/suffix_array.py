"""In-memory suffix arrays (SA-IS induced sorting) and permuted longest common prefix (LCP) arrays for one shard."""

import numpy as np

from tallyloom.llm.batches import find_run_bounds, concat_ranges

UNFILLED = -1


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start of every suffix in sorted order. `text` must hold small integers and end in a unique zero.

    A suffix is S-type if it sorts before the next suffix, and L-type otherwise. An S-type suffix preceded by an
    L-type one is leftmost S-type (LMS). The order of the LMS suffixes induces the order of all others. It is found
    by sorting the LMS substrings and, if any are equal, recursively sorting the suffixes of their rank sequence,
    which is at most half as long as the text.
    """
    if len(text) == 1:
        return np.zeros(1, np.intp)
    buckets = _Buckets(text)
    text = buckets.text
    is_lms = buckets.smaller & ~np.roll(buckets.smaller, 1)
    lms_positions = np.flatnonzero(is_lms)

    partially_sorted = buckets.induce(
        lms_positions[np.argsort(text[lms_positions], kind="stable")]
    )
    order = (np.cumsum(is_lms, dtype=np.int32) - 1)[
        partially_sorted[is_lms[partially_sorted]]
    ]
    del partially_sorted
    ranks = _rank_substrings(text, lms_positions, order)
    if ranks.max() + 1 < len(ranks):
        order = build_suffix_array(ranks)
    return buckets.induce(lms_positions[order])


def compute_permuted_lcp(
    text: np.ndarray, suffixes: np.ndarray, separator: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each position's predecessor in the suffix array and the length of their longest common prefix.

    Symbols less than or equal to `separator` never match. If both suffixes are preceded by the same symbol, the LCP
    is one less than at the previous position, so only the remaining (irreducible) positions are compared.
    """
    predecessors = np.empty_like(suffixes)
    predecessors[suffixes] = np.roll(suffixes, 1)
    prev_symbols = np.roll(text, 1)
    starts = np.flatnonzero(
        (prev_symbols != prev_symbols[predecessors]) | (prev_symbols <= separator)
    )

    match_ends = np.zeros(len(text), np.intp)
    positions = starts
    pred_positions = predecessors[starts]
    while len(starts):
        match_ends[starts] = positions
        symbols = text[positions]
        matching = np.flatnonzero(
            (symbols == text[pred_positions]) & (symbols > separator)
        )
        starts = starts[matching]
        positions = positions[matching] + 1
        pred_positions = pred_positions[matching] + 1
    return predecessors, np.maximum.accumulate(match_ends) - np.arange(len(text))


def _rank_substrings(
    text: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Assign dense ranks to the LMS substrings, given their sorted `order`. Equal substrings share a rank."""
    starts = lms_positions[order]
    lengths = (np.diff(lms_positions, append=lms_positions[-1]) + 1)[order]
    differs = lengths[1:] != lengths[:-1]
    tied = np.flatnonzero(~differs)
    if len(tied):
        sizes = lengths[tied]
        positions = concat_ranges(starts[tied], sizes)
        mismatches = (
            text[positions]
            != text[positions + np.repeat(starts[tied + 1] - starts[tied], sizes)]
        )
        differs[np.repeat(tied, sizes)[mismatches]] = True
    ranks = np.zeros(len(order), np.int32)
    ranks[order[1:]] = np.cumsum(differs)
    return ranks


class _Buckets:
    """Suffix types and bucket boundaries for induced sorting.

    All suffixes in a run of equal symbols have the same type. Suffixes with the same first symbol sort by type,
    L-type first, and then by remaining run length: ascending for L-type, descending for S-type. Each such class
    gets its own bucket, so a whole run can be induced at once. `text` holds the bucket id of each position.
    """

    def __init__(self, text: np.ndarray):
        bounds = find_run_bounds(text)
        symbols = text[bounds[:-1]].astype(np.intp)
        lengths = np.diff(bounds)
        is_s_type = np.append(symbols[:-1] < symbols[1:], True)
        self.smaller = np.repeat(is_s_type, lengths)

        run_keys = 2 * symbols + is_s_type
        max_lengths = np.zeros(run_keys.max() + 1, np.intp)
        np.maximum.at(max_lengths, run_keys, lengths)
        last_buckets = np.cumsum(max_lengths) - 1
        run_end_buckets = np.where(
            np.arange(len(max_lengths)) % 2,
            last_buckets,
            last_buckets - max_lengths + 1,
        )[run_keys]
        remaining = np.repeat(bounds[1:] - 1, lengths) - np.arange(len(text))
        bucket_ids = np.repeat(run_end_buckets, lengths) + np.where(
            self.smaller, -remaining, remaining
        )
        # Use the smallest dtype, since NumPy radix-sorts keys of up to 16 bits.
        self.text = bucket_ids.astype(np.min_scalar_type(last_buckets[-1]))

        counts = np.bincount(bucket_ids)
        self.ends = np.cumsum(counts)
        self.starts = self.ends - counts
        self.smaller_slots = np.repeat(
            np.repeat(np.arange(len(max_lengths)) % 2 == 1, max_lengths), counts
        )
        # Length of the L-type or S-type run that ends just before each position, or 0 if there is none.
        self.larger_before, self.smaller_before = np.zeros(
            (2, len(text)), np.min_scalar_type(lengths.max())
        )
        self.larger_before[bounds[1:-1]] = (lengths * ~is_s_type)[:-1]
        self.smaller_before[bounds[1:-1]] = (lengths * is_s_type)[:-1]

    def induce(self, lms_positions: np.ndarray) -> np.ndarray:
        """Induce the order of all suffixes from the given order of the LMS suffixes."""
        suffixes = np.where(self.smaller_slots, 0, UNFILLED)
        symbols = self.text[lms_positions]
        cumulative_counts = np.cumsum(np.bincount(symbols, minlength=len(self.ends)))
        suffixes[
            (self.ends - cumulative_counts)[symbols] + np.arange(len(lms_positions))
        ] = lms_positions
        _induce_suffixes(suffixes, self.text, self.larger_before, self.starts.copy())
        suffixes[self.smaller_slots] = UNFILLED
        suffixes[0] = len(suffixes) - 1
        _induce_suffixes(
            suffixes[::-1], self.text, self.smaller_before, len(suffixes) - self.ends
        )
        return suffixes


def _induce_suffixes(
    suffixes: np.ndarray,
    text: np.ndarray,
    prev_run_lengths: np.ndarray,
    free_slots: np.ndarray,
) -> None:
    """Scan `suffixes` and write the suffixes of the run preceding each entry to the next free slots of their buckets.

    Entries before the first unfilled slot cannot change, so they are processed as one vectorized block.
    """
    position, lookahead = 0, 1024
    while position < len(suffixes):
        block = suffixes[position : position + lookahead]
        gap = block.argmin()
        if block[gap] == UNFILLED:
            block = block[:gap]
        position = position + len(block)
        lookahead = 2 * len(block) + 1024

        lengths = prev_run_lengths[block].astype(np.intp)
        induced = (block - lengths.cumsum()).repeat(lengths)
        indices = np.arange(len(induced))
        induced += indices
        buckets = text[induced]
        order = buckets.argsort(kind="stable")
        buckets = buckets[order].astype(np.intp)
        bucket_starts = indices.copy()
        bucket_starts[1:] *= buckets[1:] != buckets[:-1]
        suffixes[
            free_slots[buckets] + indices - np.maximum.accumulate(bucket_starts)
        ] = induced[order]
        np.add.at(free_slots, buckets, 1)
