"""Mine and count itemsets within one task using vertical bitsets: one row per item, one bit per basket."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORDS_PER_BATCH = 1 << 20


def mine_frequent_itemsets(min_count: int, baskets: pa.Table) -> pa.Table:
    """Return every itemset found in at least `min_count` baskets, searching depth-first from the rarest item."""
    basket_items = baskets["items"].combine_chunks()
    item_counts = pa.table(
        pc.value_counts(basket_items.flatten()).flatten(), ["item", "count"]
    )
    items = (
        item_counts.filter(pc.field("count") >= min_count)
        .sort_by("count")["item"]
        .combine_chunks()
    )

    itemsets = []
    stack = [([], np.arange(len(items)), _build_bitsets(basket_items, items))]
    while stack:
        prefix, candidates, bits = stack.pop()
        if len(candidates):
            itemsets.append([*prefix, candidates[0]])
            # Drop 64-bit words with no supporting basket, so the bitsets shrink as the itemset grows.
            nonzero_words = np.flatnonzero(bits[0])
            overlap = bits[1:, nonzero_words] & bits[0, nonzero_words]
            frequent = np.bitwise_count(overlap).sum(axis=1) >= min_count
            stack += [
                (prefix, candidates[1:], bits[1:]),
                (itemsets[-1], candidates[1:][frequent], overlap[frequent]),
            ]
    indices = pa.array(itemsets, pa.list_(pa.int64()))
    return pa.table(
        {
            "items": pa.ListArray.from_arrays(
                indices.offsets, items.take(indices.flatten())
            )
        }
    )


def count_sets(
    candidates: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the baskets in a partition that contain each candidate. `candidates` is a broadcast Arrow list array."""
    itemsets = candidates.value
    encoded = itemsets.flatten().dictionary_encode()
    offsets = itemsets.offsets.to_numpy()
    item_indices = encoded.indices.to_numpy()
    sizes = np.diff(offsets)
    counts = np.zeros(len(itemsets), np.int64)
    for batch in filter(len, batches):
        bits = _build_bitsets(batch["items"], encoded.dictionary)
        step = max(WORDS_PER_BATCH // bits.shape[1], 1)
        for start in range(0, len(itemsets), step):
            start_offsets = offsets[:-1][start : start + step]
            last_positions = sizes[start : start + step] - 1
            overlap = bits[item_indices[start_offsets]]
            for position in range(1, last_positions.max() + 1):
                overlap &= bits[
                    item_indices[start_offsets + np.minimum(position, last_positions)]
                ]
            counts[start : start + step] += np.bitwise_count(overlap).sum(
                axis=1, dtype=np.int64
            )
    yield pa.record_batch({"items": itemsets, "baskets": counts}).filter(counts > 0)


def _build_bitsets(baskets: pa.ListArray, items: pa.Array) -> np.ndarray:
    rows = pc.index_in(baskets.flatten(), items).fill_null(-1).to_numpy()
    basket_ids = np.repeat(
        np.arange(len(baskets), dtype=np.uint64),
        pc.list_value_length(baskets).to_numpy(),
    )[rows >= 0]
    bits = np.zeros((len(items), -(-len(baskets) // 64)), np.uint64)
    np.bitwise_or.at(
        bits, (rows[rows >= 0], basket_ids // 64), np.uint64(1) << basket_ids % 64
    )
    return bits
