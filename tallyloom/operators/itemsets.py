"""Frequent itemset mining over baskets. Basket size is bounded by the size of the item catalogue."""

import math
from decimal import Decimal
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tallyloom.operators.bitsets import count_sets, mine_frequent_itemsets
from tallyloom.operators.skew import join_dimension, get_shuffle_partitions
from tallyloom.sources.scratch import materialize

BASKETS_PER_TASK = 1 << 17
# A lower per-partition support count would make many itemsets locally frequent by chance.
MIN_BASKETS_NEEDED_PER_SHARE = 32
ITEMS_PER_BROADCAST = 1 << 22


def find_frequent_itemsets(
    df: DataFrame, basket_col: str, item_col: str, min_support: float, min_baskets: int
) -> DataFrame:
    """Return every itemset meeting both support thresholds, as sorted `items` with an exact `baskets` count.

    A row with a null item only counts its basket towards the total that `min_support` is a fraction of.

    Uses the SON algorithm, which takes two passes regardless of itemset size. The first hash-partitions the baskets and
    mines each partition with a proportionally scaled threshold; any frequent itemset must be frequent in at least one
    partition. The second counts these candidates across all baskets. A partition has at most `BASKETS_PER_TASK` or
    32 / `min_support` baskets.
    """
    basket_items = df.groupBy(basket_col).agg(collect_set(item_col).alias("items"))
    baskets = materialize(
        basket_items.select(xxhash64(basket_col).alias("lot"), "items")
    )
    num_baskets = baskets.count()
    schema = baskets.select("items").schema.toDDL()
    min_count = max(min_baskets, math.ceil(Decimal(str(min_support)) * num_baskets), 1)
    target_partitions = max(
        get_shuffle_partitions(df.sparkSession),
        math.ceil(num_baskets / BASKETS_PER_TASK),
    )
    num_partitions = max(
        min(target_partitions, min_count // MIN_BASKETS_NEEDED_PER_SHARE), 1
    )

    grouped = baskets.select(
        pmod("lot", lit(num_partitions)).alias("share"), "items"
    ).groupBy("share")
    itemsets = grouped.applyInArrow(
        lambda table: mine_frequent_itemsets(-(-min_count // num_partitions), table),
        schema,
    )
    candidates = materialize(
        itemsets.select(sort_array("items").alias("items")).distinct()
    )

    # Count the candidates in batches if they do not fit in a single broadcast.
    num_batches = (
        candidates.selectExpr("coalesce(sum(size(items)), 0)").first()[0]
        // ITEMS_PER_BROADCAST
        + 1
    )
    counts = []
    for batch_id in range(num_batches):
        batch = (
            candidates.filter(pmod(xxhash64("items"), lit(num_batches)) == batch_id)
            .toArrow()["items"]
            .combine_chunks()
        )
        count_support = partial(
            count_sets, df.sparkSession.sparkContext.broadcast(batch)
        )
        counts.append(
            baskets.select("items").mapInArrow(
                count_support, f"{schema}, baskets bigint"
            )
        )
    return _sum_basket_counts(reduce(DataFrame.union, counts), "items").filter(
        f"baskets >= {min_count}"
    )


def find_most_frequent_triple(
    df: DataFrame, basket_col: str, item_col: str
) -> DataFrame:
    """Return the three items that co-occur most often, as `item_1` < `item_2` < `item_3` with a `baskets` count.

    Ties are broken by the smallest items. Enumerating every triple is cubic in basket size, so a lower
    bound on the top count is computed first: take only the three best-selling items of each basket and
    use the count of the most common such triple. Items and then pairs below that bound cannot be part
    of the top triple and are pruned, so the result remains exact.
    """
    sales = materialize(df.groupBy(item_col).agg(count("*").alias("sales")))
    items_by_sales = sort_array(
        collect_set(struct("sales", col(item_col).alias("item"))), asc=False
    )
    basket_items = (
        join_dimension(df, sales, item_col)
        .groupBy(basket_col)
        .agg(items_by_sales.alias("items"))
    )
    baskets = materialize(basket_items.filter("size(items) >= 3").select("items"))

    top_triple_counts = baskets.groupBy(F.slice("items.item", 1, 3)).count()
    min_count = max(
        (row["count"] for row in top_triple_counts.orderBy(desc("count")).take(1)),
        default=1,
    )

    candidates = baskets.selectExpr(
        f"sort_array(filter(items, i -> i.sales >= {min_count}).item) AS rest",
        "1L AS baskets",
    )
    # Grouping by suffix merges work shared between baskets and spreads a large basket across tasks.
    singletons = _sum_basket_counts(
        _extend_prefixes(candidates, "item_1", still_needed=2), "item_1", "rest"
    )
    pairs = _extend_prefixes(singletons, "item_2", still_needed=1)
    frequent_pairs = materialize(
        _sum_basket_counts(pairs, "item_1", "item_2").filter(f"baskets >= {min_count}")
    )
    triples = _extend_prefixes(
        join_dimension(pairs, frequent_pairs, ["item_1", "item_2"], "left_semi"),
        "item_3",
    )

    triple_cols = ["item_1", "item_2", "item_3"]
    return (
        _sum_basket_counts(triples, *triple_cols)
        .orderBy(desc("baskets"), *triple_cols)
        .limit(1)
    )


def _extend_prefixes(
    prefixes: DataFrame, name: str, still_needed: int = 0
) -> DataFrame:
    """Explode all but the last `still_needed` items of `rest` into `name`, leaving the following items in `rest`."""
    eligible_items = f"slice(rest, 1, greatest(size(rest) - {still_needed}, 0))"
    exploded_df = prefixes.selectExpr(
        "*", f"posexplode({eligible_items}) AS (_index, {name})"
    )
    return exploded_df.withColumn(
        "rest", expr("slice(rest, _index + 2, size(rest))")
    ).drop("_index")


def _sum_basket_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("baskets").alias("baskets"))
