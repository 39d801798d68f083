"""Transaction statistics and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, expr, percentile_approx

from tallyloom.functions.numbers import from_cents, percentage, ratio
from tallyloom.operators.breakdowns import with_total
from tallyloom.operators.itemsets import (
    find_frequent_itemsets,
    find_most_frequent_triple,
)
from tallyloom.operators.quantiles import histogram_percentiles
from tallyloom.operators.skew import join_dimension, with_match_flag
from tallyloom.plans.retail.catalogue import read_styles
from tallyloom.plans.retail.lines import (
    DISCOUNT_CENTS,
    amount_sums,
    basket_lines,
    customer_type,
)
from tallyloom.sources.scratch import materialize
from tallyloom.sources.tables import Source

QUARTILES = {"p25_revenue": 0.25, "p50_revenue": 0.5, "p75_revenue": 0.75}


def basket_statistics(spark: SparkSession, source: Source) -> DataFrame:
    """Return transaction counts, basket sizes, discounts and exact revenue quartiles by customer type and overall."""
    transactions = (
        basket_lines(spark, source)
        .groupBy("txn_id")
        .agg(
            customer_type(), *amount_sums(), expr("count(DISTINCT prod_id) AS products")
        )
    )
    # Materialize the histogram so the totals and quartiles share a single scan of the lines.
    histogram = materialize(
        with_total(transactions, "customer_type", "All")
        .groupBy("customer_type", expr("net_cents / 100 AS revenue"))
        .agg(
            expr("count(net_cents) AS transactions"),
            *amount_sums(),
            expr("sum(products) AS products"),
        )
    )
    non_empty_bins = histogram.filter("transactions > 0")
    quartiles = histogram_percentiles(
        non_empty_bins, ["customer_type"], "revenue", "transactions", QUARTILES
    )
    totals = histogram.groupBy("customer_type").agg(
        expr("sum(transactions) AS transactions"),
        *amount_sums(),
        expr("sum(products) AS products"),
    )
    with_overall_count = totals.fillna(0).withColumn(
        "everyone", expr("max(transactions) OVER ()")
    )
    return with_overall_count.join(quartiles, "customer_type", "left").select(
        "customer_type",
        "transactions",
        percentage("transactions", "everyone").alias("txn_pct"),
        "total_qty",
        "gross_revenue",
        from_cents(DISCOUNT_CENTS).alias("total_discount"),
        ratio("products", "transactions").alias("avg_unique_products"),
        ratio(DISCOUNT_CENTS, "transactions * 100").alias("avg_discount"),
        ratio("net_cents", "transactions * 100").alias("avg_net_revenue"),
        *QUARTILES,
    )


def approx_basket_percentiles(
    spark: SparkSession, source: Source, *, accuracy: int = 2000
) -> DataFrame:
    """Return approximate monthly quartiles of net revenue per transaction, with relative rank error 1 / `accuracy`."""
    monthly_stats = (
        basket_lines(spark, source)
        .groupBy("txn_id")
        .agg(
            expr("trunc(date(min(start_txn_time)), 'month') AS month"),
            expr("sum(net_cents) AS net_cents"),
        )
        .groupBy("month")
        .agg(
            expr("count(*) AS transactions"),
            percentile_approx("net_cents", list(QUARTILES.values()), accuracy).alias(
                "quartiles"
            ),
        )
    )
    quartiles = [
        from_cents(f"quartiles[{index}]").alias(name)
        for index, name in enumerate(QUARTILES)
    ]
    return monthly_stats.select("month", "transactions", *quartiles)


def product_penetration(spark: SparkSession, source: Source) -> DataFrame:
    """Return the percentage of all transactions that contain each Style, regardless of quantity."""
    lines = basket_lines(spark, source)
    counts = lines.groupBy("prod_id").agg(
        expr("count(DISTINCT txn_id) AS txns_with_product")
    )
    return (
        read_styles(spark, source)
        .join(counts, "prod_id")
        .withColumn("everyone", lines.agg(count_distinct("txn_id")).scalar())
        .withColumn("penetration_pct", percentage("txns_with_product", "everyone"))
        .drop("everyone")
    )


def top_product_triple(spark: SparkSession, source: Source) -> DataFrame:
    """Return the three Styles most often bought together, breaking ties by lowest IDs."""
    styles = read_styles(spark, source)
    lines = join_dimension(basket_lines(spark, source), styles, "prod_id", "left_semi")
    id_columns = [f"prod_id_{n}" for n in (1, 2, 3)]
    name_columns = [f"style_{n}" for n in (1, 2, 3)]
    triple = find_most_frequent_triple(lines, "txn_id", "prod_id").toDF(
        *id_columns, "combo_count"
    )
    for id_column, name_column in zip(id_columns, name_columns, strict=True):
        triple = triple.join(styles.toDF(id_column, name_column), id_column)
    return triple.select(*id_columns, *name_columns, "combo_count")


def frequent_product_sets(
    spark: SparkSession,
    source: Source,
    *,
    min_share: float = 0.002,
    min_baskets: int = 5,
) -> DataFrame:
    """Find bundle candidates: Style itemsets that meet both support thresholds, `min_share` and `min_baskets`."""
    flagged_lines = with_match_flag(
        basket_lines(spark, source), read_styles(spark, source), "prod_id", "is_style"
    )
    lines = flagged_lines.selectExpr("txn_id", "IF(is_style, prod_id, NULL) AS prod_id")
    itemsets = find_frequent_itemsets(
        lines, "txn_id", "prod_id", min_share, min_baskets
    ).filter("size(items) > 1")
    return itemsets.selectExpr(
        "array_join(CAST(items AS array<string>), ',') AS product_ids",
        "size(items) AS set_size",
        "baskets AS basket_count",
    )
