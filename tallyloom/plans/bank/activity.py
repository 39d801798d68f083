"""Customer account activity metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyloom.functions.dates import month_start
from tallyloom.functions.numbers import ratio
from tallyloom.plans.bank.movements import read_signed_transactions, read_transactions
from tallyloom.sources.tables import Source


def bank_transaction_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count and amount per raw transaction type, in total and averaged over customers using that type."""
    totals = (
        read_transactions(spark, source)
        .groupBy("txn_type")
        .agg(
            expr("count(*) AS txn_count"),
            expr("sum(txn_amount) AS total_amount"),
            expr("count(DISTINCT customer_id) AS customer_count"),
        )
    )
    return totals.withColumns(
        {
            "avg_count_per_customer": ratio("txn_count", "customer_count"),
            "avg_amount_per_customer": ratio("total_amount", "customer_count"),
        }
    )


def engaged_customers_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Count customers per month with more than one deposit and at least one purchase or withdrawal."""
    return (
        read_signed_transactions(spark, source)
        .groupBy("customer_id", month_start("txn_date").alias("month"))
        .agg(
            expr(
                "count_if(txn_type = 'deposit') > 1 AND bool_or(txn_type != 'deposit') AS engaged"
            )
        )
        .filter("engaged")
        .groupBy("month")
        .agg(expr("count(*) AS qualifying_customers"))
    )
