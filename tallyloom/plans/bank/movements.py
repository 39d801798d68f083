"""Bank transactions with signed amounts. Identical rows are not deduplicated, and amounts are used as recorded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyloom.sources.tables import Source, read_table

KNOWN_TYPE_CONDITION = "txn_type IN ('deposit', 'withdrawal', 'purchase')"
SIGNED_AMOUNT_SQL = f"CASE WHEN txn_type = 'deposit' THEN bigint(txn_amount) WHEN {KNOWN_TYPE_CONDITION} THEN -bigint(txn_amount) END"


def read_transactions(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(spark, source, "bank_transactions")


def to_signed_transactions(transactions: DataFrame) -> DataFrame:
    """Filter to known transaction types and add `signed_amount`."""
    return transactions.filter(KNOWN_TYPE_CONDITION).withColumn(
        "signed_amount", expr(SIGNED_AMOUNT_SQL)
    )


def read_signed_transactions(spark: SparkSession, source: Source) -> DataFrame:
    return to_signed_transactions(read_transactions(spark, source))


def read_daily_net_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate transactions per customer and active day, which bounds the row count for high-volume customers."""
    by_customer_day = read_signed_transactions(spark, source).groupBy(
        "customer_id", "txn_date"
    )
    return by_customer_day.agg(
        expr("count(*) AS txn_count"), expr("sum(signed_amount) AS net_amount")
    )
