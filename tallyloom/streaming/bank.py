"""Live customer balances computed from the stream of bank transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tallyloom.plans.bank.movements import KNOWN_TYPE_CONDITION, to_signed_transactions
from tallyloom.sources.scratch import new_scratch_path
from tallyloom.sources.stored import VersionedTable
from tallyloom.streaming.runtime import (
    start_append_stream,
    backfill,
    start_upsert_stream,
)

BALANCES_SCHEMA = "customer_id bigint, txn_count bigint, last_txn_date date, balance bigint, data_allocated_gb bigint"


def get_live_balances_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    return VersionedTable(
        spark, f"{output_dir}/bank/live_balances", BALANCES_SCHEMA, key=["customer_id"]
    )


def start_live_balances(
    transactions: DataFrame, output_dir: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Upsert each customer's balance and storage allocation, and quarantine transactions of unknown type."""
    balances_df = (
        to_signed_transactions(transactions)
        .groupBy("customer_id")
        .agg(
            expr("count(*) AS txn_count"),
            expr("max(txn_date) AS last_txn_date"),
            expr("sum(signed_amount) AS balance"),
        )
        .withColumn("data_allocated_gb", expr("greatest(balance, 0)"))
    )
    rejected_df = transactions.filter(f"({KNOWN_TYPE_CONDITION}) IS NOT TRUE")
    return [
        start_upsert_stream(
            balances_df,
            get_live_balances_table(transactions.sparkSession, output_dir),
            interval,
        ),
        start_append_stream(
            rejected_df, f"{output_dir}/bank/rejected_transactions", interval
        ),
    ]


def stream_live_balances(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = 3,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill the live balances table from the stored bank transactions and return its contents."""
    output_dir = output_dir or new_scratch_path(spark, "live-balances")
    backfill(
        spark, data_dir, ["bank_transactions"], start_live_balances, batches, output_dir
    )
    return get_live_balances_table(spark, output_dir).read()
