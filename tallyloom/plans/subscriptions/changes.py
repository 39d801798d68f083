"""Plan change log. Each row marks the start of a plan, which stays in effect until the customer's next row."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import lag, lead, row_number

from tallyloom.functions.columns import Expression
from tallyloom.functions.text import decode
from tallyloom.sources.tables import Source, read_table

TRIAL, BASIC_MONTHLY, PRO_MONTHLY, PRO_ANNUAL, CHURN = range(5)

# Display name for each plan ID.
PLAN_NAMES = {
    TRIAL: "trial",
    BASIC_MONTHLY: "basic monthly",
    PRO_MONTHLY: "pro monthly",
    PRO_ANNUAL: "pro annual",
    CHURN: "churn",
}
KNOWN_PLAN = f"plan_id BETWEEN {TRIAL} AND {CHURN}"


def plan_name(plan_id: Expression = "plan_id", default: str | None = None) -> Column:
    return decode(plan_id, PLAN_NAMES, default)


def customer_history_window() -> WindowSpec:
    """Return a window over each customer's plan changes in chronological order.

    The log has no duplicate rows, so a customer has at most five changes per day. Partition size is
    therefore bounded by the date range rather than the size of the log.
    """
    return Window.partitionBy("customer_id").orderBy("start_date", "plan_id")


def read_plan_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Read plan changes, filtering out unknown plan IDs."""
    return read_table(spark, source, "subscriptions").filter(KNOWN_PLAN)


def add_history_columns(changes: DataFrame) -> DataFrame:
    """Add the per-customer window columns `step` (1-based), `first_seen`, `previous_plan` and `next_start`."""
    history_window = customer_history_window()
    return changes.withColumns(
        {
            "step": row_number().over(history_window),
            "first_seen": F.min("start_date").over(history_window),
            "previous_plan": lag("plan_id").over(history_window),
            "next_start": lead("start_date").over(history_window),
        }
    )
