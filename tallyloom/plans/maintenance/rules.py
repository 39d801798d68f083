"""Data quality rules for the source tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallyloom.operators.constraints import Check, ForeignKey, Unique
from tallyloom.plans.bank.movements import KNOWN_TYPE_CONDITION
from tallyloom.plans.subscriptions.changes import KNOWN_PLAN
from tallyloom.sources.schemas import BUSINESS_TABLES, KEYS


def build_not_null_rules(table_name: str) -> dict[str, Check]:
    """Return a single rule covering all of a table's NOT NULL columns, if it has any."""
    schema = StructType.fromDDL(BUSINESS_TABLES[table_name])
    conditions = [f"{field.name} IS NOT NULL" for field in schema if not field.nullable]
    return {"required_values": Check(" AND ".join(conditions))} if conditions else {}


def build_unique_key_rules(table_name: str) -> dict[str, Unique]:
    """Return the uniqueness rule for a table's key, if it has one."""
    return {"key_unique": Unique(KEYS[table_name])} if table_name in KEYS else {}


def build_business_rules(
    lookups_df: DataFrame, customers_df: DataFrame
) -> dict[str, dict[str, Check | ForeignKey]]:
    """Return the range, allowed-value and foreign key rules for each table.

    Foreign keys are checked against all parent rows, including those that fail validation.
    """

    def build_lookup_foreign_key(column: str, kind: str) -> ForeignKey:
        return ForeignKey(column, lookups_df.filter(col("kind") == kind).select("id"))

    return {
        "restaurant_customers": {
            "tier_known": Check("tier IN ('Silver', 'Gold', 'Platinum')")
        },
        "restaurant_lines": {
            "quantity_positive": Check("quantity > 0"),
            "customer_known": ForeignKey(
                "customer_id", customers_df.select("customer_id")
            ),
            "store_known": build_lookup_foreign_key("store_id", "store"),
            "dish_known": build_lookup_foreign_key("product_id", "dish"),
        },
        "subscriptions": {"plan_known": Check(KNOWN_PLAN)},
        "bank_transactions": {
            "amount_positive": Check("txn_amount > 0"),
            "type_known": Check(KNOWN_TYPE_CONDITION),
        },
        "customer_nodes": {
            "node_known": Check("node_id BETWEEN 1 AND 5"),
            "ends_after_start": Check("end_date >= start_date"),
            "region_known": build_lookup_foreign_key("region_id", "region"),
        },
        "web_events": {
            "sequence_positive": Check("sequence_number > 0"),
            "type_known": Check("event_type BETWEEN 1 AND 5"),
            "page_known": build_lookup_foreign_key("page_id", "page"),
        },
        "basket_lines": {
            "qty_positive": Check("qty > 0"),
            "price_positive": Check("price > 0"),
            "discount_range": Check("discount BETWEEN 0 AND 100"),
            "style_known": build_lookup_foreign_key("prod_id", "Style"),
        },
    }
