"""Data quality audits that check the source tables against the constraints the reports assume."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyloom.operators.constraints import (
    Check,
    Disjoint,
    ForeignKey,
    Unique,
    count_violations,
)
from tallyloom.plans.maintenance.rules import (
    build_business_rules,
    build_unique_key_rules,
    build_not_null_rules,
)
from tallyloom.sources.schemas import BUSINESS_TABLES
from tallyloom.sources.tables import Source, read_table


def constraint_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows that violate each of ten constraints not declared by the sources."""
    pizzas, runs, users, events, lookups = (
        read_table(spark, source, name)
        for name in (
            "pizza_orders",
            "delivery_runs",
            "web_users",
            "web_events",
            "lookups",
        )
    )
    not_null_sql = " AND ".join(
        f"{name} IS NOT NULL"
        for name in ("order_id", "customer_id", "pizza_id", "order_time")
    )
    menu = lookups.filter("kind = 'pizza'").select("id")
    run_rules = {
        "run_unique": Unique(["order_id"]),
        "run_order_known": ForeignKey("order_id", pizzas.select("order_id")),
        "rating_range": Check("rating BETWEEN 1 AND 5"),
    }
    event_rules = {
        "cookie_known": ForeignKey("cookie_id", users.select("cookie_id")),
        "sequence_unique": Unique(["visit_id", "sequence_number"]),
    }
    violation_counts = [
        count_violations(
            pizzas,
            {
                "order_filled": Check(not_null_sql),
                "pizza_known": ForeignKey("pizza_id", menu),
            },
        ),
        count_violations(runs, run_rules),
        count_violations(users, {"cookie_unique": Unique(["cookie_id"])}),
        count_violations(events, event_rules),
        count_violations(
            lookups, {"parent_known": ForeignKey("parent_id", lookups.select("id"))}
        ),
        count_violations(
            lookups.filter("kind = 'campaign'"), {"campaigns_apart": Disjoint("id")}
        ),
    ]
    return reduce(DataFrame.union, violation_counts)


def source_rule_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count violations per table and declared rule, covering rows a load would reject and duplicate keys."""
    tables = {name: read_table(spark, source, name) for name in BUSINESS_TABLES}
    business_rules = build_business_rules(
        tables["lookups"], tables["restaurant_customers"]
    )
    violation_counts = []
    for table_name, df in tables.items():
        if (
            rules := build_unique_key_rules(table_name)
            | build_not_null_rules(table_name)
            | business_rules.get(table_name, {})
        ):
            violation_counts.append(
                count_violations(df, rules).select(
                    lit(table_name).alias("table_name"), "*"
                )
            )
    return reduce(DataFrame.union, violation_counts)
