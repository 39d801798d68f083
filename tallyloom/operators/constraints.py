"""Validate database-style constraints that Parquet does not enforce. Nulls never count as violations."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, concat, explode, expr, lit, map_from_arrays

from tallyloom.operators.intervals import find_overlapping_periods
from tallyloom.operators.skew import can_broadcast, with_match_flag


@dataclass(frozen=True)
class Check:
    """Require every row to satisfy a SQL condition."""

    condition: str

    def mark(self, df: DataFrame, flag_col: str) -> DataFrame:
        return df.selectExpr("*", f"NOT ({self.condition}) AS {flag_col}")


@dataclass(frozen=True)
class ForeignKey:
    """Require every value of `column` to exist in the single-column DataFrame `parents`."""

    column: str
    parents: DataFrame

    def mark(self, df: DataFrame, flag_col: str) -> DataFrame:
        flagged_df = with_match_flag(
            df, self.parents.toDF(self.column), self.column, flag_col
        )
        return flagged_df.withColumn(
            flag_col, expr(f"{self.column} IS NOT NULL AND NOT {flag_col}")
        )


@dataclass(frozen=True)
class Unique:
    """Require `columns` to form a unique key. Every row with a duplicated key counts as a violation."""

    columns: Sequence[str]

    def offenders(self, df: DataFrame) -> DataFrame:
        return (
            df.dropna(subset=list(self.columns))
            .groupBy(*self.columns)
            .count()
            .filter("count > 1")
        )


@dataclass(frozen=True)
class Disjoint:
    """Require periods, identified by `id_column`, not to overlap. Every overlapping period counts as a violation."""

    id_column: str

    def offenders(self, df: DataFrame) -> DataFrame:
        return find_overlapping_periods(df, self.id_column).selectExpr("1L AS count")


def count_violations(
    df: DataFrame, rules: Mapping[str, Check | ForeignKey | Unique | Disjoint]
) -> DataFrame:
    """Return one row per rule with its `rule_name` and the number of violating rows, `violations`.

    All checks and foreign keys share one scan. Each cross-row rule needs its own scan.
    """
    row_rules = {
        name: rule
        for name, rule in rules.items()
        if isinstance(rule, Check | ForeignKey)
    }
    counts = [_count_row_violations(df, row_rules)] if row_rules else []
    for name in sorted(rules.keys() - row_rules.keys()):
        violations = rules[name].offenders(df)
        counts.append(
            violations.agg(
                lit(name).alias("rule_name"),
                expr("coalesce(sum(count), 0) AS violations"),
            )
        )
    return reduce(DataFrame.unionByName, counts)


def with_violated_rules(
    df: DataFrame, rules: Mapping[str, Check | ForeignKey]
) -> DataFrame:
    """Add a `broken_rules` array with the names of the rules each row violates."""
    violated_rules = concat(
        *(expr(f"IF(_breaks_{name}, array('{name}'), array())") for name in rules)
    )
    return _flag_violations(df, rules).select(
        *df.columns, violated_rules.alias("broken_rules")
    )


def _flag_violations(
    df: DataFrame, rules: Mapping[str, Check | ForeignKey]
) -> DataFrame:
    return reduce(lambda acc, name: rules[name].mark(acc, f"_breaks_{name}"), rules, df)


def _count_row_violations(
    df: DataFrame, rules: Mapping[str, Check | ForeignKey]
) -> DataFrame:
    """Count row-level violations, joining large parent tables after aggregation to shuffle only distinct keys."""
    foreign_keys = {
        name: rule for name, rule in rules.items() if isinstance(rule, ForeignKey)
    }
    deferred = {
        name: rule
        for name, rule in foreign_keys.items()
        if not can_broadcast(rule.parents)
    }
    immediate = {name: rule for name, rule in rules.items() if name not in deferred}
    grouped = _flag_violations(df, immediate).groupBy(
        *(f"_breaks_{name}" for name in immediate),
        *{rule.column for rule in deferred.values()},
    )
    totals = [
        expr(f"coalesce(sum(count) FILTER (WHERE _breaks_{name}), 0)") for name in rules
    ]
    totals_df = _flag_violations(grouped.count(), deferred).agg(
        map_from_arrays(lit(list(rules)), array(*totals)).alias("totals")
    )
    return totals_df.select(explode("totals").alias("rule_name", "violations"))
