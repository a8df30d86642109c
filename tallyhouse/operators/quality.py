"""Constraint and foreign-key checks that gate every publish.

Parquet tables cannot enforce NOT NULL, CHECK, UNIQUE or FOREIGN KEY, so each
rule is a query that counts offending rows; a load publishes only when every
count is 0.  Rules are aggregates, so Spark combines them map-side: a key
check first collapses the fact to one row per distinct key value (a partial
aggregate, which also tames hot keys) and only then anti-joins the dimension.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import schemas

RULES_SCHEMA = "rule STRING, violations BIGINT"
FK_SCHEMA = "check_name STRING, violations BIGINT, missing_keys BIGINT"


def count_rule(df: DataFrame, rule: str, offending: Column) -> DataFrame:
    """One row (rule, violations): rows for which ``offending`` is true."""
    return df.agg(F.count_if(F.coalesce(offending, F.lit(False))).cast("bigint")
                  .alias("violations")).select(F.lit(rule).alias("rule"), "violations")


def unique_rule(df: DataFrame, rule: str, cols: list[str]) -> DataFrame:
    """One row (rule, violations): rows beyond the first per value of ``cols``."""
    dup = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return dup.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint")
                   .alias("violations")).select(F.lit(rule).alias("rule"), "violations")


def any_null(cols: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def foreign_key_check(fact: DataFrame, fk: str, dim: DataFrame, dim_key: str, name: str,
                      null_allowed: bool = False) -> DataFrame:
    """One row (check_name, violations, missing_keys) for ``fact.fk`` in ``dim``.

    A NULL key is a violation unless ``null_allowed``; ``missing_keys``
    counts distinct offending non-NULL values.
    """
    per_key = fact.groupBy(F.col(fk).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    known = dim.select(F.col(dim_key).alias("_k")).where(F.col("_k").isNotNull())
    missing = per_key.join(known, "_k", "left_anti")
    if null_allowed:
        missing = missing.where(F.col("_k").isNotNull())
    return missing.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("violations"),
        F.count("_k").cast("bigint").alias("missing_keys"),
    ).select(F.lit(name).alias("check_name"), "violations", "missing_keys")


def union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def sales_not_null(fact: DataFrame) -> DataFrame:
    return count_rule(fact, "fact_sales.not_null",
                      any_null(["order_id", "product_id", "customer_id", "date_id", "quantity", "amount"]))


def sales_constraint_rules(dim_product: DataFrame, dim_customer: DataFrame,
                           calendar: DataFrame, fact: DataFrame) -> list[DataFrame]:
    return [
        count_rule(dim_product, "dim_product.name_not_null", F.col("name").isNull()),
        sales_not_null(fact),
        unique_rule(dim_product, "dim_product.key_unique", ["product_id"]),
        unique_rule(dim_customer, "dim_customer.key_unique", ["customer_id"]),
        unique_rule(calendar, "dim_date.key_unique", ["date_id"]),
        unique_rule(calendar, "dim_date.date_unique", ["date"]),
    ]


def review_constraint_rules(reviews: DataFrame, channels: DataFrame) -> list[DataFrame]:
    sentiments = ["positivo", "neutro", "negativo"]
    return [
        count_rule(reviews, "fact_reviews.not_null",
                   any_null(["product_id", "date_id", "channel_id"])),
        count_rule(reviews, "fact_reviews.rating_range",
                   F.col("rating").isNotNull() & ~F.col("rating").between(1, 5)),
        count_rule(reviews, "fact_reviews.sentiment_domain",
                   F.col("sentiment").isNotNull() & ~F.col("sentiment").isin(sentiments)),
        unique_rule(channels, "dim_channel.name_unique", ["name"]),
    ]


def sales_fk_checks(fact: DataFrame, dim_product: DataFrame, dim_customer: DataFrame,
                    calendar: DataFrame) -> list[DataFrame]:
    return [
        foreign_key_check(fact, "product_id", dim_product, "product_id",
                          "fact_sales.product_id"),
        foreign_key_check(fact, "customer_id", dim_customer, "customer_id",
                          "fact_sales.customer_id"),
        foreign_key_check(fact, "date_id", calendar, "date_id", "fact_sales.date_id"),
    ]


def review_fk_checks(reviews: DataFrame, dim_product: DataFrame, dim_customer: DataFrame,
                     calendar: DataFrame, channels: DataFrame) -> list[DataFrame]:
    return [
        foreign_key_check(reviews, "product_id", dim_product, "product_id",
                          "fact_reviews.product_id"),
        foreign_key_check(reviews, "customer_id", dim_customer, "customer_id",
                          "fact_reviews.customer_id", null_allowed=True),
        foreign_key_check(reviews, "date_id", calendar, "date_id", "fact_reviews.date_id"),
        foreign_key_check(reviews, "channel_id", channels, "channel_id",
                          "fact_reviews.channel_id"),
    ]


@dataclass
class GateReport:
    """Outcome of a publish gate: every rule's count and whether all passed."""
    rules: list[tuple[str, int]]

    @property
    def passed(self) -> bool:
        return all(v == 0 for _, v in self.rules)

    @property
    def failures(self) -> list[tuple[str, int]]:
        return [(r, v) for r, v in self.rules if v]


class LoadRejected(RuntimeError):
    """Raised when a gate finds violations; nothing has been published."""

    def __init__(self, report: GateReport, written: dict[str, str] | None = None):
        self.report = report
        #: versions written before the gate ran (never published)
        self.written = dict(written or {})
        super().__init__("load rejected: " + ", ".join(f"{r}={v}" for r, v in report.failures))


def evaluate_gate(rules: list[DataFrame], fk_checks: list[DataFrame]) -> GateReport:
    """Run all rules as one job and return their counts."""
    parts = [r.select(F.col("rule").alias("name"), "violations") for r in rules]
    parts += [f.select(F.col("check_name").alias("name"), "violations") for f in fk_checks]
    rows = union_all(parts).collect()
    return GateReport([(r["name"], int(r["violations"])) for r in rows])


def empty_rules(spark: SparkSession) -> DataFrame:
    return schemas.empty(spark, RULES_SCHEMA)
