"""Data quality checks for the raw tables. Checks report violations and never drop rows.

``tables`` maps table names to DataFrames; the rules come from :mod:`runrate.sources.schemas`.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    concat_ws,
    count_if,
    lit,
    lower,
    trim,
    when,
)

from runrate.functions.columns import explode_rows, fill_null, total
from runrate.functions.money import cents, cents_to_dollars
from runrate.functions.revenue import MRR
from runrate.operators.frames import literal_table, union_by_name
from runrate.operators.pricing import with_list_price
from runrate.operators.sales import is_closed
from runrate.operators.support import CSAT_COLUMN, score_in_range
from runrate.sources.schemas import TABLES


def unpivot_check_counts(counts: DataFrame) -> DataFrame:
    """Unpivot one row of ``checked`` and per-check counts into a ``violations`` row per check."""
    checked = col("checked")
    return counts.select(
        explode_rows(
            {"check_name": lit(name), "checked": checked, "violations": col(name)}
            for name in counts.drop("checked").columns
        )
    )


def count_rule_violations(
    df: DataFrame, violation_conditions: Mapping[str, Column]
) -> DataFrame:
    """Return ``check_name``, rows ``checked`` and ``violations`` per rule in a single pass."""
    violations = [
        count_if(condition).alias(name)
        for name, condition in violation_conditions.items()
    ]
    return unpivot_check_counts(df.agg(F.count("*").alias("checked"), *violations))


def has_missing_required_value(table: str) -> Column:
    """Return whether any required column is null, in a form that supports predicate pushdown."""
    has_null = lit(False)
    for name in TABLES[table].required:
        has_null |= col(name).isNull()
    return has_null


def missing_value_reason(table: str) -> Column:
    """Return a message listing a row's null required columns, or null if there are none."""
    null_columns = (when(col(name).isNull(), name) for name in TABLES[table].required)
    return when(
        has_missing_required_value(table),
        concat(lit("missing "), concat_ws(", ", *null_columns)),
    )


def check_required_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and null count for every required column."""
    return union_by_name(
        *(
            count_rule_violations(
                df, {name: col(name).isNull() for name in TABLES[table].required}
            )
            .toDF("column_name", "rows_checked", "null_rows")
            .select(lit(table).alias("table_name"), "*")
            for table, df in tables.items()
        )
    )


def check_natural_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count duplicate natural keys per table, separating exact duplicates from conflicting rows."""

    def summarise_duplicates(table: str, df: DataFrame) -> DataFrame:
        counts_by_key = (
            df.groupBy(*df.columns)
            .count()
            .groupBy(*TABLES[table].key)
            .agg(F.sum("count").alias("rows"), F.count("*").alias("variants"))
        )
        return counts_by_key.agg(
            lit(table).alias("table_name"),
            total("rows").alias("rows_checked"),
            F.count("*").alias("distinct_keys"),
            count_if(col("rows") > 1).alias("repeated_keys"),
            count_if(col("variants") > 1).alias("conflicting_keys"),
            total(col("rows") - col("variants")).alias("copied_rows"),
        )

    return union_by_name(
        *(summarise_duplicates(table, df) for table, df in tables.items())
    )


def check_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """For every foreign key, count the rows and distinct values with no match in its dimension.

    Facts are pre-aggregated by key value before the dimension join to avoid skew from hot keys.
    """
    checks = [
        {"table_name": table, "column_name": name, "dimension": dimension}
        for table in tables
        for name, dimension in TABLES[table].foreign_keys.items()
    ]
    fact_key_counts = union_by_name(
        *(
            tables[check["table_name"]]
            .groupBy(col(check["column_name"]).alias("value"))
            .count()
            .withColumns({name: lit(value) for name, value in check.items()})
            for check in checks
        )
    )
    dimension_keys = union_by_name(
        *(
            tables[name].select(lit(name), *TABLES[name].key).toDF("dimension", "value")
            for name in sorted({check["dimension"] for check in checks})
        )
    ).distinct()
    joined = fact_key_counts.join(
        dimension_keys.withColumn("listed", lit(True)), ["dimension", "value"], "left"
    )
    count, value = col("count"), col("value")
    is_orphan = value.isNotNull() & col("listed").isNull()
    return (
        union_by_name(joined, literal_table(fact_key_counts.sparkSession, checks))
        .groupBy("table_name", "column_name")
        .agg(
            total(count).alias("rows_checked"),
            total(when(value.isNull(), count)).alias("null_rows"),
            total(when(is_orphan, count)).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_values"),
        )
    )


def check_allowed_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each disallowed value and flag whether lowercasing and trimming would fix it."""
    invalid_values = (
        df.filter(~col(name).isin(*allowed)).select(
            lit(table).alias("table_name"),
            lit(name).alias("column_name"),
            col(name).alias("bad_value"),
            trim(lower(name)).isin(*allowed).alias("fixable"),
        )
        for table, df in tables.items()
        for name, allowed in TABLES[table].allowed.items()
    )
    return (
        union_by_name(*invalid_values)
        .groupBy("table_name", "column_name", "bad_value")
        .agg(F.count("*").alias("violations"), bool_or("fixable").alias("fixable"))
    )


def check_state_rules(opportunities: DataFrame, tickets: DataFrame) -> DataFrame:
    """Check that dates and CSAT scores are valid for the state of each deal or ticket."""
    closed_date = col("closed_date")
    resolved_date = col("resolved_date")
    deal_rules = {
        "close_date_on_open_deal": closed_date.isNotNull() & ~is_closed(),
        "closed_deal_without_date": closed_date.isNull() & is_closed(),
        "closed_before_created": closed_date < col("created_date"),
    }
    ticket_rules = {
        "csat_on_open_ticket": col(CSAT_COLUMN).isNotNull() & resolved_date.isNull(),
        "csat_out_of_range": ~score_in_range(),
        "resolved_before_opened": resolved_date < col("opened_date"),
    }
    return union_by_name(
        count_rule_violations(opportunities, deal_rules),
        count_rule_violations(tickets, ticket_rules),
    )


def find_price_mismatches(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Return subscriptions whose stored MRR does not match the list price to the cent."""
    stored_cents = col("stored")
    expected_cents = col("list_cents")
    problem = (
        when(expected_cents.isNull(), "unpriceable")
        .when(stored_cents.isNull(), "missing_amount")
        .otherwise("mismatch")
    )
    return (
        with_list_price(subscriptions, plans)
        .withColumn("stored", cents(MRR))
        .filter(fill_null(stored_cents != expected_cents, True))
        .select(
            *TABLES["subscriptions"].key,
            cents_to_dollars(stored_cents).alias("stored_mrr"),
            cents_to_dollars(expected_cents).alias("expected_mrr"),
            cents_to_dollars(stored_cents - expected_cents).alias("difference_mrr"),
            problem.alias("problem"),
        )
    )
