"""Split a DataFrame into valid and rejected rows using validation rules."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# Maps each rejection reason to the SQL predicate that a valid row must satisfy. A null result counts as a failure.
Rules = Mapping[str, str]


def first_failed_rule(rules: Rules) -> Column:
    """Return the rejection reason of the first rule a row fails, or null if it passes all rules."""
    cases = " ".join(
        f"WHEN ({predicate}) IS NOT TRUE THEN '{reason}'"
        for reason, predicate in rules.items()
    )
    return expr(f"CASE {cases} END")


def filter_valid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that pass all rules. Uses a plain conjunction so each predicate is pushed down to its scan."""
    return df.filter(" AND ".join(f"({predicate})" for predicate in rules.values()))


def filter_rejected_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that fail at least one rule, with a `reason` column."""
    return df.withColumn("reason", first_failed_rule(rules)).filter(
        "reason IS NOT NULL"
    )
