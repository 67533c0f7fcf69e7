"""Validation that restricts user-supplied queries to read-only SQL."""

import re

from pyspark.sql import DataFrame, SparkSession

from rowferry.errors import InvalidQuery

# Matches the JSON plan nodes for TRANSFORM, reflect, try_reflect and java_method. String literals
# in the query cannot cause a false positive, because their quotes are escaped in the JSON.
_CODE_EXECUTION_PATTERN = re.compile(
    r'"class":"[\w.]+\.(ScriptTransformation|CallMethodViaReflection|TryReflect)"'
)


def validate_select_statement(sql: str) -> str:
    """Require a SELECT and return it without surrounding whitespace or a trailing semicolon."""
    statement = sql.strip().removesuffix(";").rstrip()
    if not re.match(r"select\b", statement, re.IGNORECASE):
        raise InvalidQuery("Only a SELECT statement can be run")
    return statement


def run_guarded_sql(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Run a query, rejecting it if it or any subquery invokes a script or Java method.

    The check uses the analyzed plan, so views and computed function names cannot bypass it.
    Analysis does not execute the query.
    """
    result_df = spark.sql(query, **tables)
    if _CODE_EXECUTION_PATTERN.search(
        result_df._jdf.queryExecution().analyzed().toJSON()
    ):
        raise InvalidQuery("A query may not run scripts or call Java methods")
    return result_df
