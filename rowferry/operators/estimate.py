"""Estimate the size and duration of a CSV export without writing any files."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame

from rowferry.functions.csv_text import encoded_record_size
from rowferry.functions.rows import json_length
from rowferry.functions.sql_text import literal

# Default heuristic: sample size, CSV bytes per JSON character, and the large-export threshold.
SAMPLE_ROWS = 100
CSV_BYTES_PER_JSON_CHARACTER = Decimal("1.5")
LARGE_EXPORT_MIB = 1000

# Throughput of one database connection as (exclusive row limit, rows per second) pairs.
# Larger exports use MIN_EXPORT_RATE.
EXPORT_RATES = ((100_000, 80_000), (1_000_000, 60_000), (10_000_000, 40_000))
MIN_EXPORT_RATE = 20_000


@dataclass(frozen=True)
class SizeModel:
    """Model of CSV bytes per row: ``intercept + slope * JSON length``. See ``fit_size_model``."""

    slope: float
    intercept: float


def estimate_export(rows: DataFrame, model: SizeModel | None = None) -> DataFrame:
    """Estimate export size and duration from the row count and the first 100 rows.

    Without a fitted ``model``, assumes 1.5 CSV bytes per character of a row's JSON representation.
    Returns an empty DataFrame for empty input.
    """
    sample_df = rows.limit(SAMPLE_ROWS).selectExpr(
        "0L AS total",
        "count(*) AS sampled",
        f"sum({json_length(rows.schema)}) AS characters",
    )
    if model is None:
        # Use integer arithmetic to keep the rounding exact.
        numerator, denominator = CSV_BYTES_PER_JSON_CHARACTER.as_integer_ratio()
        scaled_size = (
            f"CAST(total_rows AS DECIMAL(38, 0)) * characters * {2 * numerator}"
        )
        total_size = f"({scaled_size} + sampled * {denominator}) DIV (sampled * {2 * denominator})"
    else:
        row_size = f"{literal(model.intercept)} + {literal(model.slope)} * characters / sampled"
        total_size = f"bigint(round(total_rows * ({row_size})))"
    rate_cases = " ".join(
        f"WHEN total_rows < {limit} THEN {rate}" for limit, rate in EXPORT_RATES
    )
    return (
        rows.selectExpr("count(*) AS total", "0L AS sampled", "0L AS characters")
        .union(sample_df)
        .selectExpr(
            "sum(total) AS total_rows",
            "sum(sampled) AS sampled",
            "sum(characters) AS characters",
        )
        .filter("sampled > 0")
        .selectExpr(
            "total_rows",
            "characters / sampled AS mean_json_length",
            f"{total_size} AS estimated_bytes",
            f"CASE {rate_cases} ELSE {MIN_EXPORT_RATE} END AS rows_per_second",
        )
        .selectExpr(
            "*",
            "total_rows / rows_per_second AS estimated_seconds",
            f"(estimated_bytes + {2**19}) DIV {2**20} > {LARGE_EXPORT_MIB} AS is_large",
        )
    )


def measure_export(rows: DataFrame) -> DataFrame:
    """Compute the row count and byte size of an export, excluding headers.

    Sums record sizes over all rows, because sampling would miss rare, very long values that can
    dominate a table's size. The sum needs no shuffle or CSV serialization.
    """
    return rows.selectExpr(
        "count(*) AS total_rows",
        f"coalesce(sum({encoded_record_size(rows.schema)}), 0) AS estimated_bytes",
    )


def fit_size_model(rows: DataFrame) -> DataFrame:
    """Fit a ``SizeModel`` by least squares in one pass. Returns no rows for empty input.

    Compare ``model_rmse`` with ``fixed_factor_rmse`` to see the gain over the default heuristic.
    """
    return (
        rows.selectExpr(
            f"double({json_length(rows.schema)}) AS x",
            f"double({encoded_record_size(rows.schema)}) AS y",
        )
        .selectExpr(
            "count(*) AS training_rows",
            "IF(min(x) = max(x), 0D, regr_slope(y, x)) AS slope",
            "avg(x) AS mean_x",
            "avg(y) AS mean_y",
            "var_pop(y) AS variance",
            "covar_pop(x, y) AS covariance",
            f"sqrt(avg(pow(y - {CSV_BYTES_PER_JSON_CHARACTER} * x, 2))) AS fixed_factor_rmse",
        )
        .filter("training_rows > 0")
        .selectExpr(
            "training_rows",
            "slope",
            "mean_y - slope * mean_x AS intercept",
            "least(sqrt(greatest(variance - slope * covariance, 0)), fixed_factor_rmse) "
            "AS model_rmse",
            "fixed_factor_rmse",
        )
    )
