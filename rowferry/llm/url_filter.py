"""Apply URL blocklists and allowlists using a Bloom filter cascade instead of a join.

Each URL is expanded into the candidate rules that could match it: one per combination of verdict,
host label count and path length in the rule list. Together, these candidates form the corpus's key
universe, over which the cascade is exact. Pages are classified without being shuffled, so hot
hosts do not cause skew.
"""

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    call_function,
    char_length,
    coalesce,
    col,
    concat,
    from_json,
    inline,
    left,
    lit,
    pmod,
    regexp_extract,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from rowferry.llm.bloom_cascade import (
    MAX_BYTES_PER_KEY,
    check_membership,
    build_cascade,
)
from rowferry.llm.support.columns import PassthroughRows, ascii_lower, text_or_empty
from rowferry.runtime.frames import create_local_df
from rowferry.runtime.scratch import ScratchDir

ALLOW, BLOCK = "allow", "block"


def create_url_rules(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a small list of ``(verdict, host, path)`` tuples."""
    return create_local_df(spark, rules, "verdict string, host string, path string")


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = ALLOW,
    max_cascade_bytes: int = 256 * 2**20,
    url_column: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` (or null) and ``verdict`` to every row.

    The host is the ASCII-lowercased text from the first ``://`` up to ``/``, ``?`` or ``#``. The
    path continues from there up to ``?`` or ``#``. A rule matches its host and all subdomains when
    its path is a prefix of the URL's path. The longest rule takes precedence, with ties going to
    the longer host and then to ``block``.

    A URL that is null, empty or missing ``://`` gets an empty host and path and the default
    verdict. Rows are classified independently, regardless of length or duplicates. Rules without a
    host or verdict are ignored, and a null rule path matches every path. Input columns with the
    same names as the four output columns are overwritten. Empty ``pages`` produces no rows, and
    empty ``rules`` gives every row the default verdict.

    Args:
        rules: A DataFrame of any size with ``verdict``, ``host`` and ``path`` columns.
        max_cascade_bytes: Maximum size of a single broadcast. Larger rule lists are applied in
            multiple passes, with the pages materialized between passes.
    """
    spark = pages.sparkSession
    url = text_or_empty(url_column)
    passthrough = PassthroughRows(
        pages,
        host=ascii_lower(regexp_extract(url, "://([^/?#]*)", 1)),
        path=regexp_extract(url, "://[^/?#]*([^?#]*)", 1),
    )
    rules = rules.filter("host != '' AND verdict IS NOT NULL").select(
        "verdict",
        ascii_lower(col("host")).alias("host"),
        text_or_empty("path").alias("path"),
    )
    shapes = _collect_rule_shapes(rules)
    candidates = _candidates(shapes)
    candidate_keys = transform(candidates, _key)
    rule_keys = rules.select(_key(struct("*")).alias("key")).select("key.*")
    universe = passthrough.rows.select(inline(candidate_keys))
    universe_size = pages.count() * len(shapes)

    with_matches = passthrough.rows.withColumn("fitting", F.slice(candidates, 1, 0))
    num_passes = math.ceil(rules.count() * MAX_BYTES_PER_KEY / max_cascade_bytes)
    for pass_index in range(num_passes):
        if pass_index:
            with_matches = ScratchDir.lasting(spark).pin(with_matches)
        levels = build_cascade(
            rule_keys.filter(pmod("high", num_passes) == pass_index),
            universe,
            universe_size,
        )
        matches = zip_with(
            check_membership(spark, levels, candidate_keys),
            candidates,
            lambda hit, rule: when(hit, rule),
        )
        with_matches = with_matches.withColumn(
            "fitting", concat("fitting", array_compact(matches))
        )

    classified = with_matches.withColumn("best", array_max("fitting")).withColumns(
        {
            "rule": concat("best.host", "best.path"),
            "verdict": coalesce("best.verdict", lit(default)),
        }
    )
    return passthrough.restored(classified, "host", "path", "rule", "verdict")


def _collect_rule_shapes(rules: DataFrame) -> list[str]:
    """Collect the distinct rule shapes (verdict, host label count, path length) as JSON.

    The number of shapes is bounded by the length of the longest rule.
    """
    shape_expr = "struct(verdict, size(split(host, '[.]')) AS labels, char_length(path) AS length)"
    return sorted(
        row[0]
        for row in rules.selectExpr(f"to_json({shape_expr})").distinct().collect()
    )


def _candidates(shapes: list[str]) -> Column:
    """Build an array with the rule of each shape that would match ``host`` and ``path``.

    The struct fields are ordered so that candidates compare by rule precedence.
    """

    def build_candidate(shape: Column) -> Column:
        host = call_function("substring_index", col("host"), lit("."), -shape["labels"])
        path = left("path", shape["length"])
        return struct(
            char_length(concat(host, path)).alias("length"),
            char_length(host).alias("host_length"),
            shape["verdict"].alias("verdict"),
            host.alias("host"),
            path.alias("path"),
        )

    schema = "array<struct<verdict: string, labels: int, length: int>>"
    return transform(from_json(lit(f"[{','.join(shapes)}]"), schema), build_candidate)


def _key(rule: Column) -> Column:
    fields = (rule["verdict"], rule["host"], rule["path"])
    return struct(
        *(xxhash64(lit(half), *fields).alias(half) for half in ("high", "low"))
    )
