"""Mix sources to target weights with weighted fair queueing, using only DataFrame functions.

Each source is a queue of documents in seeded shuffle order, repeated once per epoch. A document's
virtual finish time is the queue's cumulative word count through that document, divided by the
source's target. All queues are range-sorted together by finish time and truncated at the budget,
so the target proportions hold for every contiguous range of the stream as well as overall.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    regexp_count,
    struct,
    when,
    xxhash64,
)

from rowferry.llm.support.columns import PassthroughRows, quoted_col, text_or_empty
from rowferry.llm.support.groups import with_running_total
from rowferry.llm.support.words import WHITE_SPACE
from rowferry.runtime.joins import join_aggregate
from rowferry.runtime.scratch import ScratchDir

_SAMPLING_ORDER_COLUMNS = ("epoch", "shuffle_key", "doc_id")


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for mixing sources.

    Attributes:
        sources: ``source``, ``source_size``, ``target``, and ``last_taken``, the last queue
            position sampled before the budget was exhausted.
        schedule: The training order: ``doc_id``, ``source``, ``epoch``, ``size``, ``finish_time``
            and ``start``, the document's word offset in the stream.
    """

    sources: DataFrame
    schedule: DataFrame
    seed: int

    def with_copies(
        self,
        docs: DataFrame,
        *,
        id_column: str = "doc_id",
        source_column: str = "source",
    ) -> DataFrame:
        """Add ``source_size``, ``target`` and ``copies``, the number of times each row is sampled.

        Existing columns with those names are replaced.
        """
        passthrough = PassthroughRows(
            docs, doc_id=quoted_col(id_column), source=quoted_col(source_column)
        )
        return passthrough.restored(
            self._counted(passthrough.rows), "source_size", "target", "copies"
        )

    def apply(
        self,
        docs: DataFrame,
        *,
        id_column: str = "doc_id",
        source_column: str = "source",
    ) -> DataFrame:
        """Return the mixed corpus, with each input row emitted once per time it is sampled."""
        passthrough = PassthroughRows(
            docs, doc_id=quoted_col(id_column), source=quoted_col(source_column)
        )
        repeats = explode(array_repeat(lit(0), col("copies")))
        return passthrough.restored(
            self._counted(passthrough.rows).withColumn("repeat", repeats)
        )

    def _counted(self, df: DataFrame) -> DataFrame:
        """Add ``copies`` by comparing each row's queue position with its source's ``last_taken``.

        Queues are consumed in order, so this avoids joining to the schedule and shuffling the text.
        """
        last_taken = col("last_taken")
        position = (last_taken["epoch"], _shuffle_key(self.seed), col("doc_id"))
        last_epoch_position = struct(
            *(v.alias(name) for v, name in zip(position, _SAMPLING_ORDER_COLUMNS))
        )
        copies = last_taken["epoch"] + (last_epoch_position <= last_taken).cast("int")
        joined = join_aggregate(df, self.sources, ["source"], "left")
        return joined.withColumn("copies", coalesce(copies, lit(0)))


def count_words(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Materialize each row's ``doc_id``, ``source`` and ``size`` in words (0 for missing text)."""
    size = regexp_count(text_or_empty(text_column), lit(f"[^{WHITE_SPACE}]+")).cast(
        "long"
    )
    sizes = docs.select(
        quoted_col(id_column).alias("doc_id"),
        quoted_col(source_column).alias("source"),
        size.alias("size"),
    )
    return ScratchDir.lasting(docs.sparkSession).pin(sizes)


def assign_round_robin_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    indexed_sources = with_running_total(
        sizes.select("source", lit(1).alias("one")).distinct(),
        "one",
        "place",
        order=[asc_nulls_last("source")],
        scratch=ScratchDir.lasting(sizes.sparkSession),
    )
    weight = lit([float(w) for w in weights])[col("place") % len(weights)]
    return indexed_sources.select("source", weight.alias("weight"))


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    *,
    budget_share: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> MixPlan:
    """Deterministically plan which documents to sample, how many times and in what order.

    The budget is allocated to sources by weight. Each target is capped at ``max_epochs`` times the
    source's size, and the excess is redistributed among the other sources.

    Null is a valid source and a valid id. Sources with no words or no positive weight are not
    sampled. Documents are never split, so the stream ends before the first one that would exceed
    the budget; empty documents use no budget and are sampled in queue order. Rows with the same id
    within a source count as one document. Ties in finish time are broken by source, then queue
    position. Other columns are ignored, and empty input produces an empty mix.

    Args:
        sizes: ``doc_id``, ``source`` and ``size``, e.g. from ``count_words`` or token counts.
        weights: ``source`` and ``weight``.
        budget_share: The size of the mix relative to the sum of all sizes.
    """
    if max_epochs < 1 or budget_share < 0:
        raise ValueError(
            "A mix needs at least one epoch and a budget that is not negative"
        )
    output_dir = ScratchDir.lasting(sizes.sparkSession)
    with ScratchDir.temporary(sizes.sparkSession) as scratch:
        sources = scratch.pin(_join_source_weights(sizes, weights, max_epochs))
        budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
        target = least(
            "capacity", col("weight") * _solve_words_per_weight(sources, budget)
        )
        targets = sources.select("source", "source_size", target.alias("target"))

        queued = scratch.pin(
            _with_finish_times(sizes, targets, max_epochs, seed, scratch)
        )
        order = ["finish_time", "source", *_SAMPLING_ORDER_COLUMNS]
        stream = with_running_total(
            queued, "size", "start", order=order, scratch=scratch
        )
        schedule = output_dir.pin(stream.filter(col("start") + col("size") <= budget))

        last_positions = schedule.groupBy("source").agg(
            F.max(struct(*_SAMPLING_ORDER_COLUMNS)).alias("last_taken")
        )
        source_plans = output_dir.pin(
            join_aggregate(targets, last_positions, ["source"], "left")
        )
    return MixPlan(source_plans, schedule.drop("shuffle_key"), seed)


def _join_source_weights(
    sizes: DataFrame, weights: DataFrame, max_epochs: int
) -> DataFrame:
    totals = sizes.groupBy("source").agg(expr("coalesce(sum(size), 0) AS source_size"))
    positive_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").alias("weight"))
    )
    return join_aggregate(totals, positive_weights, ["source"], "left").selectExpr(
        "source",
        "source_size",
        "coalesce(double(weight), 0) AS weight",
        f"double(source_size * {max_epochs}) AS capacity",
    )


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Find the words per unit of weight by water-filling, until no more sources reach capacity."""
    level = 0.0
    while True:
        is_capped = col("capacity") <= col("weight") * level
        sums = F.sum(when(is_capped, col("capacity"))), F.sum(
            when(~is_capped, col("weight"))
        )
        capped_words, uncapped_weight = sources.filter("weight > 0").agg(*sums).first()
        next_level = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return level
        level = next_level


def _with_finish_times(
    sizes: DataFrame,
    targets: DataFrame,
    max_epochs: int,
    seed: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Return one row per document and epoch, with its virtual finish time."""
    documents = sizes.groupBy("source", "doc_id").agg(
        expr("coalesce(sum(size), 0) AS size")
    )
    queues = with_running_total(
        documents.withColumn("shuffle_key", _shuffle_key(seed)),
        "size",
        "ahead",
        order=["shuffle_key", "doc_id"],
        within=["source"],
        scratch=scratch,
    )
    return (
        join_aggregate(queues, targets.filter("target > 0"), ["source"], "inner")
        .withColumn("epoch", explode(lit(list(range(max_epochs)))))
        .selectExpr(
            "source",
            *_SAMPLING_ORDER_COLUMNS,
            "size",
            "(epoch * source_size + ahead + size) / target AS finish_time",
        )
    )


def _shuffle_key(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id")
