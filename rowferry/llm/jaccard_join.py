"""Exact Jaccard self-join on word shingles, using vertical partitioning (Rong et al., 2017).

Shingles are ordered by their 64-bit hash, and the hash range is split into fragments. Each
document's shingle set has one segment per fragment. A pair's overlap is computed separately for
each fragment, and the partial overlaps are summed per pair.

Three lossless filters prune the candidate pairs:

1. Documents with identical sets are deduplicated, with the smallest id as their representative.
2. A set is dropped if too few of its shingles occur in other sets to reach the threshold.
3. Prefix filtering: two sets are paired on a shingle only if, assuming it is the rarest one they
   share, both have enough more frequent shingles left to reach the threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    inline,
    length,
    lit,
    row_number,
    size,
    struct,
)

from rowferry.llm.support.arrays import sizes_to_offsets, split_batches
from rowferry.llm.support.bloom import join_sparse
from rowferry.llm.support.columns import PassthroughRows, quoted_col, select_id_and_text
from rowferry.llm.support.components import find_connected_components
from rowferry.llm.support.groups import with_group_aggregates
from rowferry.llm.support.shuffles import workspace
from rowferry.llm.support.sieve import (
    Occurrences,
    find_repeated_occurrences,
    exclude_duplicates,
)
from rowferry.llm.support.words import TokenizedWords
from rowferry.runtime.frames import exprs
from rowferry.runtime.joins import join_lookup, join_aggregate
from rowferry.runtime.scratch import ScratchDir

FRAGMENT_BITS = 3

_HOLDERS_PER_TILE = 256
_BYTES_PER_BATCH = 2**20


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size and Jaccard threshold for matching documents.

    Two documents match if their shingle sets satisfy ``100 * intersection >= percent * union``.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle forms
    a single shingle. A text that is null or has no words has no shingles and matches nothing.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the threshold is from 1 to 100 per cent"
            )

    def suffices(self, overlap: str, size_sum: str) -> str:
        """Return a SQL predicate for whether an overlap meets the threshold, given summed set sizes."""
        return f"{100 + self.percent}L * {overlap} >= {self.percent}L * ({size_sum})"


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the mapping from documents to sets.

    The pairs have ``left_id``, a larger ``right_id``, and their ``jaccard`` similarity. The mapping
    has ``doc_id``, ``n_shingles`` and ``set_id``. A group of n near-duplicates yields up to n^2
    pairs, so ``cluster_documents`` is much cheaper for grouping documents. Edge cases such as null
    and duplicate ids are handled as in that function.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    results_dir = ScratchDir.lasting(docs.sparkSession)
    with workspace(docs.sparkSession) as scratch:
        join = _JaccardSelfJoin(texts, similarity, scratch)
        members = join.members.select("doc_id", "n_shingles", "set_id")
        return results_dir.pin(
            join.links(join.prefixes, join.prefixes)
        ), results_dir.pin(members)


def cluster_documents(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity.

    Returns ``doc_id``, ``n_shingles``, ``n_rows`` and ``component_id``, the cluster's smallest id.

    The clusters are exactly the connected components of all similar pairs, but pairs already known
    to share a cluster are skipped. Each set is first compared with two hubs for each of its prefix
    shingles, and then the remaining cross-cluster pairs are compared. A large group of
    near-duplicates therefore takes linear work.

    Texts are never truncated. Rows with the same id are treated as one document, with the row count
    in ``n_rows`` and the largest of their shingle sets. Rows with a null id are skipped. Other
    columns are ignored, and empty input produces empty output. Pass a materialized DataFrame: it is
    scanned three times, and a retried task must see its rows in the same order.
    """
    with workspace(docs.sparkSession) as scratch:
        join = _JaccardSelfJoin(
            select_id_and_text(docs, id_column, text_column), similarity, scratch
        )
        components = find_connected_components(
            scratch.pin(_to_child_parent_edges(join.links(join.prefixes, join.hubs()))),
            scratch,
        )

        cross_cluster = scratch.pin(join.contested(components))
        new_edges = scratch.pin(
            _to_child_parent_edges(
                join.links(cross_cluster, cross_cluster.filter("class != main_class"))
            )
        )
        if not new_edges.isEmpty():
            components = find_connected_components(
                components.unionByName(new_edges), scratch
            )

        roots = components.selectExpr("child AS set_id", "parent")
        clusters = join_lookup(join.members, roots, ["set_id"], "left").selectExpr(
            "doc_id", "n_shingles", "n_rows", "coalesce(parent, set_id) AS component_id"
        )
        return ScratchDir.lasting(docs.sparkSession).pin(clusters)


def deduplicate_by_cluster(
    docs: DataFrame,
    clusters: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the row with the smallest id in each cluster, plus all null-id rows, unchanged.

    If several rows share that id, one with the longest text is kept.
    """
    scratch = ScratchDir.lasting(docs.sparkSession)
    passthrough = PassthroughRows(
        docs, doc_id=quoted_col(id_column).cast("long"), text=quoted_col(text_column)
    )
    affected_ids = scratch.pin(
        clusters.filter("doc_id != component_id OR n_rows > 1").select("doc_id")
    )
    deduplicated = join_sparse(
        passthrough.rows, affected_ids, "doc_id", "left_anti", scratch
    )

    repeated_ids = clusters.filter("doc_id = component_id AND n_rows > 1").select(
        "doc_id"
    )
    if not repeated_ids.isEmpty():
        longest_first = Window.partitionBy("doc_id").orderBy(
            length("text").desc(), "text"
        )
        ranked = join_sparse(
            passthrough.rows, repeated_ids, "doc_id", "left_semi", scratch
        ).withColumn("rank", row_number().over(longest_first))
        deduplicated = deduplicated.unionByName(ranked.filter("rank = 1").drop("rank"))
    return passthrough.restored(deduplicated)


class _JaccardSelfJoin:
    """Materialized intermediate tables for one self-join.

    Attributes:
        members: ``doc_id``, ``n_shingles``, ``n_rows``, the shingle set ``digest``, and ``set_id``.
        segments: ``set_id``, ``size``, ``fragment`` and ``shingles`` for the candidate sets.
        prefixes: Each prefix ``shingle`` of those sets, with ``set_id``, ``size``, ``class`` (the
            cluster id) and ``rest``, the number of shingles in the set that are at least as
            frequent. The sets containing a shingle are salted into ``tiles`` buckets, so no task
            handles more than a few hundred of them.
    """

    def __init__(
        self, texts: DataFrame, similarity: SimilarityConfig, scratch: ScratchDir
    ):
        self._texts = texts.filter("doc_id IS NOT NULL")
        self._similarity = similarity
        self._scratch = scratch
        self.members = scratch.pin(self._members())
        self.segments = scratch.pin(
            self._segments(scratch.pin(self._mostly_shared_sets()))
        )
        self.prefixes = scratch.pin(self._prefixes()).withColumn("class", col("set_id"))

    def hubs(self) -> DataFrame:
        """Select up to two prefix rows per shingle: the most typical set and a pseudorandom one."""
        row_sql = "struct(set_id, size, class, rest, tiles)"
        typical_sql = f"max_by({row_sql}, struct(rest / size, set_id))"
        random_sql = f"min_by({row_sql}, xxhash64(set_id))"
        return (
            self.prefixes.groupBy("shingle")
            .agg(
                *exprs(
                    f"array_distinct(array({typical_sql}, {random_sql})) AS hubs",
                    "count(*) AS sets",
                )
            )
            .filter("sets > 1")
            .select("shingle", inline("hubs"))
        )

    def contested(self, components: DataFrame) -> DataFrame:
        """Return the prefix rows of shingles that occur in more than one cluster.

        ``main_class`` is the cluster with the most rows for the shingle. Every cross-cluster pair
        has a side outside that cluster, so only those rows are needed on the probe side.
        """
        clustered = (
            self.prefixes.join(
                components.withColumnRenamed("child", "set_id"), "set_id", "left"
            )
            .withColumn("class", coalesce("parent", "set_id"))
            .drop("parent")
        )
        shingle_stats = (
            clustered.groupBy("shingle", "class")
            .agg(*exprs("count(*) AS holders", "min(size) AS least_size"))
            .groupBy("shingle")
            .agg(
                count("*").alias("classes"),
                F.min("least_size").alias("least_size"),
                F.max(struct("holders", "class"))["class"].alias("main_class"),
            )
            .filter("classes > 1")
        )
        return join_aggregate(clustered, shingle_stats, ["shingle"], "inner").filter(
            self._similarity.suffices("rest", "size + least_size")
        )

    def links(self, build_side: DataFrame, probe_side: DataFrame) -> DataFrame:
        """Return the similar cross-cluster pairs of sets between two DataFrames of prefix rows."""
        candidate_pairs = self._scratch.pin(self._pairs(build_side, probe_side))
        by_fragment = candidate_pairs.withColumn("fragment", explode(_fragment_ids()))
        joined = by_fragment
        for side in ("left", "right"):
            segments = self.segments.selectExpr(
                f"set_id AS {side}_id", "fragment", f"shingles AS {side}_shingles"
            )
            join_keys = [f"{side}_id", "fragment"]
            joined = join_lookup(joined, segments, join_keys, keyed_like=by_fragment)
        partial_overlap = size(array_intersect("left_shingles", "right_shingles"))
        return (
            joined.groupBy("left_id", "right_id", "both_sizes")
            .agg(F.sum(partial_overlap).alias("overlap"))
            .filter(self._similarity.suffices("overlap", "both_sizes"))
            .selectExpr(
                "left_id", "right_id", "overlap / (both_sizes - overlap) AS jaccard"
            )
        )

    def _pairs(self, build_side: DataFrame, probe_side: DataFrame) -> DataFrame:
        salted = build_side.selectExpr("*", "pmod(xxhash64(set_id), tiles) AS tile")
        replicated = probe_side.selectExpr(
            "shingle",
            "explode(sequence(0L, tiles - 1)) AS tile",
            "struct(set_id, size, class, rest) AS probe",
        )
        return (
            salted.join(replicated, ["shingle", "tile"])
            .filter("class != probe.class")
            .filter(
                self._similarity.suffices(
                    "least(rest, probe.rest)", "size + probe.size"
                )
            )
            .selectExpr(
                "least(set_id, probe.set_id) AS left_id",
                "greatest(set_id, probe.set_id) AS right_id",
                "size + probe.size AS both_sizes",
            )
            .distinct()
        )

    def _members(self) -> DataFrame:
        digests = self._scratch.pin(self._sets(self._texts).select("doc_id", "digest"))
        by_id = digests.groupBy("doc_id").agg(
            *exprs("max(digest) AS digest", "count(*) AS n_rows")
        )
        grouped = with_group_aggregates(
            by_id, "digest", spread_by="doc_id", first=(F.min, "doc_id")
        )
        return grouped.selectExpr(
            "doc_id",
            "digest.size AS n_shingles",
            "n_rows",
            "digest",
            "IF(digest.size = 0, doc_id, first) AS set_id",
        )

    def _mostly_shared_sets(self) -> DataFrame:
        """Return the representatives that share enough shingles with others to reach the threshold."""
        shingle_words = self._similarity.shingle_words

        def extract_shingles(batch: pa.RecordBatch) -> Occurrences:
            hashes, offsets = _build_shingle_sets(batch["text"], shingle_words)
            return hashes, {
                "doc_id": np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))
            }

        representatives = self.members.filter("doc_id = set_id")
        duplicate_ids = self._scratch.pin(
            self.members.filter("doc_id != set_id").select("doc_id")
        )
        shared_shingles = find_repeated_occurrences(
            exclude_duplicates(self._texts, duplicate_ids, self._scratch),
            extract_shingles,
            pa.schema({"doc_id": pa.int64()}),
            expected=representatives.agg(F.sum("n_shingles")).first()[0] or 0,
        )
        return (
            representatives.join(shared_shingles.groupBy("doc_id").count(), "doc_id")
            .filter(f"100 * count >= {self._similarity.percent} * n_shingles")
            .select("doc_id", "digest")
        )

    def _segments(self, candidates: DataFrame) -> DataFrame:
        candidate_ids = candidates.select("doc_id")
        texts = join_sparse(
            self._texts, candidate_ids, "doc_id", "left_semi", self._scratch
        )
        in_fragment_sql = f"shiftrightunsigned(each, {64 - FRAGMENT_BITS}) = fragment"
        return (
            self._sets(texts)
            .join(candidates, ["doc_id", "digest"], "left_semi")
            .dropDuplicates(["doc_id", "digest"])
            .withColumn("fragment", explode(_fragment_ids()))
            .selectExpr(
                "doc_id AS set_id",
                "digest.size",
                "fragment",
                f"filter(shingles, each -> {in_fragment_sql}) AS shingles",
            )
        )

    def _prefixes(self) -> DataFrame:
        postings = self.segments.select(
            "set_id", "size", explode("shingles").alias("shingle")
        )
        shared_shingles = (
            postings.groupBy("shingle")
            .agg(count("*").alias("holders"))
            .filter("holders > 1")
        )
        most_frequent_first = Window.partitionBy("set_id").orderBy(
            desc("holders"), "shingle"
        )
        return (
            join_aggregate(postings, shared_shingles, ["shingle"], "inner")
            .withColumn("rest", row_number().over(most_frequent_first))
            .filter(f"100L * rest >= {self._similarity.percent} * size")
            .withColumn("tiles", ceil(col("holders") / _HOLDERS_PER_TILE))
            .drop("holders")
        )

    def _sets(self, texts: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with its ``shingles`` and their ``digest`` (size and 128-bit hash)."""
        shingle_words = self._similarity.shingle_words

        def compute_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, "text", _BYTES_PER_BATCH):
                hashes, offsets = _build_shingle_sets(batch["text"], shingle_words)
                shingle_arrays = pa.ListArray.from_arrays(
                    offsets, hashes.view(np.int64)
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "shingles": shingle_arrays}
                )

        digest_sql = (
            "struct(bigint(size(shingles)) AS size, xxhash64(shingles) AS high,"
            " xxhash64('low', shingles) AS low) AS digest"
        )
        shingle_sets = texts.mapInArrow(
            compute_shingles, "doc_id bigint, shingles array<bigint>"
        )
        return shingle_sets.selectExpr("*", digest_sql)


def _build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' sorted shingle sets as one concatenated array, along with their offsets."""
    shingle_sets = list(
        TokenizedWords.of(texts.to_pylist()).shingle_sets(shingle_words)
    )
    return np.concatenate(shingle_sets), sizes_to_offsets(
        [len(shingles) for shingles in shingle_sets]
    )


def _fragment_ids() -> Column:
    return lit(list(range(2**FRAGMENT_BITS)))


def _to_child_parent_edges(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("right_id AS child", "left_id AS parent")
