"""Tests for packed shuffles and the duplicate prefilter built on them."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rowferry.llm.support import shuffles
from rowferry.llm.support.arrays import mix64
from rowferry.llm.support.bloom import join_sparse
from rowferry.llm.support.shuffles import DESTINATION_COLUMN, route_packets
from rowferry.llm.support.sieve import find_repeated_occurrences
from rowferry.llm.support.words import TokenizedWords
from rowferry.runtime.scratch import ScratchDir
from tests.llm.corpus import generate_words
from tests.support import to_multiset, create_df


def test_multi_hop_routing_merges_packets_and_delivers_every_record(spark, monkeypatch):
    num_records, num_destinations = 40_000, 1000

    def to_records(batches):
        for batch in batches:
            values = batch["id"].to_numpy()
            yield {DESTINATION_COLUMN: values % num_destinations, "values": values}

    def route_and_count_packets(fan_out_bits):
        monkeypatch.setattr(shuffles, "FAN_OUT_BITS", fan_out_bits)
        df = spark.range(num_records, numPartitions=16)
        packets = route_packets(
            df, to_records, {"values": np.int32}, num_destinations
        ).collect()
        received = [
            (value, dest)
            for dest, packed in packets
            for value in np.frombuffer(packed, np.int32)
        ]
        assert sorted(received) == [
            (value, value % num_destinations) for value in range(num_records)
        ]
        return len(packets)

    assert route_and_count_packets(10) == 16 * num_destinations
    assert route_and_count_packets(5) == num_destinations
    assert route_and_count_packets(4) <= 2 * num_destinations


@pytest.mark.parametrize(
    "fan_out_bits", [shuffles.FAN_OUT_BITS, 3], ids=["direct", "relayed"]
)
def test_finds_all_occurrences_of_repeated_words(spark, monkeypatch, fan_out_bits):
    monkeypatch.setattr(shuffles, "FAN_OUT_BITS", fan_out_bits)
    docs = [[], *(generate_words(seed, 200) + ["hot"] * 100 for seed in range(30))]

    def hash_words(batch):
        tokenized = TokenizedWords.of(batch["text"].to_pylist())
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(tokenized.bounds))
        return mix64(tokenized.hashes), {"doc_id": doc_ids}

    texts_df = create_df(
        spark, "doc_id bigint, text string", list(enumerate(map(" ".join, docs)))
    )
    encoded_df = texts_df.selectExpr("doc_id", "binary(text) AS text").repartition(3)
    repeated_df = find_repeated_occurrences(
        encoded_df, hash_words, pa.schema({"doc_id": pa.int64()}), expected=9000
    )

    word_counts = Counter(word for doc in docs for word in doc)
    assert to_multiset(repeated_df) == to_multiset(
        [
            (doc_id,)
            for doc_id, doc in enumerate(docs)
            for word in doc
            if word_counts[word] > 1
        ]
    )


def test_sparse_join_sorts_within_partitions_when_order_is_given(spark, as_if_huge):
    df = spark.range(600, numPartitions=6).selectExpr(
        "id % 50 AS k", "xxhash64(id) AS v"
    )
    lookup_df = spark.range(20).toDF("k")
    scratch = ScratchDir.lasting(spark)
    joined_df = join_sparse(df, lookup_df, "k", "left_semi", scratch, order=("k", "v"))
    rows = joined_df.selectExpr("spark_partition_id()", "k", "v").collect()
    assert len(rows) == 240 and rows == sorted(rows)
