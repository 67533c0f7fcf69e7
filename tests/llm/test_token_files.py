import os
from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rowferry.llm import stream_vbyte, tokenizing
from rowferry.llm.token_files import read_token_files, write_token_files
from rowferry.llm.tokenizing import Vocabulary
from tests.llm.corpus import documents, text

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [*" \t\n\v\x1c\u00a0\u0301\u0338Σİ'sA1.,<=日😀", "'ll", "word"]
EDGE_CASE_FRAGMENTS += ["<|endoftext|>", "<|ENDOFTEXT|>", "J\u030c"]


def get_tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@given(st.lists(st.integers(0, 4).flatmap(lambda size: st.integers(0, 256**size - 1))))
def test_stream_vbyte_round_trips_with_minimal_size(values):
    encoded = stream_vbyte.encode(np.array(values, np.uint32))
    assert stream_vbyte.decode(encoded, len(values)).tolist() == values
    data_bytes = (
        sum(max((value.bit_length() + 7) // 8, 1) for value in values)
        + -len(values) % 4
    )
    assert len(encoded) == (len(values) + 3) // 4 + data_bytes


def test_control_bytes_precede_data_bytes():
    encoded = stream_vbyte.encode(np.array([1, 0x0302, 0x060504, 0x0A090807]))
    assert encoded == bytes([0b11_10_01_00, *range(1, 11)])
    with pytest.raises(ValueError, match="do not hold"):
        stream_vbyte.decode(encoded[:-1], 4)


def test_per_word_encoding_matches_reference_tokenizer(monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHED_WORDS", 100)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_BPE))
    encoder = Vocabulary.from_file(get_tokenizer_path(WORD_BPE), by_word=True).encoder()

    @settings(deadline=None, max_examples=500)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
            min_size=1,
        )
    )
    def assert_token_ids_match(texts):
        token_ids, offsets = encoder(pa.array(["", *texts])[1:])
        assert [
            token_ids[start:stop].tolist() for start, stop in pairwise(offsets)
        ] == [
            tokenizer.encode(doc_text, add_special_tokens=False).ids
            for doc_text in texts
        ]

    assert_token_ids_match()


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="word by word"):
        Vocabulary.from_file(get_tokenizer_path(BYTE_BPE), by_word=True)


@pytest.mark.parametrize(("name", "end_id"), [(WORD_BPE, 1), (BYTE_BPE, 70_000)])
def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path, name, end_id):
    rows = [
        (None, "no id"),
        (-5, "".join(EDGE_CASE_FRAGMENTS)),
        (1, None),
        (2, ""),
        *[(3, "Twice.")] * 2,
    ]
    rows += [
        (4, text(4, 60_000)),
        *((doc_id, text(doc_id, 30)) for doc_id in range(10, 300)),
    ]
    vocabulary = Vocabulary.from_file(
        get_tokenizer_path(name), by_word=name == WORD_BPE
    )
    write_token_files(
        documents(spark, rows[::-1]), tmp_path / "a b", vocabulary, end_id=end_id
    )

    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    expected_ids = [
        [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, end_id]
        for row in rows
    ]
    stored_rows = read_token_files(spark, tmp_path / "a b").orderBy("start").collect()
    assert [row.doc_id for row in stored_rows] == [doc_id for doc_id, _ in rows]
    assert [
        np.frombuffer(row.tokens, "<u4").tolist() for row in stored_rows
    ] == expected_ids
    assert [row.start + row.n_tokens for row in stored_rows] == list(
        accumulate(map(len, expected_ids))
    )

    token_counts = Counter(token for doc_tokens in expected_ids for token in doc_tokens)
    ranking = np.fromfile(tmp_path / "a b/ranking.bin", "<u4").tolist()
    assert ranking == sorted(
        range(len(ranking)), key=lambda token: -token_counts[token]
    )
    assert len(list((tmp_path / "a b").glob("*.tokens"))) > 1


def test_handles_empty_input(spark, tmp_path):
    vocabulary = Vocabulary.from_file(get_tokenizer_path(WORD_BPE))
    write_token_files(documents(spark, []), tmp_path / "none", vocabulary, end_id=1)
    assert read_token_files(spark, tmp_path / "none").count() == 0
