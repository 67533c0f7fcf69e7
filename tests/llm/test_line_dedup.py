import random

from rowferry.llm.line_dedup import dedup_lines, build_keep_bitmaps
from tests.llm.corpus import CLASHING_COLUMNS, ascii_lower, documents
from tests.support import to_multiset


def brute_force_line_dedup(rows):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    first_doc_by_line = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for line in (text or "").split("\n"):
            first_doc_by_line.setdefault(normalize(line), doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            x
            for x in lines
            if doc_id is None
            or len(normalize(x)) < 10
            or first_doc_by_line[normalize(x)] == doc_id
        ]
        yield doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)


def check(spark, rows):
    result_df = dedup_lines(documents(spark, rows))
    actual_df = result_df.select("doc_id", "kept_text", "n_lines", "n_dropped")
    assert to_multiset(actual_df) == to_multiset(list(brute_force_line_dedup(rows)))
    assert set(CLASHING_COLUMNS) < set(result_df.columns)


def test_edge_cases(spark):
    check(
        spark,
        [
            (5, "a shared line\nshort\na shared line\nÉclair with cream\n"),
            (7, "\v A SHARED Line\r\nshort\néclair with cream\nééééééééé\néééééééééé"),
            (9, "a shared line"),
            (-1, "ééééééééé\néééééééééé\n\u00a0a shared line"),
            (11, None),
            (12, ""),
            (13, "given twice over\na shared line"),
            (13, "given twice over\na shared line"),
            (None, "a shared line\nonly without an id"),
            (14, "only without an id"),
        ],
    )


def test_empty_input(spark):
    check(spark, [])


def test_long_documents_with_skewed_line_frequency(spark, as_if_huge):
    rng = random.Random(1)

    def generate_line():
        return (
            "accept cookies"
            if rng.random() < 0.4
            else f"line number {rng.randrange(9000)}"
        )

    line_counts = [
        1,
        63,
        64,
        65,
        128,
        129,
        20_000,
        *(rng.randrange(1, 90) for _ in range(200)),
    ]
    rng.shuffle(line_counts)
    check(
        spark,
        [
            (i, "\n".join(generate_line() for _ in range(count)))
            for i, count in enumerate(line_counts)
        ],
    )


def test_bitmaps_are_run_length_encoded_and_omit_zero_words(spark):
    lines = [f"line number {number}" for number in range(64 * 100)]
    docs_df = documents(spark, [(1, "\n".join(lines[640:1280])), (2, "\n".join(lines))])
    bitmaps = {
        doc_id: list(map(tuple, runs))
        for doc_id, runs in build_keep_bitmaps(docs_df).collect()
    }
    assert bitmaps == {1: [(0, 10, -1)], 2: [(0, 10, -1), (20, 80, -1)]}
