import math
import random
import re
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from quitanda.llm import jobs
from quitanda.llm.arrays import mix64
from quitanda.llm.decontamination import flag_contaminated
from quitanda.llm.tiling import find_greedy_tiles
from tests.llm.corpus import (
    make_documents_df,
    make_df,
    make_edge_case_rows,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.tables import rows


def make_benchmark_df(spark, items):
    return make_df(spark, items, item_id=pa.int64(), text=pa.string())


def brute_force_tiling(pattern: list, text: list, min_match: int) -> list[tuple]:
    pattern, text, tiles = (
        [str(token) for token in pattern],
        [str(token) for token in text],
        [],
    )
    while True:
        start_pairs = (
            (i, j)
            for i in range(len(pattern))
            for j in range(len(text))
            if pattern[i] == text[j]
        )
        matches = (
            (i, j, len(commonprefix([pattern[i:], text[j:]]))) for i, j in start_pairs
        )
        pattern_start, text_start, length = max(
            matches, key=lambda match: match[2], default=(0, 0, 0)
        )
        if length < min_match:
            return tiles
        tiles.append((pattern_start, text_start, length))
        (
            pattern[pattern_start : pattern_start + length],
            text[text_start : text_start + length],
        ) = ["used here"] * length, ["used there"] * length


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(st.integers(1, 3), max_size=25),
    st.lists(st.integers(1, 3), max_size=30),
    st.integers(1, 4),
)
def test_greedy_tiling_matches_brute_force(pattern, text, min_match):
    token_hashes = (mix64(np.array(tokens, np.uint64)) for tokens in (pattern, text))
    assert find_greedy_tiles(*token_hashes, min_match) == brute_force_tiling(
        pattern, text, min_match
    )


def test_flags_reordered_and_edited_leaks_but_not_fragments(spark):
    rng = random.Random(1)
    words = random_text(rng, 40).split()
    sentences = [" ".join(words[i : i + 8]) for i in range(0, 40, 8)]
    injected_texts = {
        1: " ".join(words),
        2: "!\n“".join(reversed(sentences)).upper(),
        3: " ".join("changed" if i % 10 == 9 else word for i, word in enumerate(words)),
        4: f" {random_text(rng, 300)} ".join(sentences),
        5: " ".join([sentences[0]] * 10),
        6: " ".join(rng.sample(words, 40)),
    }
    docs_df = make_documents_df(
        spark,
        [
            (doc_id, f"{random_text(rng, 50)} {text} {random_text(rng, 50)}")
            for doc_id, text in injected_texts.items()
        ],
    )
    result_df = flag_contaminated(
        docs_df,
        make_benchmark_df(
            spark, [(7, ". ".join(sentences)), (8, random_text(rng, 30))]
        ),
    )
    assert rows(
        result_df, "doc_id", "contaminated", "item_id", "coverage", "n_tiles"
    ) == [
        (1, True, 7, 1.0, 1),
        (2, True, 7, 1.0, 5),
        (3, True, 7, 0.9, 4),
        (4, True, 7, 1.0, 5),
        (5, False, None, 0.0, 0),
        (6, False, None, 0.0, 0),
    ]


def test_detects_all_leaks_with_high_frequency_seed_ngrams(spark):
    rng = random.Random(2)
    items = [rng.choices("abcd", k=rng.randint(4, 26)) for _ in range(20)]
    texts = [rng.choices("abcd", k=rng.randint(0, 70)) for _ in range(80)]

    def is_leak(item, text):
        covered_tokens = sum(length for *_, length in brute_force_tiling(item, text, 4))
        return covered_tokens >= max(math.ceil(len(item) / 2), min(10, len(item)))

    expected = [
        (doc_id, sum(is_leak(item, text) for item in items))
        for doc_id, text in enumerate(texts)
    ]
    docs_df = make_documents_df(spark, enumerate(map(" ".join, texts)))
    benchmark_df = make_benchmark_df(spark, enumerate(map(" ".join, items)))
    assert (
        rows(flag_contaminated(docs_df, benchmark_df), "doc_id", "n_items") == expected
    )
    assert 0 < sum(count > 0 for _, count in expected) < 80


def test_handles_edge_case_rows_and_empty_tables(spark):
    texts = dict(make_edge_case_rows())
    docs_df = with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    long_text_suffix = " ".join(texts[9004].split()[-15:])
    edge_case_items = [
        (1, None),
        (2, ""),
        (3, "x"),
        (5, texts[9005]),
        (4, texts[9005]),
        (None, long_text_suffix),
        (6, texts[None]),
    ]
    result_df = flag_contaminated(
        docs_df, with_conflicting_columns(make_benchmark_df(spark, edge_case_items))
    )
    clean_rows = [(doc_id, 0, None) for doc_id in (9001, 9002, 9003)]
    expected = [(None, 1, 6), *clean_rows, (9004, 1, None), (9005, 1, 4), (9005, 1, 4)]
    assert rows(result_df, "doc_id", "n_items", "item_id") == expected
    assert (
        rows(flag_contaminated(docs_df, make_benchmark_df(spark, [])), "contaminated")
        == [(False,)] * 7
    )
    assert (
        flag_contaminated(
            make_documents_df(spark, []), make_benchmark_df(spark, edge_case_items)
        ).count()
        == 0
    )


def test_job_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    def normalize_text(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize_text(text)
        for (text,) in read_table_rows(sample_dir, "benchmark", "text")
    ]
    texts = [
        (doc_id, normalize_text(text))
        for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text")
    ]
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in sorted(texts)
    ]
    assert (
        rows(jobs.benchmark_contamination(spark, sample_dir), "doc_id", "contaminated")
        == expected
    )
