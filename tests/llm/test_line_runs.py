import random
from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
import pytest

from quitanda.llm import jobs
from quitanda.llm.line_runs import DEFAULTS, RunSettings, delete_repeated_runs
from quitanda.llm.suffix_array import build_suffix_array
from quitanda.llm.workspace import Workspace
from tests.llm.corpus import (
    make_documents_df,
    make_df,
    make_edge_case_rows,
    random_text,
    find_python_operators,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.tables import rows


def iter_line_runs(
    text: str, settings: RunSettings
) -> Iterator[tuple[int, range, bool]]:
    """Yield each run's hash, its line range, and whether it meets a size threshold or spans the whole text."""
    non_blank_lines = [
        (line_idx, line.strip(" \t\r"))
        for line_idx, line in enumerate(text.split("\n"))
        if line.strip(" \t\r")
    ]
    for start in range(len(non_blank_lines)):
        run_hash, num_chars = None, 0
        for num_lines, (line_idx, line) in enumerate(non_blank_lines[start:], 1):
            run_hash = hash((run_hash, line))
            num_chars = num_chars + len(line)
            is_large = (
                num_lines >= settings.min_lines
                or num_chars >= settings.min_chars
                or num_lines == len(non_blank_lines)
            )
            yield run_hash, range(non_blank_lines[start][0], line_idx + 1), is_large


def reference_deduplicate_runs(
    docs: list[tuple[int, str]], settings: RunSettings
) -> list[tuple[int, str]]:
    """Deduplicate large or frequent line runs by brute force, keeping the first occurrence."""
    occurrences = Counter(
        run_hash for _, text in docs for run_hash, *_ in iter_line_runs(text, settings)
    )
    seen, cleaned = set(), []
    for doc_id, text in sorted(docs):
        deleted_lines = set()
        for run_hash, line_range, is_large in iter_line_runs(text, settings):
            if run_hash in seen and (
                is_large or occurrences[run_hash] >= settings.min_occurrences
            ):
                deleted_lines.update(line_range)
            seen.add(run_hash)
        cleaned.append(
            (
                doc_id,
                "\n".join(
                    line
                    for line_idx, line in enumerate(text.split("\n"))
                    if line_idx not in deleted_lines
                ),
            )
        )
    return cleaned


def test_suffix_array_is_sorted_with_exact_lcp_values(spark):
    rng = random.Random(1)
    sequences = [
        rng.choices([0, 1], [5, 1], k=rng.randint(1, 45)) for _ in range(30)
    ] + [[0] * 37, [0] * 37, [2]]
    suffixes = {
        100 * i + offset: sequence[offset:]
        for i, sequence in enumerate(sequences)
        for offset in range(len(sequence))
    }
    symbol_rows = [
        (position, suffix[0], len(sequences[position // 100]), len(suffix))
        for position, suffix in suffixes.items()
    ]
    symbols_df = make_df(
        spark,
        symbol_rows,
        **dict.fromkeys(["position", "symbol", "length", "remaining"], pa.int64()),
    )
    with Workspace(spark) as workspace:
        actual = rows(
            build_suffix_array(symbols_df, workspace), "index", "position", "lcp"
        )
    sorted_suffixes = sorted(suffixes.values())
    assert [suffixes[position] for _, position, _ in actual] == sorted_suffixes
    assert [lcp for *_, lcp in actual] == [
        len(commonprefix(pair)) for pair in zip([[], *sorted_suffixes], sorted_suffixes)
    ]


@pytest.mark.parametrize(
    "settings",
    [
        DEFAULTS,
        RunSettings(min_lines=5, min_chars=12),
        RunSettings(min_occurrences=1_000),
        RunSettings(5, 12, 1_000),
    ],
)
def test_deduplication_matches_brute_force(
    spark, configure, stored_python_steps, settings
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    rng = random.Random(settings.min_lines)
    line_pool = [
        "a",
        "b",
        " b\r",
        "cc",
        "",
        "  ",
        *(random_text(rng, num_words) for num_words in (1, 1, 2, 2, 3, 8)),
    ]
    doc_lines = [
        [
            rng.choice(line_pool) if rng.random() < 0.9 else random_text(rng, 5)
            for _ in range(14)
        ]
        for _ in range(60)
    ]
    docs = [
        (doc_id, "\n".join(lines))
        for doc_id, lines in zip(
            rng.sample(range(-50, 50), 63), doc_lines + doc_lines[:3]
        )
    ]
    result_df = delete_repeated_runs(make_documents_df(spark, docs), settings)
    assert rows(result_df, "doc_id", "text") == reference_deduplicate_runs(
        docs, settings
    )
    assert stored_python_steps + find_python_operators(result_df) == []


def test_reports_deleted_runs_and_reduces_periodic_text_to_one_period(spark):
    docs = [
        (1, "a\nb\nc\nd\nmine"),
        (2, "yours\na\nb\n\nc\nd\nend\na\nb"),
        (3, "x\ny\n" * 6),
        (4, "alone"),
    ]
    actual = rows(
        delete_repeated_runs(make_documents_df(spark, docs)),
        "doc_id",
        "text",
        "deleted_runs",
        "longest_shared_run",
    )
    assert actual == [
        (1, "a\nb\nc\nd\nmine", [], 4),
        (2, "yours\nend\na\nb", [{"first_line": 2, "last_line": 6}], 4),
        (3, "x\ny\n", [{"first_line": 3, "last_line": 12}], 10),
        (4, "alone", [], 0),
    ]


def test_deduplicates_short_run_if_frequent_or_whole_document(spark):
    notices = [(doc_id, f"own {doc_id}\nAll rights reserved.") for doc_id in range(10)]
    answers = [(doc_id, f"own {doc_id}\nYes.") for doc_id in range(10, 19)]
    result_df = delete_repeated_runs(
        make_documents_df(spark, [*notices, *answers, (20, "Hello."), (21, "Hello.")])
    )
    cleaned = [(doc_id, f"own {doc_id}") for doc_id in range(1, 10)]
    assert rows(result_df, "doc_id", "text") == [
        notices[0],
        *cleaned,
        *answers,
        (20, "Hello."),
        (21, ""),
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    null_id_text = make_edge_case_rows()[-1][1]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*make_edge_case_rows(), (9006, null_id_text)])
    )
    result_df = delete_repeated_runs(docs_df)
    assert result_df.columns == [*docs_df.columns, "deleted_runs", "longest_shared_run"]
    expected = [(None, ""), *make_edge_case_rows()[:-1], (9006, null_id_text)]
    assert rows(result_df, "doc_id", "text", "runs") == [
        (*row, "mine") for row in expected
    ]
    assert delete_repeated_runs(make_documents_df(spark, [])).count() == 0


def test_job_matches_brute_force(spark, sample_dir):
    expected = reference_deduplicate_runs(
        read_table_rows(sample_dir, "documents", "doc_id", "text"), DEFAULTS
    )
    assert (
        rows(jobs.repeated_line_removal(spark, sample_dir), "doc_id", "text")
        == expected
    )
