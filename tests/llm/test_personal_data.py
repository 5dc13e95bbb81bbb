"""Tests for PII detection. All addresses, numbers and account names are synthetic."""

import random
import re
from hashlib import sha256

import pytest

from quitanda.llm import jobs
from quitanda.llm.personal_data import BootstrapSettings, find_personal_data
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    random_text,
    find_python_operators,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.tables import rows


def passes_luhn(digits: list[str]) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


PII_PATTERNS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value, digits: 12 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value, digits: 9 <= len(digits) <= 15,
    ),
}


def find_pattern_spans(text: str) -> list[tuple]:
    matches = [
        (kind, match)
        for kind, (pattern, _) in PII_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    spans = [
        (kind, *match.span())
        for kind, match in matches
        if PII_PATTERNS[kind][1](match[0], re.findall("[0-9]", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


def get_detected_identifiers(result_df) -> set[str]:
    return {
        row.text[s.start : s.end]
        for row in result_df.collect()
        for s in row.spans
        if s.kind == "identifier"
    }


def test_builtin_patterns_match_reference_regexes(spark, stored_python_steps):
    rng = random.Random(1)
    fragments = [*"x@.- +%_🙂é\n10", "a@b.example", "256", "10.0.0.1", "(12)"]
    fragments += [
        "4111 1111 1111 1111",
        "+1 (202) 555-0143",
        "000000000000",
        "1.2.3.000000000004",
        "9" * 11,
    ]
    docs = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(1, 14))))
        for doc_id in range(3_000)
    ]
    result_df = find_personal_data(make_documents_df(spark, docs))
    actual = {
        row.doc_id: [span[:3] for span in row.spans if span.kind != "identifier"]
        for row in result_df.collect()
    }
    assert actual == {doc_id: find_pattern_spans(text) for doc_id, text in docs}
    assert stored_python_steps + find_python_operators(result_df) == []


@pytest.mark.parametrize(
    "settings, second_round",
    [
        (BootstrapSettings(max_broadcast_phrases=0), {"ZX-9000"}),
        (BootstrapSettings(1), set()),
    ],
)
def test_bootstrapping_discovers_new_identifiers_each_round(
    spark, settings, second_round
):
    rng = random.Random(2)
    handles = [f"@user_{number}" for number in range(8)]
    sentences = [
        *(f"Reach me at person{number}@mail.example" for number in range(10)),
        *(f"reach me at {handle}." for handle in handles),
        # This context never precedes a seed, so it can only be learned from the discovered handles.
        *(f"signed up as: {name}" for name in [*handles, "ZX-9000"]),
        # Low-precision context: it precedes ordinary words more often than seeds.
        *(
            f"see the {value}"
            for value in [
                "10.0.0.1",
                "10.0.0.2",
                "10.0.0.3",
                "MODEL-77",
                *random_text(rng, 30).split(),
            ]
        ),
        *(f"order number {number}" for number in range(70_000, 70_020)),
    ]
    docs_df = make_documents_df(
        spark,
        [
            (i, f"{random_text(rng, 9)} {text} {random_text(rng, 9)}")
            for i, text in enumerate(sentences)
        ],
    )
    assert get_detected_identifiers(find_personal_data(docs_df, settings)) == {
        *handles,
        *second_round,
    }


def test_identifiers_allow_any_non_delimiter_character(spark):
    # Synthetic addresses and handles.
    handles = ["ab1$cd2", "50%off_x", "r&d_team", "~user42", "用户名_123"]
    seeds = [f"person{number}@mail.example" for number in range(10)]
    texts = [
        f"reach me at {value}."
        for value in [*seeds, *handles, "“user_1”", "`user_2`", "user_3。"]
    ]
    result_df = find_personal_data(make_documents_df(spark, enumerate(texts)))
    assert get_detected_identifiers(result_df) == {
        *handles,
        "user_1",
        "user_2",
        "user_3",
    }


def test_bootstraps_identifiers_from_a_few_known_values(spark):
    accounts = [f"AC{number}" for number in range(7_000, 7_012)]
    docs_df = make_documents_df(
        spark, enumerate(f"paid from account {account} today" for account in accounts)
    )
    known_df = spark.createDataFrame(
        [(account,) for account in accounts[:5]], "value STRING"
    )
    assert get_detected_identifiers(find_personal_data(docs_df, known=known_df)) == set(
        accounts
    )


def test_does_not_learn_pattern_from_one_repeated_seed(spark):
    docs = enumerate(
        ["write to same@mail.example"] * 50 + ["write to BOX-1234", "write to BOX-5678"]
    )
    assert (
        get_detected_identifiers(find_personal_data(make_documents_df(spark, docs)))
        == set()
    )


def test_duplicate_texts_and_rows_do_not_change_confidence(spark):
    # Synthetic addresses and handles.
    handles = [f"@user_{number}" for number in range(8)]
    values = [
        *(f"person{number}@mail.example" for number in range(10)),
        *handles,
        "home",
    ]
    docs = list(enumerate(f"reach me at {value}" for value in values))
    duplicates = (
        [(doc_id, "reach me at home") for doc_id in range(100, 120)]
        + [docs[0]] * 20
        + [(200, docs[1][1])]
    )
    baseline_df, with_duplicates_df = (
        find_personal_data(make_documents_df(spark, input_rows))
        for input_rows in (docs, docs + duplicates)
    )
    assert get_detected_identifiers(with_duplicates_df) == set(handles)
    assert rows(
        with_duplicates_df.filter("doc_id < 100").distinct(), "doc_id", "spans"
    ) == rows(baseline_df, "doc_id", "spans")


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = (
        "7" * 200_000 + " x " + "1-" * 100_000 + " " + "a." * 100_000 + " b@c.example"
    )
    duplicate_row = (9007, "🙂 10.1.2.3")
    result_df = find_personal_data(
        with_conflicting_columns(
            make_documents_df(
                spark,
                [
                    *make_edge_case_rows(),
                    (9006, long_text),
                    duplicate_row,
                    duplicate_row,
                ],
            )
        )
    )
    actual = rows(
        result_df.selectExpr("doc_id", "transform(spans, s -> array(s.start, s.end))")
    )
    assert actual[:7] == [
        (doc_id, []) for doc_id in (None, 9001, 9002, 9003, 9004, 9005, 9005)
    ]
    assert actual[7:] == [
        (9006, [[len(long_text) - 11, len(long_text)]]),
        (9007, [[2, 10]]),
        (9007, [[2, 10]]),
    ]
    assert find_personal_data(make_documents_df(spark, [])).count() == 0


def test_job_counts_and_hashes_builtin_pattern_spans(spark, sample_dir):
    texts = dict(read_table_rows(sample_dir, "documents", "doc_id", "text"))
    result_rows = jobs.personal_data_spans(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in result_rows) == sorted(texts)
    for row in result_rows:
        spans = find_pattern_spans(texts[row.doc_id])
        serialised_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in PII_PATTERNS
        ]
        assert (
            row.base_sha256 == sha256(",".join(serialised_spans).encode()).hexdigest()
        )
        assert set(serialised_spans) <= set(row.spans.split(","))
