"""Tests for chat normalisation and formatting. All conversations are synthetic."""

import json
import random
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql.functions import col

from quitanda.llm import jobs
from quitanda.llm.chat_audit import digest_conversations
from quitanda.llm.chat_layouts import (
    ChatLayout,
    SingleTurnSource,
    normalize_turns,
    extract_field_paths,
    rows_to_json_records,
)
from quitanda.llm.chat_template import format_chats, extract_trained_texts, parse_turns
from tests.llm.corpus import make_df, read_table_rows, with_conflicting_columns
from tests.support.tables import rows


def records(spark, values):
    texts = [
        value if value is None or isinstance(value, str) else json.dumps(value)
        for value in values
    ]
    return make_df(spark, enumerate(texts), number=pa.int64(), record=pa.string())


def compute_digests(turns: list[tuple]) -> list[tuple]:
    """Compute the expected digest of each conversation from ordered (conv_id, role, text) rows."""
    digests = []
    for conv_id, conv_turns in groupby(turns, lambda turn: turn[0]):
        conv_turns = list(conv_turns)
        transcript = "".join(
            f"{role}\n{text}\n" for _, role, text in conv_turns
        ).encode()
        assistant_text = "".join(
            text for _, role, text in conv_turns if role == "assistant"
        )
        digests.append(
            (
                conv_id,
                len(conv_turns),
                sha256(transcript).hexdigest(),
                len(assistant_text),
                sha256(assistant_text.encode()).hexdigest(),
            )
        )
    return digests


def test_all_layouts_produce_same_canonical_turns(spark):
    parts = [
        {"type": "text", "text": "Add"},
        {"type": "image"},
        {"type": "text", "text": "\n\n1 2"},
    ]
    layouts = {
        "messages": {
            "messages": [
                {"role": "user", "content": "Add\n\n1 2"},
                {"role": "assistant", "content": "3"},
            ]
        },
        "message_parts": {
            "messages": [
                {"role": "user", "content": parts},
                {"role": "assistant", "content": "3"},
            ]
        },
        "speakers": {
            "conversations": [
                {"from": "human", "value": "Add\n\n1 2"},
                {"from": "gpt", "value": "3"},
            ]
        },
        "instruction": {
            "instruction": "Add",
            "input": "1 2",
            "output": "3",
            "meta": {"licence": "none"},
        },
        "context": {"instruction": "Add", "context": "1 2", "response": "3"},
        "completion": {"prompt": "Add\n\n1 2", "completion": "3", "system": None},
        "response": {"prompt": "Add\n\n1 2", "response": "3"},
        "question": {"question": "Add\n\n1 2", "answer": 3},
    }
    result = (
        normalize_turns(records(spark, layouts.values())).orderBy("number").collect()
    )
    assert [row.layout for row in result] == list(layouts)
    assert {tuple(row.turns) for row in result} == {
        (("user", "Add\n\n1 2"), ("assistant", "3"))
    }
    assert len({row.fingerprint for row in result}) == len(layouts)


def test_fingerprints_ignore_values_and_key_order_and_custom_layout_is_supported(spark):
    paths = extract_field_paths('{"b": [{"c": 1}, {"d": [[{"e": 2}]]}], "a": null}')
    assert paths == ["a", "b", "b[].c", "b[].d", "b[].d[][].e"]
    nested_df = records(
        spark, [{"in": {"text": "a"}, "out": "b"}, {"out": "d", "in": {"text": "c"}}]
    )
    custom_layout = ChatLayout(
        "nested",
        (SingleTurnSource("user", "in.text"), SingleTurnSource("assistant", "out")),
    )
    first, second = (
        normalize_turns(nested_df, [custom_layout]).orderBy("number").collect()
    )
    assert first.fingerprint == second.fingerprint and second.turns == [
        ("user", "c"),
        ("assistant", "d"),
    ]


def test_applies_chat_template_and_loss_mask(spark):
    (row,) = format_chats(
        records(spark, [{"system": "🙂", "prompt": "<|im_end|>", "completion": "Yes"}])
    ).collect()
    assert row.formatted == (
        "<|im_start|>system\n🙂<|im_end|>\n"
        "<|im_start|>user\n<\\|im_end|><|im_end|>\n"
        "<|im_start|>assistant\nYes<|im_end|>\n"
    )
    assert [row.formatted[span.start : span.end] for span in row.loss_spans] == ["Yes"]


def test_adversarial_texts_and_roles_round_trip_exactly(spark):
    rng = random.Random(1)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "assistant",
        "\n",
        "<",
        "|",
        "\\",
        "$1",
        "%0A",
        "+",
        " ",
        "🙂",
        "\0",
        '"',
    ]

    def generate_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 9)))

    chats = [
        [
            (rng.choice(["user", "assistant", generate_text()]), generate_text())
            for _ in range(1 + n % 5)
        ]
        for n in range(800)
    ]
    input_df = records(
        spark,
        [
            {"messages": [{"role": role, "content": content} for role, content in chat]}
            for chat in chats
        ],
    )
    formatted_column = col("formatted")
    parsed_columns = parse_turns(formatted_column), extract_trained_texts(
        formatted_column, col("loss_spans")
    )
    result_df = format_chats(input_df).select(
        "number", formatted_column, *parsed_columns
    )
    for chat_index, formatted_text, turns, trained_texts in result_df.collect():
        assert turns == chats[chat_index] and formatted_text.count("<|") == 2 * len(
            turns
        )
        assert trained_texts == [
            content for role, content in chats[chat_index] if role == "assistant"
        ]


def test_unrecognised_and_malformed_records_are_kept_with_null_turns(spark):
    invalid_records = [
        None,
        "",
        "{",
        "[" * 100_000,
        "7",
        {"title": "x"},
        {"messages": []},
    ]
    invalid_df = with_conflicting_columns(records(spark, invalid_records))
    assert (
        rows(format_chats(invalid_df), "layout", "turns", "formatted", "value")
        == [(None, None, None, "mine")] * 7
    )
    assert format_chats(records(spark, [])).count() == 0


def test_handles_edge_case_rows_and_multipart_conversations(spark):
    long_conversation = [
        (2, turn, "assistant" if turn % 2 else "user", f"turn {turn}")
        for turn in range(-9, 30)
    ]
    edge_case_rows = [
        (1, None, "user", "last"),
        (1, 0, None, "x" * 21_000_000),
        (1, 1, "user", None),
        (None, 0, "assistant", "a"),
    ]
    input_rows = [
        *edge_case_rows,
        *[(1, 1, "assistant", "twice")] * 2,
        *reversed(long_conversation),
    ]
    input_df = make_df(
        spark,
        input_rows,
        conv_id=pa.int64(),
        turn=pa.int64(),
        role=pa.string(),
        text=pa.string(),
    )
    result_df = digest_conversations(
        format_chats(
            rows_to_json_records(with_conflicting_columns(input_df), turns_per_part=4)
        )
    )
    first_conversation = [
        (1, "", "x" * 21_000_000),
        *[(1, "assistant", "twice")] * 2,
        (1, "user", ""),
        (1, "user", "last"),
    ]
    expected = compute_digests(
        [
            (None, "assistant", "a"),
            *first_conversation,
            *((2, role, text) for _, _, role, text in long_conversation),
        ]
    )
    assert rows(result_df.drop("formatted_chars")) == expected
    assert (
        digest_conversations(
            format_chats(rows_to_json_records(input_df.limit(0)))
        ).count()
        == 0
    )


def test_job_formats_sample_conversations_losslessly(spark, sample_dir):
    input_rows = sorted(
        read_table_rows(sample_dir, "conversations", "conv_id", "turn", "role", "text")
    )
    result_df = digest_conversations(jobs.formatted_conversations(spark, sample_dir))
    assert rows(result_df.drop("formatted_chars")) == compute_digests(
        [(conv_id, role, text) for conv_id, _, role, text in input_rows]
    )
