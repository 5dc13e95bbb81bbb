import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support.tables import rows


def write_data_folder(data_dir, docs=(), labels=(), benchmark=()) -> str:
    schemas = {
        "documents": DOCUMENTS_SCHEMA,
        "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
        "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    }
    for (name, schema), table_rows in zip(schemas.items(), (docs, labels, benchmark)):
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in table_rows], schema
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(1)
    vocabulary = random_text(rng, 150).split()

    def generate_text(num_words=120):
        return " ".join(rng.choices(vocabulary, k=num_words))

    clean_docs = {doc_id: generate_text() for doc_id in range(300)}
    benchmark_text = generate_text(30)
    unique_text = generate_text()
    # Synthetic low-quality documents; quality decreases with length.
    low_quality_docs = {
        doc_id: "$$$ ".join(generate_text(doc_id - 380).split())
        for doc_id in range(400, 500)
    }
    overlapping_docs = {
        600: clean_docs[0],
        601: f"{clean_docs[1]}\n{unique_text}",
        602: clean_docs[2] + " more",
        603: f"{generate_text()} {benchmark_text} {generate_text()}",
    }
    docs = [
        (doc_id, text, "en", "web", len(text))
        for doc_id, text in (clean_docs | low_quality_docs | overlapping_docs).items()
    ]
    data_dir = write_data_folder(
        tmp_path,
        docs,
        [(doc_id, int(doc_id not in low_quality_docs)) for doc_id, *_ in docs],
        [(0, benchmark_text)],
    )
    result = rows(
        corpus_pipeline.run(spark, data_dir), "doc_id", "text", "n_chars", "position"
    )
    assert {
        doc_id: text for doc_id, text, *_ in result if doc_id not in low_quality_docs
    } == clean_docs | {601: unique_text}
    assert sum(doc_id in low_quality_docs for doc_id, *_ in result) < 15
    assert all(n_chars == len(text) for _, text, n_chars, _ in result)
    assert sorted(position for *_, position in result) == list(range(len(result)))


def test_mixing_limits_large_source_to_its_weight_until_small_source_is_exhausted(
    spark, tmp_path
):
    docs_df = make_documents_df(
        spark,
        [
            (doc_id, "text", "en", "small" if doc_id < 100 else "large")
            for doc_id in range(500)
        ],
    )
    mixed_df = corpus_pipeline.mix_sources(spark, docs_df, write_data_folder(tmp_path))
    source_sequence = [source for _, source in rows(mixed_df, "position", "source")]
    last_small_index = max(
        i for i, source in enumerate(source_sequence) if source == "small"
    )
    assert Counter(source_sequence[: last_small_index + 1]) == {
        "small": 100,
        "large": pytest.approx(200, abs=8),
    }
    assert Counter(source_sequence) == {"small": 100, "large": 400}


def test_mixing_preserves_proportions_after_tiny_sources_are_exhausted(spark, tmp_path):
    source_sizes = {
        "large": 8_000,
        "small": 2_000,
        **{f"stray{i}": 1 for i in range(300)},
    }
    docs_df = make_documents_df(
        spark,
        [
            (i, "text", "en", source)
            for i, source in enumerate(Counter(source_sizes).elements())
        ],
    )
    mixed_rows = rows(
        corpus_pipeline.mix_sources(spark, docs_df, write_data_folder(tmp_path)),
        "position",
        "source",
    )
    assert Counter(dict(mixed_rows).values()) == source_sizes
    running_counts = Counter()
    for _, source in mixed_rows:
        running_counts[source] += 1
        assert (
            running_counts["small"] == source_sizes["small"]
            or abs(running_counts["large"] - 2 * running_counts["small"]) <= 12
        )


def test_documents_with_shared_or_null_ids_are_dropped_only_if_duplicates(
    spark, tmp_path
):
    rng = random.Random(2)
    a, b, c, d, e = (random_text(rng, 100) for _ in range(5))
    distinct_docs = [(None, a), (None, b), (1, c), (1, d)]
    near_duplicate_pair = [(None, e), (None, f"{e} more")]
    duplicates = [(None, a), (None, f"{c} more"), (2, f"{d} more"), (2, c)]
    docs_df = make_documents_df(spark, distinct_docs + near_duplicate_pair + duplicates)
    deduped_rows = rows(
        corpus_pipeline.drop_near_duplicates(
            spark, docs_df, write_data_folder(tmp_path)
        ),
        "doc_id",
        "text",
    )
    assert Counter(deduped_rows) in [
        Counter([*distinct_docs, doc]) for doc in near_duplicate_pair
    ]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_preserves_edge_case_rows(spark, tmp_path, name, stage):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    data_dir = write_data_folder(tmp_path, labels=[(9001, None)], benchmark=[(1, None)])
    result_df = stage(spark, with_conflicting_columns(docs_df), data_dir)
    assert result_df.columns == docs_df.columns + [
        "target_share",
        "slot",
        "position",
    ] * (name == "source_mixing")
    assert rows(result_df, *docs_df.columns) == rows(
        docs_df.distinct() if name == "near_dedup" else docs_df
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_folder(tmp_path)).count() == 0
