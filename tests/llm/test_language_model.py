import math
import random
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from quitanda.llm import jobs
from quitanda.llm.perplexity import score
from quitanda.llm.pitman_yor import PitmanYorSettings, fit
from quitanda.llm.seating import init_seating, resample_seating, count_tables
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    read_table_rows,
    with_conflicting_columns,
    tokenise,
)
from tests.support.tables import rows

SHORT_CHAIN_SETTINGS = PitmanYorSettings(burn_in=1, samples=2, block_bytes=20_000)


def compute_seating_weights(num_customers: int, discount: float) -> np.ndarray:
    """Return the total seating weight for each table count 0, 1, ... (the generalised Stirling numbers)."""
    weights = np.array([1.0])
    for num_seated in range(num_customers):
        weights = np.append(0, weights) + np.append(
            weights * (num_seated - discount * np.arange(num_seated + 1)), 0
        )
    return weights


def generate_markov_texts(count: int, seed: int) -> list[str]:
    """Generate synthetic texts in which each word has only three possible successors."""
    rng, texts = random.Random(seed), []
    for _ in range(count):
        chain = [rng.randrange(40)]
        while len(chain) < 30:
            chain.append((7 * chain[-1] + rng.randrange(3)) % 40)
        texts.append(" ".join(f"w{word}" for word in chain))
    return texts


def expected_unigram_stats(text: str | None, counts: Counter) -> tuple:
    tokens = [*tokenise(text), None]
    total = counts.total()
    base_score = sum(
        math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
        for token in tokens
    )
    return (
        len(tokens),
        sum(token in counts for token in tokens),
        total,
        pytest.approx(base_score),
    )


@pytest.mark.parametrize(
    "customers, weight, discount",
    [(2, 0.3, 0.8), (9, 2.0, 0.5), (40, 0.7, 0.8), (25, 12.0, 0.3)],
)
def test_sampler_converges_to_exact_table_count_posterior(customers, weight, discount):
    rng, num_dishes = np.random.default_rng(1), 20_000
    counts = np.full(num_dishes, customers)
    weights = np.full(num_dishes, weight)
    seating = init_seating(counts, weights, rng)
    for _ in range(60):
        seating = resample_seating(seating, counts, weights, discount, rng)
    exact = compute_seating_weights(customers, discount) * weight ** np.arange(
        customers + 1
    )
    sampled = (
        np.bincount(count_tables(seating, counts), minlength=customers + 1) / num_dishes
    )
    assert np.abs(sampled - exact / exact.sum()).max() < 0.012


def test_seating_scales_to_a_trillion_customers():
    rng = np.random.default_rng(2)
    customer_counts = np.array([10**12])
    weights = np.array([50.0])
    seating = resample_seating(
        init_seating(customer_counts, weights, rng), customer_counts, weights, 0.8, rng
    )
    assert 1 < count_tables(seating, customer_counts)[0] < 5_000


def test_averaged_predictions_match_exact_hierarchical_posterior(spark):
    discount = 0.5
    strength = 1.0
    text = "a b a b a b a a a b"
    bigram_counts = Counter(pairwise(["^", *text.split(), "$"]))
    vocab = ["a", "b", "$"]

    def compute_restaurant_weight(counts, table_counts):
        new_table_weight = math.prod(
            strength + discount * i for i in range(sum(table_counts))
        )
        seating_weight = math.prod(
            compute_seating_weights(c, discount)[t]
            for c, t in zip(counts, table_counts)
        )
        return (
            new_table_weight
            * seating_weight
            / math.prod(strength + i for i in range(sum(counts)))
        )

    query_bigrams = [("^", "a"), ("a", "b"), ("b", "b"), ("b", "$")]
    total_weight = 0
    expected = np.zeros(4)
    for assignment in product(
        *(range(1, count + 1) for count in bigram_counts.values())
    ):
        table_counts = Counter(dict(zip(bigram_counts, assignment)))
        root_counts = [
            sum(table_counts[context, word] for context in "^ab") for word in vocab
        ]
        context_counts = {
            u: (
                [bigram_counts[u, w] for w in vocab],
                [table_counts[u, w] for w in vocab],
            )
            for u in "^ab"
        }
        for root_tables in product(*(range(1, count + 1) for count in root_counts)):
            weight = (
                compute_restaurant_weight(root_counts, root_tables)
                / 4 ** sum(root_tables)
                * math.prod(
                    compute_restaurant_weight(*context_counts[u])
                    for u in context_counts
                )
            )
            total_weight += weight
            for query_idx, (u, w) in enumerate(query_bigrams):
                i = vocab.index(w)
                root_mass = (
                    root_counts[i]
                    - discount * root_tables[i]
                    + (strength + discount * sum(root_tables)) / 4
                )
                parent_prob = root_mass / (strength + sum(root_counts))
                mass = (
                    bigram_counts[u, w]
                    - discount * table_counts[u, w]
                    + (strength + discount * sum(context_counts[u][1])) * parent_prob
                )
                expected[query_idx] += (
                    weight * mass / (strength + sum(context_counts[u][0]))
                )

    model = fit(
        make_documents_df(spark, [(0, text)]),
        PitmanYorSettings(discount, strength, burn_in=1, samples=16),
    )
    (actual,) = score(make_documents_df(spark, [(1, "a b b")]), model).collect()
    assert actual.score == pytest.approx(
        np.log10(expected / total_weight).sum(), abs=0.07
    )


def test_model_learns_word_order_and_is_independent_of_partitioning(spark):
    train_df = make_documents_df(spark, enumerate(generate_markov_texts(600, seed=1)))
    unseen_texts = generate_markov_texts(20, seed=2)
    reversed_texts = [" ".join(reversed(text.split())) for text in unseen_texts]
    held_out_df = make_documents_df(spark, enumerate(unseen_texts + reversed_texts))
    scores = rows(
        score(held_out_df, fit(train_df, SHORT_CHAIN_SETTINGS)),
        "doc_id",
        "perplexity",
        "score",
        "base_score",
    )
    assert all(
        perplexity < 4.5 and model_score > base_score
        for _, perplexity, model_score, base_score in scores[:20]
    )
    assert all(perplexity > 40 for _, perplexity, _, _ in scores[20:])
    repartitioned_scores_df = score(
        held_out_df.repartition(3), fit(train_df.repartition(5), SHORT_CHAIN_SETTINGS)
    )
    assert (
        rows(repartitioned_scores_df, "doc_id", "perplexity", "score", "base_score")
        == scores
    )


def test_scores_edge_case_rows_without_truncation(spark):
    docs_df = with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    counts = Counter(
        token for _, text in make_edge_case_rows() for token in [*tokenise(text), None]
    )
    scored_rows = score(docs_df, fit(docs_df, SHORT_CHAIN_SETTINGS)).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in make_edge_case_rows()
    )
    for row in scored_rows:
        assert row[1:5] == expected_unigram_stats(
            dict(make_edge_case_rows())[row.doc_id], counts
        )
        assert -math.inf < row.score < 0


def test_handles_empty_input(spark):
    empty_df = make_documents_df(spark, [])
    model = fit(empty_df, PitmanYorSettings(burn_in=0, samples=1))
    assert score(empty_df, model).count() == 0
    assert rows(score(make_documents_df(spark, [(1, "a b")]), model)) == [
        (1, 3, 0, 0, 0.0, 0.0, 1.0)
    ]


def test_job_matches_unigram_stats_and_beats_baseline_on_held_out_texts(
    spark, sample_dir
):
    texts = dict(read_table_rows(sample_dir, "documents", "doc_id", "text"))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in [*tokenise(texts[doc_id]), None]
    )
    scored_rows = jobs.language_model_scores(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in scored_rows) == sorted(texts)
    for row in scored_rows:
        assert row[1:6] == (
            row.doc_id in held_out_ids,
            *expected_unigram_stats(texts[row.doc_id], counts),
        )
    assert sum(row.score - row.base_score for row in scored_rows if row.held_out) > 0
