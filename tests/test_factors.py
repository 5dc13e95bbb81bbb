from collections import Counter, defaultdict
from itertools import product as combinations_of

import numpy as np
import pytest

from quitanda.functions import least_squares
from quitanda.functions.compact_ids import encode_ids, decode_ids
from quitanda.operators import documents, factorisation
from quitanda.operators.factorisation import FactorModel
from quitanda.operators.ranking import with_dense_ids
from quitanda.operators.recommenders import POPULARITY_MODEL
from quitanda.plans import evaluation_sql, factors, factors_sql
from quitanda.settings import FactorSettings
from tests.support.market import ReferenceMarket
from tests.support.tables import get_single_row, rows, run_duckdb_query

RATING_KEY = ("customer_unique_id", "product_id")


def read_ratings(folder):
    rating_rows = rows(
        run_duckdb_query(factors_sql.RATINGS, folder), *RATING_KEY, "rating"
    )
    return {(customer, product): rating for customer, product, rating in rating_rows}


def get_factors(model_rows, kind):
    return {
        row.source_id: np.array(row.factors) for row in model_rows if row.kind == kind
    }


def root_mean_square(errors):
    return float(np.sqrt(np.mean(np.square(list(errors)))))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_factors_fit_all_ratings(spark, folder, out):
    ratings = read_ratings(folder)
    model_rows = factors.als_factor_model(spark, folder, out).collect()
    counts = Counter(
        key
        for customer, product in ratings
        for key in (("person", customer), ("product", product))
    )
    assert sorted(row[:3] for row in model_rows) == sorted(
        (*key, count) for key, count in counts.items()
    )
    assert all(
        len(row.factors) == 10
        and min(row.factors) >= 0
        and np.isfinite(row.factors).all()
        for row in model_rows
    )
    user_factors = get_factors(model_rows, "person")
    item_factors = get_factors(model_rows, "product")
    errors = (
        user_factors[customer] @ item_factors[product] - rating
        for (customer, product), rating in ratings.items()
    )
    assert root_mean_square(errors) <= 0.5 * np.std(list(ratings.values()))


def test_holdout_predictions_and_training_metrics(spark, folder, store):
    predictions = factors.als_holdout_predictions(spark, folder).collect()
    assert sorted((row[:2], row.rating) for row in predictions) == list(
        read_ratings(folder).items()
    )
    training = [row for row in predictions if not row.is_test]
    test = [row for row in predictions if row.is_test]
    customers, products = ({row[column] for row in training} for column in RATING_KEY)
    for row in predictions:
        assert (row.prediction is not None) == (
            row.customer_unique_id in customers and row.product_id in products
        )

    scored = [row for row in test if row.prediction is not None]
    mean_rating = np.mean([row.rating for row in training])
    baseline_rmse = root_mean_square(row.rating - mean_rating for row in test)
    rmse = root_mean_square(row.prediction - row.rating for row in scored)
    assert len(test) / len(predictions) == pytest.approx(0.2, abs=0.05)
    assert (
        root_mean_square(row.prediction - row.rating for row in training)
        <= 0.5 * baseline_rmse
    )
    assert rmse <= 1.25 * baseline_rmse

    assert get_single_row(
        factors.als_training_metrics(spark, folder, store.folder)
    ) == {
        "model_pairs": len(predictions),
        "model_customers": len({row.customer_unique_id for row in predictions}),
        "train_rows": len(training),
        "test_rows": len(test),
        "scored_rows": len(scored),
        "rmse": pytest.approx(rmse, rel=1e-4),
        "baseline_rmse": pytest.approx(baseline_rmse),
        "improvement_pct": pytest.approx(
            100 * (baseline_rmse - rmse) / baseline_rmse, abs=0.02
        ),
    }
    assert spark.read.json(store.path("metrics/als")).first().parameters.factors == 10


def test_recommendations_are_top_unpurchased_products_under_saved_model(
    spark, awkward_dir, store
):
    documents_df = factors.als_recommendation_documents(
        spark, awkward_dir, store.folder
    )
    export_df = store.load_csv(factors.EXPORT_PATH, factors.EXPORT_SCHEMA)
    assert rows(documents.explode_entries(documents_df), *RATING_KEY, "score") == rows(
        export_df, *RATING_KEY, "score"
    )
    model_rows = store.load(factors.TRAINED_MODEL_PATH).collect()
    ratings = read_ratings(awkward_dir)
    user_factors = get_factors(model_rows, "person")
    item_factors = get_factors(model_rows, "product")
    assert rows(documents_df, "customer_unique_id", "model") == [
        (key, "ALS rank=10 regParam=0.1") for key in sorted(user_factors)
    ]
    for customer, entries, length, *_ in documents_df.collect():
        scores = {
            product: user_factors[customer] @ item_factors[product]
            for product in item_factors
            if (customer, product) not in ratings
        }
        top_scores = pytest.approx(sorted(scores.values(), reverse=True)[:10], abs=1e-4)
        assert [entry.score for entry in entries] == top_scores
        assert [scores[entry.product_id] for entry in entries] == top_scores
        assert [entry.rank for entry in entries] == list(range(1, length + 1))
        assert entries == sorted(
            entries, key=lambda entry: (-entry.score, entry.product_id)
        )


def test_high_score_products_match_stored_export(spark, sample_dir, empty_dir, store):
    factors.als_recommendations(spark, sample_dir, store.folder)
    top_products_df = factors.als_high_score_products(spark, empty_dir, store.folder)
    scores = defaultdict(list)
    for entry in (
        store.load_csv(factors.EXPORT_PATH, factors.EXPORT_SCHEMA)
        .filter("score > 4")
        .collect()
    ):
        scores[entry.product_id].append(entry.score)
    expected = sorted(scores.items(), key=lambda item: (-len(item[1]), item[0]))[:5]
    assert len(expected) == 5
    assert rows(top_products_df) == [
        (
            rank,
            product,
            len(high_scores),
            pytest.approx(np.mean(high_scores), abs=0.00051),
        )
        for rank, (product, high_scores) in enumerate(expected, start=1)
    ]


def test_export_with_different_settings_is_not_reused(spark, tiny_dir, out):
    factors.als_recommendations(
        spark, tiny_dir, out, FactorSettings(factors=2, iterations=1, list_length=3)
    )
    documents_df = factors.als_recommendation_documents(spark, tiny_dir, out)
    assert set(rows(documents_df, "model", "n_recommendations")) == {
        ("ALS rank=10 regParam=0.1", 10)
    }


def test_hit_ranks_use_als_with_popularity_fallback(
    spark, awkward, awkward_dir, caplog, monkeypatch
):
    model_rows, recommend = [], FactorModel.recommend

    def spy_recommend(model, owned, length):
        model_rows.extend(model.table.collect())
        return recommend(model, owned, length)

    monkeypatch.setattr(FactorModel, "recommend", spy_recommend)
    caplog.set_level("INFO", "quitanda")
    results = factors.als_hit_rate_with_fallback(spark, awkward_dir).collect()
    hits = rows(run_duckdb_query(evaluation_sql.HOLDOUT_HITS, awkward_dir))
    baseline = {
        (customer, product): rank
        for customer, model, product, rank in hits
        if model == POPULARITY_MODEL
    }
    train_counts = Counter(
        customer for customer, _ in read_ratings(awkward_dir).keys() - baseline.keys()
    )
    purchased = {
        (line.person, line.product) for line in ReferenceMarket(awkward).sold
    } - baseline.keys()
    user_factors = get_factors(model_rows, "person")
    item_factors = get_factors(model_rows, "product")
    assert sorted(row[:2] for row in results) == sorted(baseline)
    for customer, product, source, hit_rank in results:
        assert source == ("als" if train_counts[customer] >= 3 else "popularity")
        if source == "als":
            candidates = (
                item for item in item_factors if (customer, item) not in purchased
            )
            ranked = sorted(
                (-user_factors[customer] @ item_factors[item], item)
                for item in candidates
            )
            assert hit_rank == {
                item: rank for rank, (_, item) in enumerate(ranked[:10], 1)
            }.get(product)
        else:
            assert hit_rank == baseline[customer, product]
    assert any(row.source == "als" and row.hit_rank for row in results)
    assert all(
        f"source={source}" in caplog.text for source in ("als", "popularity", "overall")
    )


def test_hit_rate_aggregates_training_purchases_only_once(
    spark, empty_dir, monkeypatch, capsys
):
    def explain_and_abort(pairs, min_products):
        pairs.explain(extended=True)
        raise InterruptedError

    monkeypatch.setattr(factorisation, "modelled", explain_and_abort)
    with pytest.raises(InterruptedError):
        factors.als_hit_rate_with_fallback(spark, empty_dir)
    plan = capsys.readouterr().out
    assert "FileScan" in plan and "Aggregate" not in plan


def brute_force_nnls(gram, target):
    """Solve non-negative least squares by enumerating every active set (the variables fixed at zero)."""
    candidates = []
    for free_mask in map(np.array, combinations_of([False, True], repeat=len(target))):
        candidates.append(np.zeros(len(target)))
        candidates[-1][free_mask] = np.linalg.solve(
            gram[free_mask][:, free_mask], target[free_mask]
        )
    return min(
        (x for x in candidates if x.min() >= 0),
        key=lambda x: x @ gram @ x / 2 - target @ x,
    )


def test_nnls_solver_finds_constrained_optimum():
    rng = np.random.default_rng(1)
    equations = rng.normal(size=(200, 3, 6))
    targets = rng.normal(size=(200, 6))
    grams, targets[0] = equations.mT @ equations + 0.01 * np.eye(6), 0
    expected = [brute_force_nnls(gram, target) for gram, target in zip(grams, targets)]
    assert least_squares.solve_nnls(grams, targets) == pytest.approx(np.array(expected))


def test_skewed_ids_are_split_across_blocks_and_solved_exactly(spark):
    rng = np.random.default_rng(2)
    pairs = {
        (f"u{n}", product)
        for n in range(900)
        for product in ["hit", *map(str, rng.integers(400, size=2))]
    }
    rating_rows = [
        (*pair, rng.uniform(0.5, 6))
        for pair in sorted(pairs | {("wholesale", str(n)) for n in range(400)})
    ]
    ratings_df = spark.createDataFrame(
        rating_rows, "customer_unique_id STRING, product_id STRING, rating DOUBLE"
    )
    small_block_settings = FactorSettings(factors=4, block_ratings=200)
    unsplit_rows = FactorModel.fit(
        ratings_df.coalesce(1), FactorSettings(factors=4)
    ).table.collect()
    split_rows = FactorModel.fit(
        ratings_df.orderBy("rating").repartition(7), small_block_settings
    ).table.collect()
    for unsplit_row, split_row in zip(
        sorted(unsplit_rows), sorted(split_rows), strict=True
    ):
        assert unsplit_row[:4] == split_row[
            :4
        ] and unsplit_row.factors == pytest.approx(split_row.factors, abs=1e-5)

    item_factors = get_factors(split_rows, "product")
    features, targets = map(
        np.array,
        zip(
            *(
                (item_factors[row[1]], row[2])
                for row in rating_rows
                if row[0] == "wholesale"
            )
        ),
    )
    optimum = brute_force_nnls(
        features.T @ features + 0.1 * len(features) * np.eye(4), features.T @ targets
    )
    assert get_factors(split_rows, "person")["wholesale"] == pytest.approx(
        optimum, abs=1e-5
    )
    encoded_df = factorisation._encode_ratings(
        ratings_df,
        with_dense_ids(factorisation.count_ratings_per_id(ratings_df)),
        16,
        small_block_settings,
    )
    assert (
        max(
            size
            for *_, size in encoded_df.groupBy("product.id", "product.piece")
            .count()
            .collect()
        )
        < 100
    )


def test_checkpoint_stores_one_vector_per_id_not_per_rating(spark, monkeypatch):
    checkpoints = []
    materialise = factorisation.materialise

    def spy_materialise(df):
        checkpoints.append(materialise(df))
        return checkpoints[-1]

    monkeypatch.setattr(factorisation, "materialise", spy_materialise)
    pairs_df = spark.range(200).selectExpr(
        "string(id div 5) AS customer_unique_id", "string(id % 5) AS product_id"
    )
    FactorModel.fit(
        pairs_df.selectExpr("*", "3D AS rating"),
        FactorSettings(factors=4, iterations=1),
    )
    assert get_single_row(
        checkpoints[-1].selectExpr("sum(size(`values`)) AS numbers")
    ) == {"numbers": 5 * 4}


def test_partitioning_limits_factor_replication_and_balances_blocks(spark):
    pairs_df = spark.range(9_000).selectExpr(
        "string(id div 3) AS customer_unique_id", "id div 9 * 3 + id % 3 AS product"
    )
    ratings_df = pairs_df.selectExpr(
        "customer_unique_id", "string(product) AS product_id", "3D AS rating"
    )
    ids_df = with_dense_ids(factorisation.count_ratings_per_id(ratings_df))
    encoded_rows = factorisation._encode_ratings(
        ratings_df, ids_df, 9, FactorSettings(block_ratings=1_000)
    ).collect()
    assert len(encoded_rows) == 9_000
    for src, dst in [("person", "product"), ("product", "person")]:
        assert len({(row[src].id, row[dst].id % 9) for row in encoded_rows}) == 3_000
        assert max(Counter(row[src].id % 9 for row in encoded_rows).values()) < 1_300


def test_rating_blocks_stay_cached_between_checkpoints(spark, monkeypatch, capsys):
    plans, materialise = [], factorisation.materialise

    def spy_materialise(df):
        df.explain()
        plans.append(capsys.readouterr().out)
        return materialise(df)

    monkeypatch.setattr(factorisation, "materialise", spy_materialise)
    pairs_df = spark.range(200).selectExpr(
        "string(id div 5) AS customer_unique_id", "string(id % 5) AS product_id"
    )
    model = FactorModel.fit(
        pairs_df.selectExpr("*", "3D AS rating"),
        FactorSettings(factors=2, iterations=5),
    )
    checkpoint_plans = [plan for plan in plans if "CoGroups" in plan]
    assert len(checkpoint_plans) == 2
    assert all(
        plan.count("InMemoryTableScan") >= plan.count("CoGroups")
        for plan in checkpoint_plans
    )
    model.table.explain()
    assert "InMemoryTableScan" not in capsys.readouterr().out


def test_encoded_ids_are_unique_and_round_trip(spark):
    ids = [
        "0f" * 16,
        "0F",
        "0f",
        "f",
        "00",
        "",
        " 0f",
        "0f\n",
        "\x0f",
        "\x0f\x01",
        "61",
        "a",
        "maçã",
        "０１",
        None,
    ]
    encoded_df = encode_ids(
        spark.createDataFrame([(key, key) for key in ids], "text STRING, id STRING"),
        "id",
    )
    hex_by_id = dict(encoded_df.selectExpr("text", "hex(id)").collect())
    assert (
        len(set(hex_by_id.values())) == len(ids) and len(hex_by_id["0f" * 16]) == 2 * 17
    )
    assert dict(decode_ids(encoded_df, "id").collect()) == {key: key for key in ids}


def test_dense_id_index_covers_every_modelled_id(spark, awkward_dir):
    index = factors.dense_id_index(spark, awkward_dir).collect()
    for kind, ids in zip(
        ("person", "product"), map(set, zip(*read_ratings(awkward_dir)))
    ):
        assert sorted(row.source_id for row in index if row.kind == kind) == sorted(ids)
        assert sorted(row.dense_id for row in index if row.kind == kind) == list(
            range(1, len(ids) + 1)
        )


@pytest.mark.parametrize(
    "job",
    [
        factors.als_factor_model,
        factors.als_holdout_predictions,
        factors.als_recommendation_documents,
        factors.als_hit_rate_with_fallback,
    ],
)
def test_empty_ratings_return_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
