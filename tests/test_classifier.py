from collections import defaultdict
from statistics import mean

import pytest
from pyspark.ml import PipelineModel

from quitanda.operators import classifier
from quitanda.plans.sentiment import review_sentiment_classifier
from quitanda.sources.shop import Shop
from tests.support import plain
from tests.support.tables import get_single_row, rows, write_shop


def test_held_out_accuracy_beats_majority_class_baseline(spark, large_dir, out, caplog):
    caplog.set_level("INFO", "quitanda")
    predictions_df = review_sentiment_classifier(spark, large_dir, out)
    test_rows = predictions_df.filter("is_test").collect()
    positive_rate = mean(row.label for row in test_rows)
    accuracy = mean(row.predicted == row.label for row in test_rows)
    assert len(test_rows) / predictions_df.count() == pytest.approx(0.2, abs=0.05)
    assert accuracy >= max(positive_rate, 1 - positive_rate) + 0.1
    assert f"accuracy={round(accuracy, 4)}" in caplog.text

    saved_model = PipelineModel.load(str(out / "models" / "review_classifier"))
    labelled_df = classifier.build_labelled_texts(
        Shop(spark, large_dir).reviews, 0.2, 42
    )
    assert rows(classifier.predict(saved_model, labelled_df)) == rows(predictions_df)


def test_each_labelled_review_is_predicted_once_from_text_only(
    spark, awkward, awkward_dir
):
    labels = {"1": 0, "2": 0, "4": 1, "5": 1}
    expected = {}
    for review in awkward["order_reviews"]:
        review_score = (review["review_score"] or "").strip()
        tokens = plain.words(review["review_comment_message"])
        if review_score in labels and tokens:
            expected[review["review_id"], review["order_id"]] = labels[
                review_score
            ], tuple(tokens)

    predictions = review_sentiment_classifier(spark, awkward_dir).collect()
    assert sorted(row[:3] for row in predictions) == sorted(
        (*key, label) for key, (label, _) in expected.items()
    )
    splits_by_review = defaultdict(set)
    predictions_by_text = defaultdict(set)
    for row in predictions:
        splits_by_review[row.review_id].add(row.is_test)
        predictions_by_text[expected[row.review_id, row.order_id][1]].add(row.predicted)
    assert all(len(splits) == 1 for splits in splits_by_review.values())
    assert all(
        predicted_labels in ({0}, {1})
        for predicted_labels in predictions_by_text.values()
    )


def test_handles_single_class_and_empty_input(spark, tmp_path, empty_dir):
    # Synthetic reviews.
    review = {"order_id": "o", "review_score": "5", "review_comment_message": "bom"}
    data_dir = write_shop(
        tmp_path,
        order_reviews=[{"review_id": str(index), **review} for index in range(20)],
    )
    assert (
        rows(review_sentiment_classifier(spark, data_dir), "predicted") == [(1,)] * 20
    )
    assert review_sentiment_classifier(spark, empty_dir).isEmpty()


def test_metrics_are_computed_on_test_rows_only(spark):
    data = (
        [(1, 1, True)] * 3
        + [(1, 0, True)] * 2
        + [(0, 1, True), (0, 0, True), (0, 1, False)]
    )
    predictions_df = spark.createDataFrame(
        data, "label INT, predicted INT, is_test BOOLEAN"
    )
    expected = {
        "test_rows": 7,
        "accuracy": 0.5714,
        "precision": 0.75,
        "recall": 0.6,
        "f1": 0.6667,
    }
    assert get_single_row(classifier.compute_test_metrics(predictions_df)) == expected
