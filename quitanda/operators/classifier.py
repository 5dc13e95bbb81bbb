"""A naive Bayes sentiment classifier trained on review text, with labels derived from star ratings."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from quitanda.functions import parsing
from quitanda.functions.arithmetic import ratio
from quitanda.functions.sampling import is_sampled
from quitanda.operators.relational import with_column_computed_once
from quitanda.operators.sentiment import MESSAGE_COLUMN, tokenise

# Feature hashing keeps the model size fixed regardless of vocabulary size.
NUM_FEATURES = 1 << 16


def build_labelled_texts(
    reviews: DataFrame, test_fraction: float, seed: int
) -> DataFrame:
    """Return ``words``, ``label`` and ``is_test`` for each distinct non-neutral review with at least one token.

    The train/test split is keyed on review id, so a review shared by several orders cannot leak across it.
    """
    non_neutral = reviews.withColumn("stars", parsing.whole("review_score")).filter(
        "stars IN (1, 2, 4, 5)"
    )
    deduplicated = (
        non_neutral.select("review_id", "order_id", "stars", MESSAGE_COLUMN)
        .dropna()
        .distinct()
    )
    tokenised = with_column_computed_once(
        tokenise(deduplicated), "words", col("words")
    ).filter("size(words) > 0")
    return tokenised.select(
        "review_id",
        "order_id",
        "words",
        expr("if(stars >= 4, 1, 0) AS label"),
        is_sampled(test_fraction, seed, "review_id").alias("is_test"),
    )


def fit(train_df: DataFrame) -> PipelineModel:
    """Fit multinomial naive Bayes on TF-IDF features. Return a constant model if there are fewer than two classes."""
    labels = [row.label for row in train_df.select("label").distinct().collect()]
    if len(labels) < 2:
        constant_sql = (
            f"SELECT *, {max(labels, default=1)}D AS prediction FROM __THIS__"
        )
        return PipelineModel([SQLTransformer(statement=constant_sql)])
    hashing_tf = HashingTF(
        inputCol="words", outputCol="counts", numFeatures=NUM_FEATURES
    )
    term_counts = hashing_tf.transform(train_df)
    idf_model = IDF(inputCol="counts", outputCol="features").fit(term_counts)
    return PipelineModel(
        [
            hashing_tf,
            idf_model,
            NaiveBayes(modelType="multinomial").fit(idf_model.transform(term_counts)),
        ]
    )


def predict(model: PipelineModel, texts: DataFrame) -> DataFrame:
    """Add the ``predicted`` label and drop ``words``."""
    passthrough_cols = [column for column in texts.columns if column != "words"]
    return model.transform(texts).selectExpr(
        *passthrough_cols, "CAST(prediction AS INT) AS predicted"
    )


def compute_test_metrics(predictions: DataFrame) -> DataFrame:
    """Return one row of test set metrics: accuracy, plus precision, recall and F1 for the positive class."""
    return predictions.filter("is_test").agg(
        count("*").alias("test_rows"),
        ratio("count_if(predicted = label)", "count(*)", 4).alias("accuracy"),
        ratio("sum(predicted * label)", "sum(predicted)", 4).alias("precision"),
        ratio("sum(predicted * label)", "sum(label)", 4).alias("recall"),
        ratio("2 * sum(predicted * label)", "sum(predicted + label)", 4).alias("f1"),
    )
