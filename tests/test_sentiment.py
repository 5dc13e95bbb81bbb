import sys

import pytest

from quitanda.operators import cleaning, sentiment
from quitanda.operators.sentiment import MESSAGE_COLUMN, Lexicon
from quitanda.plans import sentiment as jobs
from quitanda.sources.schemas import ITEMS
from quitanda.sources.shop import Shop
from tests.support import plain
from tests.support.awkward import LEXICON
from tests.support.tables import get_single_row, rows

# All review texts in this file are synthetic.


@pytest.fixture(scope="module")
def lexicon():
    return Lexicon(
        positive=frozenset({"bom", "otimo", "gostei"}),
        negative=frozenset({"ruim", "pessimo", "defeito", "nao"}),
        negators=frozenset({"nao", "sem"}),
        negative_phrases=frozenset({"nao gostei", "nao veio"}),
    )


def reviews(spark, texts):
    return spark.createDataFrame(
        [(text,) for text in texts], f"{MESSAGE_COLUMN} STRING"
    )


def test_tokenise_matches_nfkd_normalisation_for_all_unicode_characters(spark):
    characters = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    ]
    texts = [
        "x".join(characters[start : start + 500])
        for start in range(0, len(characters), 500)
    ]
    for text, tokens in rows(sentiment.tokenise(reviews(spark, texts))):
        assert tokens == plain.words(text)


def test_lexicon_hits_match_reference_implementation(spark, awkward_dir):
    shop = Shop(spark, awkward_dir)
    scored = sentiment.with_sentiment(shop.reviews, Lexicon.from_table(shop.lexicon))
    for text, *hits in rows(scored, MESSAGE_COLUMN, "positive_hits", "negative_hits"):
        assert tuple(hits) == plain.count_lexicon_hits(text, LEXICON), text


def test_scores_of_known_sentences(spark, lexicon):
    expected = {
        "Ótimo produto, bom preço, gostei!": (True, 3, 0, 1.0),
        "NÃO GOSTEI": (True, 0, 4, -1.0),
        "nao nao": (True, 1, 1, 0.0),
        "sem defeito bom": (True, 1, 1, 0.0),
        "sem caixa de papel, bom": (True, 1, 0, 1.0),
        "nao veio cabo, e nao veio capa": (True, 0, 4, -1.0),
        "Entrega ok": (True, 0, 0, 0.0),
        "!!!": (True, 0, 0, None),
        " \u00a0\n": (False, 0, 0, None),
        None: (False, 0, 0, None),
    }
    scored = sentiment.with_sentiment(reviews(spark, expected), lexicon)
    assert {text: tuple(result) for text, *result in scored.collect()} == expected


def test_long_text_is_scored_without_truncation(spark, lexicon):
    scored = get_single_row(
        sentiment.with_sentiment(
            reviews(spark, ["palavra é 😀 " * 100_000 + "péssimo"]), lexicon
        )
    )
    assert (scored["positive_hits"], scored["negative_hits"]) == (0, 1)


def test_summary_skips_reviews_without_words(spark, lexicon):
    scored = sentiment.with_sentiment(
        reviews(spark, ["bom", "bom", "ruim", "?", None]), lexicon
    )
    assert get_single_row(sentiment.summary(scored)) == {
        "reviews": 5,
        "scored_reviews": 3,
        "mean_sentiment": 0.3333,
    }


def test_missing_text_column_error_includes_column_name(spark, tiny_dir):
    with pytest.raises(ValueError, match="text column 'comment' is missing"):
        jobs.review_sentiment(spark, tiny_dir, text_column="comment")


def test_lexicon_size_limit_is_enforced_and_configurable(spark, configure):
    terms = spark.range(sentiment.DEFAULT_LEXICON_LIMIT + 1).selectExpr(
        "string(id) AS term", "'positive' AS kind"
    )
    with pytest.raises(ValueError, match=sentiment.LEXICON_LIMIT_SETTING):
        Lexicon.from_table(terms)
    configure({sentiment.LEXICON_LIMIT_SETTING: "300000"})
    assert (
        len(Lexicon.from_table(terms).positive) == sentiment.DEFAULT_LEXICON_LIMIT + 1
    )


def test_product_sentiment_is_weighted_by_revenue_with_line_count_fallback(spark):
    lines = [
        ("liked", "a", "30"),
        ("liked", "a", "45"),
        ("liked", "b", "25"),
        ("liked", "refunded", "-10"),
        ("free", "a", "0"),
        ("free", "b", "n/d"),
        ("silent", "c", "10"),
    ]
    items = [
        (order, "1", product, "seller", None, price, "0")
        for order, product, price in lines
    ]
    order_sentiment = spark.createDataFrame(
        [("liked", 1.0), ("free", -1.0)], "order_id STRING, opinion DOUBLE"
    )
    product_sentiment = sentiment.aggregate_product_sentiment(
        order_sentiment,
        cleaning.parse_order_lines(spark.createDataFrame(items, ITEMS.schema)),
    )
    assert rows(product_sentiment) == [
        ("a", 0.2, 2),
        ("b", -0.3333, 2),
        ("refunded", 0.0, 1),
    ]
