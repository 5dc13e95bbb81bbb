"""Two category-based recommenders: a popularity baseline and a model that also uses review sentiment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from quitanda.functions.arithmetic import round_stable
from quitanda.operators import scores, walks
from quitanda.operators.customers import PERSON_KEY
from quitanda.operators.shelves import RankingSpec
from quitanda.settings import RecommenderSettings

POPULARITY_MODEL = "popularity_category_affinity"
SENTIMENT_MODEL = "nlp_sentiment_popularity"
MODELS = (POPULARITY_MODEL, SENTIMENT_MODEL)
SCORE_COLUMNS = ("score", "popularity_score", "sentiment_score")


def popularity_ranking(settings: RecommenderSettings) -> RankingSpec:
    """Return a spec that ranks products by revenue, then order count, without re-ranking the candidates."""
    return RankingSpec(
        POPULARITY_MODEL,
        col("revenue_cents"),
        col("orders"),
        settings.list_length,
        by_merit=False,
    )


def sentiment_ranking(
    settings: RecommenderSettings, name: str = SENTIMENT_MODEL
) -> RankingSpec:
    """Return a spec that selects the top products by blended score from a larger candidate pool."""
    score = scores.blended_score(settings.popularity_weight, settings.sentiment_weight)
    return RankingSpec(
        name, score, lit(0), settings.pool_factor * settings.list_length, by_merit=True
    )


def rankings(
    settings: RecommenderSettings, models: Sequence[str] = MODELS
) -> list[RankingSpec]:
    """Return the ranking specs for the given models."""
    builders = {
        POPULARITY_MODEL: popularity_ranking,
        SENTIMENT_MODEL: sentiment_ranking,
    }
    return [builders[model](settings) for model in models]


def get_purchase_history(purchases: DataFrame) -> DataFrame:
    """Return the person, product and category of each purchase with a non-null person key."""
    return purchases.filter(f"{PERSON_KEY} IS NOT NULL").select(
        PERSON_KEY, "product_id", "category"
    )


def build_scored_recommendations(
    purchases: DataFrame,
    products: DataFrame,
    models: Sequence[str],
    settings: RecommenderSettings,
) -> DataFrame:
    """Build recommendations per buyer and model. The three score columns are null except for the sentiment model."""
    score_exprs = (col("merit"), col("popularity_norm"), round_stable("sentiment_part"))
    score_columns = {
        name: when(col("model") == SENTIMENT_MODEL, expr)
        for name, expr in zip(SCORE_COLUMNS, score_exprs)
    }
    candidates = scores.filter_recommendable(products)
    return walks.walk(
        get_purchase_history(purchases),
        candidates,
        rankings(settings, models),
        settings.list_length,
        **score_columns,
    )
