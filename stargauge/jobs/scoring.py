"""Batch scoring jobs that apply a saved model to data outside its training and test sets.

``model_path`` is the ``model`` directory written by a training job.
"""

from pyspark.sql import DataFrame

from stargauge.learning.accents import AccentModel, is_accented, review_texts
from stargauge.learning.rating_model import RatingModel
from stargauge.learning.recommender import Recommender
from stargauge.learning.review_models import CategoryTagger, SentimentModel
from stargauge.plans.ratings.inputs import rated_pairs, materialize_by_user
from stargauge.plans.reviews.cleaning import tokenize_reviews


def expected_ratings(wanted: DataFrame, model_path: str) -> DataFrame:
    """Return the ``predicted`` rating per distinct (``user_id``, ``movie_id``) in ``wanted``."""
    model = RatingModel.load(wanted.sparkSession, model_path)
    return model.predict(wanted.select("user_id", "movie_id").distinct()).drop(
        "baseline"
    )


def recommendations(ratings: DataFrame, model_path: str, k: int = 5) -> DataFrame:
    """Recommend ``k`` unrated movies per user in ``ratings``, including users new to the model."""
    model = Recommender.load(ratings.sparkSession, model_path)
    return model.recommend(materialize_by_user(rated_pairs(ratings)), k)


def review_sentiments(
    reviews: DataFrame, stopwords: DataFrame, model_path: str
) -> DataFrame:
    """Return the ``predicted`` sentiment per review id and label set; labels may be missing."""
    model = SentimentModel.load(reviews.sparkSession, model_path)
    return model.predict(tokenize_reviews(reviews, stopwords))


def review_categories(
    reviews: DataFrame, stopwords: DataFrame, model_path: str
) -> DataFrame:
    """Return one row per review ``id`` and predicted ``category``."""
    model = CategoryTagger.load(reviews.sparkSession, model_path)
    predictions = model.predict(tokenize_reviews(reviews, stopwords))
    return predictions.filter("predicted").select("id", "category")


def restored_reviews(reviews: DataFrame, model_path: str) -> DataFrame:
    """Restore accents in unaccented reviews, returning ``id``, ``text`` and ``restored``."""
    model = AccentModel.load(reviews.sparkSession, model_path)
    unaccented = review_texts(reviews).filter(~is_accented())
    return model.restore(unaccented).select("id", "text", "restored")
