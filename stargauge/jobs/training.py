"""Jobs that train a model, score the holdout set and report evaluation metrics.

Each job writes the ``model``, ``results`` and ``report`` as Parquet to a new folder and
returns the results. Results are always computed with the model reloaded from that folder.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.learning import accents, review_models
from stargauge.learning.holdout import HELD_OUT_FROM, is_held_out_review, split_by_time
from stargauge.learning.rating_model import RatingModel, prediction_errors
from stargauge.learning.recommender import Recommender, count_hits
from stargauge.learning.segments import segment_raters
from stargauge.operators.aggregates import mean_rating
from stargauge.operators.joins import lookup
from stargauge.plans.ratings.inputs import pair_totals, rated_pairs, materialize_by_user
from stargauge.plans.reviews.cleaning import NEGATIVE, POSITIVE, tokenize_reviews


def _write_and_reload(df: DataFrame, folder: str, name: str) -> DataFrame:
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")


def train_rating_model(
    ratings: DataFrame,
    movies: DataFrame,
    folder: str,
    held_out_from: datetime = HELD_OUT_FROM,
) -> DataFrame:
    """Train on earlier ratings and predict later ones; report RMSE vs. the movie-mean baseline."""
    train_df, test_df = split_by_time(ratings, held_out_from)
    model = RatingModel.fit(train_df, movies).save(f"{folder}/model")
    scoring_df = pair_totals(test_df).select(
        "user_id", "movie_id", mean_rating().alias("actual")
    )
    predictions = _write_and_reload(model.predict(scoring_df), folder, "results")
    _write_and_reload(prediction_errors(predictions), folder, "report")
    return predictions


def train_recommender(
    ratings: DataFrame, folder: str, held_out_from: datetime = HELD_OUT_FROM, k: int = 5
) -> DataFrame:
    """Recommend from earlier ratings; report hits on later ones vs. the popularity baseline."""
    train_df, test_df = map(rated_pairs, split_by_time(ratings, held_out_from))
    history = materialize_by_user(train_df)
    model = Recommender.fit(history).save(f"{folder}/model")
    recommendations = _write_and_reload(model.recommend(history, k), folder, "results")
    test_user_history = lookup(
        history, test_df.select("user_id").distinct(), ["user_id"], "left_semi"
    )
    recs_by_method = {
        "model": recommendations,
        "baseline": model.most_popular(test_user_history, k),
    }
    _write_and_reload(count_hits(recs_by_method, test_df), folder, "report")
    return recommendations


def train_segments(ratings: DataFrame, movies: DataFrame, folder: str) -> DataFrame:
    """Cluster active users by preference; report each segment's size and centroid."""
    segmentation = segment_raters(ratings, movies)
    _write_and_reload(segmentation.centres, folder, "report")
    return _write_and_reload(segmentation.members, folder, "results")


def train_sentiment_model(
    reviews: DataFrame, stopwords: DataFrame, folder: str
) -> DataFrame:
    """Train the model and score held-out and unlabelled rows; report accuracy per sentiment."""
    tokenized = tokenize_reviews(reviews, stopwords)
    model = review_models.SentimentModel.fit(tokenized.filter(~is_held_out_review()))
    model = model.save(f"{folder}/model")
    is_test = is_held_out_review() & F.col("sentiment").isin(POSITIVE, NEGATIVE)
    scoring_df = tokenized.filter(is_test | F.isnull("sentiment"))
    predictions = _write_and_reload(model.predict(scoring_df), folder, "results")
    _write_and_reload(review_models.sentiment_accuracy(predictions), folder, "report")
    return predictions


def train_category_tagger(
    reviews: DataFrame, stopwords: DataFrame, folder: str
) -> DataFrame:
    """Train the tagger and tag held-out reviews; report precision and recall per category."""
    tokenized = tokenize_reviews(reviews, stopwords)
    model = review_models.CategoryTagger.fit(tokenized.filter(~is_held_out_review()))
    model = model.save(f"{folder}/model")
    predictions = _write_and_reload(
        model.predict(tokenized.filter(is_held_out_review())), folder, "results"
    )
    _write_and_reload(review_models.tagging_quality(predictions), folder, "report")
    return predictions


def train_accent_model(reviews: DataFrame, folder: str) -> DataFrame:
    """Train the model and restore held-out and unaccented texts; report error vs. the baseline.

    Reviews that were originally unaccented are also written to a separate ``restored`` table.
    """
    texts = accents.review_texts(reviews)
    is_accented = accents.is_accented()
    model = accents.AccentModel.fit(texts.filter(~is_held_out_review())).save(
        f"{folder}/model"
    )
    scoring_df = texts.filter(is_held_out_review() | ~is_accented)
    restored = _write_and_reload(model.restore(scoring_df), folder, "results")
    columns = ["id", "text", "restored"]
    _write_and_reload(restored.filter(~is_accented).select(columns), folder, "restored")
    _write_and_reload(
        accents.restoration_errors(restored.filter(is_accented)), folder, "report"
    )
    return restored.select(columns)
