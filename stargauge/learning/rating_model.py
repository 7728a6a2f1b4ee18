"""Rating prediction for user-movie pairs."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.learning.storage import TableModel
from stargauge.operators.aggregates import mean_rating, merge_totals
from stargauge.operators.joins import KeySkew, lookup
from stargauge.plans.ratings.adjusted import fit_movie_biases, compute_residual_bias
from stargauge.plans.ratings.audits import MAX_VALID_RATING, MIN_VALID_RATING
from stargauge.plans.ratings.inputs import catalogue, pair_totals, materialize_by_user
from stargauge.scratch import materialize


@dataclass(frozen=True)
class RatingModel(TableModel):
    """Predicts a rating as the global mean plus three damped bias terms.

    The terms are the movie bias, the user bias, and the user's mean bias over the movie's genres.
    Anything unseen in training has zero bias.
    """

    overall: DataFrame
    movies: DataFrame
    users: DataFrame
    tastes: DataFrame

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        movies: DataFrame,
        iterations: int = 2,
        damping: float = 5.0,
    ) -> Self:
        """Fit the biases, shrinking each towards zero with a pseudo-count of ``damping``."""
        pairs = materialize_by_user(pair_totals(ratings))
        biases = fit_movie_biases(pairs, iterations, damping)
        movie_means = merge_totals(pairs, "movie_id").select("movie_id", mean_rating())
        movie_features = materialize(
            biases.movies.join(movie_means, "movie_id").join(
                catalogue(movies).drop("title"), "movie_id", "full"
            ),
            "movie-facts",
        )
        enriched = lookup(pairs, movie_features, ["movie_id"])
        user_biases = compute_residual_bias(enriched, ["user_id"], biases.mean, damping)
        user_biases = materialize(
            user_biases.toDF("user_id", "user_bias"), "user-biases"
        )
        by_genre = (
            lookup(enriched, user_biases, ["user_id"], skew=KeySkew(pairs, ["user_id"]))
            .withColumn("bias", F.col("bias") + F.col("user_bias"))
            .withColumn("genre", F.explode("genres"))
        )
        genre_biases = compute_residual_bias(
            by_genre, ["user_id", "genre"], biases.mean, damping
        )
        return cls(
            overall=merge_totals(pairs).select(mean_rating()),
            movies=movie_features,
            users=user_biases,
            tastes=genre_biases.withColumnRenamed("bias", "taste"),
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted`` and the unadjusted mean ``baseline`` to distinct user-movie pairs.

        Returns no rows if the model was trained on an empty dataset.
        """
        enriched = lookup(pairs, self.movies, ["movie_id"], "left")
        enriched = lookup(
            enriched, self.users, ["user_id"], "left", KeySkew(pairs, ["user_id"])
        )
        by_genre = enriched.withColumn("genre", F.explode_outer("genres"))
        with_genre_bias = (
            lookup(by_genre, self.tastes, ["user_id", "genre"], "left")
            .groupBy(*pairs.columns, "avg_rating", "bias", "user_bias")
            .agg(F.avg(F.zeroifnull("taste")).alias("taste"))
            .withColumn("overall", self.overall.scalar())
            .filter(F.isnotnull("overall"))
        )
        estimate = sum(
            map(F.zeroifnull, ("bias", "user_bias", "taste")), F.col("overall")
        )
        predicted = F.least(
            F.greatest(estimate, F.lit(MIN_VALID_RATING)), F.lit(MAX_VALID_RATING)
        )
        baseline = F.coalesce("avg_rating", "overall")
        return with_genre_bias.select(
            *pairs.columns, predicted.alias("predicted"), baseline.alias("baseline")
        )


def prediction_errors(predictions: DataFrame) -> DataFrame:
    """Compute the RMSE of the model and the baseline against ``actual``."""

    def compute_rmse(col_name: str) -> Column:
        return F.sqrt(F.avg((F.col(col_name) - F.col("actual")) ** 2))

    return predictions.agg(
        F.count("*").alias("n_pairs"),
        compute_rmse("predicted").alias("model_rmse"),
        compute_rmse("baseline").alias("baseline_rmse"),
    )
