"""CLI commands for queries, model training and prediction on historical data."""

from argparse import Action, Namespace

from pyspark.sql import SparkSession

from stargauge.cli.options import (
    add_command,
    add_data_folder_option,
    add_result_options,
    print_or_export,
)
from stargauge.jobs import scoring, training
from stargauge.queries.catalog import discover_queries
from stargauge.sources.warehouse import read_tables

# Training job and input tables for each model.
_MODELS = {
    "ratings": (training.train_rating_model, ["ratings", "movies"]),
    "recommender": (training.train_recommender, ["ratings"]),
    "segments": (training.train_segments, ["ratings", "movies"]),
    "sentiment": (training.train_sentiment_model, ["reviews", "stopwords"]),
    "categories": (training.train_category_tagger, ["reviews", "stopwords"]),
    "accents": (training.train_accent_model, ["reviews"]),
}

# Scoring job and input tables for each saved model.
_SCORERS = {
    "ratings": (scoring.expected_ratings, ["ratings"]),
    "recommender": (scoring.recommendations, ["ratings"]),
    "sentiment": (scoring.review_sentiments, ["reviews", "stopwords"]),
    "categories": (scoring.review_categories, ["reviews", "stopwords"]),
    "accents": (scoring.restored_reviews, ["reviews"]),
}


def add_commands(subparsers: Action) -> None:
    parser = add_command(subparsers, "train", _train)
    parser.add_argument("kind", choices=_MODELS, help="the model to train")
    add_data_folder_option(parser)
    parser.add_argument(
        "--output", required=True, help="new folder for model, results and report"
    )

    parser = add_command(subparsers, "predict", _predict)
    parser.add_argument("kind", choices=_SCORERS, help="the model to apply")
    parser.add_argument(
        "--model", required=True, help="the folder OUTPUT/model that train wrote"
    )
    add_data_folder_option(parser)
    add_result_options(parser)

    parser = add_command(subparsers, "query", _query)
    parser.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="see the list command"
    )
    add_data_folder_option(parser)
    add_result_options(parser)


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train a model, save it with its results, and print its report."""
    train, table_names = _MODELS[args.kind]
    train(*read_tables(spark, args.data, *table_names), args.output)
    spark.read.parquet(f"{args.output}/report").show(truncate=False)


def _predict(spark: SparkSession, args: Namespace) -> None:
    """Score the ratings or reviews in a data folder with a saved model, without retraining."""
    score, table_names = _SCORERS[args.kind]
    print_or_export(
        score(*read_tables(spark, args.data, *table_names), args.model), args
    )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query against a data folder."""
    print_or_export(discover_queries()[args.name].run(spark, args.data), args)
