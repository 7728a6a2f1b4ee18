"""Tests for accent restoration. The short reviews are synthetic."""

import re
import unicodedata
from collections import Counter, defaultdict

from stargauge.jobs import scoring, training
from stargauge.queries.sql_views import REVIEW_CTES
from stargauge.sources.warehouse import read_table
from tests.support import (
    NO_BROADCAST,
    assert_rows_equal,
    create_df,
    collect_rows,
    run_sql,
    settings,
)


def normalize_nfc(text):
    return unicodedata.normalize("NFC", text)


def bare(text):
    return re.sub("[\u0300-\u036f]", "", unicodedata.normalize("NFD", text)).replace(
        "đ", "d"
    )


def reviews(spark, rows):
    return create_df(spark, [(*row, None, None, None) for row in rows], "reviews")


def test_context_model_beats_most_frequent_spelling_on_held_out_reviews(
    spark, sample_dir, tmp_path
):
    sql = f"WITH {REVIEW_CTES} SELECT id, array_to_string(words, ' ') FROM split WHERE words <> []"
    texts = {
        (review_id, normalize_nfc(text))
        for review_id, text in collect_rows(run_sql(sample_dir, sql))
    }
    train_rows = {
        (review_id, text)
        for review_id, text in texts
        if review_id[-1] not in "12" and text != bare(text)
    }
    spelling_counts = defaultdict(Counter)
    for token in (token for _, text in train_rows for token in text.split(" ")):
        spelling_counts[bare(token)][token] += 1
    baseline_spellings = {
        word: max(sorted(counts), key=counts.get)
        for word, counts in spelling_counts.items()
    }

    restored_df = training.train_accent_model(
        read_table(spark, sample_dir, "reviews"), str(tmp_path)
    )
    assert_rows_equal(restored_df.select("id", "text"), texts - train_rows)
    error_counts = Counter()
    rows = collect_rows(restored_df)
    for _, text, prediction in rows:
        assert prediction == normalize_nfc(prediction) and bare(prediction) == bare(
            text
        )
        if text != bare(text):
            for token, predicted_token in zip(
                text.split(" "), prediction.split(" "), strict=True
            ):
                error_counts["model"] += token != predicted_token
                error_counts["baseline"] += token != baseline_spellings.get(
                    bare(token), bare(token)
                )
    assert error_counts["model"] <= 0.7 * error_counts["baseline"]
    report_df = spark.read.parquet(str(tmp_path / "report"))
    assert_rows_equal(report_df.select("method", "n_wrong"), error_counts.items())
    unaccented_rows = [row for row in rows if row[1] == bare(row[1])]
    assert_rows_equal(spark.read.parquet(str(tmp_path / "restored")), unaccented_rows)


def test_prediction_depends_only_on_model_and_unaccented_text(spark, tmp_path):
    train_rows = [
        ("3", "má đo"),
        ("3", "Má, đo!"),
        ("4", "mà xi"),
        ("5", "ta mà"),
        ("6", "bé bè"),
    ]
    expected = {
        ("01", "mã dõ"): "má đo",
        ("11", "ma\u0303 dõ"): "má đo",
        ("7", "ma do"): "má đo",
        ("8", "ma be zu"): "mà bè zu",
        ("2", "\u0301 한 zú"): " 한 zu",
    }
    invalid_rows = [("9", "?!"), (None, "ma"), ("id", "review"), ("12", None)]
    with settings(spark, NO_BROADCAST):
        reviews_df = reviews(
            spark, [*train_rows, *expected, ("01", "mã dõ"), *invalid_rows]
        )
        restored_df = training.train_accent_model(reviews_df, str(tmp_path))
    assert_rows_equal(
        restored_df,
        [
            (review_id, normalize_nfc(text), prediction)
            for (review_id, text), prediction in expected.items()
        ],
    )
    new_reviews_df = reviews(spark, [("a", "MA DO"), ("b", "mã do")])
    assert_rows_equal(
        scoring.restored_reviews(new_reviews_df, str(tmp_path / "model")),
        [("a", "ma do", "má đo")],
    )
