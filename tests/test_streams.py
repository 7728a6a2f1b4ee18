"""Streams that are stopped in the middle of a batch and get their input in a bad order."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stargauge.queries import streams as statements
from stargauge.sources import versioned
from stargauge.sources.filesystem import Location
from stargauge.sources.lines import stream_lines
from stargauge.sources.reviews import stream_review_csv
from stargauge.sources.warehouse import read_tables, stream_table
from stargauge.streaming import ratings, reviews
from stargauge.streaming.runner import StreamJob
from tests.support import (
    NO_BROADCAST,
    arrow_table,
    assert_rows_equal,
    create_df,
    utc_datetime,
    collect_rows,
    run_sql,
    settings,
    stages_run,
    write_file,
    write_tables,
)

SECONDS_PER_DAY = 86_400

STATIC_TABLES = {
    "movies": [("1", "One", "War|Noir"), ("2", None, "War")],
    "users": [("a", "M", 20, None, None), ("b", "F", 60, None, None)],
    "stopwords": [("the",)],
}

# The second batch is late: it joins two sittings of user a, moves the start of one of user b,
# corrects one vote, fails to correct another, and lifts movie 7 into a full chart.
RATING_BATCHES = [
    [
        ("a", "1", 2.0, utc_datetime(10 * SECONDS_PER_DAY)),
        ("a", "2", 3.0, utc_datetime(10 * SECONDS_PER_DAY + 3600)),
        ("b", "1", 1e30, utc_datetime(10 * SECONDS_PER_DAY)),
        *(("c", movie, 4.0, utc_datetime(16 * SECONDS_PER_DAY)) for movie in "1234567"),
    ],
    [
        ("a", "2", 5.0, utc_datetime(10 * SECONDS_PER_DAY + 1800)),
        ("b", "2", 1.0, utc_datetime(10 * SECONDS_PER_DAY - 1)),
        ("b", "1", 1.5, utc_datetime(10 * SECONDS_PER_DAY + 1801)),
        ("a", "1", 2.0, utc_datetime(10 * SECONDS_PER_DAY)),
        ("d", "7", 0.5, utc_datetime(13 * SECONDS_PER_DAY)),
        ("d", "7", 5.0, None),
    ],
]

REVIEW_BATCHES = [
    [
        ("1", "a b c d e f", "COST", "AREA", "negative"),
        ("2", "the", "OTHER", None, "negative"),
    ],
    [
        ("1", "f", "COST", "AREA", "negative"),
        *((name, "late", "OTHER", None, "negative") for name in "223"),
    ],
]

# The unreadable rating is made up for the test.
LINE_BATCHES = [["a, 1, 4", "a, 9, 2"], ["a, 1, 4", "b, 1, 1", "b, 1, n/a"]]


def run_with_injected_failure(spark, tmp_path, monkeypatch, start, deliver, batches):
    """Deliver two batches. The second fails once, just after it has changed its first table."""
    create = Location.create_text

    def create_and_stop(location, text):
        create(location, text)
        raise OSError("stopped")

    def run():
        job = StreamJob(spark, str(tmp_path / "job"))
        start(job, str(tmp_path / "inbox"))
        job.wait()
        return job

    (tmp_path / "inbox").mkdir()
    deliver(batches[0], tmp_path / "inbox" / "first")
    run()
    deliver(batches[1], tmp_path / "inbox" / "second")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Location, "create_text", create_and_stop)
        run()
    return run().table().read()


def assert_matches_batch_query(table, data_dir, sql):
    expected = run_sql(data_dir, sql)
    assert_rows_equal(table.select(*expected.column_names), collect_rows(expected))


@pytest.mark.parametrize(
    ("keep", "arriving", "static", "sql"),
    [
        pytest.param(keep, arriving, static, sql, id=keep.__name__)
        for keep, arriving, static, sql in (
            (
                ratings.keep_genre_daily_ratings,
                "ratings",
                ["movies"],
                statements.STREAM_GENRE_DAILY_RATINGS_SQL,
            ),
            (
                ratings.keep_audience_ratings,
                "ratings",
                ["users"],
                statements.STREAM_AUDIENCE_RATINGS_SQL,
            ),
            (
                ratings.keep_one_vote_per_user,
                "ratings",
                [],
                statements.STREAM_ONE_VOTE_PER_USER_SQL,
            ),
            (
                ratings.keep_trending_movies,
                "ratings",
                [],
                statements.STREAM_TRENDING_MOVIES_SQL,
            ),
            (
                ratings.keep_rating_sittings,
                "ratings",
                [],
                statements.STREAM_RATING_SITTINGS_SQL,
            ),
            (
                reviews.keep_aspect_sentiment_counts,
                "reviews",
                ["stopwords"],
                statements.STREAM_ASPECT_SENTIMENT_COUNTS_SQL,
            ),
        )
    ],
)
def test_table_stream_resumes_exactly(
    spark, tmp_path, monkeypatch, keep, arriving, static, sql
):
    batches = RATING_BATCHES if arriving == "ratings" else REVIEW_BATCHES
    data_dir = write_tables(
        tmp_path / "data", {**STATIC_TABLES, arriving: batches[0] + batches[1]}
    )

    def start(job, inbox):
        keep(
            job,
            stream_table(spark, inbox, arriving, 1),
            *read_tables(spark, data_dir, *static),
        )

    def deliver(rows, path):
        pq.write_table(arrow_table(rows, arriving), path)

    table = run_with_injected_failure(
        spark, tmp_path, monkeypatch, start, deliver, batches
    )
    assert_matches_batch_query(table, data_dir, sql)


@pytest.mark.parametrize(
    ("keep", "sql"),
    [
        (ratings.keep_one_vote_per_user, statements.STREAM_ONE_VOTE_PER_USER_SQL),
        (ratings.keep_trending_movies, statements.STREAM_TRENDING_MOVIES_SQL),
        (ratings.keep_rating_sittings, statements.STREAM_RATING_SITTINGS_SQL),
    ],
    ids=["one vote", "trending", "sittings"],
)
def test_ratings_may_arrive_in_any_order(spark, tmp_path, monkeypatch, keep, sql):
    monkeypatch.setattr(versioned, "MAX_CHANGE_FOLDERS", 2)
    monkeypatch.setattr(versioned, "BUCKET_BYTES", 500)
    chance = random.Random(9)
    inbox = tmp_path / "inbox"

    def vote():
        seconds = (
            chance.choice([-8, -1, 0, 6, 7]) * SECONDS_PER_DAY
            + chance.randrange(30) * 600
        )
        user = chance.choice("abcde")
        movie = chance.choice("123456789")
        return user, movie, chance.randint(1, 10) / 2, utc_datetime(seconds)

    batches = [[vote() for _ in range(size)] for size in (0, 90, 60, 0, 90)]
    inbox.mkdir()
    for number, batch in enumerate(batches):
        pq.write_table(arrow_table(batch, "ratings"), inbox / str(number))
    job = StreamJob(spark, str(tmp_path / "job"))
    keep(job, stream_table(spark, str(inbox), "ratings", 1))
    job.wait()

    votes = [row for batch in batches for row in batch]
    data_dir = write_tables(tmp_path / "data", {"ratings": votes})
    assert_matches_batch_query(job.table().read(), data_dir, sql)


def test_large_batches_of_votes_are_read_once_and_rewrite_only_their_movies(
    spark, tmp_path
):
    nameless = (None, "2", 1.0, None)
    untitled = ("a", None, 3.0, None)
    batches = [
        [("a", "1", 2.0, None), ("a", "3", 4.0, None), nameless, untitled],
        [
            ("a", "1", 3.0, utc_datetime(5)),
            ("a", "1", 3.0, utc_datetime(5)),
            ("b", "3", None, None),
        ],
        [("a", "1", 5.0, utc_datetime(4)), ("b", "1", 1.0, None), nameless, untitled],
    ]
    (tmp_path / "inbox").mkdir()
    for number, batch in enumerate(batches):
        pq.write_table(arrow_table(batch, "ratings"), tmp_path / "inbox" / str(number))
        job = StreamJob(spark, str(tmp_path / "job"))
        arriving = stream_table(spark, str(tmp_path / "inbox"), "ratings", 1)
        with settings(spark, NO_BROADCAST):
            ratings.keep_one_vote_per_user(job, arriving)
            job.wait()
        assert job._query.lastProgress.numInputRows == len(batch)

    means = job.table().read().select("movie_id", "n_raters", "avg_rating")
    assert_rows_equal(
        means, [("1", 2, 2.0), ("2", 2, 1.0), ("3", 1, 4.0), (None, 2, 3.0)]
    )
    [last_change] = (tmp_path / "job" / "current" / "data").glob("00000003-*")
    assert_rows_equal(
        pq.read_table(last_change, columns=["movie_id"]), [("1",), ("2",), (None,)]
    )


def test_a_table_that_is_read_for_a_join_scans_each_file_once(spark, tmp_path):
    table = versioned.VersionedTable(spark, str(tmp_path))
    for rows in (
        [("a", 9, None), ("b", 9, None), ("c", 9, None), (None, 9, None)],
        [("a", 5, None), ("b", None, True)],
        [("a", None, False), (None, 1, None)],
    ):
        table.upsert(
            create_df(spark, rows, f"key string, n int, {versioned.DELETED} boolean"),
            ["key"],
        )
    wanted = create_df(spark, [("a",), ("b",), (None,)], "key string")
    assert_rows_equal(table.read(wanted, or_more=True), [("a", None), (None, 1)])
    with settings(spark, NO_BROADCAST), stages_run(spark) as stages:
        assert_rows_equal(
            table.read(wanted, or_more=True), [("a", None), ("c", 9), (None, 1)]
        )
    assert sum(stage.inputRecords() for stage in stages) == 8


def test_line_stream_resumes_and_sets_bad_lines_aside_once(
    spark, tmp_path, monkeypatch
):
    def start(job, inbox):
        movies = create_df(spark, STATIC_TABLES["movies"], "movies")
        ratings.keep_movie_stats(job, stream_lines(spark, inbox, 1), movies)

    def deliver(lines, path):
        write_file(path, "\n".join(lines))

    table = run_with_injected_failure(
        spark, tmp_path, monkeypatch, start, deliver, LINE_BATCHES
    )
    assert_rows_equal(table, [("1", "One", 3.0, 3), ("9", None, 2.0, 1)])
    quarantined = StreamJob(spark, str(tmp_path / "job")).table("quarantine").read()
    assert_rows_equal(quarantined.select("line", "n_lines"), [("b, 1, n/a", 1)])


def test_a_word_from_outside_the_top_gets_in_with_its_whole_count(
    spark, tmp_path, monkeypatch
):
    def start(job, inbox):
        stopwords = create_df(spark, STATIC_TABLES["stopwords"], "stopwords")
        reviews.keep_top_words_by_category(
            job, stream_review_csv(spark, inbox, 1), stopwords
        )

    def deliver(rows, path):
        write_file(
            path, "\n".join(";".join(field or "" for field in row) for row in rows)
        )

    table = run_with_injected_failure(
        spark, tmp_path, monkeypatch, start, deliver, REVIEW_BATCHES
    )
    assert_rows_equal(
        table, [("AREA", "f", 2), *(("AREA", word, 1) for word in "abcd")]
    )


@pytest.mark.parametrize("n_different", [25_000, 1])
def test_review_streams_take_a_stopword_list_of_any_length(query, n_different):
    rows = [("1", "stop0 a a", "A", "C", "negative")]
    rows.append(("2", f"stop{n_different - 1}", "B", "C", "negative"))
    tables = {
        "stopwords": [(f"stop{n % n_different}",) for n in range(25_000)],
        "reviews": rows,
        "review_files": [(row[0], ";".join(row)) for row in rows],
    }
    assert_rows_equal(query("stream_top_words_by_category", **tables), [("C", "a", 2)])
    assert_rows_equal(
        query("stream_aspect_sentiment_counts", **tables), [("A", "negative", 1, True)]
    )


def test_a_table_from_another_checkpoint_is_refused(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        arrow_table(RATING_BATCHES[0], "ratings"), tmp_path / "inbox" / "first"
    )
    job = StreamJob(spark, str(tmp_path / "job"))
    job.table().replace(spark.range(1), {"batch": 5})
    ratings.keep_rating_sittings(
        job, stream_table(spark, str(tmp_path / "inbox"), "ratings", 1)
    )
    with pytest.raises(StreamingQueryException, match="ends with batch 5"):
        job.wait()
