"""Tests for the load and merge jobs. The malformed input lines are synthetic."""

import pytest

from stargauge.cli import main
from stargauge.jobs import loading, merges
from stargauge.sources.filesystem import Location
from stargauge.sources.ledger import ChangedFileError
from stargauge.sources.versioned import VersionedTable
from tests.support import (
    assert_rows_equal,
    create_df,
    read_output_lines,
    utc_datetime,
    write_file,
    write_tables,
)


@pytest.fixture
def table(spark, tmp_path):
    """Return a factory that reopens a table on every call, as a restarted job would."""
    return lambda name="table": VersionedTable(spark, str(tmp_path / name))


@pytest.fixture
def stopped(monkeypatch):
    """Return a runner that makes a job fail just before it commits to the main table."""
    original_create_text = Location.create_text

    def fail_on_commit(location, text):
        if "/table/versions/" in str(location):
            raise OSError("stopped")
        original_create_text(location, text)

    def run(job, *args):
        with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
            patch.setattr(Location, "create_text", fail_on_commit)
            job(*args)

    return run


def test_load_ratings_processes_each_line_exactly_once(table, stopped, tmp_path):
    input_dir = str(tmp_path / "inbox")
    write_file(
        tmp_path / "inbox" / "1.txt", "007, 7, 4, 1\n007, 7, 4, 1\n\n1, 7\n1, 7, n/a\n"
    )
    stopped(loading.load_ratings, table(), table("quarantine"), input_dir)
    write_file(tmp_path / "inbox" / "2.txt", "2, 7, 3\n2\n")
    assert loading.load_ratings(table(), table("quarantine"), input_dir) == 2
    assert loading.load_ratings(table(), table("quarantine"), input_dir) == 0

    assert_rows_equal(
        table().read(),
        [("007", "7", 4.0, utc_datetime(1))] * 2 + [("2", "7", 3.0, None)],
    )
    assert_rows_equal(
        table("quarantine").read().drop("file_name"),
        [("", "blank"), ("1, 7", "short"), ("1, 7, n/a", "bad_number"), ("2", "short")],
    )


def test_load_reviews_is_idempotent(table, tmp_path):
    path = write_file(tmp_path / "a.csv", "id;review\n1;x;;B\n1;x;;B\n2;\n")
    for _ in range(2):
        assert (
            main(
                ["load", "reviews", "--table", str(tmp_path / "table"), "--files", path]
            )
            == 0
        )
    assert_rows_equal(table().read(), [("1", "x", None, "B", None)] * 2)


def test_movie_upsert_is_atomic_and_idempotent(spark, table, stopped, tmp_path):
    existing_rows = [
        ("1", "Same", None),
        ("2", "Old", "War"),
        ("3", "Gone", "War"),
        ("4", "Blank", ""),
    ]
    merges.store_movies(
        table(), create_df(spark, [*existing_rows, ("2", None, "Zzz")], "movies")
    )
    input_path = write_file(
        tmp_path / "movies.txt", "1, Same\n2, New, War\n4, Blank\n5, A\n5, B\n6"
    )
    stopped(merges.upsert_movies, table(), input_path)
    assert_rows_equal(table().read(), existing_rows)

    expected = [
        ("1", "Same", None, "unchanged"),
        ("2", "New", "War", "updated"),
        ("3", "Gone", "War", "kept"),
        ("4", "Blank", None, "updated"),
        ("5", "B", None, "inserted"),
    ]
    assert_rows_equal(merges.upsert_movies(table(), input_path), expected)
    rerun_df = merges.upsert_movies(table(), input_path)
    assert_rows_equal(rerun_df.select("action").distinct(), [("kept",), ("unchanged",)])
    assert_rows_equal(table().read(), [row[:3] for row in expected])


def test_user_upsert_quarantines_invalid_ages_once(table, tmp_path):
    users = [("1", "M", 20, "3", "00501"), ("2", "F", 30, "4", None)]
    command = [
        *("merge", "users", "--table", str(tmp_path / "table")),
        *("--data", write_tables(tmp_path / "data", {"users": users})),
        *("--files", write_file(tmp_path / "users.txt", "1, M, , 3\n2, F, 31.5, 4\n")),
    ]
    assert [main(command), main(command)] == [0, 0]
    assert_rows_equal(table().read(), [("1", "M", None, "3", None), users[1]])
    assert_rows_equal(
        table("table/quarantine").read().select("line"), [("2, F, 31.5, 4",)]
    )


def test_only_newer_ratings_replace_existing_ones(spark, table, stopped, tmp_path):
    existing_rows = [(user_id, "7", 3.0, utc_datetime(100)) for user_id in "abcde"]
    merges.store_latest_ratings(table(), create_df(spark, existing_rows, "ratings"))
    ratings_text = (
        "a, 7, 1, 101\nb, 7, 5, 99\nc, 7, 4, 100\nd, 7, 2, 100\ne, 7, 5\nf, 7, 2\n"
    )
    input_path = write_file(tmp_path / "ratings.txt", ratings_text)
    stopped(merges.merge_latest_ratings, table(), input_path)
    assert_rows_equal(table().read(), existing_rows)
    for _ in range(2):
        merges.merge_latest_ratings(table(), input_path)
        current_df = table().read().select("user_id", "rating")
        assert_rows_equal(
            current_df, zip("abcdef", (1.0, 3.0, 4.0, 3.0, 3.0, 2.0), strict=True)
        )


def test_refresh_counts_each_file_once(spark, table, stopped, tmp_path):
    existing_rows = [
        ("a", "7", 1.0, None),
        ("a", "8", 2.0, None),
        ("a", "8", None, None),
    ]
    merges.store_movie_stats(table(), create_df(spark, existing_rows, "ratings"))
    first_path = write_file(tmp_path / "monday" / "1.txt", "a, 7, 4\na, 7, 4\n")
    stopped(merges.refresh_movie_stats, table(), first_path)
    assert merges.refresh_movie_stats(table(), first_path) == 1

    write_file(tmp_path / "tuesday" / "2.txt", "b, 7, 5\nb, 9, 5\n")
    assert (
        merges.refresh_movie_stats(table(), [first_path, str(tmp_path / "tuesday")])
        == 1
    )
    assert_rows_equal(
        table().read().select("movie_id", "avg_rating", "n_ratings", "n_added"),
        [("7", 3.5, 4, 3), ("8", 2.0, 1, 0), ("9", 5.0, 1, 1)],
    )


def test_identical_files_from_two_feeds_are_both_ingested(spark, table, tmp_path):
    feed_paths = [
        write_file(tmp_path / feed / "day1.txt", "a, 7, 4\nb, 7, 2\n") for feed in "xy"
    ]
    merges.store_movie_stats(table("stats"), create_df(spark, [], "ratings"))
    for n_new_files in (2, 0):
        assert (
            loading.load_ratings(table(), table("quarantine"), feed_paths)
            == n_new_files
        )
        assert merges.refresh_movie_stats(table("stats"), feed_paths) == n_new_files
    assert_rows_equal(table().read().select("user_id"), [("a",), ("b",)] * 2)
    assert_rows_equal(table("stats").read().select("movie_id", "n_ratings"), [("7", 4)])


def test_rejects_file_appended_to_after_ingestion(table, tmp_path):
    path = write_file(tmp_path / "day1.txt", "a, 7, 4\nb, 7, 2\n")
    loading.load_ratings(table(), table("quarantine"), path)
    write_file(tmp_path / "day1.txt", "a, 7, 4\nb, 7, 2\nc, 7, 1\n")
    with pytest.raises(ChangedFileError):
        loading.load_ratings(table(), table("quarantine"), path)
    assert_rows_equal(table().read().select("user_id"), [("a",), ("b",)])


def test_bare_cr_terminates_rating_line_when_enabled(table, tmp_path):
    path = write_file(tmp_path / "a.txt", "a, 7, 4, 1\rb, 7, 3, 1\r\nc, 7, 2, 1\r")
    for name, options, n_rows in (("plain", [], 2), ("cr", ["--cr-ends-lines"], 3)):
        path_args = ["--table", str(tmp_path / name), "--files", path]
        assert main(["load", "ratings", *path_args, *options]) == 0
        assert table(name).read().count() == n_rows


def test_file_arriving_mid_load_is_deferred_to_next_run(table, tmp_path, monkeypatch):
    input_dir = tmp_path / "inbox"
    original_new_files = loading.new_files

    def list_then_add_file(*args):
        discovered_files = original_new_files(*args)
        write_file(input_dir / "2.txt", "b, 7, 5\n")
        return discovered_files

    write_file(input_dir / "1.txt", "a, 7, 4\n")
    with monkeypatch.context() as patch:
        patch.setattr(loading, "new_files", list_then_add_file)
        assert loading.load_ratings(table(), table("quarantine"), str(input_dir)) == 1
    assert loading.load_ratings(table(), table("quarantine"), str(input_dir)) == 1
    assert_rows_equal(table().read().select("user_id"), [("a",), ("b",)])


def test_duplicate_input_path_is_loaded_once(table, tmp_path):
    path = write_file(tmp_path / "inbox" / "1.txt", "a, 7, 4\n")
    loading.load_ratings(table(), table("quarantine"), [path, path])
    assert_rows_equal(table().read(), [("a", "7", 4.0, None)])


def test_rejects_file_passed_with_its_parent_directory(table, tmp_path):
    path = write_file(tmp_path / "inbox" / "1.txt", "a, 7, 4\n")
    with pytest.raises(ValueError, match="more than one path"):
        loading.load_ratings(
            table(), table("quarantine"), [path, str(tmp_path / "inbox")]
        )


def test_incoming_reviews_merge_into_cleaned_rows_exactly_once(
    spark, table, stopped, tmp_path
):
    stopwords_df = create_df(spark, [("the",)], "stopwords")
    existing_rows = [
        ("1", "the c a", None, "C", None),
        ("2", "z", "A", "C", "positive"),
    ]
    merges.store_cleaned_reviews(
        table(), create_df(spark, existing_rows, "reviews"), stopwords_df
    )
    input_path = write_file(
        tmp_path / "a.csv", "1;B the a;;C;\n2;the;A;C;positive\n3;new\n"
    )
    stopped(merges.merge_cleaned_reviews, table(), input_path, stopwords_df)
    assert_rows_equal(table().read().select("id", "review"), [("1", "a,c"), ("2", "z")])

    assert merges.merge_cleaned_reviews(table(), input_path, stopwords_df) == 1
    assert merges.merge_cleaned_reviews(table(), input_path, stopwords_df) == 0
    assert_rows_equal(
        table().read().select("id", "review"),
        [("1", "a,a,b,c"), ("2", "z"), ("3", "new")],
    )


def test_rerunning_enrich_overwrites_the_table(table, tmp_path, capsys):
    tables = {"ratings": [("a", "7", 4.0, None)], "users": [("a", "F", 36, None, None)]}
    table_args = ["--table", str(tmp_path / "table")]
    command = ["enrich", *table_args, "--data", write_tables(tmp_path / "data", tables)]
    assert [main(command), main(command), main(["show", *table_args])] == [0, 0, 0]
    assert_rows_equal(table().read(), [("a", "7", 4.0, None, "F", "35-50", None)])
    assert "35-50" in capsys.readouterr().out


def test_audit_quarantines_short_and_unparseable_lines(spark, table, tmp_path):
    ratings_path = write_file(
        tmp_path / "ratings.txt", "1, 7, 4\n1, 7, 4\n\n1, 7\n1, 7, n/a\n"
    )
    output_args = [
        "--quarantine",
        str(tmp_path / "table"),
        "--output",
        str(tmp_path / "counts"),
    ]
    assert main(["audit", "--ratings", ratings_path, *output_args]) == 0
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "counts")).drop("source", "file_name"),
        [("ok", 2, 1), ("blank", 1, 1), ("short", 1, 1), ("bad_number", 1, 1)],
    )
    assert_rows_equal(table().read().select("line"), [("1, 7",), ("1, 7, n/a",)])


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_reconciles_batch_against_latest_stored_ratings(
    spark, table, tmp_path, line_end
):
    existing_ratings = [(user_id, "7", 3.0, utc_datetime(100)) for user_id in "aab"] + [
        ("c", "7", 3.0, None)
    ]
    existing_ratings += [
        ("a", "7", 5.0, utc_datetime(50)),
        ("a", "7", None, utc_datetime(200)),
    ]
    users = [(user_id, "F", 30, None, None) for user_id in "aabc"]
    existing_tables = {
        "ratings": existing_ratings,
        "users": users,
        "movies": [("7", "Seven", None)] * 2,
    }
    incoming_batch = {
        "ratings": [
            *["a, 7, 3, 100", "a, 7, 3.0, 100", "c, 7, 3"],
            *["a, 7, 1, 101", "b, 7, 4, 100", "c, 7, 1, 0"],
            *["a, 7, 5, 50", "b, 7, 2, 100", "b, 7, 5"],
            *["d, 8, 1", "e, 7, 1", "e, 007, 1", "a, 7, n/a"],
        ],
        "users": ["d, M, 20, 1", "e, M, 31.5, 1"],
        "movies": ["8, Eight", "007"],
    }
    command = ["reconcile", "--data", write_tables(tmp_path / "data", existing_tables)]
    command += [
        "--doubtful",
        str(tmp_path / "table"),
        "--output",
        str(tmp_path / "counts"),
    ]
    for source, lines in incoming_batch.items():
        command += [
            f"--{source}",
            write_file(tmp_path / f"{source}.txt", line_end.join(lines)),
        ]
    assert main(command) == 0
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "counts")).drop("file_name"),
        [
            ("resent", 3, 0, 0),
            ("replacing", 3, 0, 0),
            ("outdated", 3, 0, 0),
            ("new", 3, 2, 1),
        ],
    )
    assert_rows_equal(
        table()
        .read()
        .filter("file_name LIKE '%/ratings.txt'")
        .select("user_id", "reason"),
        [(user_id, "outdated") for user_id in "abb"]
        + [("e", "unknown_user"), ("e", "unknown_user,unknown_movie")],
    )


def test_stopword_revision_is_atomic_and_idempotent(spark, table, stopped, tmp_path):
    texts = {"1": "so b the a so note", "2": "so very", "3": "c padded"}
    reviews_df = create_df(
        spark, [(*row, "A", "C", None) for row in texts.items()], "reviews"
    )
    merges.store_cleaned_reviews(
        table(), reviews_df, create_df(spark, [("the",)], "stopwords")
    )
    stopwords_path = write_file(
        tmp_path / "list.txt", "so\tnote\rvery\r\nso\n\tb\nC\npadded \tx\ty"
    )
    table_args = ["--table", str(tmp_path / "table")]
    report_command = [
        "report-cleaned",
        *table_args,
        "--output",
        str(tmp_path / "out"),
        "--only",
        "category",
    ]
    stopped(merges.apply_stopword_revision, table(), stopwords_path)
    assert main(report_command) == 0
    assert read_output_lines(tmp_path / "out" / "category") == ["C,3"]

    revised_df = merges.apply_stopword_revision(table(), stopwords_path)
    assert_rows_equal(
        revised_df.select("review", "n_removed", "action"),
        [
            ("a,b,note", 2, "updated"),
            (None, 2, "deleted"),
            ("c,padded", 0, "unchanged"),
        ],
    )
    version = table().signature()
    assert [
        main(["revise", *table_args, "--stopwords", stopwords_path]),
        main(report_command),
    ] == [0, 0]
    assert table().signature() == version
    assert_rows_equal(
        table().read().select("id", "review"), [("1", "a,b,note"), ("3", "c,padded")]
    )
    assert read_output_lines(tmp_path / "out" / "category") == ["C,2"]
