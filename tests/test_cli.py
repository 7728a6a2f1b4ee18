"""Tests for CLI commands not covered by the report and table job tests."""

import pyarrow.parquet as pq
import pytest

from stargauge.cli import main
from stargauge.queries.catalog import discover_queries
from stargauge.sources.versioned import VersionedTable
from tests.support import arrow_table, assert_rows_equal, write_tables

TABLES = {
    "movies": [("7", "Seven", "War")],
    "users": [("a", "F", 36, None, None)],
    "ratings": [("a", "7", 4.0, None), ("a", "7", 5.0, None)],
}


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    summaries = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert summaries.keys() == discover_queries().keys()
    assert all(summary.endswith(".") for summary in summaries.values())


@pytest.mark.parametrize(
    "arguments",
    [["--conf", "no-value", "list"], ["query", "no_such_query", "--data", "."], []],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 2


def test_query_exports_without_overwriting_existing_output(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    command = [
        "query",
        "genre_rating_stats",
        "--data",
        write_tables(tmp_path / "data", TABLES),
    ]
    assert [main([*command, "--output", output_dir]) for _ in range(2)] == [0, 1]
    assert_rows_equal(spark.read.parquet(output_dir), [("War", 4.5, 2)])


def test_stream_resumes_after_table_compaction(spark, tmp_path, capsys):
    input_dir = tmp_path / "inbox"
    table_dir = tmp_path / "job" / "current"
    command = [
        "stream",
        "audiences",
        "--input",
        str(input_dir),
        "--output",
        str(table_dir.parent),
    ]
    input_dir.mkdir()
    assert main(command) == 1
    assert "needs --data" in capsys.readouterr().err

    command += ["--data", write_tables(tmp_path / "data", TABLES)]
    pq.write_table(arrow_table(TABLES["ratings"], "ratings"), input_dir / "first")
    assert main(command) == 0
    pre_compaction_dirs = [str(path) for path in (table_dir / "data").iterdir()]
    assert main(["compact", "--table", str(table_dir)]) == 0
    assert capsys.readouterr().out.splitlines() == pre_compaction_dirs

    pq.write_table(
        arrow_table([("a", "7", 3.0, None)], "ratings"), input_dir / "second"
    )
    assert main(command) == 0
    assert_rows_equal(
        VersionedTable(spark, str(table_dir)).read(),
        [("7", "F", "35-50", 12.0, 3, 4.0)],
    )


# The reviews are synthetic test data.
HISTORY = {
    "reviews": [
        (f"{category}{i}", f"{text} {i}", None, category, sentiment)
        for text, category, sentiment in (
            ("soft", "BED", "positive"),
            ("cold", "FOOD", "negative"),
        )
        for i in range(40)
    ],
    "ratings": [(user, movie, 4.0, None) for user in "abc" for movie in "12"],
}
NEW_ROWS = {
    "reviews": [("new", "So COLD!", None, None, None)],
    "ratings": [("z", "1", 1.0, None)],
}


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        ("sentiment", ("new", None, None, None, "negative")),
        ("categories", ("new", "FOOD")),
        ("ratings", ("z", "1", 4.0)),
        ("recommender", ("z", 1, "2")),
    ],
)
def test_saved_model_scores_new_rows(spark, tmp_path, kind, expected):
    artifacts_dir = tmp_path / "trained"
    output_dir = str(tmp_path / "out")
    train_data_dir = write_tables(tmp_path / "old", HISTORY)
    new_data_dir = write_tables(tmp_path / "new", NEW_ROWS)
    assert (
        main(["train", kind, "--data", train_data_dir, "--output", str(artifacts_dir)])
        == 0
    )
    model_dir = str(artifacts_dir / "model")
    assert (
        main(
            [
                "predict",
                kind,
                "--model",
                model_dir,
                "--data",
                new_data_dir,
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    assert_rows_equal(spark.read.parquet(output_dir).drop("score"), [expected])
