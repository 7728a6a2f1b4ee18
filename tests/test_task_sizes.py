"""Tests that task counts for high-cardinality aggregations scale with the ratings input size."""

import pytest

from stargauge.queries.catalog import discover_queries
from tests.support import (
    assert_rows_equal,
    collect_rows,
    settings,
    stages_run,
    write_tables,
)

N_RATINGS = 30_000
QUERIES = [
    "user_rating_profiles",
    "rating_integrity_audit",
]


@pytest.mark.parametrize("name", QUERIES)
def test_no_task_aggregates_an_entire_ratings_file_split(spark, tmp_path, name):
    tables = {
        "ratings": [
            (str(n % 101), str(n % 499), 1.0 + n % 5, None) for n in range(N_RATINGS)
        ],
        "movies": [(str(n), None, f"A{n % 3}|B{n % 2}") for n in range(499)],
    }
    run_query = discover_queries()[name].run
    data_dir = write_tables(tmp_path, tables)
    expected = collect_rows(run_query(spark, data_dir).drop("segment"))
    split_bytes = str((tmp_path / "ratings.parquet").stat().st_size)
    with (
        settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}),
        stages_run(spark) as stages,
    ):
        assert_rows_equal(run_query(spark, data_dir).drop("segment"), expected)
    task_counts = [
        stage.numTasks() for stage in stages if stage.shuffleReadRecords() >= N_RATINGS
    ]
    assert min(task_counts) >= 32
