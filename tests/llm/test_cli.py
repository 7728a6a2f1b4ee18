import pyarrow.parquet as pq
import pytest

from stargauge.llm.cli import main
from stargauge.llm.tables import SCHEMAS
from tests.support import arrow_table, assert_rows_equal

DOCUMENTS = [(n, "Under the MIT License", "en", f"site{n % 2}", n) for n in range(4)]


@pytest.fixture
def data(spark, tmp_path):
    for name, rows in (
        ("documents", DOCUMENTS),
        ("pages", [(1, "http://a.example", "<p>")]),
    ):
        pq.write_table(arrow_table(rows, SCHEMAS[name]), tmp_path / f"{name}.parquet")
    return ["--data", str(tmp_path)]


def test_query_command_writes_parquet(spark, data, tmp_path):
    output = str(tmp_path / "out")
    assert main(["query", "license_scan", *data, "--output", output]) == 0
    assert_rows_equal(spark.read.parquet(output).select("labels"), [("mit",)] * 4)


def test_shard_command_partitions_by_given_dimension(spark, data, tmp_path):
    output = str(tmp_path / "out")
    assert (
        main(["shard", *data, "--by", "source", "--shards", "2", "--output", output])
        == 0
    )
    expected = [(*row, *divmod(row[0], 2)) for row in DOCUMENTS]
    output_df = spark.read.parquet(output)
    assert output_df.columns[-3:] == ["curve_index", "slot", "shard"]
    assert_rows_equal(output_df.drop("curve_index"), expected)


def test_new_archive_passes_audit_and_is_not_overwritten(data, tmp_path, capsys):
    replica_args = ["--replicas", str(tmp_path / "a"), str(tmp_path / "b")]
    archive_args = ["archive", *data, *replica_args, "--date", "2024-01-01T00:00Z"]
    assert [main(archive_args), main(archive_args), main(["audit", *replica_args])] == [
        0,
        1,
        0,
    ]
    assert "intact" in capsys.readouterr().out
