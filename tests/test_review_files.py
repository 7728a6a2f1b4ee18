"""Tests for review file readers and writers. All data, including malformed input, is synthetic."""

import csv
import io
import random

import pytest

from stargauge.sources.reviews import (
    read_cleaned,
    read_review_csv,
    read_stopwords,
    stream_review_csv,
    write_cleaned,
)
from tests.support import (
    assert_rows_equal,
    create_df,
    read_output_lines,
    settings,
    write_file,
)

EDGE_CASE_FRAGMENTS = [
    "a",
    "é",
    " ",
    "\t",
    ";",
    '"',
    '"',
    "\\",
    "\n",
    "\r\n",
    "\ra",
    "#",
    "\x00",
]


def split_size_settings(n_bytes: int) -> dict[str, str]:
    return {
        "spark.sql.files.maxPartitionBytes": str(n_bytes),
        "spark.sql.files.openCostInBytes": "0",
    }


def random_csv(rng: random.Random) -> str:
    def random_field() -> str:
        text = "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 5)))
        must_quote = text.startswith('"') or any(char in text for char in ";\r\n")
        return (
            '"' + text.replace('"', '""') + '"'
            if must_quote or rng.random() < 0.3
            else text
        )

    records = (
        ";".join(random_field() for _ in range(rng.randint(1, 7))) for _ in range(40)
    )
    return "".join(
        record + rng.choice(["\n", "\r\n", "\r", "\r\n\r\n"]) for record in records
    )


@pytest.mark.parametrize(
    "split_above", [10**9, 950], ids=["whole files", "larger files split"]
)
def test_csv_reader_matches_standard_library(spark, tmp_path, split_above):
    rng, expected = random.Random(1), []
    for file_index in range(20):
        text = random_csv(rng)
        write_file(tmp_path / f"{file_index}.csv", text)
        for record in csv.reader(io.StringIO(text, newline=None), delimiter=";"):
            if any(record[:5]):
                expected.append([field or None for field in (record + [""] * 5)[:5]])
    file_sizes = [path.stat().st_size for path in tmp_path.iterdir()]
    assert min(file_sizes) <= 950 < max(file_sizes)
    with settings(spark, split_size_settings(200)):
        assert_rows_equal(
            read_review_csv(spark, str(tmp_path), split_above).drop("file_name"),
            expected,
        )


def test_quoted_field_with_embedded_csv_can_span_multiple_splits(spark, tmp_path):
    embedded_csv = "7;text;A;B;positive\n" * 20 + '8;"x";A\n' * 20
    escaped_csv = embedded_csv.replace('"', '""')
    write_file(tmp_path / "a.csv", f'1;5" nail\r2;"{escaped_csv}";"A\n"\r3;last')
    with settings(spark, split_size_settings(50)):
        reviews_df = read_review_csv(spark, str(tmp_path), split_above=0)
    assert_rows_equal(
        reviews_df.select("id", "review", "aspect"),
        [("1", '5" nail', None), ("2", embedded_csv, "A\n"), ("3", "last", None)],
    )


@pytest.mark.parametrize("way", ["whole", "split", "streamed"])
def test_all_read_modes_return_same_records(spark, tmp_path, way):
    input_dir = tmp_path / "inbox"
    long_field = 'a""\n' * 50_000
    text = f'\ufeff1;good\r2;"a\rb\r\nc"\r\n3;ok\n\r4;"{long_field}"\r5;"never closed\n'
    write_file(input_dir / "a.csv", text)
    if way == "streamed":
        writer = stream_review_csv(spark, str(input_dir), 1).writeStream.trigger(
            availableNow=True
        )
        options = {"checkpointLocation": str(tmp_path / "checkpoint")}
        writer.start(str(tmp_path / "out"), "parquet", **options).awaitTermination()
        reviews_df = spark.read.parquet(str(tmp_path / "out"))
    else:
        reviews_df = read_review_csv(
            spark, str(input_dir), split_above=0 if way == "split" else 10**9
        )
    expected_texts = [
        "good",
        "a\nb\nc",
        "ok",
        long_field.replace('""', '"'),
        "never closed",
    ]
    assert_rows_equal(
        reviews_df.select("id", "review"), zip("12345", expected_texts, strict=True)
    )


def test_unclosed_quote_does_not_affect_other_files(spark, tmp_path):
    write_file(
        tmp_path / "a.csv", '1;"never closed;A;B;positive\n2;text;A;B;positive\n'
    )
    write_file(tmp_path / "b.csv", "3;fine;A;B;negative")
    reviews_df = read_review_csv(spark, str(tmp_path)).filter("file_name LIKE '%b.csv'")
    assert_rows_equal(
        reviews_df.drop("file_name"), [("3", "fine", "A", "B", "negative")]
    )


def test_stopwords_are_read_verbatim(spark, tmp_path):
    path = write_file(tmp_path / "stopwords.txt", 'và\r\n\nVà\n và\t\n"hai từ"\n')
    assert_rows_equal(
        read_stopwords(spark, path), [("và",), ("Và",), (" và\t",), ('"hai từ"',)]
    )


def test_stopwords_first_column_option_ignores_second_column(spark, tmp_path):
    path = write_file(tmp_path / "stopwords.txt", "và\tchecked\r\tempty\nlà\n")
    assert_rows_equal(
        read_stopwords(spark, path, first_column=True), [("và",), ("là",)]
    )


def test_cleaned_table_round_trips(spark, tmp_path):
    rows = [
        (' "1" ', "\ta,50%3b,%25,c\\", None, "50%", None),
        ("a;b", "x", "line\nbreak\r", "%3B%253B%%0A", "positive "),
    ]
    write_cleaned(create_df(spark, rows, "reviews"), str(tmp_path / "cleaned"))
    assert ' "1" ;\ta,50%3b,%25,c\\;;50%;' in read_output_lines(tmp_path / "cleaned")
    assert_rows_equal(read_cleaned(spark, str(tmp_path / "cleaned")), rows)
