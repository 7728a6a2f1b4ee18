"""Test raw line parsing and mean formatting. The malformed lines are synthetic."""

from pyspark.sql import functions as F

from stargauge.functions.audience import AgeBand, age_band
from stargauge.functions.formats import format_shortest_decimal, format_two_decimals
from stargauge.functions.genres import distinct_genres, listed_genres
from stargauge.sources import lines
from tests.support import assert_rows_equal, create_df, utc_datetime, write_file


def assert_parser_output(spark, parser, expected):
    raw_df = create_df(spark, [("file", line) for line in expected], "rating_lines")
    parsed_df = parser(raw_df).drop("file_name")
    assert_rows_equal(parsed_df, [(line, *fields) for line, fields in expected.items()])


def test_parse_rating_lines(spark):
    assert_parser_output(
        spark,
        lines.parse_rating_lines,
        {
            "\t007,7 , 4.50,\t12, extra ": ("ok", "007", "7", 4.5, utc_datetime(12)),
            ", 7, -1e1,,,": ("ok", "", "7", -10.0, None),
            "1, 7, .5, 1700000000000": ("ok", "1", "7", 0.5, None),
            "1, 7, 4/5, 1": ("bad_number", "1", "7", None, utc_datetime(1)),
            "1, 7, 4d": ("bad_number", "1", "7", None, None),
            "1, 7, 1e999": ("bad_number", "1", "7", None, None),
            "1, 7, ,": ("bad_number", "1", "7", None, None),
            "1, 7, ": ("short", "1", "7", None, None),
            ",,,": ("short", "", None, None, None),
            " \t": ("blank", "", None, None, None),
        },
    )


def test_parse_user_lines(spark):
    assert_parser_output(
        spark,
        lines.parse_user_lines,
        {
            "1, F, +25, 3, 00501": ("ok", "1", "F", 25, "3", "00501"),
            "1, , , 3": ("ok", "1", "", None, "3", None),
            "1, M, 31.5, 3": ("bad_number", "1", "M", None, "3", None),
            "1, M, 2147483648, 3": ("bad_number", "1", "M", None, "3", None),
            "1, M, n/a": ("short", "1", "M", None, None, None),
        },
    )


def test_comma_in_title_is_a_delimiter_even_when_quoted(spark):
    assert_parser_output(
        spark,
        lines.parse_movie_lines,
        {
            '1, "Good, Bad", War': ("ok", "1", '"Good', 'Bad"'),
            "2, Plain": ("ok", "2", "Plain", None),
        },
    )


def test_read_lines_combines_files_with_mixed_line_endings(spark, tmp_path):
    paths = [
        write_file(tmp_path / "a.txt", "1, 7, 4\r\n1, 7, 4\r\n"),
        write_file(tmp_path / "b.txt", "1, 7, 4\n2, 7, 3"),
    ]
    ratings = lines.records(lines.parse_rating_lines(lines.read_lines(spark, paths)))
    assert_rows_equal(ratings, [("1", "7", 4.0, None)] * 3 + [("2", "7", 3.0, None)])


def test_listed_and_distinct_genres_handle_blanks_and_duplicates(spark):
    expected = [
        ("War|\tNoir ||War||", ["War", "Noir", "", "War"], ["War", "Noir"]),
        ("|War| ", ["", "War", ""], ["War"]),
        ("||", None, []),
        (None, None, None),
    ]
    genres_df = create_df(spark, [row[:1] for row in expected], "genres string")
    assert_rows_equal(
        genres_df.select("*", listed_genres("genres"), distinct_genres("genres")),
        expected,
    )


def test_age_band_upper_bounds_are_inclusive(spark):
    custom_bands = (
        AgeBand("minor", 17, "avg_minor"),
        AgeBand("adult", None, "avg_adult"),
    )
    expected = [
        (-1, "0-18", "minor"),
        (18, "0-18", "adult"),
        (19, "18-35", "adult"),
        (35, "18-35", "adult"),
        (50, "35-50", "adult"),
        (51, "50+", "adult"),
        (None, None, None),
    ]
    ages_df = create_df(spark, [row[:1] for row in expected], "age int")
    age = F.col("age")
    assert_rows_equal(
        ages_df.select(age, age_band(age), age_band(age, custom_bands)), expected
    )


def test_means_are_formatted_as_float32(spark):
    expected = [
        (3.725, "3.72", "3.725"),
        (3.125, "3.13", "3.125"),
        (10 / 3, "3.33", "3.3333333"),
        (257 / 256, "1.00", "1.0039062"),
        (4.0, "4.00", "4.0"),
        (None, "NaN", "NA"),
    ]
    means_df = create_df(spark, [row[:1] for row in expected], "mean double")
    mean = F.col("mean")
    assert_rows_equal(
        means_df.select(mean, format_two_decimals(mean), format_shortest_decimal(mean)),
        expected,
    )
