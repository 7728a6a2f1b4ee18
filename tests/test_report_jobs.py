"""End-to-end tests for the report jobs, mostly run through the CLI."""

import pytest

from stargauge.cli import main
from stargauge.jobs import rating_reports, review_reports
from stargauge.sources.filesystem import Location
from stargauge.sources.lines import parse_user_lines, read_lines
from stargauge.sources.sinks import FINISHED_MARKER
from tests import examples
from tests.support import (
    NO_BROADCAST,
    assert_rows_equal,
    read_output_lines,
    settings,
    write_file,
)

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def output(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def rating_command(tmp_path, output):
    write_file(tmp_path / "ratings" / "1.txt", examples.FIRST_RATINGS)
    write_file(tmp_path / "ratings" / "2.txt", examples.SECOND_RATINGS)
    return [
        "rating-reports",
        *("--movies", write_file(tmp_path / "movies.txt", examples.MOVIES)),
        *("--users", write_file(tmp_path / "users.txt", examples.USERS)),
        *("--ratings", str(tmp_path / "ratings")),
        *("--output", str(output)),
    ]


@pytest.fixture
def review_command(tmp_path, output):
    return [
        "review-reports",
        *("--reviews", write_file(tmp_path / "reviews.csv", examples.REVIEWS)),
        *("--stopwords", write_file(tmp_path / "stopwords.txt", examples.STOPWORDS)),
        *("--output", str(output)),
    ]


def read_job_outputs(output, names):
    return {name: read_output_lines(output / name) for name in names}


def list_output_files(output, *names):
    """Return part file paths. Names are unique per write, so equal paths mean no rewrite."""
    return {path for name in names for path in (output / name).glob("part-*")}


def inject_write_failure(monkeypatch, module, writer_name, name):
    """Make one output fail after its files are written but before it is marked complete."""
    original_write = getattr(module, writer_name)

    def failing_write(df, path, **options):
        should_fail = path.endswith(f"/{name}")
        original_write(df.limit(1) if should_fail else df, path, **options)
        if should_fail:
            raise OSError("stopped")

    monkeypatch.setattr(module, writer_name, failing_write)


def test_rating_reports_resume_after_failure(rating_command, output, monkeypatch):
    with monkeypatch.context() as patch:
        inject_write_failure(patch, rating_reports, "write_report", "gender")
        assert main(rating_command) == 1
    completed_files = list_output_files(output, "movie", "genre", "age")

    assert main(rating_command) == 0
    assert read_job_outputs(output, rating_reports.REPORTS) == examples.RATING_REPORTS
    assert list_output_files(output, "movie", "genre", "age") == completed_files

    all_files = list_output_files(output, *rating_reports.REPORTS)
    assert main([*rating_command, "--strict"]) == 0
    assert list_output_files(output, *rating_reports.REPORTS) == all_files


def test_new_input_file_invalidates_completed_report(rating_command, output, tmp_path):
    assert main([*rating_command, "--only", "genre"]) == 0
    write_file(tmp_path / "ratings" / "3.txt", "1, 30, 1.5, 110\n")
    assert main([*rating_command, "--only", "genre"]) == 0
    expected = ["Comedy\tAvg: 1.50, Count: 1", *examples.RATING_REPORTS["genre"]]
    assert read_output_lines(output / "genre") == expected


def test_bad_ratings_are_quarantined_or_fail_strict_mode(
    spark, rating_command, output, tmp_path
):
    # Synthetic malformed line.
    bad_file = write_file(tmp_path / "ratings" / "3.txt", "1, 10, four, 1\n" * 2)
    command = [*rating_command, "--only", "movie"]
    assert main([*command, "--strict"]) == 1
    assert not output.exists()

    assert main(command) == 0
    assert read_output_lines(output / "movie") == examples.RATING_REPORTS["movie"]
    quarantined_df = spark.read.parquet(str(output / "quarantine" / "ratings"))
    assert_rows_equal(
        quarantined_df, [(f"file:{bad_file}", "1, 10, four, 1", "bad_number", 2)]
    )


def test_incomplete_quarantine_output_is_rewritten(rating_command, output, monkeypatch):
    command = [*rating_command, "--only", "genre"]
    original_create_text = Location.create_text

    def fail_on_quarantine(location, text):
        if "/quarantine/" in str(location):
            raise OSError("stopped")
        original_create_text(location, text)

    with monkeypatch.context() as patch:
        patch.setattr(Location, "create_text", fail_on_quarantine)
        assert main(command) == 1
    completed_files = list_output_files(output, "genre")

    assert main(command) == 0
    assert (output / "quarantine" / "ratings" / FINISHED_MARKER).exists()
    assert list_output_files(output, "genre") == completed_files


def test_invalid_age_affects_only_age_report(spark, rating_command, output, tmp_path):
    # Synthetic malformed age.
    write_file(tmp_path / "users.txt", examples.USERS.replace("1, M, 18", "1, M, teen"))
    assert main([*rating_command, "--strict", "--only", "gender"]) == 0
    assert read_output_lines(output / "gender") == examples.RATING_REPORTS["gender"]
    assert main([*rating_command, "--strict", "--only", "age"]) == 1

    assert main([*rating_command, "--only", "age"]) == 0
    assert all("\t0-18: NA  " in line for line in read_output_lines(output / "age"))
    quarantined_df = spark.read.parquet(str(output / "quarantine" / "users"))
    assert_rows_equal(quarantined_df.select("line"), [("1, M, teen, 3, 00501",)])


def test_best_movie_line_is_omitted_when_title_is_missing(
    rating_command, output, tmp_path
):
    write_file(tmp_path / "ratings" / "3.txt", "1, 77, 5\n" * 5)
    assert main([*rating_command, "--only", "movie"]) == 0
    assert all(
        "\tAverageRating: " in line for line in read_output_lines(output / "movie")
    )


def test_missing_input_fails_job(rating_command, output, tmp_path, capsys):
    assert main([*rating_command, "--movies", str(tmp_path / "absent.txt")]) == 1
    assert "absent.txt" in capsys.readouterr().err
    assert not output.exists()


def test_review_reports_resume_after_failure_in_each_stage(
    review_command, output, monkeypatch
):
    with monkeypatch.context() as patch:
        inject_write_failure(patch, review_reports, "write_cleaned", "cleaned")
        assert main(review_command) == 1
    assert not list_output_files(output, *review_reports.OUTPUTS)

    with monkeypatch.context() as patch:
        inject_write_failure(patch, review_reports, "write_delimited", "top_words")
        assert main(review_command) == 1
    completed_files = list_output_files(
        output, "cleaned", "aspect", "top_related_words"
    )

    assert main(review_command) == 0
    assert (
        list_output_files(output, "cleaned", "aspect", "top_related_words")
        == completed_files
    )
    assert sorted(read_output_lines(output / "cleaned")) == examples.CLEANED_REVIEWS
    assert read_job_outputs(output, review_reports.OUTPUTS) == examples.REVIEW_OUTPUTS


def test_reports_accept_externally_cleaned_table(output, tmp_path):
    # An external table may have unsorted tokens and rows the cleaning stage never produces.
    rows = [
        "1;b,a, ,,b;X;C;negative",
        ";a,a;X;C;negative",
        "3;;X;C;negative",
        "4;c;Y;C;negative",
    ]
    cleaned_path = write_file(tmp_path / "cleaned.txt", "\n".join(rows * 2))
    names = ["top_related_words", "aspect", "most_negative_aspect"]
    command = ["report-cleaned", "--cleaned", cleaned_path, "--output", str(output)]
    assert main([*command, "--top", "3", "--only", *names]) == 0
    assert read_job_outputs(output, names) == {
        "top_related_words": ["C,a,6", "C,b,4", "C,c,2"],
        "aspect": ["X,2", "Y,2"],
        "most_negative_aspect": ["X,negative,6"],
    }


@pytest.mark.parametrize(("job", "name"), [("rating", "gender"), ("review", "cleaned")])
def test_correcting_swapped_inputs_rewrites_outputs(request, output, job, name):
    command = request.getfixturevalue(f"{job}_command")
    swapped_command = [*command[:2], command[4], command[3], command[2], *command[5:]]
    assert main(swapped_command) == 0
    incorrect_lines = read_output_lines(output / name)
    assert main(command) == 0
    assert read_output_lines(output / name) not in (incorrect_lines, [])


def test_single_pass_aggregation_uses_skew_join_for_hot_user_key(
    spark, tmp_path, capsys
):
    for part in range(4):
        write_file(
            tmp_path / "votes" / f"{part}",
            "".join(f"bot, {n}, 4\n" for n in range(2000)),
        )
    users = parse_user_lines(
        read_lines(spark, write_file(tmp_path / "users", "bot, F, 30, 1"))
    )
    skew_join_settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    }
    with settings(spark, NO_BROADCAST | skew_join_settings):
        agg_df = rating_reports._aggregate_ratings(
            read_lines(spark, str(tmp_path / "votes")), users
        )
        assert [(row.gender, row.n_ratings) for row in agg_df.collect()] == [
            ("F", 4)
        ] * 2000
        agg_df.explain()
    assert "skew=true" in capsys.readouterr().out
