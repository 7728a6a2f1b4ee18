"""Clean review files and build the eight review outputs from the cleaned table."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stargauge.operators.sizing import repartition_if_small
from stargauge.plans.reviews.cleaning import clean_reviews, filter_valid_reviews
from stargauge.plans.reviews.reports import (
    LABEL_OUTPUTS,
    WORD_OUTPUTS,
    ReportInput,
    input_from_cleaned,
    compute_word_counts,
)
from stargauge.plans.reviews.words import DEFAULT_TOP_K
from stargauge.scratch import materialize, materialize_all
from stargauge.sources.files import Paths
from stargauge.sources.reviews import (
    read_cleaned,
    read_review_csv,
    read_stopwords,
    write_cleaned,
)
from stargauge.sources.sinks import OutputFolder, input_signature, write_delimited
from stargauge.sources.versioned import VersionedTable

CLEANED = "cleaned"
OUTPUTS = (*WORD_OUTPUTS, *LABEL_OUTPUTS)


def stage_records(records: DataFrame) -> DataFrame:
    """Stage the valid CSV records as Parquet, which is cheap to rescan and splits evenly."""
    return repartition_if_small(
        materialize(filter_valid_reviews(records), "review-records")
    )


def clean_review_files(
    spark: SparkSession,
    reviews: Paths,
    stopwords: Paths,
    output: str,
    first_column: bool = False,
) -> str:
    """Clean CSV files into ``<output>/cleaned``, unless already complete, and return that path.

    With ``first_column``, stopwords are read from the first tab-separated field of each line.
    """

    def clean_and_write(path: str) -> None:
        records = stage_records(read_review_csv(spark, reviews))
        write_cleaned(
            clean_reviews(records, read_stopwords(spark, stopwords, first_column)), path
        )

    signature = input_signature(spark, reviews, stopwords, first_column=first_column)
    folder = OutputFolder(spark, output, signature)
    folder.produce(CLEANED, clean_and_write)
    return folder.path(CLEANED)


def write_review_outputs(
    reviews: ReportInput,
    folder: OutputFolder,
    names: Sequence[str] = OUTPUTS,
    k: int = DEFAULT_TOP_K,
) -> dict[str, DataFrame]:
    """Write each pending output in ``names`` as comma-separated lines and return the DataFrames.

    The reviews are scanned once for all word outputs and once for all label outputs.
    """
    if unknown := set(names) - set(OUTPUTS):
        raise ValueError(f"unknown outputs: {sorted(unknown)}")
    pending = [name for name in names if not folder.is_finished(name)]
    output_dfs = materialize_all(_build_outputs(reviews, pending, k))
    folder.produce_all(
        {
            name: partial(write_delimited, table, separator=",")
            for name, table in output_dfs.items()
        }
    )
    return output_dfs


def _build_outputs(
    reviews: ReportInput, names: Sequence[str], k: int
) -> dict[str, DataFrame]:
    """Build the requested outputs, first materializing any counts shared by more than one."""
    word_outputs = {name: WORD_OUTPUTS[name] for name in names if name in WORD_OUTPUTS}
    label_outputs = {
        name: LABEL_OUTPUTS[name] for name in names if name in LABEL_OUTPUTS
    }
    counts = {
        "words": compute_word_counts(reviews.tokenized, word_outputs.values()),
        "labels": reviews.label_counts,
    }
    n_consumers = {"words": len(word_outputs), "labels": len(label_outputs)}
    counts |= materialize_all(
        {kind: counts[kind] for kind in counts if n_consumers[kind] > 1}
    )
    return {
        **{
            name: output.derive(counts["words"], k)
            for name, output in word_outputs.items()
        },
        **{name: derive(counts["labels"]) for name, derive in label_outputs.items()},
    }


def report_on_cleaned(
    spark: SparkSession,
    cleaned: Paths,
    output: str,
    names: Sequence[str] = OUTPUTS,
    k: int = DEFAULT_TOP_K,
) -> dict[str, DataFrame]:
    """Read a cleaned table and write each requested output to ``<output>/<name>``."""
    folder = OutputFolder(spark, output, input_signature(spark, cleaned, k=k))
    return write_review_outputs(
        input_from_cleaned(read_cleaned(spark, cleaned)), folder, names, k
    )


def report_on_table(
    table: VersionedTable,
    output: str,
    names: Sequence[str] = OUTPUTS,
    k: int = DEFAULT_TOP_K,
) -> dict[str, DataFrame]:
    """Like ``report_on_cleaned``, for a versioned cleaned table updated by merges and revisions."""
    folder = OutputFolder(table.spark, output, f"{table.signature()} k={k}")
    return write_review_outputs(input_from_cleaned(table.read()), folder, names, k)


def run_review_reports(
    spark: SparkSession,
    reviews: Paths,
    stopwords: Paths,
    output: str,
    names: Sequence[str] = OUTPUTS,
    k: int = DEFAULT_TOP_K,
    first_column: bool = False,
) -> dict[str, DataFrame]:
    """Clean review files and write their reports. A restarted run skips completed outputs."""
    cleaned_path = clean_review_files(spark, reviews, stopwords, output, first_column)
    return report_on_cleaned(spark, cleaned_path, output, names, k)
