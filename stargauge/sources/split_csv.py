"""Find record boundaries in CSV with multiline quoted fields, from whole files or input splits.

A record ends at an LF, CRLF or lone CR outside quotes; inside quotes these are normalized to LF.
Both read paths use the same field patterns, so they produce the same records for a given file.

A task that starts in the middle of a file cannot know whether it is inside quotes. However, each
line's state transition can be computed without context: it preserves the quote state, toggles it,
or resets it to a fixed value. The same holds for a whole split. So each split's transition is
computed independently, the transitions are composed in order, and lines are grouped into records.
"""

import re

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stargauge.scratch import materialize

_SPLIT_KEYS = ("file_name", "split")
_UNCLOSED_QUOTE_PATTERN = '"(?:[^"]++|"")*+'


def _field_pattern(separator: str) -> str:
    """Return the regex for a complete field. Only a leading quote starts a quoted field."""
    return rf'(?:{_UNCLOSED_QUOTE_PATTERN}"|(?!"))[^{re.escape(separator)}\n]*+'


def _leading_fields_pattern(separator: str) -> str:
    return f"(?:{_field_pattern(separator)}{re.escape(separator)})*+"


def split_files_into_records(files_df: DataFrame, separator: str) -> DataFrame:
    """Split files, read or streamed with ``wholetext``, into ``(file_name, record)`` rows."""
    normalized = F.replace(
        F.replace("value", F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n")
    )
    # Strip the byte order mark and the final newline to match the line-based reader.
    text = F.regexp_extract(normalized, r"(?s)\A\uFEFF?+(.*(?=\n\z)|.*)", 1)
    record_pattern = rf"({_leading_fields_pattern(separator)}(?:{_field_pattern(separator)}|{_UNCLOSED_QUOTE_PATTERN}))(?:\n|\z)"
    records = F.explode_outer(F.regexp_extract_all(text, F.lit(record_pattern), 1))
    return files_df.select("_metadata.file_path", records).toDF("file_name", "record")


def merge_lines_into_records(text_df: DataFrame, separator: str) -> DataFrame:
    """Merge lines from ``spark.read.text`` into ``(file_name, record)`` rows."""
    lines_df = materialize(_with_quote_transitions(text_df, separator), "csv-lines")
    split_window = Window.partitionBy(*_SPLIT_KEYS).orderBy("position")
    quote_state_df = _with_quote_state(
        lines_df.join(_get_initial_quote_states(lines_df), list(_SPLIT_KEYS)),
        split_window,
        F.col("starts_inside"),
    )
    starts_record = (
        F.coalesce(F.lag("ends_inside").over(split_window), "starts_inside") == 0
    )
    # The fragment with ``piece`` 0 continues a record from the previous split.
    fragments_df = (
        quote_state_df.withColumn("starts_record", starts_record)
        .withColumn("piece", F.count_if("starts_record").over(split_window))
        .groupBy(*_SPLIT_KEYS, "piece")
        .agg(
            _concat_lines("position"),
            F.max_by("ends_inside", "position").alias("ends_inside"),
        )
    )
    is_complete = (F.col("piece") > 0) & (F.col("ends_inside") == 0)
    complete_df = fragments_df.filter(is_complete).select("file_name", "text")
    return complete_df.unionByName(
        _merge_boundary_records(fragments_df.filter(~is_complete))
    ).toDF("file_name", "record")


def _with_quote_transitions(text_df: DataFrame, separator: str) -> DataFrame:
    """Compute each line's quote state transition.

    ``opens`` is 1 if the line ends inside quotes when it starts outside them. ``resets`` is true
    if the line ends in the same state regardless of its initial state.
    """
    pattern = rf"\A{_leading_fields_pattern(separator)}{_UNCLOSED_QUOTE_PATTERN}\z"
    end_state_from_outside = F.col("value").rlike(pattern)
    end_state_from_inside = F.concat(F.lit('"'), "value").rlike(pattern)
    return text_df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("text"),
        end_state_from_outside.cast("int").alias("opens"),
        (end_state_from_outside == end_state_from_inside).alias("resets"),
    )


def _with_quote_state(
    transitions_df: DataFrame, window: WindowSpec, initial_state: Column
) -> DataFrame:
    """Add ``ends_inside`` to lines or splits: the parity of ``opens`` since the last reset."""
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n_opens = F.col("n_opens")
    opens_before_reset = F.max(F.when(F.col("resets"), n_opens - F.col("opens"))).over(
        running_window
    )
    return transitions_df.withColumn(
        "n_opens", F.sum("opens").over(running_window)
    ).withColumn(
        "ends_inside",
        F.coalesce(n_opens - opens_before_reset, n_opens + initial_state) % 2,
    )


def _get_initial_quote_states(lines_df: DataFrame) -> DataFrame:
    """Compute each split's initial quote state (``starts_inside``) without reading the text."""
    outside_quotes = F.lit(0)
    splits_df = (
        _with_quote_state(
            lines_df,
            Window.partitionBy(*_SPLIT_KEYS).orderBy("position"),
            outside_quotes,
        )
        .groupBy(*_SPLIT_KEYS)
        .agg(
            F.max_by("ends_inside", "position").alias("opens"),
            F.max("resets").alias("resets"),
        )
    )
    file_window = Window.partitionBy("file_name").orderBy("split")
    starts_inside = (
        F.lag("ends_inside", default=0).over(file_window).alias("starts_inside")
    )
    return _with_quote_state(splits_df, file_window, outside_quotes).select(
        *_SPLIT_KEYS, starts_inside
    )


def _merge_boundary_records(fragments_df: DataFrame) -> DataFrame:
    """Reassemble records that cross split boundaries. Each split has at most two such fragments."""
    file_window = Window.partitionBy("file_name").orderBy("split", "piece")
    return (
        fragments_df.withColumn(
            "number", F.count_if(F.col("piece") > 0).over(file_window)
        )
        .groupBy("file_name", "number")
        .agg(_concat_lines("split"))
        .drop("number")
    )


def _concat_lines(order_col: str) -> Column:
    sorted_lines = F.sort_array(F.collect_list(F.struct(order_col, "text")))
    return F.array_join(sorted_lines["text"], "\n").alias("text")
