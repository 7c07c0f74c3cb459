"""Parallel reader for very large CSV files that may contain multiline values.

A task that starts in the middle of a file cannot tell whether it is inside a quoted field. However,
nearly every line looks like a complete record (``is_whole``). The first pass groups lines into
chunks and keeps only the text of the incomplete lines, plus each chunk's final quote state for both
possible initial states. Propagating these states through the file gives each chunk's actual initial
state. The second pass parses complete lines in place, except in the rare chunks where such a line
is actually part of a quoted value. As a result, little more than the multiline records is shuffled.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.functions import csv_syntax
from claimlake.functions.evaluation import evaluate_once
from claimlake.operators.running import (
    RunningWindow,
    add_running_aggregates,
    running_max,
    running_sum,
)
from claimlake.runtime.scratch import materialize

# Not an integer, so chunk boundaries cannot stay aligned with records that span a fixed number of lines.
_LINES_PER_CHUNK = 2_000 * math.e

_CHUNK_KEY = ["file_path", "block", "piece"]


def split_into_records(lines_df: DataFrame, header: list[str]) -> DataFrame:
    """Parse LF-delimited lines from the text source into records with ``file_path``, ``fields`` and ``is_header``.

    Raises ``ValueError`` if a file ends inside a quoted field or starts with data instead of a header.
    """
    chunked_df = _assign_chunks(lines_df, header)
    chunks_df = materialize(_aggregate_chunks(chunked_df))
    runs_df = materialize(_group_chunks_into_runs(chunks_df))
    _raise_on_malformed_files(runs_df, header)

    misclassified_df = materialize(
        runs_df.filter("hides_whole_lines").select(_CHUNK_KEY)
    )
    single_line_df = (
        chunked_df.filter("is_whole")
        .select(*_CHUNK_KEY, "record")
        .join(misclassified_df, _CHUNK_KEY, "left_anti")
    )
    text_df = chunks_df.filter("text <> ''").select(*_CHUNK_KEY, "text")
    if not misclassified_df.isEmpty():
        reread_df = chunked_df.select(*_CHUNK_KEY, "line", "value").join(
            misclassified_df, _CHUNK_KEY, "left_semi"
        )
        full_text_df = reread_df.groupBy(_CHUNK_KEY).agg(
            _concat_in_order(F.col("line"), F.concat("value", F.lit("\n"))).alias(
                "text"
            )
        )
        text_df = text_df.join(misclassified_df, _CHUNK_KEY, "left_anti").union(
            full_text_df
        )

    run_text_df = (
        text_df.join(runs_df, _CHUNK_KEY)
        .groupBy("file_path", "run")
        .agg(_concat_in_order(_chunk_position(), F.col("text")).alias("text"))
    )
    exploded_records = F.posexplode_outer(
        csv_syntax.split_records(F.col("text"))
    ).alias("at", "record")
    reassembled_df = (
        run_text_df.select("file_path", "run", exploded_records)
        .dropna()
        .selectExpr("file_path", "record", "run = 0 AND at = 0")
    )
    records_df = single_line_df.select(
        "file_path", "record", F.lit(False).alias("is_header")
    ).union(reassembled_df)
    return records_df.select(
        "file_path",
        "is_header",
        evaluate_once(csv_syntax.parse_record(F.col("record"))).alias("fields"),
    )


def _chunk_position() -> Column:
    return F.struct("block", "piece")


def _concat_in_order(sort_key: Column, text: Column) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(sort_key, text.alias("text"))))["text"], ""
    )


def _assign_chunks(lines_df: DataFrame, header: list[str]) -> DataFrame:
    """Add each line's chunk key, ``record`` (without the line ending) and ``is_whole`` flag (false for headers)."""
    numbered_df = lines_df.select(
        "_metadata.file_path",
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        "value",
    )
    value = F.col("value")
    record = F.col("record")
    opens_quote = F.col("opens")
    stripped_line = F.when(
        value.endswith("\r"), F.left(value, F.length(value) - 1)
    ).otherwise(value)
    comma_count = F.octet_length(record) - F.octet_length(F.replace(record, F.lit(",")))
    field_count = F.when(
        record.contains('"'), F.array_size(csv_syntax.split_fields(record))
    ).otherwise(comma_count + 1)
    is_data = (record != "") & (_first_field(record) != _first_field(F.lit(header[0])))
    flagged_df = numbered_df.withColumn(
        "record", evaluate_once(stripped_line)
    ).withColumn("opens", csv_syntax.has_unclosed_quote(record))
    chunk_id = F.floor(F.col("line") / _LINES_PER_CHUNK)
    return flagged_df.withColumns(
        {
            "piece": chunk_id,
            "is_whole": ~opens_quote & (field_count == len(header)) & is_data,
        }
    )


def _first_field(record: Column) -> Column:
    return F.lower(F.replace(F.substring_index(record, ",", 1), F.lit('"')))


def _aggregate_chunks(chunked_df: DataFrame) -> DataFrame:
    value = F.col("value")
    is_complete = F.col("is_whole")
    quote_stays_open = ~value.contains('"') | csv_syntax.has_unclosed_quote(
        F.concat(F.lit('"'), value)
    )
    text = F.when(~is_complete, F.concat(value, F.lit("\n")))
    line_info = F.struct(
        "line",
        "opens",
        quote_stays_open.alias("stays_open"),
        is_complete,
        text.alias("text"),
    )

    def update_state(state: Column, line: Column) -> Column:
        in_quotes = F.when(state["is_open"], line["stays_open"]).otherwise(
            line["opens"]
        )
        return F.struct(
            in_quotes.alias("is_open"),
            (state["hides"] | state["is_open"] & line["is_whole"]).alias("hides"),
        )

    def get_final_state(starts_in_quotes: bool) -> Column:
        initial_state = F.struct(F.lit(starts_in_quotes), F.lit(False)).cast(
            "struct<is_open: boolean, hides: boolean>"
        )
        return F.aggregate("marks", initial_state, update_state)

    chunks_df = chunked_df.groupBy(_CHUNK_KEY).agg(
        F.sort_array(F.collect_list(line_info)).alias("marks"),
        F.min_by(is_complete, F.when(F.col("record") != "", F.col("line"))).alias(
            "starts_whole"
        ),
    )
    incomplete_text = F.array_join("marks.text", "").alias("text")
    return chunks_df.select(
        *_CHUNK_KEY,
        incomplete_text,
        "starts_whole",
        get_final_state(False).alias("outside"),
        get_final_state(True).alias("inside"),
    )


def _group_chunks_into_runs(chunks_df: DataFrame) -> DataFrame:
    """Group chunks into runs that start and end on record boundaries, numbered from 0 in each file.

    Blank chunks never end a run. Each chunk resets the quote state to a fixed value, toggles it, or
    leaves it unchanged. Its final state is therefore that of the last reset with all later toggles applied.
    """
    open_from_outside = F.col("outside.is_open")
    open_from_inside = F.col("inside.is_open")
    reset_state = F.struct(
        _chunk_position(),
        (open_from_outside.cast("int") - F.col("flips")).alias("base"),
    )
    ends_in_quotes = (
        F.pmod(F.coalesce("fixed.base", F.lit(0)) + F.col("flips"), F.lit(2)) == 1
    )
    ends_run = (~ends_in_quotes & F.col("starts_whole").isNotNull()).cast("int")
    preceding_aggs = {
        "run": running_sum(ends_run),
        "previous": running_max(
            F.struct(_chunk_position(), ends_in_quotes.alias("ends_open"))
        ),
    }
    states_df = add_running_aggregates(
        chunks_df.drop("text"),
        "file_path",
        RunningWindow(
            _chunk_position(),
            {"flips": running_sum((open_from_outside & ~open_from_inside).cast("int"))},
        ),
        RunningWindow(
            _chunk_position(),
            {
                "fixed": running_max(
                    F.when(open_from_outside == open_from_inside, reset_state)
                )
            },
        ),
        RunningWindow(_chunk_position(), preceding_aggs, exclusive=True),
    )
    return states_df.select(
        *_CHUNK_KEY,
        "starts_whole",
        ends_in_quotes.alias("ends_open"),
        F.coalesce("run", F.lit(0)).alias("run"),
        F.expr("if(previous.ends_open, inside.hides, outside.hides)").alias(
            "hides_whole_lines"
        ),
    )


def _raise_on_malformed_files(runs_df: DataFrame, header: list[str]) -> None:
    checks = [
        F.max_by("ends_open", _chunk_position()).alias("is_cut_off"),
        F.min_by("starts_whole", _chunk_position()).alias("is_headless"),
    ]
    files_df = runs_df.dropna(subset="starts_whole").groupBy("file_path").agg(*checks)
    if malformed_file := files_df.filter("is_cut_off OR is_headless").first():
        reason = (
            "ends inside a quoted field"
            if malformed_file.is_cut_off
            else f"lacks the header {', '.join(header)}"
        )
        raise ValueError(f"{malformed_file.file_path} {reason}")
