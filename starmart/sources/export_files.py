"""Read and write tab-separated export files with per-file headers.

Spark's CSV source applies one header to a whole directory. This module instead scans files as text
lines, which can be split freely across tasks, and parses each line using its own file's header.
A *lines* DataFrame has the columns ``file_name``, ``line_no`` and ``line_text``.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping
from functools import cache
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from starmart.operators.joins import lookup_join
from starmart.operators.reshape import union_all
from starmart.sources.scratch import materialize

HeaderNames = Mapping[str, tuple[str, ...]]

_BYTE_ORDER_MARK = "\ufeff"

# Content of a quoted field: non-quote characters or escaped (doubled) quotes.
_QUOTED_TEXT = '[^"]*+(?:""[^"]*+)*+'
_FIELD_AFTER_TAB = f'\t((?:"{_QUOTED_TEXT})?+[^\t]*+)'

# A restored file is a directory of numbered part files. Its name is hex-encoded across nested directories,
# _NAME_DIGITS digits per level, to avoid file system limits on name length and characters.
_NAME_FOLDER = "archived_name_"
_NAME_DIGITS = 200


class _FileLayout(NamedTuple):
    """Positions of a file's requested fields and its header. Later parts of a restored file have no header."""

    places: tuple[int | None, ...]
    header_block: int = -1
    header_line: int = 0

    def added_to(self, lines: DataFrame) -> DataFrame:
        positions_sql = ", ".join(str(position or "NULL") for position in self.places)
        header_position_sql = f"named_struct('block', {self.header_block}L, 'line', {self.header_line}L) AS header_at"
        return lines.selectExpr(
            "*",
            f"CAST(array({positions_sql}) AS array<int>) AS places",
            header_position_sql,
        )


def write_lines(lines: DataFrame, output_dir: str) -> None:
    """Restore archived lines as UTF-8 files in a new directory, splitting large files into parts."""
    max_name_bytes = lines.agg(F.max(F.octet_length("file_name"))).first()[0] or 1
    chunk_starts = range(1, 2 * max_name_bytes, _NAME_DIGITS)
    name_chunks = (
        F.concat(F.lit("x"), F.substring(F.hex("file_name"), start, _NAME_DIGITS))
        for start in chunk_starts
    )
    partition_columns = {
        f"{_NAME_FOLDER}{level}": chunk for level, chunk in enumerate(name_chunks)
    }
    partitioned = lines.repartitionByRange("file_name", "line_no")
    sorted_lines = partitioned.withColumns(partition_columns).sortWithinPartitions(
        *partition_columns, "line_no"
    )
    sorted_lines.select(*partition_columns, "line_text").write.partitionBy(
        *partition_columns
    ).text(output_dir, lineSep="\r\n")


def read_records(
    spark: SparkSession, path: str, header_names: HeaderNames
) -> DataFrame:
    """Read a file, glob or directory tree into records as ``parse_records`` does, in one scan with no shuffle.

    Files may be compressed, and lines may end in LF or CRLF. ``file_name`` is the full path, or the archived
    name for a restored file. Here ``line_no`` is a position struct that sorts like a line number, based on
    the line's index within its file block.

    Only the first line of each block is read up front, to detect headers. The result belongs to a
    separate session, so write it to storage before joining it to other DataFrames.
    """
    session = _block_per_task_session(spark)
    raw_lines = _text(session, [path])
    files_by_layout = _group_files_by_layout(raw_lines, header_names) or {
        _FileLayout((None,) * len(header_names)): []
    }
    scans = [
        layout.added_to(
            _text(session, paths) if len(files_by_layout) > 1 else raw_lines
        )
        for layout, paths in files_by_layout.items()
    ]
    lines = _with_line_positions(union_all(scans)).filter(
        "(line_no.block, line_no.line) > header_at"
    )
    return _select_fields_by_position(_drop_blank_lines(lines), header_names)


def split_fields(line: Column, num_fields: Column | None = None) -> Column:
    """Split a line into fields, keeping quotes. Quoted tabs are literal; an unclosed quote runs to the end of the line.

    Text after the first ``num_fields`` fields may be left unsplit.
    """
    quote_aware = F.regexp_extract_all(
        F.concat(F.lit("\t"), line), F.lit(_FIELD_AFTER_TAB)
    )
    return F.when(line.contains('"'), quote_aware).otherwise(
        F.split(line, "\t", -1 if num_fields is None else num_fields + 1)
    )


def field_value(field: Column) -> Column:
    """Return the unquoted field value, or null if it is empty."""
    unquoted = F.replace(
        F.regexp_extract(field, f'^"({_QUOTED_TEXT})', 1), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), F.nullif(unquoted, F.lit(""))).when(
        field != "", field
    )


def has_unclosed_quote(field: Column) -> Column:
    """Check whether a field has an opening quote but no closing quote."""
    return field.rlike(f'^"{_QUOTED_TEXT}\\z')


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's first non-blank line as ``file_name``, ``header_line`` and ``header`` (the column names).

    The result is materialized so that the planner knows its size and can join it without shuffling the lines.
    """
    join_keys = ["file_name", "line_no"]
    first_lines = materialize(
        _find_header_candidates(lines)
        .groupBy("file_name")
        .agg(F.min("line_no").alias("line_no"))
    )
    headers = _find_header_candidates(
        lines.join(first_lines, join_keys, "semi")
    ).dropDuplicates(join_keys)
    return materialize(
        headers.select("file_name", F.col("line_no").alias("header_line"), "header")
    )


@cache
def header_position(names: tuple[str, ...]) -> Column:
    """Return the 1-based position in ``header`` of the first of ``names`` to match exactly, or null if none does."""
    return F.coalesce(
        *(F.nullifzero(F.array_position("header", name)) for name in names)
    ).cast("int")


def extract_data_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the non-blank lines after each header, joined to their file's row in ``headers``."""
    with_headers = lookup_join(
        _drop_blank_lines(lines),
        headers,
        ["file_name"],
        spread_by="line_no",
        how="inner",
    )
    return with_headers.filter(F.col("line_no") > F.col("header_line"))


def parse_records(
    lines: DataFrame, headers: DataFrame, header_names: HeaderNames
) -> DataFrame:
    """Parse each data line into a row of string columns, without rejecting any line.

    ``header_names`` maps each output column to its accepted header names. Columns missing from
    a file or a short line are null, and extra fields are ignored.
    """
    positions = F.array(*(header_position(names) for names in header_names.values()))
    return _select_fields_by_position(
        extract_data_lines(
            lines, headers.select("file_name", "header_line", positions.alias("places"))
        ),
        header_names,
    )


def _select_fields_by_position(
    lines: DataFrame, header_names: HeaderNames
) -> DataFrame:
    """Select the fields at the positions in each line's ``places`` column."""
    line = F.col("line_text")
    fields_sql = ", ".join(
        f"try_element_at(fields, places[{index}])" for index in range(len(header_names))
    )
    # Unquoting in one loop keeps the generated code small enough for the JVM to compile.
    unquoted = F.when(line.contains('"'), F.transform("picked", field_value)).otherwise(
        F.col("picked")
    )
    parsed = (
        lines.withColumn("fields", split_fields(line, F.array_max("places")))
        .withColumn("picked", F.expr(f"array({fields_sql})"))
        .withColumn("values", unquoted)
    )
    column_exprs = [
        f"nullif(values[{index}], '') AS `{name}`"
        for index, name in enumerate(header_names)
    ]
    return parsed.selectExpr("file_name", "line_no", *column_exprs)


def _block_per_task_session(spark: SparkSession) -> SparkSession:
    """Return a copy of the session in which each task reads at most one block of one file.

    A line's index within its task then equals its index within the block, across scans and retries.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # Copy SQL settings and file system options. Application-level settings already apply to every session.
        if session.conf.isModifiable(name) or not name.startswith("spark."):
            session.conf.set(name, value)
    session.conf.set(
        "spark.sql.files.openCostInBytes",
        spark.conf.get("spark.sql.files.maxPartitionBytes"),
    )
    session.conf.unset("spark.sql.files.maxPartitionNum")
    return session


def _text(session: SparkSession, paths: list[str]) -> DataFrame:
    raw_lines = session.read.schema("value string").text(
        paths, lineSep="\n", recursiveFileLookup=True
    )
    return raw_lines.select(
        "value", "_metadata.file_path", "_metadata.file_block_start"
    )


def _group_files_by_layout(
    raw_lines: DataFrame, header_names: HeaderNames
) -> dict[_FileLayout, list[str]]:
    """Group non-blank files by layout, glob-escaping each path so that it matches only that file."""
    headers: dict[str, Row] = {}
    files_by_layout = defaultdict(set)
    for first_line in sorted(
        _first_lines_of_blocks(raw_lines), key=lambda row: row.line_no
    ):
        _, (_, block, line), header_file, header = headers.setdefault(
            first_line.file_name, first_line
        )
        matches_per_column = (
            (header.index(name) + 1 for name in names if name in header)
            for names in header_names.values()
        )
        positions = tuple(next(matches, None) for matches in matches_per_column)
        layout = (
            _FileLayout(positions, block, line)
            if first_line.file_path == header_file
            else _FileLayout(positions)
        )
        files_by_layout[layout].add(
            re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", unquote(first_line.file_path))
        )
    return {layout: sorted(paths) for layout, paths in files_by_layout.items()}


def _first_lines_of_blocks(raw_lines: DataFrame) -> list[Row]:
    """Collect each block's first header candidate. The result is no longer than Spark's own list of file splits."""
    # The limit stops each task after its first row. The observation captures these rows before the global limit.
    observation = Observation()
    line = F.struct("file_name", "line_no", "file_path", "header")
    first_lines = (
        _find_header_candidates(_with_line_positions(raw_lines))
        .observe(observation, F.collect_list(line).alias("lines"))
        .limit(1)
    )
    return observation.get["lines"] if first_lines.count() else []


def _with_line_positions(raw_lines: DataFrame) -> DataFrame:
    path, line = F.col("file_path"), F.col("value")
    is_restored = path.contains(f"/{_NAME_FOLDER}0=x")
    encoded_path = F.substring_index(path, f"/{_NAME_FOLDER}0=x", -1)
    archived_name = F.unhex(F.regexp_replace(encoded_path, "/[^=]*+(?:=x)?", "")).cast(
        "string"
    )
    part_number = F.substring_index(
        F.substring_index(encoded_path, "-", 2), "-", -1
    ).cast("int")
    position = F.struct(
        F.when(is_restored, part_number).otherwise(0).alias("part"),
        F.col("file_block_start").alias("block"),
        (F.monotonically_increasing_id() % (1 << 33)).alias("line"),
    )
    file_name = F.when(is_restored, archived_name).otherwise(
        F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    )
    without_cr = F.when(
        line.endswith("\r"), F.left(line, F.length(line) - 1)
    ).otherwise(line)
    return raw_lines.withColumns(
        {"file_name": file_name, "line_no": position, "line_text": without_cr}
    )


def _find_header_candidates(lines: DataFrame) -> DataFrame:
    """Strip any leading byte-order mark, drop blank lines and parse each remaining line into a ``header`` array."""
    line = F.col("line_text")
    without_bom = F.when(
        line.startswith(_BYTE_ORDER_MARK), F.substr(line, F.lit(2))
    ).otherwise(line)
    names = F.transform(split_fields(line), field_value)
    return _drop_blank_lines(lines.withColumn("line_text", without_bom)).withColumn(
        "header", names
    )


def _drop_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(F.ltrim("line_text", F.lit(" \t")) != "")
