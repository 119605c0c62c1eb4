"""Parse landing files into staging rows.

Each file is a row with `file_path` and `content`; other columns are passed through to its lines.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.text import extract_province
from skyledger.operators.ordered import NumberedRows, number_sorted
from skyledger.rules import HORIZON_HOURS
from skyledger.schemas import LINE_FIELDS
from skyledger.session import materialize_compactly


def filter_csv_files(files: DataFrame) -> DataFrame:
    """Keep only CSV files; other files are incomplete or unrelated to this pipeline."""
    return files.where("endswith(file_path, '.csv')")


def assemble_files(parts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Concatenate each file's parts into `content` in `delivery` order and list their `addresses`.

    A file's `problem` is set if any of its parts has one.
    """
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("delivery", "address", "content"))
    )
    files = parts.groupBy(*keys, "file_path")
    return (
        files.agg(sorted_parts.alias("parts"), F.max("problem").alias("problem"))
        .selectExpr(
            "*",
            "array_join(parts.content, '') AS content",
            "parts.address AS addresses",
        )
        .drop("parts")
    )


def parse_lines(files: DataFrame, max_lines: int = HORIZON_HOURS) -> DataFrame:
    """Split files into lines with `line_no`, `fields` and a rejection `reason` (null if valid).

    Only a file's first `max_lines` lines can be loaded. Empty lines after them are not reported.
    """
    split_expr = r"split(replace(replace(content, '\r\n', '\n'), '\r', '\n'), '\n')"
    lines = (
        files.withColumn("pieces", F.expr(split_expr))
        .withColumn("piece_count", F.size("pieces"))
        .selectExpr("*", "posexplode_outer(pieces) AS (index, line)")
        .withColumn("line_no", F.expr("index + 1"))
        # The empty string after a trailing newline does not count as a line.
        .where(f"line <> '' OR (line_no < piece_count AND line_no <= {max_lines})")
        .drop("content", "addresses", "pieces", "piece_count", "index")
    )
    trimmed_line = F.expr("if(endswith(line, ';'), trim(TRAILING ';' FROM line), line)")
    parsed_line = F.struct(
        F.split(trimmed_line, ";").alias("fields"),
        extract_province(F.substring_index("line", ";", 1)).alias("province"),
    )
    reason = f"""CASE WHEN line_no > {max_lines} THEN 'past_limit'
                      WHEN line = '' THEN 'blank'
                      WHEN size(fields) < {len(LINE_FIELDS)} THEN 'short'
                      WHEN province IS NULL THEN 'no_province' END"""
    # Use a generator to split each line only once; a projection would be inlined into each filter.
    return lines.select("*", F.inline_outer(F.array(parsed_line))).selectExpr(
        "*",
        "if(fields = array(''), 0, size(fields)) AS field_count",
        f"{reason} AS reason",
    )


def loaded_lines(lines: DataFrame) -> DataFrame:
    """Return the valid parsed lines, with one string column per field."""
    field_exprs = (
        f"fields[{index}] AS {name}" for index, name in enumerate(LINE_FIELDS) if index
    )
    valid_lines = lines.where("reason IS NULL").selectExpr("*", *field_exprs)
    return valid_lines.drop("line", "fields", "field_count", "reason")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the parsed lines that have a rejection reason."""
    return lines.where("reason IS NOT NULL").drop("fields", "province")


def build_staging_rows(
    files: DataFrame, order: Sequence[str] = ("file_path",)
) -> NumberedRows:
    """Return valid lines with a sequential `id` from 1, sorted by file `order`, then `line_no`.

    Files are sorted before they are split, which shuffles far fewer rows than sorting lines.
    """
    valid_lines = loaded_lines(parse_lines(files.orderBy(*order)))
    return number_sorted(valid_lines, store=materialize_compactly)


def stage_with_rejects(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the staging rows and the rejected lines, parsing the files only once."""
    parsed = parse_lines(files.orderBy("file_path"))
    pruned = parsed.withColumn("line", F.expr("if(reason IS NULL, NULL, line)"))
    numbered = number_sorted(pruned, counted="reason IS NULL").rows
    return loaded_lines(numbered), rejected_lines(numbered).drop("id")
