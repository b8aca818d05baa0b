"""Raw inputs: yearly swipe rows, re-delivered text lines, question batches."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile import schemas
from turnstile.functions.csvline import split_csv_line, strip_line_end
from turnstile.operators.records import whole_records


def table_path(data_dir: str, name: str) -> str:
    """Path of a Parquet table named ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_swipe_rows(spark: SparkSession, path: str,
                    years: Iterable[int] | None = None) -> DataFrame:
    """Rows of the yearly swipe files, optionally limited to some file years.

    The year filter is a plain predicate on ``file_year`` so it reaches the
    Parquet scan (row-group skipping, or partition pruning when the files
    are partitioned by year).
    """
    df = spark.read.schema(schemas.SWIPE_ROWS).parquet(path)
    if years is not None:
        df = df.where(F.col("file_year").isin([int(y) for y in years]))
    return df


def read_swipe_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw text lines of a delivered swipe file."""
    return spark.read.schema(schemas.SWIPE_LINES).parquet(path)


def read_swipe_arrivals(spark: SparkSession, path: str) -> DataFrame:
    """When each swipe row arrived, and in which upload."""
    return spark.read.schema(schemas.SWIPE_ARRIVALS).parquet(path)


def read_year_files(spark: SparkSession, path: str, years: Iterable[int] | None = None) -> DataFrame:
    """Records of the yearly CSV files in a folder: (line_no, file_year, line).

    The year is the last four digits of a file's name (``swipes_2016.csv``);
    files named otherwise, or of other years than ``years``, are not read. Large files
    are read in parallel. A record is a line, or several if a quoted field holds line
    breaks. ``line_no`` is no count but grows with a record's place in its file.
    """
    named = "[0-9][0-9][0-9][0-9]" if years is None else "{" + ",".join(f"{int(y):04d}" for y in years) + "}"
    lines = spark.read.option("pathGlobFilter", f"*{named}.csv").option("lineSep", "\n").text(path)
    records = whole_records(lines.select(
        F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("row"), F.col("value").alias("line")))
    return records.select("line_no", F.regexp_extract("file", r"([0-9]{4})\.csv$", 1).cast("int").alias("file_year"), "line")


def read_visit_questions(spark: SparkSession, path: str) -> DataFrame:
    """A batch of visit questions."""
    return spark.read.schema(schemas.VISIT_QUESTIONS).parquet(path)


def lines_to_fields(lines: DataFrame) -> DataFrame:
    """Split raw lines into positional fields (the CSV scan of a delivered file).

    One row per line except blank ones (empty, or only a carriage return).
    One carriage return at the end is not part of the line. ``n_fields``
    counts all fields; the nine named columns hold fields 0 to 8, null where
    the line is shorter. Extra fields are counted but not kept.
    """
    text = strip_line_end(F.col("line"))
    split = (lines.select("line_no", "file_year", text.alias("_text"))
             .where(F.col("_text") != "")
             .select("line_no", "file_year", split_csv_line(F.col("_text")).alias("_fields")))
    named = [F.try_element_at("_fields", F.lit(i + 1)).alias(name)
             for i, name in enumerate(schemas.LINE_FIELDS)]
    return split.select("line_no", "file_year",
                        F.size("_fields").cast("int").alias("n_fields"), *named)


# --- the same result stated in SQL (DuckDB dialect), used to test the job ---
# Fields are taken left to right after a leading comma: a quoted run that
# closes with what follows it, a quoted run open to the line end, or plain text up to a comma.

CSV_SCAN_SQL = r"""
WITH texts AS (
  SELECT line_no, file_year, regexp_replace(line, '\r$', '') AS text FROM swipe_lines),
raw AS (
  SELECT line_no, file_year,
         regexp_extract_all(',' || text, ',("(?:[^"]|"")*"(?:[^",][^,]*)?|"(?:[^"]|"")*$|[^,]*)', 1) AS parts
  FROM texts WHERE text <> ''),
fields AS (
  SELECT line_no, file_year, list_transform(parts, lambda p:
           CASE WHEN regexp_full_match(p, '"(?:[^"]|"")*"([^"][^,]*)?')
                  THEN replace(regexp_extract(p, '^"((?:[^"]|"")*)"', 1), '""', '"')
                       || regexp_extract(p, '^"(?:[^"]|"")*"(.*)$', 1, 's')
                WHEN regexp_full_match(p, '"(?:[^"]|"")*') THEN replace(p[2:], '""', '"')
                ELSE p END) AS f
  FROM raw)
SELECT line_no, CAST(file_year AS INTEGER) AS file_year, CAST(len(f) AS INTEGER) AS n_fields,
       f[1] AS swipe_date, f[2] AS swipe_time, f[3] AS poi_name, f[4] AS poi_device,
       f[5] AS card_id, f[6] AS card_activation, f[7] AS extra_6, f[8] AS extra_7,
       f[9] AS card_type
FROM fields"""
