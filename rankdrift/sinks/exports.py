"""CSV and JSON exports that round-trip losslessly.

CSV follows RFC 4180 with a header. Nulls are empty fields and empty strings are ``""``; whitespace
and line breaks are preserved; arrays and maps are serialized as JSON. JSON files use JSON Lines.

Exports never overwrite existing data. The write is skipped if the directory already contains the
same rows, so a job that failed between two exports can safely be rerun.
"""

import csv
import io
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    get,
    lit,
    repeat,
    sort_array,
    struct,
    to_csv,
    to_json,
    transform,
    xxhash64,
)
from pyspark.sql.types import StringType, StructType

from rankdrift.files import SharedPath
from rankdrift.functions.json_text import is_nested, nested_to_json, json_to_nested
from rankdrift.operators.reshape import deduplicate_column_names
from rankdrift.sinks.table import Table

TIME_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}
CSV_OPTIONS = {
    **TIME_OPTIONS,
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable (one task reads each), so limit their size.
CSV_ROWS_PER_FILE = 500_000


def write_csv(rows: DataFrame, folder: str, append: bool = False) -> None:
    """Write CSV files to a new directory, or append to an existing one."""
    writer = rows.withColumns(nested_to_json(rows.schema)).write.options(**CSV_OPTIONS)
    mode = "append" if append else _resolve_save_mode(rows, folder, read_csv)
    writer.option("maxRecordsPerFile", CSV_ROWS_PER_FILE).csv(folder, mode)


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read CSV files, failing on malformed rows or a header that doesn't match ``schema``."""
    csv_schema = StructType()
    for field in schema:
        csv_schema.add(
            field.name, StringType() if is_nested(field.dataType) else field.dataType
        )
    # Spark reads both an empty field and "" as null unless nullValue is set to something else.
    reader = spark.read.options(**CSV_OPTIONS, nullValue=uuid.uuid4().hex)
    df = reader.csv(
        folder, csv_schema, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return df.withColumns(json_to_nested(schema))


def write_panel(
    rows: DataFrame, index_col: str, pivot_col: str, value_col: str, folder: str
) -> None:
    """Pivot long-format rows and write them as a wide CSV table to ``<folder>/panel``.

    The output has one row per ``index_col`` value in ascending order and one numeric column per
    ``pivot_col`` value in code point order. Lines are built from arrays rather than Spark columns,
    so there is no limit on pivot values. Only the header line is assembled on the driver.
    """
    spark, folder = rows.sparkSession, f"{folder}/panel"
    keys = rows.agg(sort_array(collect_set(pivot_col))).first()[0]
    buffer = io.StringIO()
    csv.writer(buffer).writerow(deduplicate_column_names([index_col, *keys]))
    header = buffer.getvalue().removesuffix("\r\n")

    def prepend_header(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"value": [header]})
        yield from batches

    def read_data_lines(*_) -> DataFrame:
        return spark.read.text(folder, lineSep="\n").filter(
            ~col("value").isin(header.split("\n"))
        )

    def format_cell(cell: Column, cell_index: Column) -> Column:
        num_delimiters = cell.place - coalesce(
            get("cells", cell_index - 1).place, lit(0)
        )
        return concat_ws(
            "", repeat(lit(","), num_delimiters), cell[value_col].cast("string")
        )

    key_positions = {
        pivot_col: pa.array(keys, pa.string()),
        "place": pa.array(range(1, len(keys) + 1), "int32"),
    }
    line = concat(
        to_csv(struct(index_col), TIME_OPTIONS),
        array_join(transform("cells", format_cell), ""),
        repeat(lit(","), len(keys) - array_max("cells.place")),
    )
    lines_df = (
        rows.join(spark.createDataFrame(pa.table(key_positions)), pivot_col)
        .groupBy(index_col)
        .agg(sort_array(collect_list(struct("place", value_col))).alias("cells"))
        .orderBy(index_col)
        .select(line.alias("value"))
    )
    writer = lines_df.mapInArrow(prepend_header, "value STRING").write
    writer.mode(_resolve_save_mode(lines_df, folder, read_data_lines)).text(folder)
    for name in SharedPath(spark, folder).names("part-*.txt"):
        (SharedPath(spark, folder) / name).rename(name.replace(".txt", ".csv"))


def write_json(rows: DataFrame, folder: str) -> None:
    """Write JSON files to a new directory, including null fields."""
    mode = _resolve_save_mode(rows, folder, read_json)
    rows.write.options(**TIME_OPTIONS).json(folder, mode, ignoreNullFields=False)


def read_json(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read JSON files with an explicit schema, failing on malformed records."""
    return spark.read.options(**TIME_OPTIONS).json(folder, schema, mode="FAILFAST")


def export(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` to ``<folder>/json`` and ``<folder>/csv``, and return the exported data.

    The CSV is derived from the JSON files, so the input is evaluated once and both formats match.
    """
    write_json(rows, f"{folder}/json")
    exported_df = read_json(rows.sparkSession, f"{folder}/json", rows.schema)
    write_csv(exported_df, f"{folder}/csv")
    return exported_df


def _resolve_save_mode(
    rows: DataFrame,
    folder: str,
    read_fn: Callable[[SparkSession, str, StructType], DataFrame],
) -> str:
    """Choose a save mode: append if empty or missing, ignore if already exported, else fail."""

    def compute_checksum(df: DataFrame) -> tuple:
        row_hash = xxhash64(to_json(struct("*"))).cast("decimal(28)")
        return df.agg(count("*"), F.sum(row_hash)).first()

    spark = rows.sparkSession
    if not SharedPath(spark, folder).last_name("*", ""):
        return "append"
    is_complete = (SharedPath(spark, folder) / "_SUCCESS").exists()
    is_identical = is_complete and compute_checksum(
        read_fn(spark, folder, rows.schema)
    ) == compute_checksum(rows)
    return "ignore" if is_identical else "errorifexists"


class CsvHistory:
    """An append-only table stored as a directory of CSV files, which are never rewritten."""

    def __init__(self, spark: SparkSession, root: str, table: Table):
        self.spark = spark
        self.table = table
        self.folder = SharedPath(spark, root) / table.name

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later appends."""
        if not self.folder.exists():
            return self.table.empty(self.spark)
        return read_csv(self.spark, str(self.folder), self.table.schema)

    def append_new(self, rows: DataFrame) -> None:
        """Append rows with new delivery keys, by column name, creating the table if needed."""
        join_keys = list(self.table.delivery)
        new_df = rows.join(self.read().select(join_keys), join_keys, "left_anti")
        write_csv(self.table.conform(new_df), str(self.folder), append=True)
