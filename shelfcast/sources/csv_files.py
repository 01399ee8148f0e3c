"""Reading headered CSV files whose columns may come in any order.

Spark applies one column order to all files that it reads together, so files
are first grouped by their header line and each group is read with its own
order. Cells are read as text and typed afterwards, which lets one list of
missing markers hold for every type.
"""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Cells that mean a missing value, exactly as written.
MISSING = ("", "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NULL", "null", "NaN", "-NaN",
           "nan", "-nan", "None", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN")

# Quotes inside a quoted cell are doubled and a backslash is an ordinary
# character; a quoted cell may hold line breaks; outer spaces are kept.
DIALECT = {"header": True, "multiLine": True, "quote": '"', "escape": '"', "encoding": "UTF-8",
           "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
HEADER_READERS = 16


def _name(header_cell: str) -> str:
    return header_cell.strip("﻿ \t")


def files_by_header(spark: SparkSession, path: str | list[str]) -> dict[tuple[str, ...], list[str]]:
    """The CSV files under ``path`` by their header cells. Only the first line
    of each file is read."""
    files = sorted(spark.read.text(path).inputFiles())

    def header(file: str) -> tuple[str, ...]:
        return tuple(_name(c) for c in spark.read.options(**DIALECT).csv(file).columns)

    groups = defaultdict(list)
    with ThreadPoolExecutor(HEADER_READERS) as pool:
        for file, names in zip(files, pool.map(header, files)):
            # A file without any line holds no rows.
            if names:
                groups[names].append(file)
    return dict(groups)


def read_csv(spark: SparkSession, path: str | list[str], schema: T.StructType,
             missing: tuple[str, ...] = MISSING) -> DataFrame:
    """Read headered CSV files with a declared schema.

    Columns are found by header name in every file, so their order may differ
    between files; other columns are ignored, and a file that lacks one of the
    schema's columns is an error. A cell that equals one of the ``missing``
    markers becomes NULL; any other cell that its type cannot hold is an error
    in ANSI mode, Spark's default. Text keeps its case, quotes, line breaks
    and outer spaces; only in files whose lines end in CR LF, a CR LF within a
    cell is read as LF. Files may be compressed.
    """
    parts = []
    for names, files in files_by_header(spark, path).items():
        absent = [f.name for f in schema.fields if f.name not in names]
        if absent:
            raise ValueError(f"{files[0]} lacks the columns {', '.join(absent)}")
        # Positions name the cells, as a header may repeat other columns.
        cells = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(names))])
        raw = spark.read.schema(cells).options(**DIALECT).csv(files)
        values = {f.name: F.col(f"c{names.index(f.name)}") for f in schema.fields}
        parts.append(raw.select([
            F.when(~values[f.name].isin(*missing), values[f.name]).cast(f.dataType).alias(f.name)
            for f in schema.fields]))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headered CSV files that :func:`read_csv` reads back
    unchanged, NULL as an empty cell. ``path`` must not exist yet."""
    df.write.options(**{k: v for k, v in DIALECT.items() if k != "multiLine"}, emptyValue="",
                     timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(path)
