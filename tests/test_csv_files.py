"""CSV files with cells made up to be hard to read back."""

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.plans import clean
from shelfcast.sources.csv_files import MISSING, files_by_header, read_csv, write_csv
from shelfcast.sources.schemas import SCORE_SCHEMA, TRAIN_SCHEMA

TEXTS = ["plain", " outer spaces ", "a,b", 'say "hi"', '"', '""', "\\", "\\n", "end\\", "two\nlines", "a\r\nb\rc\n",
         "É 😀 ﬁ", "'", ",", "\t", "# no comment", "Na", " NA", "NONE", "x" * 20_000, "'\",\n\\\""]


def rows_of(texts):
    at = datetime.datetime(2026, 1, 5, 23, 59, 59, 999_999)
    numbers = [0.1 + 0.2, 1e-300, -0.0, 1.7976931348623157e308, float("nan"), None, 123456789.123456789]
    return [(i, t, numbers[i % 7], t, numbers[-i % 7], "type", 9.5, t, 1999 + i if i % 3 else None, None, "Tier 1",
             "Grocery Store", float(i), at + datetime.timedelta(days=i, microseconds=-i)) for i, t in enumerate(texts)]


def test_odd_cells_come_back(spark, tmp_root):
    table = spark.createDataFrame(rows_of(TEXTS), TRAIN_SCHEMA)
    path = f"{tempfile.mkdtemp(dir=tmp_root)}/odd.csv"
    write_csv(table.repartition(3), path)
    number = [F.nanvl(c, F.lit(None)).alias(c) if t == "double" else F.col(c) for c, t in table.dtypes]
    got = read_csv(spark, path, TRAIN_SCHEMA).orderBy("row_id").collect()
    assert got == table.select(number).orderBy("row_id").collect()


def test_columns_are_found_by_name_in_each_file(spark, tmp_root):
    folder = tempfile.mkdtemp(dir=tmp_root)
    files = {"a": 'id,s,x\n1," v ",2.5\n', "b": '﻿x,unused,id,s\r\n,"q,\r\nr",2,"two\nlines"\r\n',
             "c": "s,id,x\n", "d": "", "e": "s,x,id\n" + "".join(f'"{m}",{m},{i}\n' for i, m in enumerate(MISSING, 9))}
    for name, content in files.items():
        with open(f"{folder}/{name}.csv", "w", encoding="utf-8", newline="") as f:
            f.write(content)
    got = [tuple(r) for r in read_csv(spark, folder, T.StructType.fromDDL("id long, s string, x double")).orderBy("id").collect()]
    assert got == [(1, " v ", 2.5), (2, "two\nlines", None)] + [(i, None, None) for i in range(9, 9 + len(MISSING))]
    assert len(files_by_header(spark, folder)) == 4
    with pytest.raises(ValueError, match="lacks the columns y"):
        read_csv(spark, folder, T.StructType.fromDDL("id long, y double"))


def test_both_extracts_load_from_csv(spark, tmp_root):
    folder = tempfile.mkdtemp(dir=tmp_root)
    train = rows_of(TEXTS)
    newest = [(*train[0][:12], -1.0, train[0][13] + datetime.timedelta(days=1)),
              (*train[3][:12], 77.0, train[3][13] + datetime.timedelta(days=1))]
    write_csv(spark.createDataFrame(train + train[:2] + newest, TRAIN_SCHEMA), os.path.join(folder, "outlet_train.csv"))
    score = [(r[0] + 100, *r[1:12], r[13]) for r in train[:4]] * 2
    write_csv(spark.createDataFrame(score, SCORE_SCHEMA), os.path.join(folder, "outlet_score.csv"))
    got = {(r["row_id"], r["is_train"]): r["Item_Outlet_Sales"] for r in clean.load_csv_extracts(spark, folder).collect()}
    want = {(i, True): float(i) for i in range(1, len(TEXTS))} | {(i + 100, False): None for i in range(4)}
    assert got == want | {(3, True): 77.0}
