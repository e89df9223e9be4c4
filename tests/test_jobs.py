import os
import tempfile

import pytest
from emberlens.sources.tables import load_table, read_csv, read_exported_csv, write_csv


def test_load_table_appends_only_when_asked_and_rejects_bad_casts(spark):
    loc = tempfile.mkdtemp(prefix="emberlens-load-")
    schema = "id bigint, day date, v double"
    # made-up rows for the test
    df = spark.createDataFrame([("2014-05-01", 1.5, 7)], "day string, v double, id int")
    out = load_table(spark, df, "t_load_check", spark.createDataFrame([], schema).schema, os.path.join(loc, "t"))
    assert [tuple(r) for r in out.collect()] == [(7, __import__("datetime").date(2014, 5, 1), 1.5)]
    load_table(spark, df, "t_load_check", out.schema, os.path.join(loc, "t"))
    assert spark.table("t_load_check").count() == 1
    load_table(spark, df, "t_load_check", out.schema, os.path.join(loc, "t"), mode="append")
    assert spark.table("t_load_check").count() == 2
    bad = spark.createDataFrame([("not a date", 1.0, 1)], "day string, v double, id int")
    with pytest.raises(ValueError):
        load_table(spark, bad, "t_load_check", out.schema, os.path.join(loc, "t"))
    assert spark.table("t_load_check").count() == 2


def test_csv_round_trip_keeps_text(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="emberlens-csv-"), "out")
    # fire names made up for the test, with a comma, quotes, blanks and an en dash
    rows = [(1, 'Pine, "East"'), (2, "  leading blanks"), (3, "Coyote – East"), (4, "trailing  ")]
    df = spark.createDataFrame(rows, "id int, name string")
    write_csv(df, path, single_file=True)
    back = read_csv(spark, path, schema=df.schema).orderBy("id").collect()
    assert [tuple(r) for r in back] == rows


def test_csv_keeps_line_breaks_and_empty_texts_and_reports_damage(spark):
    folder = tempfile.mkdtemp(prefix="emberlens-csv-")
    # names made up for the test
    rows = [(1, "two\nlines", 1.5), (2, "", None), (3, None, 0.0), (4, 'a "quoted", one', -1.0), (None, "\\N", 2.0), (6, 'ends with "\n', 3.0)]
    df = spark.createDataFrame(rows, "id int, name string, size double")
    write_csv(df, os.path.join(folder, "out"), single_file=True)
    assert sorted(map(repr, map(tuple, read_csv(spark, os.path.join(folder, "out"), schema=df.schema).collect()))) == sorted(map(repr, rows))
    # a registry export made up for the test: one row lacks a value, one has text for a number
    path = os.path.join(folder, "fires.csv")
    with open(path, "w") as f:
        f.write(',FIRE NAME,Fire_Size,REMARK\n1,"Pine\nCreek",2.5,x\n2,short\n3,Oak,large,y\n4,"",,z\n')
    schema = spark.createDataFrame([], "fire_id long, fire_name string, fire_size double, county string").schema
    found = {r.fire_id: r for r in read_exported_csv(spark, path, schema, "fire_id").collect()}
    assert found[1][1:] == ("Pine\nCreek", 2.5, None, None) and found[4][1:] == ("", None, None, None)
    assert found[2].damaged_row == "2,short" and found[3].damaged_row == "3,Oak,large,y"


def test_csv_files_stay_bounded(spark, tmp_path):
    path = str(tmp_path / "rows")
    rows = spark.range(0, 1000, numPartitions=1)
    write_csv(rows, path, rows_per_file=300)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 4
    assert read_csv(spark, path, rows.schema).count() == 1000
