"""Raw CSV lines: quoting, null tokens, typing, quarantine, fallback and inference."""

import os

import pytest

from apiary.config import RANGE_RULES, READING_COLUMNS
from apiary.sources import csv_lines as csv

HEADER = "sensor_id,timestamp,temperature_sensor,size,experiment_point_id"


def lines_df(spark, files):
    rows, lid = [], 0
    for name, lines in files.items():
        for i, line in enumerate(lines, start=1):
            lid += 1
            rows.append((lid, name, i, line))
    return spark.createDataFrame(rows, csv.LINES_SCHEMA)


def test_parse_quoting_tokens_and_rejections(spark):
    # The file contents below are made up for the test.
    files = {
        "a.csv": [
            HEADER + "\r",
            ' 7 ,2024-01-01T00:00:00Z,27.5,S,"EP-1, ""north"""\r',
            "8,t,NA,M,",
            "",
            HEADER,
            "9,t,abc,L,x",
            "10,t,1.5",
            '11,t,"27,5",S,x',
            "12,t,#N/A,null,<NA>",
            '13,t,2,S,"unclosed',
        ],
    }
    lines = lines_df(spark, {**files, "empty.csv": [HEADER]})
    parsed = csv.parse_lines(lines)
    acc, rej = csv.split_parsed(parsed)
    got = {r["line_no"]: r for r in acc.collect()}
    assert sorted(got) == [2, 3, 9]
    assert got[2]["sensor_id"] == 7 and got[2]["temperature_sensor"] == 27.5
    assert got[2]["experiment_point_id"] == 'EP-1, "north"'
    assert got[3]["temperature_sensor"] is None and got[3]["experiment_point_id"] is None
    assert got[9]["size"] is None and got[9]["temperature_sensor"] is None
    assert got[2]["ihs_to_gw_transmission_strength"] is None  # absent from the header
    reasons = {r["line_no"]: r["reason"] for r in rej.collect()}
    assert sorted(reasons) == [6, 7, 8, 10]
    assert "cells" in reasons[7] and "temperature_sensor" in reasons[6]
    empty, quality = csv.quality_by_file(lines, parsed, READING_COLUMNS, RANGE_RULES).orderBy("data_lines").collect()
    assert tuple(empty) == ("empty.csv", 0, 0, 0, 0, 0)  # a file with a header only
    assert (quality["data_lines"], quality["accepted_lines"], quality["rejected_lines"]) == (7, 3, 4)


def test_backup_fallback(spark):
    # File names and lines made up for the test.
    files = {
        "x.csv": [HEADER, "1,t,20,S,a"],
        "backup_x.csv": [HEADER, "1,t,20,S,a"],
        "backup_y.csv": [HEADER, "2,t,21,M,b", "3,t,22,L,c"],
    }
    acc, _ = csv.scan_with_fallback(lines_df(spark, files))
    got = sorted((r["logical_file"], r["source_file"], r["line_no"]) for r in acc.collect())
    assert got == [("x.csv", "x.csv", 2), ("y.csv", "backup_y.csv", 2), ("y.csv", "backup_y.csv", 3)]
    with pytest.raises(FileNotFoundError):
        csv.scan_with_fallback(lines_df(spark, files), requested=["z.csv"])


def test_type_inference(spark):
    # Cells made up for the test.
    files = {"f.csv": ["a,b,c,d,e", "1,1.5,true,x,NA", " 2 ,2e3,FALSE,3,", "3,NaN,true,y,null", "4,5"]}
    got = {r["column_name"]: (r["inferred_type"], r["non_null_cells"]) for r in csv.infer_types(lines_df(spark, files)).collect()}
    assert got == {"a": ("BIGINT", 3), "b": ("DOUBLE", 2), "c": ("BOOLEAN", 3), "d": ("STRING", 3), "e": ("DOUBLE", 0)}


def test_lines_without_header_are_rejected(spark):
    # Lines made up for the test; line 1 (the header) is missing.
    rows = [(1, "h.csv", 2, "1,t,20,S,a"), (2, "h.csv", 3, "2,t,21,M,b")]
    parsed = csv.parse_lines(spark.createDataFrame(rows, csv.LINES_SCHEMA))
    got = parsed.collect()
    assert len(got) == 2 and not any(r["accepted"] for r in got)
    assert all(r["reason"] == "file has no header line" for r in got)


def test_empty_first_and_last_cells(spark):
    # Cells made up for the test.
    files = {"e.csv": ["a,b,c", ",2,3", "1,,", ",,"]}
    rows = csv.data_lines(lines_df(spark, files)).orderBy("line_no").collect()
    assert [r["cells"] for r in rows] == [[None, "2", "3"], ["1", None, None], [None, None, None]]
    assert all(r["well_formed"] for r in rows)


def test_csv_files_on_storage_with_backup(spark, scratch):
    from apiary.sources.csv_files import load_readings, read_csv_lines

    # The file contents below are made up for the test.
    with open(f"{scratch}/backup_hives.csv", "w") as fh:
        fh.write(HEADER + "\r\n" + '1,t,20.5,S,"a, b"\r\n' + "\r\n" + "2,t,x,M,c\r\n")
    lines = read_csv_lines(spark, f"{scratch}/backup_hives.csv").orderBy("line_no").collect()
    assert [r["line_no"] for r in lines] == [1, 2, 3, 4]
    typed, bad = load_readings(spark, [{"type": "csv", "path": f"{scratch}/hives.csv"}])
    rows = typed.collect()
    assert len(rows) == 1 and rows[0]["experiment_point_id"] == "a, b" and rows[0]["temperature_sensor"] == 20.5
    assert bad.count() == 1
    with pytest.raises(FileNotFoundError):
        load_readings(spark, [{"type": "csv", "path": f"{scratch}/none.csv"}])
    with pytest.raises(ValueError):
        load_readings(spark, [])
    with pytest.raises(NotImplementedError):
        load_readings(spark, [{"type": "sql", "path": "x"}])


def test_line_numbers_exact_across_file_splits(spark, scratch):
    from apiary.sources.csv_files import read_csv_lines

    # Made-up lines; the tiny split size forces each file into many splits.
    body = "".join(f"line {i}\r\n" for i in range(1, 3001))
    for name in ("a.csv", "b.csv"):
        with open(f"{scratch}/{name}", "w") as fh:
            fh.write(body)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_csv_lines(spark, scratch)
        assert df.rdd.getNumPartitions() > 4
        rows = df.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(rows) == 6000
    assert all(r["line"] == f"line {r['line_no']}\r" for r in rows)


def test_records_of_whole_files_keep_line_breaks_in_quotes(spark):
    from apiary.sources.csv_lines import parse_files

    # Made-up files: line ends of both kinds, blank lines, a repeated header, an open quote.
    unix = 'size,sensor_id,experiment_point_id\n\nM,1,"two\n\nlines, ""quoted"""\nsize,sensor_id,experiment_point_id\nL,x,a\nS,2\nS,3,NA'
    windows = '\r\nsensor_id,experiment_point_id\r\n4,"a\r\nb"\r\n\r\n5,plain\r\n6,"never closed\r\n7,c\r\n'
    files = spark.createDataFrame([("unix", unix), ("windows", windows), ("empty", ""), ("none", None)], "file_name string, content string")
    rows = {(r["file_name"], r["line_no"]): r for r in parse_files(files).collect()}
    good = {k: (r["sensor_id"], r["experiment_point_id"], r["size"]) for k, r in rows.items() if r["accepted"]}
    assert good == {
        ("unix", 1): (1, 'two\n\nlines, "quoted"', "M"), ("unix", 5): (3, None, "S"),
        ("windows", 1): (4, "a\r\nb", None), ("windows", 2): (5, "plain", None)}
    assert {k for k, r in rows.items() if not r["accepted"]} == {("unix", 3), ("unix", 4), ("windows", 3)}
    assert rows["windows", 3]["line"].startswith('6,"never closed\r\n7,c')


def test_whole_files_match_the_csv_reader_of_python(spark, data_root):
    import csv
    import io

    from apiary.sources.csv_lines import parse_files

    files = spark.read.parquet(os.path.join(data_root, "sf0.001", "batch_files.parquet"))
    expected = {}
    for r in files.collect():
        table = [x for x in csv.reader(io.StringIO(r["content"], newline="")) if x]
        place = table[0].index("experiment_point_id")
        for n, record in enumerate(table[1:], 1):
            expected[r["file_name"], n] = record[place] if len(record) == len(table[0]) else None
    got = parse_files(files).where("accepted and experiment_point_id is not null").collect()
    assert len(got) > 100 and any("\n" in r["experiment_point_id"] for r in got)
    assert all(expected[r["file_name"], r["line_no"]] == r["experiment_point_id"] for r in got)


def test_records_over_borders_of_large_files(spark, data_root, scratch):
    """However a file is divided for reading, its records are those of the whole file."""
    from apiary.sources.csv_records import read_csv_records

    made_up = ['\n\r\n"a\nb",c\r\n1,2\n\n"x\n\n\ny","p\nq"\n\r\n"a\nb",c\n3,"4""5"\n"never\nclosed,1\n2,3', "a,b\n1,2", "", "\n\n", 'a\n"1\n\n"\n', 'a\n' + '"' + "long\n" * 500 + '"\n2\n']
    contents = made_up + [r.content for r in spark.read.parquet(f"{data_root}/sf0.001/batch_files.parquet").limit(3).collect()]
    os.makedirs(f"{scratch}/some files")
    for i, content in enumerate(contents):
        with open(f"{scratch}/some files/{i}.csv", "w", newline="") as f:
            f.write(content)
    files = spark.createDataFrame([(f"{i}.csv", c) for i, c in enumerate(contents)], "file_name string, content string")
    columns = ["file_name", "line_no", "text", "header", "header_cells"]
    expected = sorted(map(tuple, csv.file_records(files).select(*columns).collect()))
    for part_bytes in ("128m", "5000", "7"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", part_bytes)
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        names = f"{scratch}/some files/{'[0-5]' if part_bytes == '7' else '*'}.csv"
        try:
            found = sorted(map(tuple, read_csv_records(spark, names).select(*columns).collect()))
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
            spark.conf.unset("spark.sql.files.openCostInBytes")
        assert found == [r for r in expected if part_bytes != "7" or r[0][0] < "6"]


def test_only_the_beginning_of_a_far_too_long_record_is_kept(spark, scratch, monkeypatch):
    from apiary.sources import csv_records

    monkeypatch.setattr(csv_records, "MAX_RECORD", 5000)
    with open(f"{scratch}/stray.csv", "w") as f:
        f.write('a\n1\n"' + "2\n" * 20_000 + '"\n3\n')
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        rows = csv.type_cells(csv.split_cells(csv_records.read_csv_records(spark, f"{scratch}/stray.csv")), ("a",), {}).orderBy("line_no").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [(r.line_no, r.a, r.reason) for r in rows] == [(1, "1", None), (2, None, "malformed quoting"), (3, "3", None)]
    assert len(rows[1].line) < 5000
