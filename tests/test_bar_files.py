"""Loading bar files from lines; the lines are made up for the test."""

from __future__ import annotations

import datetime as dt

from barsmith.sources.bar_files import classify_lines, clean_table, load_profile, quarantine, read_folder
from barsmith.streaming.bar_files import current_bars, current_quarantine, load_stream

HEADER = "﻿Date ,Open ,High ,Low ,Close ,Shares Traded ,Turnover (₹ Cr)"


def _lines(spark, files):
    rows, lid = [], 0
    for fid, (name, lines) in enumerate(files, start=1):
        for no, text in enumerate(lines, start=1):
            lid += 1
            rows.append((lid, fid, name, no, text))
    return spark.createDataFrame(rows, "line_id long, file_id long, file_name string, line_no int, line string")


def test_messy_cells(spark):
    lines = _lines(spark, [("ABC_20-21.csv", [
        HEADER,
        '03-MAR-2020,"1,23,456.5",2,1,2,100,5\r',
        "04-mar-2020,-,2,1,2,100,5",
        "5-Mar-2020,NaN,2,1,2,100,5",
        "06-MAR-2020,12d,2,1,2,100,5",
        "09-MAR-2020,,2,1,2,100,5",
        ",1,2,1,2,100,5",
        "   ",
        "10-MAR-2020,1,2,1,2,100",
    ])])
    c = classify_lines(lines)
    clean = clean_table(c).collect()
    assert [(r["trade_date"], r["open"]) for r in clean] == [(dt.date(2020, 3, 3), 123456.5)]
    reasons = sorted((r["line_no"], r["reason"]) for r in quarantine(c).collect())
    assert reasons == [(3, "missing_cell"), (4, "missing_cell"), (5, "missing_cell"), (6, "missing_cell"),
                       (7, "missing_cell"), (9, "missing_cell")]


def test_bad_date_rejects_file_and_first_file_wins(spark):
    lines = _lines(spark, [
        ("ABC_20-21.csv", [HEADER, "03-MAR-2020,1,2,1,2,100,5", "04-MAR-2020,1,2,1,2,100,5"]),
        ("ABC_21-22.csv", ["Close,Open,High,Low,Date,Shares Traded", "3,9,9,9,04-MAR-2020,7", "4,9,9,9,05-MAR-2020,7"]),
        ("ABC_22-23.csv", [HEADER, "2020/03/06,1,2,1,2,100,5", "07-MAR-2020,1,2,1,2,100,5"]),
    ])
    c = classify_lines(lines)
    clean = {r["trade_date"]: r for r in clean_table(c).collect()}
    assert sorted(clean) == [dt.date(2020, 3, 3), dt.date(2020, 3, 4), dt.date(2020, 3, 5)]
    assert clean[dt.date(2020, 3, 4)]["file_id"] == 1
    assert clean[dt.date(2020, 3, 5)]["close"] == 4.0 and clean[dt.date(2020, 3, 5)]["turnover"] is None
    assert [r["rn"] for r in sorted(clean.values(), key=lambda r: r["trade_date"])] == [0, 1, 2]
    q = {(r["file_id"], r["line_no"]): r["reason"] for r in quarantine(c).collect()}
    assert q == {(2, 2): "duplicate", (3, 2): "bad_file", (3, 3): "bad_file"}
    prof = {r["file_id"]: r for r in load_profile(c).collect()}
    assert prof[3]["rejected"] and prof[3]["file_rows"] is None
    assert prof[2]["file_rows"] == 2 and prof[1]["symbol_rows"] == 3


def test_every_data_line_lands_once(spark, sf_dir):
    from barsmith.sources.tables import read_table

    lines = read_table(spark, sf_dir, "bar_file_lines")
    c = classify_lines(lines)
    kept = clean_table(c).count()
    dropped = quarantine(c).count()
    data = lines.where("line_no > 1 AND trim(regexp_replace(line, '\\r$', '')) <> ''").count()
    assert kept + dropped == data


def test_counts_beyond_64_bits_fractions_and_quoted_headers(spark):
    quoted = ",".join(f'"{name.strip()}"' for name in HEADER.strip("﻿").split(","))
    lines = _lines(spark, [("ABC_20-21.csv", [
        quoted,
        "03-MAR-2020,1,2,1,2,12345678901234567890,5",
        "04-MAR-2020,1,2,1,2,100.7,5",
        '05-MAR-2020,1,2,1,2,"1,00,000.0",5',
    ])])
    clean = clean_table(classify_lines(lines)).collect()
    assert [(r["trade_date"], r["volume"]) for r in clean] == [(dt.date(2020, 3, 5), 100000)]


def test_late_lines_of_a_known_file_are_loaded(spark, tmp_path):
    files = [("ABC_20-21.csv", [HEADER, "03-MAR-2020,1,2,1,2,100,5", "04-MAR-2020,3,4,3,4,100,5", "05-MAR-2020,x,4,3,4,100,5"])]
    lines, folders = _lines(spark, files), [str(tmp_path / x) for x in ("landing", "out", "checkpoint")]
    for part in ("line_no < 3", "line_no >= 2"):  # the second delivery repeats a line
        lines.where(part).coalesce(1).write.mode("append").parquet(folders[0])
        load_stream(spark.readStream.schema(lines.schema).parquet(folders[0]), folders[1], folders[2]).awaitTermination()
    batch = classify_lines(lines)
    assert sorted(current_bars(spark, folders[1]).collect()) == sorted(clean_table(batch).select(*current_bars(spark, folders[1]).columns).collect())
    assert sorted(current_quarantine(spark, folders[1]).collect()) == sorted(quarantine(batch).collect())


def test_folder_of_csv_files(spark, tmp_path):
    # Made-up files: different column orders, one without turnover, one with a bad date.
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "AA_2023.csv").write_text(
        'Date,Open,High,Low,Close,Shares Traded,Turnover (₹ Cr)\r\n02-JAN-2023,1,2,0.5,1.5,"1,000",7\r\n\r\n03-Jan-2023,1,2,1,-,5,7\r\n', "utf-8")
    (tmp_path / "in" / "AA_2024.csv").write_text("Close,Date,Open,High,Low,Shares Traded\n9,02-Jan-2023,9,9,9,9\n4,04-Jan-2023,3,5,2,8\n", "utf-8")
    (tmp_path / "in" / "BB_2024.csv").write_text("Date,Open,High,Low,Close,Shares Traded\n32-Jan-2023,1,1,1,1,1\n02-Jan-2023,1,1,1,1,1\n", "utf-8")

    def stage(df, name):
        df.write.parquet(str(tmp_path / name))
        return spark.read.parquet(str(tmp_path / name))

    spark.conf.set("spark.sql.files.maxPartitionBytes", "50b")
    try:
        lines = stage(read_folder(spark, str(tmp_path / "in"), stage), "numbered")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    numbers = {}
    for r in lines.collect():
        numbers.setdefault(r["file_name"], []).append(r["line_no"])
    assert {k: sorted(v) for k, v in numbers.items()} == {"AA_2023.csv": [1, 2, 3, 4], "AA_2024.csv": [1, 2, 3], "BB_2024.csv": [1, 2, 3]}
    found = classify_lines(lines)
    kept = [(r["symbol"], str(r["trade_date"]), r["close"], r["volume"], r["turnover"]) for r in clean_table(found).collect()]
    assert sorted(kept, key=str) == [("AA", "2023-01-02", 1.5, 1000, 7.0), ("AA", "2023-01-04", 4.0, 8, None)]
    assert sorted(r["reason"] for r in quarantine(found).collect()) == ["bad_file", "bad_file", "duplicate", "missing_cell"]
