"""Bars are published from whole files only, through restarts and corrected notices."""

from __future__ import annotations

import datetime as dt

from barsmith.streaming.deliveries import LINES, NOTICES, delivery_stream, file_deliveries, published_bars

HEADER = "Date,Open,High,Low,Close,Shares Traded"


def _lines(file_id: int, closes: dict[int, str], header: bool = True) -> list[tuple]:
    """Lines of a made-up file: line number -> close, with the line number as its day."""
    rows = [(n, f"{n:02d}-Jan-2024,1,1,1,{close},5") for n, close in closes.items()]
    rows = [(1, HEADER), *rows] if header else rows
    return [(100 * file_id + n, file_id, "ABC_23-24.csv", n, text) for n, text in rows]


def _notice(notice_id: int, file_id: int, count: int, hour: int) -> tuple:
    return notice_id, file_id, "ABC_23-24.csv", count, dt.datetime(2024, 1, 1, hour)


def test_files_are_published_and_withdrawn(spark, tmp_path):
    base = str(tmp_path)

    def run(lines, notices):
        spark.createDataFrame(lines, LINES).write.mode("append").parquet(f"{base}/lines")
        spark.createDataFrame(notices, NOTICES).write.mode("append").parquet(f"{base}/notices")
        streams = [spark.readStream.schema(s).parquet(f"{base}/{n}") for n, s in (("lines", LINES), ("notices", NOTICES))]
        delivery_stream(*streams, f"{base}/out", f"{base}/checkpoint").awaitTermination()
        files = {r.file_id: tuple(r)[1:] for r in file_deliveries(spark, f"{base}/out").collect()}
        bars = {r.trade_date.day: (r.close, r.file_id) for r in published_bars(spark, f"{base}/out").collect()}
        return files, bars

    # File 1 is half there, file 2 is whole, file 3 is only announced.
    files, bars = run(_lines(1, {2: "10"}) + _lines(2, {2: "20", 3: "21"}), [_notice(1, 1, 3, 1), _notice(2, 2, 3, 1), _notice(3, 3, 9, 1)])
    assert files == {1: (3, 2, "mismatch", 0), 2: (3, 3, "complete", 2), 3: (9, 0, "missing", 0)}
    assert bars == {2: (20.0, 2), 3: (21.0, 2)}

    # The rest of file 1 arrives and takes its dates over; file 4 comes without notice, and a line comes again.
    files, bars = run(_lines(1, {3: "11"}, header=False) + _lines(2, {2: "20"}, header=False) + _lines(4, {2: "40"}), [])
    assert files == {1: (3, 3, "complete", 2), 2: (3, 3, "complete", 0), 3: (9, 0, "missing", 0), 4: (None, 2, "unannounced", 0)}
    assert bars == {2: (10.0, 1), 3: (11.0, 1)}

    # A corrected notice withdraws file 1; one that was sent earlier changes nothing.
    files, bars = run([], [_notice(4, 1, 5, 2), _notice(5, 2, 7, 0)])
    assert files[1] == (5, 3, "mismatch", 0) and files[2] == (3, 3, "complete", 2)
    assert bars == {2: (20.0, 2), 3: (21.0, 2)}

    # Without any complete file nothing stays published.
    files, bars = run([], [_notice(6, 2, 2, 3)])
    assert files[2] == (2, 3, "mismatch", 0) and bars == {}
