"""The merged history takes each date from the vendor feed if it can, else from the files."""

from __future__ import annotations

from barsmith.plans.feed import ingest_daily_bars
from barsmith.plans.loading import combined_bar_history, load_bar_files


def test_feed_wins_and_files_fill_gaps(spark, sf_dir):
    want = {}
    for source, bars in (("file", load_bar_files(spark, sf_dir)), ("feed", ingest_daily_bars(spark, sf_dir))):
        for r in bars.select("symbol", "trade_date", "close", "volume").collect():
            want[r.symbol.strip().upper(), r.trade_date] = (source, r.close, r.volume)
    rows = combined_bar_history(spark, sf_dir).collect()
    assert {(r.symbol, r.trade_date): (r.source, r.close, r.volume) for r in rows} == want
    assert len(rows) == len(want) and {source for source, *_ in want.values()} == {"feed", "file"}
    place = {}
    for r in sorted(rows, key=lambda r: (r.symbol, r.trade_date)):
        assert r.rn == place.get(r.symbol, 0)
        place[r.symbol] = r.rn + 1
