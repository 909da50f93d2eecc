"""A derived table is built once for the same rows, whatever their order and copies."""

from __future__ import annotations

from barsmith.plans.analysis import rsi_zone
from barsmith.sources.versions import table_version


def test_versions_follow_the_distinct_rows(spark, tmp_path):
    rows = [(1, None), (None, 1), (2, 2)]

    def version(rows):
        table = spark.createDataFrame(rows, "a int, b int")
        return table_version(str(tmp_path), [table], lambda: table.distinct())

    first = version(rows)
    assert (first.number, first.built) == (1, True)
    assert version(rows[::-1] + rows)[:2] == (1, False)
    assert version([(1, None), (1, None), (2, 2)])[:2] == (2, True)
    assert version([])[:2] == (3, True)
    assert version(rows)[:2] == (1, False) and first.table.count() == 3


def test_jobs_reuse_a_written_feature_table(spark, sf_dir, tmp_path):
    want = sorted(rsi_zone(spark, sf_dir).collect())
    spark.conf.set("spark.barsmith.features.dir", str(tmp_path))
    try:
        rsi_zone(spark, sf_dir).collect()
        again = rsi_zone(spark, sf_dir)
        assert "Window" not in again._jdf.queryExecution().toString()
        assert sorted(again.collect()) == want
    finally:
        spark.conf.unset("spark.barsmith.features.dir")
