"""Duplicate, search, mixing and filter operators against brute force on small made-up tables."""

from __future__ import annotations

import datetime as dt
import random
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from barsmith.llm import near_duplicates as nd
from barsmith.llm.blocks import CELL_BYTES, whole_cells
from barsmith.llm.components import connected_components
from barsmith.llm.mixing import mixed_documents, mixed_sources, source_targets
from barsmith.llm.near_duplicates import near_duplicates
from barsmith.llm.similar_vectors import similar_vectors
from barsmith.llm.top_k import top_k
from barsmith.llm.url_filters import filter_urls
from barsmith.sources.tables import shared_dir


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 60), (7, 7), (60, 50)], "a long, b long")
    found = dict(connected_components(edges).collect())
    assert found == {**{i: 0 for i in range(41)}, 50: 50, 60: 50}


def test_near_duplicates(cluster):
    draw = random.Random(0)

    def words(n):
        return [f"w{draw.randrange(10**6)}" for _ in range(n)]

    base, rows = words(200), {}
    for i in range(30):  # near copies: one word of 200 differs, at another place each
        rows[i] = " ".join(base[:i * 6] + ["changed%d" % i] + base[i * 6 + 1:])
    rows |= {100 + i: " ".join(words(50)) for i in range(30)}
    rows |= {200: None, 201: "", 202: " ", 203: "Two words", 204: "two  WORDS", 205: rows[100], 206: " ".join(base[:100] + words(100))}
    docs = cluster.createDataFrame([*rows.items(), (203, "Two words"), (None, "x")], "doc_id long, text string")
    found = dict(near_duplicates(docs.selectExpr("*", "1 as id", "2 as bands")).collect())
    assert found == {**{i: i for i in rows}, **{i: 0 for i in range(30)}, 204: 203, 205: 100}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_copies_that_repeat_a_passage_more_often_are_near_duplicates(cluster):
    draw = random.Random(7)
    prose, passage = ([f"w{draw.randrange(10**6)}" for _ in range(n)] for n in (150, 60))
    docs = [(1, " ".join(prose + passage)), (2, " ".join(prose + passage * 20)), (3, " ".join(passage))]
    found = near_duplicates(cluster.createDataFrame(docs, "doc_id long, text string"))
    assert dict(found.collect()) == {1: 1, 2: 1, 3: 3}


@pytest.fixture(scope="module")
def vectors(cluster):
    random = np.random.default_rng(0)
    centres = random.standard_normal((40, 16))
    matrix = np.repeat(centres, 10, axis=0) + random.standard_normal((400, 16)) * np.tile([0.0, 0.05, 0.2, 0.3, 0.5], 80)[:, None]
    rows = [(i, x.tolist()) for i, x in enumerate(matrix)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0]), (904, [None] + [1.0] * 15)]
    return matrix, cluster.createDataFrame(rows + odd, "vec_id long, embedding array<double>")


def test_vector_links_equal_brute_force(vectors):
    matrix, df = vectors
    unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.95
    np.fill_diagonal(links, False)
    found = {x.vec_id: x for x in similar_vectors(df.selectExpr("*", "1 as id", "2 as cell")).collect()}
    counted = np.array([found[i].n_links for i in range(400)])
    assert (counted <= links.sum(axis=1)).all() and counted.sum() >= 0.97 * links.sum()
    assert all(found[i].n_links == 0 and found[i].component_id == i for i in range(900, 905))
    assert similar_vectors(df.limit(0)).count() == 0


@pytest.mark.parametrize("common", [0.5, 0.7, 0.8, 0.95])
def test_vectors_of_mixed_lengths_with_a_common_direction_link(cluster, common):
    # ``common`` is the squared length of the mean direction; each vector has a partner at a cosine of 0.955.
    random = np.random.default_rng(6)
    noise = np.linalg.qr(random.standard_normal((1000, 63, 2)))[0]
    turn = np.arccos((0.955 - common) / (1 - common))
    own = np.concatenate((noise[:, :, 0], noise[:, :, 0] * np.cos(turn) + noise[:, :, 1] * np.sin(turn)))
    matrix = np.hstack((np.full((2000, 1), common**0.5), own * (1 - common) ** 0.5)) * random.choice([0.5, 1, 2, 40], (2000, 1))
    rows = [(i, x.tolist()) for i, x in enumerate(matrix)]
    found = {x.vec_id: x for x in similar_vectors(cluster.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    counted = np.array([found[i].n_links for i in range(2000)])
    assert (counted <= links).all() and counted.sum() >= 0.98 * links.sum()


def test_top_k_equals_brute_force(vectors):
    matrix, df = vectors
    whole = np.floor(matrix * 8)
    df = df.selectExpr("vec_id", "transform(embedding, x -> if(isnan(x), x, cast(floor(x * 8) as double))) as embedding", "vec_id % 7 = 0 as is_query", "1 as id")
    found = {}
    for x in top_k(df, k=5, cells=16).orderBy("query_id", "rank").collect():
        found.setdefault(x.query_id, []).append((x.vec_id, x.score))
    every = {**{i: x for i, x in enumerate(whole)}, 901: np.zeros(16)}
    ids = np.array(list(every))
    for q in (i for i in every if i % 7 == 0):
        score = np.array([every[i] @ every[q] for i in ids])
        order = [i for i in np.lexsort((ids, -score)) if ids[i] != q][:5]
        assert found.pop(q) == [(ids[i], score[i]) for i in order]
    assert not found
    assert top_k(df.limit(0)).count() == 0


def test_mix_meets_its_targets(spark):
    draw = random.Random(3)
    rows = [(i, "w " * draw.randrange(1, 60), draw.choice("aaaaaab") if i % 9 else None, "x") for i in range(3000)]
    rows += [(5000, None, "z", "x"), (5001, "", "a", "x"), (1, rows[1][1], rows[1][2], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    mix = mixed_sources(docs)
    again = {tuple(x) for x in mixed_sources(docs.repartition(5)).collect()}
    found = mix.collect()
    assert {tuple(x) for x in found} == again and len(found) == len(rows)
    total, targets = sum(x.size for x in found), {}
    for x in found:
        assert 0 <= x.copies <= 3
        own = targets.setdefault((x.source_size, x.target), [0])
        own[0] += x.size * x.copies
    assert abs(sum(t for _, t in targets) - total) < 1e-6 * total
    assert all(abs(taken - target) <= 60 for (_, target), (taken,) in targets.items())
    assert mixed_documents(docs).columns == docs.columns
    assert mixed_sources(docs.limit(0)).count() == 0


def test_rows_without_an_id_or_with_a_repeated_one_count_for_themselves(spark):
    rows = [(None if i % 2 else i // 20, "w " * (i % 50 + 1) + str(i), "ab"[i % 3 > 0]) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    want = mixed_sources(docs).groupBy("source_size").agg({"target": "max"}).collect()
    taken = {"a": 0, "b": 0}
    mix = [tuple(x) for x in mixed_documents(docs).collect()]
    for _, text, source in mix:
        taken[source] += len(text.split())
    assert set(mix) <= set(rows)
    assert all(abs(x - y) <= 60 for x, y in zip(sorted(taken.values()), sorted(x[1] for x in want)))
    assert sorted(mixed_documents(docs.repartition(5)).collect(), key=str) == sorted(mix, key=str)


def test_the_mix_keeps_no_second_copy_of_the_texts(spark):
    draw = random.Random(5)
    rows = [(i, f"{draw.getrandbits(40_000):x}", "a", None) for i in range(200)]
    # Rows that differ only in which column is null, and equal rows.
    rows += [(900, "some words", "a", None), (900, "some words", None, "a")] + 3 * [(901, "other words", "b", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")

    def stored() -> int:
        return sum(x.stat().st_size for x in Path(shared_dir(spark).removeprefix("file:")).rglob("*") if x.is_file())

    before = stored()
    mix = [tuple(x) for x in mixed_documents(docs).collect()]
    assert set(mix) <= set(rows)
    assert stored() - before < sum(len(x[1]) for x in rows) / 10
    assert len(mix) == mixed_sources(docs).agg({"copies": "sum"}).first()[0]


def test_lists_apply_as_of_the_fetch(spark):
    day = dt.date
    changes = [
        ("spam", "bad.example", day(2024, 1, 10), True), ("spam", "bad.example", day(2024, 2, 1), False),
        ("allow", "ok.bad.example", day(2024, 1, 15), True), ("spam", None, day(2024, 1, 1), True), ("spam", "bad.example", day(2024, 1, 10), False),
    ]
    urls = [
        ("https://x.bad.example/a", 9, False), ("https://x.BAD.example:80/a", 10, True), ("http://u@bad.example", 31, True), ("https://bad.example/", 32, False),
        ("https://ok.bad.example/", 14, True), ("https://www.ok.bad.example/", 15, False), ("https://notbad.example/", 15, False), (None, 15, False), ("no url", 15, False),
    ]
    captures = spark.createDataFrame(
        [(i, u, dt.datetime(2024, 1, 1) + dt.timedelta(days=d - 1, hours=5)) for i, (u, d, _) in enumerate(urls)] + [(99, "https://bad.example", None)],
        "capture_id long, url string, fetched_at timestamp",
    )
    found = {x.capture_id: x.blocked for x in filter_urls(captures, spark.createDataFrame(changes, "list_name string, domain string, changed_on date, listed boolean")).collect()}
    assert found == {**{i: b for i, (_, _, b) in enumerate(urls)}, 99: False}


def test_targets_share_everything_even_with_ties(spark):
    draw = random.Random(11)
    cases = [[100, 200], [100, 200, 300], [0, 0], [5]] + [[draw.choice((0, 1, 10, 20, 30, 100)) for _ in range(draw.randint(1, 7))] for _ in range(12)]
    for sizes in cases:
        sources = spark.createDataFrame([(str(i), n) for i, n in enumerate(sizes)], "source string, source_size long")
        found = {int(r.source): r.target for r in source_targets(sources, (1, 2, 3), 3).collect()}
        full: set[int] = set()
        while True:
            free = [i for i in range(len(sizes)) if i not in full]
            left = sum(sizes) - sum(3 * sizes[i] for i in full)
            want = {i: left * (1 + i % 3) / sum(1 + j % 3 for j in free) for i in free} | {i: 3.0 * sizes[i] for i in full}
            above = {i for i in free if want[i] > 3 * sizes[i] + 1e-9}
            if not above:
                break
            full |= above
        assert found == pytest.approx(want)


def test_repeated_query_ids_search_once(cluster):
    rows = [(0, [1.0, 0.0], True), (0, [1.0, 0.0], True)] + [(i, [float(i), 1.0], False) for i in range(1, 9)]
    found = top_k(cluster.createDataFrame(rows, "vec_id long, embedding array<double>, is_query boolean"), k=4).orderBy("rank").collect()
    assert [(r.rank, r.vec_id, r.score) for r in found] == [(1, 8, 8.0), (2, 7, 7.0), (3, 6, 6.0), (4, 5, 5.0)]


def test_joins_send_small_tables_to_tasks_and_never_the_vectors(cluster):
    draw = np.random.default_rng(5)
    rows = [(i, draw.normal(size=4).tolist(), i % 3 == 0) for i in range(60)]
    found = top_k(cluster.createDataFrame(rows, "vec_id long, embedding array<double>, is_query boolean"), k=2, cells=4)
    joins = [x for x in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join " in x]
    assert joins and all("rightHint=(strategy=broadcast)" in x for x in joins)


def test_signatures_take_little_memory_beside_the_texts():
    draw = np.random.default_rng(2)
    texts = [" ".join(map(str, draw.integers(0, 10_000, 400))) for _ in range(3000)]
    batch = pa.RecordBatch.from_pydict({"id": list(range(len(texts))), "text": texts})
    tracemalloc.start()
    assert sum(x.num_rows for x in nd._sketches(iter([batch]), 5)) == len(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 7 * batch.nbytes


def test_large_batches_are_cut_between_cells():
    cell = np.repeat(np.arange(300), np.arange(300) % 7 + 1)
    batch = pa.RecordBatch.from_pydict({"cell": cell, "side": np.full(len(cell), 2), "text": ["x" * 20_000] * len(cell)})
    found = list(whole_cells(iter([batch, batch.slice(0, 0)])))
    assert np.concatenate([x["cell"].to_numpy() for x, _ in found]).tolist() == cell.tolist()
    assert sum(len({*x["cell"].to_pylist()}) for x, _ in found) == 300
    assert max(x.nbytes for x, _ in found) < 2 * CELL_BYTES
