"""Runs of repeated passages against a plain search of all periods."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from barsmith.llm import periodic_runs


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((*key, period) for key, period in found.items())


def made_up(draw: random.Random) -> list[str]:
    """Words with planted runs of many periods, some next to each other or nested."""
    words: list[str] = []
    for _ in range(draw.randint(0, 5)):
        letters = "ab" if draw.random() < 0.5 else "abcdefghijklmnop"
        piece = draw.choices(letters, k=draw.choice((1, 2, 3, 7, 8, 9, 15, 16, 17, 31, 33, 40, 64, 65)))
        if draw.random() < 0.3:
            piece = piece * 2 + ["x"]
        words += (piece * 6)[: int(len(piece) * draw.uniform(0.5, 6))]
    return words


def test_runs_equal_a_plain_search(cluster):
    draw = random.Random(7)
    texts = [made_up(draw) for _ in range(250)]
    for words in texts[:100]:
        numbers = np.array([ord(x) for x in words] or [0], np.int64)
        assert periodic_runs.find_runs(numbers, len(words)) == plain_runs(words)
    rows = [(i, "\n ".join(x), "clash") for i, x in enumerate(texts)] + [(250, None, ""), (251, "", ""), (252, " \t ", ""), (0, "\n ".join(texts[0]), "")]
    docs = cluster.createDataFrame(rows, "doc_id long, text string, runs string").repartition(2)
    found = periodic_runs.periodic_runs(docs).collect()
    assert len(found) == len(rows)
    for row in found:
        words = texts[row.doc_id] if row.doc_id < 250 else []
        runs = plain_runs(words)
        assert [tuple(x) for x in row.runs] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(x for i, x in enumerate(words) if i not in dropped)


def test_report_names_the_longest_run(cluster):
    docs = cluster.createDataFrame([(1, "a b " * 5 + "c " * 10), (2, None), (3, "no run here")], "doc_id long, text string")
    found = {x.doc_id: x[1:] for x in periodic_runs.run_report(docs).collect()}

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    assert found[1] == (2, 0, 10, 2, 5000, digest("0,10,2\n10,10,1\n"), digest("a b c"))
    assert found[2] == (0, None, None, None, None, digest(""), digest(""))
    assert found[3] == (0, None, None, None, None, digest(""), digest("no run here"))
    assert periodic_runs.run_report(docs.limit(0)).count() == 0


def test_a_long_text_with_a_long_period(cluster):
    draw = random.Random(8)
    passage = [str(draw.random()) for _ in range(20_000)]
    words = passage * 5 + ["end"]
    number: dict[str, int] = {}
    numbers = np.array([number.setdefault(x, len(number)) for x in words])
    assert periodic_runs.find_runs(numbers, len(words) // 4) == [(0, 100_000, 20_000)]
