"""Groups by shared n-grams against a comparison of all pairs. All texts are made up."""

from __future__ import annotations

import random
import re

import pytest

from inboxlens.llm import jaccard_join as J

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(texts: list[str | None], n: int, percent: int) -> list[tuple[int, int]]:
    sets = []
    for text in texts:
        words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        sets.append({tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    least = list(range(len(texts)))
    links = [(a, b) for a in least for b in least[:a]
             if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return [(len(s), i) for s, i in zip(sets, least)]


@pytest.mark.parametrize("constants,percent", [({}, 90), ({"LIST_ROWS": 8, "COMMON_FROM": 3, "PAIRS_AT_ONCE": 5}, 90), ({"COMMON_FROM": 2}, 70)])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, constants, percent):
    for name, value in constants.items():
        monkeypatch.setattr(J, name, value)
    chance = random.Random(6)
    new = lambda k: [f"w{chance.randrange(4000)}" for _ in range(k)]
    passage, base = new(30), new(100)
    texts = [None, "", " \n\t", "one", "ONE", "one two", "One  two", "é É", "É É", "a a a a", "a a a", "x " * 30_000]
    for _ in range(60):  # near copies of one text that are not all near each other
        copy = list(base)
        for _ in range(chance.randrange(5)):
            copy[chance.randrange(100)] = new(1)[0]
        texts.append(" ".join(copy))
    texts += [" ".join(new(chance.randrange(1, 40)) + passage * chance.randrange(2)) for _ in range(60)] + [texts[20]] * 10
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, size int").repartition(3)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in J.jaccard_groups(rows, 3, percent).collect()}
    assert [got[i] for i in range(len(texts))] == plain(texts, 3, percent)


def test_odd_ids_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, "a b c d"), (7, "a b c d"), (7, "a b c d"), (None, ""), (None, "x y"), (3, "")], "id long, body string")
    got = J.jaccard_groups(rows, 3, 90, "id", "body").collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(None, 2, 7), (7, 2, 7), (7, 2, 7), (None, 0, None), (None, 1, None), (3, 0, 3)], key=str)
    assert J.jaccard_groups(rows.limit(0), 3, 90, "id", "body").count() == 0
