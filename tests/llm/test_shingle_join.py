"""The n-gram join against brute force on small invented texts."""

from __future__ import annotations

import random

import pytest

from retailpulse.llm import shingle_join
from retailpulse.llm.shingle_join import _members, similar_texts


def grams(text: str | None) -> frozenset[tuple[str, ...]]:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split(" ")
    words = [w for w in words if w]
    if len(words) < 5:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def components_by_hand(texts: dict[int, str | None]) -> dict[int, int]:
    sets = {i: grams(t) for i, t in texts.items()}
    parent = {i: i for i in texts}

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: root(i) for i in texts}


def words(draw: random.Random, n: int) -> list[str]:
    return ["".join(draw.choices("abcdefgh", k=5)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Groups of copies with few and many edits, texts glued from common passages, and odd rows."""
    draw = random.Random(5)
    passages = [words(draw, 25) for _ in range(12)]
    out: dict[int, str | None] = {0: None, 1: "", 2: "  ", 3: "two words", 4: "Two Words", 5: "É words", 6: "é words"}
    out |= {7: "one two three four five", 8: "one two three four", 9: "same " * 40, 10: "same " * 90}
    for group in range(12):
        original = words(draw, draw.choice([20, 60, 150]))
        for _ in range(draw.choice([2, 5, 25])):
            changed = list(original)
            for _ in range(draw.randint(0, 1 + len(original) // 25)):
                changed[draw.randrange(len(changed))] = "".join(draw.choices("xyz", k=6))
            del changed[: draw.choice([0, 0, 0, 3, 9])]
            out[len(out) + 1000 * draw.randint(0, 9)] = " ".join(changed)
    for _ in range(120):
        some = draw.sample(passages, draw.randint(2, 5))
        out[len(out) + 1000 * draw.randint(0, 9)] = " ".join(" ".join(p) for p in some)
    return out


@pytest.mark.parametrize("block", [512, 3])
def test_components_are_those_of_brute_force(spark, texts, monkeypatch, block):
    monkeypatch.setattr(shingle_join, "_BLOCK_TEXTS", block)
    expected = components_by_hand(texts)
    found = similar_texts(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == expected
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(grams(t)) for i, t in texts.items()}
    assert 40 < sum(i != c for i, c in expected.items()) < len(expected) - 40


def test_similarity_of_exactly_four_fifths_links(spark):
    shared = [str(i) for i in range(12)]  # 8 n-grams
    rows = [(1, " ".join(shared)), (2, " ".join([*shared, "x", "y"])), (3, " ".join([*shared, "p", "q", "r"]))]
    found = similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {1: (8, 1), 2: (10, 1), 3: (11, 3)}


def test_missing_ids_repeated_rows_other_columns_and_empty_tables(spark):
    rows = [(7, "a b c d e f", "x"), (7, "a b c d e f", "y"), (None, "a b c d e f", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_shingles string")
    found = sorted(similar_texts(docs).collect(), key=str)
    assert [tuple(r) for r in found] == [(7, 2, 7), (7, 2, 7), (None, 2, None)]
    assert similar_texts(docs.limit(0)).count() == 0


def test_prefixes_are_dealt_out_once(spark):
    rows = [(1, 10, [7, 8]), (2, 10, [8, 9]), (3, 30, [5, 8]), (4, 10, [6])]
    met = _members(spark.createDataFrame(rows, "id long, size long, prefix array<bigint>"))
    assert sorted(map(tuple, met.collect())) == [(1, 2, 10, True), (1, 3, 30, False)]
    plan = met._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert plan.count("hashpartitioning(gram") == 1 and "Join" not in plan
