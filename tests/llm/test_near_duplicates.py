"""Near-duplicate classes against brute force on small invented texts."""

from __future__ import annotations

import random

import pytest

from retailpulse.llm.components import components
from retailpulse.llm.near_duplicates import distinct_documents, near_duplicates


def prose(seed: int, words: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefgh", k=5)) for _ in range(words)]


def similarity(a: str, b: str) -> float:
    """Unweighted Jaccard similarity of five-word runs."""
    sides = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in (a.split(), b.split())]
    return len(sides[0] & sides[1]) / len(sides[0] | sides[1])


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    out: dict[int, str | None] = {i: " ".join(prose(i, 120)) for i in range(1, 31)}
    for i in range(1, 11):
        changed = out[i].split()
        changed[60] = "changed"
        out[100 + i] = " ".join(changed)
        out[200 + i] = out[i]
    out[300] = None
    out[301] = out[302] = ""
    out[303] = out[304] = "too short"
    return out


def test_classes_are_those_of_brute_force(spark, texts):
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates(docs).collect()}
    assert len(found) == len(texts)
    long = {i: t for i, t in texts.items() if t and len(t.split()) >= 5}
    for a in long:
        for b in long:
            if a < b:
                assert (found[a] == found[b]) == (similarity(long[a], long[b]) >= 0.8), (a, b)
    assert found[101] == found[201] == 1
    assert (found[300], found[301], found[302]) == (300, 301, 302)
    assert found[303] == found[304] == 303


def test_a_group_of_copies_holds_together_whatever_its_size(spark):
    original = prose(500, 100)
    rows = [(1, " ".join(original))]
    for i in range(2, 62):
        changed = list(original)
        changed[10 + i] = f"changed{i}"
        rows.append((i, " ".join(changed)))
    rows += [(i, " ".join(prose(i, 100))) for i in range(1000, 1060)]
    found = {r.doc_id: r.class_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: 1 if i < 1000 else i for i, _ in rows}


def test_one_document_of_each_class_stays_with_its_columns(spark, texts):
    rows = [(i, t, "x") for i, t in texts.items()]
    docs = spark.createDataFrame([*rows, (None, "no id", "x")], "doc_id long, text string, class_id string")
    kept = distinct_documents(spark, docs, "")
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert ids == {*range(1, 31), 300, 301, 302, 303, None}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_long_chain_of_links_is_one_component(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 101), (101, 100), (7, 7)]
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, 100: 100, 101: 100}
