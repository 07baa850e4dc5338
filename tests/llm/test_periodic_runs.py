"""Runs of repeated words against brute force on small invented texts."""

from __future__ import annotations

import hashlib
import random

from retailpulse.llm.periodic_runs import repeated_words, run_summary


def runs_by_hand(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, length, period) from the definition: every stretch of equal words at every distance."""
    n, found = len(words), {}
    for period in range(1, n // 4 + 1):
        i = 0
        while i + period < n:
            j = i
            while j + period < n and words[j] == words[j + period]:
                j += 1
            length = j - i + period if j > i else 0
            if length >= max(6, 4 * period):
                found.setdefault((i, length), period)  # smaller periods come first
            i = j + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed_by_hand(words: list[str], runs) -> str:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_texts() -> dict[int, str | None]:
    draw = random.Random(3)
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \t\n", 3: "a a a a a", 4: "a a a a a a", 5: " b\xa0 b\xa0  b\xa0 b\xa0 b\xa0 b\xa0 "}
    for i in range(10, 400):
        letters = "ab" if i % 3 else "abcdefghijklmnop"
        words = [draw.choice(letters) for _ in range(draw.randint(0, 90))]
        if i % 2:
            unit = [draw.choice(letters) for _ in range(draw.randint(1, 12))]
            at = draw.randint(0, len(words))
            words[at:at] = (unit * draw.randint(2, 9))[: draw.randint(1, 200)]
        texts[i] = " ".join(words)
    return texts


def split(text: str | None) -> list[str]:
    return (text or "").replace("\t", " ").replace("\n", " ").replace("\xa0", "§").split()


def test_runs_are_those_of_brute_force(spark):
    texts = made_texts()
    found = {r.doc_id: r for r in repeated_words(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert len(found) == len(texts)
    for i, text in texts.items():
        words = split(text)
        runs = runs_by_hand(words)
        assert [tuple(r) for r in found[i].runs] == runs, (i, text)
        assert found[i].collapsed.replace("\xa0", "§") == collapsed_by_hand(words, runs), i
    assert sum(len(r.runs) for r in found.values()) > 100


def test_long_texts_of_one_word_and_of_a_long_period(spark):
    unit = [str(i) for i in range(5000)]
    rows = [(1, "x " * 300_000), (2, " ".join(unit * 4 + unit[:7])), (3, " ".join(unit * 3))]
    found = {r.doc_id: r for r in repeated_words(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [tuple(r) for r in found[1].runs] == [(0, 300_000, 1)] and found[1].collapsed == "x"
    assert [tuple(r) for r in found[2].runs] == [(0, 20_007, 5000)] and found[2].collapsed == " ".join(unit)
    assert found[3].runs == []


def test_summary_of_ties_repeated_rows_and_texts_without_runs(spark):
    rows = [(1, "a a a a a a z b b b b b b", 1), (1, "a a a a a a z b b b b b b", 2), (None, None, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = run_summary(repeated_words(docs)).collect()
    one = [r for r in found if r.doc_id == 1]
    assert len(one) == 2 and one[0] == one[1]
    assert (one[0].n_runs, one[0].start, one[0].length, one[0].period, one[0].exponent_milli) == (2, 0, 6, 1, 6000)
    assert one[0].runs_sha256 == hashlib.sha256(b"0,6,1\n7,6,1\n").hexdigest()
    assert one[0].collapsed_sha256 == hashlib.sha256(b"a z b").hexdigest()
    none = next(r for r in found if r.doc_id is None)
    assert (none.n_runs, none.start, none.length, none.period, none.exponent_milli) == (0, None, None, None, None)
    assert none.runs_sha256 == none.collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert run_summary(repeated_words(docs.limit(0))).count() == 0
