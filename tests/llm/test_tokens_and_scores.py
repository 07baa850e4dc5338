"""Token files and language-model scores against direct computation, language labels on held-out
texts; all texts are made up for the tests."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from retailpulse.llm import language, language_model, token_files

TEXTS = {
    1: "The cat's hat, the CAT's hat!",
    2: None,
    3: "",
    4: " \n\t ",
    5: "naïve café №42 — İstanbul ΑΣ é 日本語 <|endoftext|> x y 12.5%",
    6: "la la land " * 400,
    7: "it's we're I'll don't 'quoted' a|b <tag> ~ \\ `",
    8: "The cat's hat, the CAT's hat!",
}


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_token_files_hold_the_tokenizers_ids(spark, tokenizer):
    docs = spark.createDataFrame([(i, t, i) for i, t in TEXTS.items()], "doc_id long, text string, start long")
    found = {r.doc_id: r for r in token_files.token_files_of(spark, docs.repartition(3), "").collect()}
    start = 0
    for i, text in sorted(TEXTS.items()):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(ids), zlib.crc32(ids)), i
        start += len(ids)


def test_no_documents_give_empty_files(spark):
    assert token_files.token_files_of(spark, spark.createDataFrame([], "doc_id long, text string"), "").count() == 0


def test_grammar_compression_round_trip_and_random_access():
    draw = np.random.default_rng(3)
    sizes = draw.integers(1, 400, 50)
    ids = draw.choice([5, 6, 7, 900], int(sizes.sum()), p=[0.6, 0.2, 0.1, 0.1]).astype(np.uint32)
    symbols, per_doc, rules, lengths = token_files.compress(ids, sizes, 1000)
    assert len(symbols) < len(ids) / 3 and len(per_doc) == 50
    assert (token_files.expand(symbols, 1000, rules, lengths) == ids).all()
    row = {"symbols": symbols, "rules": rules, "lengths": lengths, "n_tokens": sizes, "n_symbols": per_doc, "first_rule": 1000}
    _, some = token_files.decode_shard(row, 20, 2)
    assert (some == ids[sizes[:20].sum() : sizes[:22].sum()]).all()


def test_scores_have_the_exact_base_and_beat_it(spark):
    draw = random.Random(1)
    languages = [["the", "of", "and", "cats"], ["der", "und", "die", "hunde"]]
    texts = {i: " ".join(draw.choices(languages[i % 2], k=60)) for i in range(100)}
    texts |= {100: None, 101: "", 102: "unseen WORDS \x0b here"}
    rows = [(i, t, i % 5 == 1) for i, t in texts.items()]
    found = language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()
    words = {i: [*(t or "").lower().split(), None] for i, t in texts.items()}
    seen = Counter(w for i, _, held in rows if not held for w in words[i])
    n, v = sum(seen.values()), len(seen)
    assert len(found) == len(rows)
    for row in found:
        own = words[row.doc_id]
        base = sum(math.log10((seen[w] + 0.5) / (n + 0.5 * (v + 1))) for w in own)
        assert row.base_score == pytest.approx(base)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(seen[w] > 0 for w in own), n)
    held = [r for r in found if r.held_out and r.doc_id < 100]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 5 * len(held)


def test_class_probabilities_add_up_to_one():
    draw = np.random.default_rng(2)
    weights = draw.normal(size=(sum(language_model._FEATURES) + 1, language_model.CLASSES))
    likely = language_model._likely(weights, draw.integers(0, 4000, (3, 50)))
    assert likely.sum(1) == pytest.approx(np.ones(50))


def test_without_context_the_model_is_the_base(spark, monkeypatch):
    def no_context(scored, room):
        weights = np.zeros((sum(language_model._FEATURES) + 1, language_model.CLASSES))
        weights[-1] = np.log(room / room.sum())
        return weights

    monkeypatch.setattr(language_model, "_train", no_context)
    rows = [(i, text, i % 3 == 0) for i, text in enumerate(["a bb ccc dddd", "ccc ccc dddd eeeee", "new words", "", None] * 3)]
    for few in (rows, [(1, "nothing to learn from", True)]):
        for row in language_model.score_documents(spark.createDataFrame(few, "doc_id long, text string, held_out boolean")).collect():
            assert row.score == pytest.approx(row.base_score, rel=1e-5, abs=1e-5)


def test_the_word_before_matters(spark):
    draw = random.Random(8)
    pairs = [("salt", "pepper"), ("bread", "butter"), ("knife", "fork"), ("up", "down")]
    rows = [(i, " ".join(" ".join(draw.choice(pairs)) for _ in range(200)), i % 5 == 1) for i in range(60)]
    found = language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean"))
    held = found.where("held_out").collect()
    # every second word is certain, so half of the uncertainty goes
    assert sum(r.score for r in held) > 0.6 * sum(r.base_score for r in held)
    empty = spark.createDataFrame([], "doc_id long, text string, held_out boolean")
    assert language_model.score_documents(empty).count() == 0


def test_forward_backward_equals_enumeration():
    from itertools import product

    draw = np.random.default_rng(4)
    fit, moves, sizes = draw.normal(size=(7, 2)), draw.normal(size=(2, 2)), np.array([4, 0, 3])
    found = language.forward_backward(fit.astype(np.float32), moves, sizes)
    for first, size in ((0, 4), (4, 3)):
        expected = np.zeros((size, 2))
        for path in product(range(2), repeat=size):
            score = sum(fit[first + t, k] for t, k in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:]))
            for t, k in enumerate(path):
                expected[t, k] += math.exp(score)
        expected /= expected.sum(1, keepdims=True)
        assert found[first : first + size] == pytest.approx(expected, abs=1e-4)


def test_languages_of_held_out_texts(spark):
    draw = random.Random(5)
    syllables = {"xx": ["ka", "to", "mi", "ru"], "yy": ["sch", "ein", "ung", "ber"]}

    def text(lang: str, words: int) -> str:
        return " ".join("".join(draw.choices(syllables[lang], k=draw.randint(1, 3))) for _ in range(words))

    rows = [(i, text(lang, 40), lang) for i, lang in enumerate(["xx", "yy"] * 60)]
    learned = spark.createDataFrame(rows[:80], "doc_id long, text string, lang string")
    odd = [(500, None, None), (501, "", "xx"), (502, "12 %% 34", "xx"), (503, text("yy", 5000), "yy"), (None, text("xx", 9), "xx")]
    docs = spark.createDataFrame([*rows[80:], *odd], "doc_id long, text string, score string")
    model = language.train(learned)
    found = language.identify(docs, model).collect()
    answers = {r.doc_id: r for r in found}
    assert len(found) == 45
    assert all(answers[i].lang_pred == lang and answers[i].score > 0.5 for i, _, lang in rows[80:])
    assert [(answers[i].lang_pred, answers[i].score) for i in (500, 501, 502)] == [("und", 0.0)] * 3
    assert answers[503].lang_pred == "yy" and answers[None].lang_pred == "xx"
    mixed = pa.array([text("xx", 50) + " " + text("yy", 50)])
    sums, size = language.predict(model, mixed)
    assert size[0] == 100 and 35 < sums[0, 0] < 65


def test_without_labels_every_text_is_undetermined(spark):
    docs = spark.createDataFrame([(1, "some words", None)], "doc_id long, text string, lang string")
    model = language.train(docs)
    assert [r.lang_pred for r in language.identify(docs, model).collect()] == ["und"]
    assert language.identify(docs.limit(0), model).count() == 0
