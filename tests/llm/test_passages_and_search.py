"""Repeated passages, benchmark leaks, vector search, site lines, mixing and archives on small
rows, which are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailpulse.llm.archives import arc_records, convert, read_warc, with_revisits, write_warc
from retailpulse.llm.decontamination import _covered, leaked_passages, sums_of_runs
from retailpulse.llm.mixing import MARGINS, mixed, rake
from retailpulse.llm.repeated_passages import remove_repeats
from retailpulse.llm.site_lines import without_site_lines
from retailpulse.llm.vector_search import quantized, top_k
from retailpulse.sources.tables import new_run_folder


def sentences(seed: int, count: int) -> str:
    draw = random.Random(seed)
    out = []
    for _ in range(count):
        words = ["".join(draw.choices("abcdefghij", k=draw.randint(3, 7))) for _ in range(9)]
        out.append(" ".join(words).capitalize() + ".")
    return " ".join(out)


def test_a_pasted_passage_stays_in_the_first_document_only(spark):
    passage = sentences(1, 6)
    texts = {
        1: f"{sentences(2, 3)} and then {passage} more of this",
        2: f"short start {passage} {sentences(3, 2)}",
        3: passage,
        4: sentences(4, 5),
        5: None,
        6: "",
        7: f"{sentences(4, 2)} Own words here.",
    }
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, places string")
    found = {r.doc_id: r for r in remove_repeats(docs).collect()}
    assert {i: r.text for i, r in found.items() if i in (1, 4, 5, 6, 7)} == {i: texts[i] for i in (1, 4, 5, 6, 7)}
    assert found[2].text == f"short start {sentences(3, 2)}" and found[2].removed_words == 54
    span = found[2].removed[0]
    assert texts[2][span.start : span.end] == passage
    assert found[3].text == ""
    assert remove_repeats(docs.limit(0)).count() == 0


def test_leaks_and_paraphrases_are_found_and_other_texts_are_not(spark):
    items = {i: sentences(100 + i, 3) for i in range(8)}
    rewritten = items[3].split()
    for place in (2, 7, 11, 16):
        rewritten[place] = "otherwise"
    texts = {i: sentences(i, 12) for i in range(1, 40)}
    texts[50] = f"{sentences(60, 4)} {items[2]} {sentences(61, 4)}"
    texts[51] = f"{sentences(62, 7)} {' '.join(rewritten)} {sentences(63, 4)}"
    texts[52] = items[2].upper()
    texts |= {53: None, 54: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame([*items.items(), (90, None), (91, "")], "item_id long, text string")
    for block in (256, 3):
        found = {(r.doc_id, r.item_id) for r in leaked_passages(docs, benchmark, item_block=block).collect()}
        assert found == {(50, 2), (51, 3), (52, 2)}
    assert leaked_passages(docs, benchmark.limit(0)).count() == 0


def test_an_item_that_a_benchmark_repeats_is_found(spark):
    item = sentences(130, 4)
    docs = spark.createDataFrame([(1, item), (2, sentences(131, 9))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, item) for i in range(8)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in leaked_passages(docs, benchmark).collect()} == {(1, i) for i in range(8)}


def test_items_of_every_length_are_found_in_long_documents(spark):
    draw = random.Random(9)
    words = ["".join(draw.choices("abcdefghij", k=4)) for _ in range(400)]
    usual = [1 / (i + 1) for i in range(400)]
    items = {n: draw.choices(words, usual, k=n) for n in (10, 13, 16, 24, 40, 70, 150)}
    texts = {i: draw.choices(words, usual, k=300) for i in range(1000, 1040)}
    for n, item in items.items():
        changed = [w if i % 5 else "otherwise" for i, w in enumerate(item)]
        for copy, own in enumerate((item, item, changed)):
            place = 95 + 7 * copy
            texts[3 * n + copy] = texts[1000 + copy][:place] + own + texts[1000 + copy][place:]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    benchmark = spark.createDataFrame([(n, " ".join(t)) for n, t in items.items()], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in leaked_passages(docs, benchmark).collect()}
    assert {(3 * n + copy, n) for n in items for copy in range(3)} <= found
    assert not {doc for doc, item in found if item >= 16 and doc >= 1000}


def test_covered_words_equal_a_count_in_each_stretch():
    random = np.random.default_rng(3)
    codes, item = random.integers(-1, 12, 300).astype(np.int32), random.integers(0, 14, 20).tolist()
    start = random.integers(0, 280, 60)
    stop = np.minimum(start + random.integers(1, 40, 60), len(codes))
    expected = [sum(word in set(codes[a:b].tolist()) for word in item) for a, b in zip(start, stop)]
    assert _covered(codes, start, stop, item).tolist() == expected
    assert _covered(codes, start, stop, []).tolist() == [0] * 60


def test_sums_of_runs_are_right_and_fast():
    random = np.random.default_rng(4)
    matrix = random.standard_normal((500, 72)).astype(np.float32)
    for counts in ([0, 1, 16, 0, 17, 300, 5000, 2, 0], [0, 0], []):
        rows = random.integers(0, 500, sum(counts))
        expected = np.zeros((len(counts), 72))
        np.add.at(expected, np.repeat(np.arange(len(counts)), np.array(counts, np.int64)), matrix[rows])
        assert np.allclose(sums_of_runs(matrix, rows, np.array(counts, np.int64)), expected, atol=0.01)

    rows, counts = random.integers(0, 500, 200_000), np.full(25_000, 8)
    took = []
    for work in (lambda: sums_of_runs(matrix, rows, counts), lambda: np.add.reduceat(matrix[rows], np.arange(0, 200_000, 8))):
        times = []
        for _ in range(3):
            start = time.process_time()
            work()
            times.append(time.process_time() - start)
        took.append(min(times))
    assert took[0] < took[1] / 2


def test_top_k_equals_brute_force(spark):
    draw = random.Random(6)
    vectors = {i: [draw.uniform(-1, 1) for _ in range(8)] for i in range(60)}
    vectors |= {i: vectors[3] for i in range(60, 80)}  # more ties than places
    odd = [(90, None), (91, [1.0, None]), (92, [float("nan")] * 8), (93, [float("inf")] * 8), (94, [0.5] * 3)]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>")
    whole = quantized(table)
    rows = {r.vec_id: r.vector for r in whole.collect()}
    assert set(rows) == {*vectors, 94}
    found = top_k(whole, whole.where("vec_id % 10 = 0"), k=5, block=16, query_block=3)
    results = {}
    for r in found.collect():
        results.setdefault(r.query_id, {})[r["rank"]] = (-r.score, r.vec_id)
    assert set(results) == {i for i in rows if i % 10 == 0}
    for query, own in results.items():
        scores = sorted((-sum(a * b for a, b in zip(rows[query], v)), i) for i, v in rows.items() if i != query)
        assert [own[k] for k in range(1, 6)] == scores[:5]


def test_lines_common_on_a_site_are_dropped(spark):
    def page(i: int, site: str, *lines: str) -> tuple:
        body = "".join(f"<p>{line}</p>" for line in (*lines, f"text {i}"))
        return i, f"https://www.{site}/p{i}?q=1", f"<html><script>var x='<p>no</p>'</script>{body}</html>"

    rows = [page(i, "a.example", "Menu", "Rare" if i < 2 else "") for i in range(10)]
    rows += [page(i, "b.example", "Rare", "Menu") for i in (20, 21)]
    rows += [(30, None, "<p>x</p>"), (31, "not a url", None)]
    found = {r.page_id: r for r in without_site_lines(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[0].text == "Rare\ntext 0" and found[0].n_dropped == 1 and found[0].host == "a.example"
    assert found[5].text == "text 5"
    assert found[20].text == "text 20"  # the ratio holds on small sites too
    assert (found[30].text, found[31].text, found[31].n_lines) == ("x", "", 0)


def test_small_sites_lose_their_boilerplate_and_other_columns_stay(spark):
    rows = [(i, "http://small.example/", f"<p>Menu</p><p>own {i}</p>", "a", "b", "c") for i in (1, 2)]
    rows += [(3, "http://single.example/", "<p>Menu</p>", "a", "b", "c"), (4, None, None, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, common string, kept string, lines string")
    found = {r.page_id: r for r in without_site_lines(pages).collect()}
    assert {i: r.text for i, r in found.items()} == {1: "own 1", 2: "own 2", 3: "Menu", 4: ""}
    assert (found[1].common, found[1].kept, found[1].lines) == ("a", "b", "c")
    assert without_site_lines(pages.limit(0)).count() == 0


def test_raking_meets_all_margins(spark):
    cells = [("a", "en", "t", 900), ("a", "de", "u", 50), ("b", "en", "u", 300), ("b", "de", "t", 40), (None, "en", "t", 10)]
    cells = spark.createDataFrame(cells, "source string, lang string, topic string, n_tokens long")
    targets = {"source": {"a": 0.5, "b": 0.4, None: 0.1}, "lang": {"en": 0.6, "de": 0.4}, "topic": {"t": 0.55, "u": 0.45}}
    raked = rake(cells, rounds=60, targets=targets).withColumn("w", F.col("scaling") * F.col("n_tokens") / 1300)
    for margin in MARGINS:
        found = {r[margin]: r.w for r in raked.groupBy(margin).agg(F.sum("w").alias("w")).collect()}
        assert found == pytest.approx(targets[margin], abs=1e-3)


def test_the_expected_sample_meets_all_targets(spark):
    sizes = {("a", "en"): 700, ("a", "de"): 40, ("b", "en"): 200, ("b", "de"): 60}
    cells = [key for key, n in sizes.items() for _ in range(n)]
    docs = [(i, "word " * 49 + "end", source, lang) for i, (source, lang) in enumerate(cells)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, source string, lang string")
    # what can be kept: at first 0.5 with all of (b, de), then less, as there is too little German
    for german, least, most in ((0.17, 0.499, 0.501), (0.4, 0.24, 0.251)):
        targets = {"source": {"a": 0.6, "b": 0.4}, "lang": {"en": 1 - german, "de": german}}
        found = mixed(docs, keep=0.5, targets=targets).groupBy("source", "lang").agg(F.sum("probability").alias("n")).collect()
        total = sum(r.n for r in found)
        assert least <= total / 1000 <= most
        assert sum(r.n for r in found if r.source == "b") / total == pytest.approx(0.4, abs=2e-3)
        assert sum(r.n for r in found if r.lang == "de") / total == pytest.approx(german, abs=2e-3)


def test_mixing_lifts_rare_languages_and_is_repeatable(spark):
    rows = [(i, "word " * 50, "en" if i % 10 else "de", f"s{i % 3}", "x") for i in range(3000)]
    rows += [(9000, None, None, None, None), (9001, "", "en", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, topic string")
    found = mixed(docs).collect()
    assert len(found) == len(rows)
    share = {lang: sum(r.chosen for r in found if r.lang == lang) / sum(r.lang == lang for r in found) for lang in ("en", "de")}
    assert share["de"] > share["en"] > 0.5
    assert {r.doc_id for r in found if r.chosen} == {r.doc_id for r in mixed(docs).collect() if r.chosen}
    assert mixed(docs.limit(0)).count() == 0


def archive(version: int, records: list[tuple[str, bytes]]) -> bytes:
    fields = {1: b"URL IP-address Archive-date Content-type Archive-length"}
    fields[2] = b"URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"
    info = b"%d 0 Org\n%s\n" % (version, fields[version])
    out = b"filedesc://x.arc 0.0.0.0 19990102030405 text/plain %d\n%s\n" % (len(info), info)
    for url, block in records:
        extra = b" 200 - - 0 x.arc" if version == 2 else b""
        out += b"%s 192.0.2.7 19990102030405 text/html%s %d\n%s\n" % (url.encode(), extra, len(block), block)
    return out


def test_archives_survive_conversion(spark):
    head, body = b"HTTP/1.0 200 OK\r\nA: b\r\n\r\n", bytes(range(256)) + b"\r\n\r\nWARC/1.1\r\n"
    one = archive(1, [("http://a.example/x y", head + body), ("dns:a.example", b"192.0.2.7"), ("http://e.example/", b"")])
    two = archive(2, [("http://b.example/", head + body), ("http://c.example/", head + b"small"), ("http://d.example/", head + b"small")])
    files = spark.createDataFrame([("1.arc", one), ("2.arc", two), ("none", None)], "path string, content binary")
    records = with_revisits(convert(files), F.col("uri"))
    path = f"{new_run_folder(spark, 'warc')}/files"
    write_warc(records, path)
    found = {r.uri: r for r in read_warc(spark, path).collect()}
    assert len(found) == 6
    assert {u: r.record_type for u, r in found.items() if r.record_type != "response"} == {
        "dns:a.example": "resource",
        "http://e.example/": "resource",
        "http://b.example/": "revisit",
    }
    first, again = found["http://a.example/x y"], found["http://b.example/"]
    assert again.refers_to == first.record_id and bytes(again.header) == head and first.date == "1999-01-02T03:04:05Z"
    assert again.payload_digest == first.payload_digest == hashlib.sha256(body).hexdigest()
    assert again.payload_bytes == len(body)


def test_a_broken_archive_is_named():
    with pytest.raises(ValueError, match="bad.arc"):
        list(arc_records("bad.arc", b"no archive at all\n"))
