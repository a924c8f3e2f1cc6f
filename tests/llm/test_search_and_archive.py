import hashlib

import numpy as np
from pyspark.sql import functions as F

from reelhouse.llm import benchmark_leaks, vector_search, web_archive


def test_nearest_equal_a_full_scan(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "INDEX_VECTORS", 90)
    monkeypatch.setattr(vector_search, "QUERY_VECTORS", 7)
    rng = np.random.default_rng(8)
    vectors = rng.normal(0, 0.2, (400, 12)).round(1)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [(1000, None, 0), (1001, [], 0), (1002, [None] * 12, 0), (1003, [float("nan")] * 12, 0), (1004, [float("inf")] * 12, 0)]
    table = spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<double>, score int")
    got = vector_search.nearest(table, F.col("vec_id") % 20 == 0).collect()
    whole = np.floor(vectors * 256).astype(int)
    want = set()
    for q in range(0, 400, 20):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:5]
        want |= {(q, place, int(i), int(scores[i])) for place, i in enumerate(best, 1)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_nearest_of_nothing(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_search.nearest(empty, F.col("vec_id") % 50 == 0).count() == 0


def test_archive_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(web_archive, "BLOCK_LINES", 3)
    long = "<p>é</p>" * 40
    htmls = [long, "short", None, "", "short", long, "x\r\n\r\ny" * 50, long]
    rows = [(i, [f"http://www.a{i}.example.org/p?q=1#x", None, "http://[bad", "é \n"][i % 4], h, "x") for i, h in enumerate(htmls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, first string")
    web_archive.write_archive(pages, str(tmp_path / "out"))
    got = {r.page_id: r for r in web_archive.read_archive(pages, str(tmp_path / "out")).collect()}
    assert len(got) == len(rows)
    for i, html in enumerate(htmls):
        raw = (html or "").encode()
        again = html == long and i > 0
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(raw), hashlib.sha256(raw).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == (("revisit", 0) if again else ("response", None))
        assert got[i].payload == (None if again else raw)


def test_archive_of_repeated_and_missing_ids(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(web_archive, "BLOCK_LINES", 2)
    a, b = "a" * 100, "b" * 100
    rows = [(3, "u", a), (3, "u", a), (3, "u", b), (2, "v", b), (None, "u", a), (None, "u", "c" * 100), (None, None, "c" * 100)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    web_archive.write_archive(pages, str(tmp_path / "out"))
    got = web_archive.read_archive(pages, str(tmp_path / "out")).collect()
    name = {hashlib.sha256(h.encode()).hexdigest(): h[0] for h in (a, b, "c" * 100)}
    assert sorted((str(r.page_id), name[r.payload_digest], r.record_type, r.refers_to) for r in got) == [
        ("2", "b", "response", None), ("3", "a", "response", None), ("3", "a", "response", None), ("3", "b", "revisit", 2),
        ("None", "a", "revisit", 3), ("None", "c", "response", None), ("None", "c", "response", None),
    ]


def test_missing_captures_give_no_row(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a.example/", "x")], "page_id long, url string, html string")
    web_archive.write_archive(pages, str(tmp_path / "out"))
    other = spark.createDataFrame([(2, "http://a.example/", "x"), (0, "http://0.example/", "")], pages.schema)
    assert web_archive.read_archive(other, str(tmp_path / "out")).count() == 0


def test_url_keys_reverse_hosts():
    assert web_archive.url_key("https://www.Example.org:443/a?b=c#d") == "org,example)/a?b=c"
    assert web_archive.url_key(None) == ")/"


ITEM = "Tom Miller has 5 red apples and gives 5 of them to Anna, how many apples are left with Tom?"


def test_leaks_with_other_values(spark):
    texts = [
        f"before. {ITEM} after", ITEM.replace("5", "7").replace("Tom", "Bob").replace("Anna", "Carla"),
        "Bob Jones has 7 red apples and gives 8 of them to Carla, how many apples are left with Zed?",
        None, "", "plain text that shares nothing with any of the questions at all",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(9, ITEM), (9, ITEM), (10, None), (11, "too short")], "item_id long, text string")
    found = benchmark_leaks.find_leaks(docs, items).collect()
    assert {(r.doc_id, r.item_id, r.reworded) for r in found} == {(0, 9, False), (1, 9, True)}
    assert {r.doc_id for r in benchmark_leaks.remove_leaks(docs, items).collect()} == {2, 3, 4, 5}
    assert benchmark_leaks.find_leaks(docs, items.where("false")).count() == 0


def test_leaks_of_rows_that_share_an_id(spark):
    docs = spark.createDataFrame([(1, ITEM), (1, "clean"), (None, ITEM), (None, "clean")], "doc_id long, text string")
    items = spark.createDataFrame([(9, ITEM)], "item_id long, text string")
    assert [r.text for r in benchmark_leaks.remove_leaks(docs, items).collect()] == ["clean", "clean"]
    other = "Which of these two rivers flows through more countries on its way to the sea?"
    items = spark.createDataFrame([(9, "never asked anywhere"), (9, ITEM), (None, other)], "item_id long, text string")
    docs = docs.union(spark.createDataFrame([(2, other)], docs.schema))
    found = benchmark_leaks.find_leaks(docs, items).collect()
    assert sorted((str(r.doc_id), str(r.item_id)) for r in found) == [("1", "9"), ("2", "None"), ("None", "9")]


def found_in(spark, texts, item):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(9, item)], "item_id long, text string")
    return {r.doc_id: r.reworded for r in benchmark_leaks.find_leaks(docs, items).collect()}


def test_leaks_with_one_edit_or_equal_new_values(spark):
    item = "Tom buys 3 boxes with 4 pens in each of them, then he gives 6 pens to his sister before Tom goes home."
    edited = item.replace("before Tom", "before Bob")
    coinciding = item.replace("3", "5").replace("4", "5")
    assert found_in(spark, [edited, coinciding], item) == {0: True, 1: True}


def test_leaks_in_other_case(spark):
    item = "Anna Lind asked Karl Berg whether Rome or Oslo has more Sunny days, and Karl Berg said that Rome has."
    assert found_in(spark, [item.lower(), item.upper(), item.title()], item) == dict.fromkeys(range(3), False)


def test_leaks_of_short_questions(spark):
    texts = ["Quiz: what is the capital of France?", "What is the capital of Spain?", "Paris is the capital of France."]
    assert found_in(spark, texts, "What is the capital of France?") == {0: False, 1: True}


def test_leaks_of_questions_made_of_values(spark):
    item = "Add 12, 7, 31, 5, 18, 44 and 9, then 3, 26, 8 and 15."
    assert found_in(spark, [f"Exercise: {item}", item.replace("1", "2").replace("4", "6")], item) == {0: False}
