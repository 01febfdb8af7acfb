"""Rows whose ids are missing or repeated. All texts are made up for the tests."""

from __future__ import annotations

from tessera.llm import decontamination, queries, toxicity

ITEMS = [
    "the patient gardener counted every yellow tulip before breakfast and wrote the total into a small leather notebook",
    "seven quiet sailors repaired the broken lighthouse lantern while heavy rain drummed against the narrow windows",
    "an old clockmaker polished the silver gears twice because dust always settled between the finest teeth overnight",
]


def test_benchmark_items_are_found_whatever_their_ids(spark):
    benchmark = spark.createDataFrame([(None, ITEMS[0]), (4, ITEMS[1]), (4, ITEMS[2])], "item_id long, text string")
    docs = spark.createDataFrame([(k, f"before that {text} and so on") for k, text in enumerate([*ITEMS, "nothing here"])], "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(0, None), (1, 4), (2, 4)}
    assert [r.doc_id for r in decontamination.drop_leaks(docs, benchmark).collect()] == [3]


def test_page_without_an_id_is_archived(spark, tmp_path):
    pages = [(1, "http://a/1", "x"), (None, "http://a/2", "y")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    assert {r.page_id for r in queries.archived_pages(spark, str(tmp_path)).collect()} == {1, None}


def test_one_toxic_label_is_enough(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b"), (3, "b")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (1, 1), (2, 0), (3, 0), (9, 1)], "doc_id long, label int")
    found = sorted(map(tuple, toxicity.labelled_texts(docs, labels).collect()))
    assert found == [("a", 1), ("b", 0)]
