"""Exact copies, fill-in-the-middle examples and Merkle proofs against brute force. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.llm import exact_copies, fill_in_middle, merkle

DOCS = "doc_id long, text string, source string, lang string, n_chars long, digest string, first long, size long"
TEXTS = ["", None, "é", "naïve ☃ 🎉 text", "same", "same", "a <M> mark", "word " * 40_000, "ü" * 70_000, *(f"number {k} " * (k % 9) for k in range(60))]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd and repeated texts under ids in no order, some missing, with extra columns named like inner ones."""
    rows = [(None if k in (3, 4) else 7 * k % 101, t, "s", ("de", "en", None)[k % 7 % 3], k, "x", 1, 2) for k, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[5]], DOCS).repartition(3)


def _sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _groups(rows) -> dict:
    groups = defaultdict(list)
    for r in rows:
        groups[r.text or ""].append(r.doc_id)
    return groups


def _check_copies(found, rows):
    groups = {_sha(text): ids for text, ids in _groups(rows).items()}
    kept = defaultdict(int)
    for r in found:
        ids = groups[r.text_sha256]
        assert r.group_size == len(ids) and r.keep_id == max((i for i in ids if i is not None), default=None)
        kept[r.text_sha256] += r.kept
        assert not r.kept or r.doc_id == r.keep_id
    assert len(found) == len(rows) and set(kept.values()) == {1}


def test_one_document_of_each_text_stays(docs):
    _check_copies(exact_copies.find_copies(docs).collect(), docs.collect())


def test_index_grows_and_forgets(spark, docs):
    index = exact_copies.new_index(spark, 1, shard_digests=4)  # far too small, so that it must grow
    for part in (docs.where("n_chars < 30"), docs.where("n_chars >= 30")):
        index = index.insert(part)
    _check_copies(index.copies().collect(), docs.collect())
    assert index.filters.first().buckets > 2
    gone = docs.where("doc_id % 2 = 0").select("doc_id")
    left = docs.where("doc_id is null or doc_id % 2 = 1")
    _check_copies(index.remove(gone).copies().collect(), left.collect())
    _check_copies(index.remove(gone).insert(docs.where("doc_id % 2 = 0")).copies().collect(), docs.collect())


def test_filter_knows_what_it_was_given():
    digests = [hashlib.sha256(str(k).encode()).digest() for k in range(4000)]
    small = exact_copies.CuckooFilter(2)
    assert not all(small.add(d) for d in digests[:9])
    known = exact_copies.CuckooFilter(2048)
    assert all(known.add(d) for d in digests) and all(d in known for d in digests)
    for d in digests[:2000]:
        known.remove(d)
    assert all(d in known for d in digests[2000:]) and sum(d in known for d in digests[:2000]) < 20


def test_middle_examples_follow_the_draws_and_give_back_the_text(docs):
    made = fill_in_middle.transform(docs).withColumn("restored", fill_in_middle.restore(F.col("output"), F.col("form")))
    rows = sorted(made.collect(), key=lambda r: (r.doc_id is None, r.doc_id, r.restored))
    want = sorted(docs.collect(), key=lambda r: (r.doc_id is None, r.doc_id, r.text or ""))
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    for got, doc in zip(rows, want, strict=True):
        text, n = doc.text or "", len(doc.text or "")
        assert got.restored == text and got.n == n
        digest = _sha("1:", "" if doc.doc_id is None else str(doc.doc_id))
        one, other, change, order = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
        if not text or "<M>" in text or change % 100 >= 90:
            assert (got.form, got.output, got.prefix_chars, got.middle_chars) == ("plain", text, None, None)
            continue
        a, b = sorted((one % (n + 1), other % (n + 1)))
        prefix, middle, suffix = "<P>" + text[:a], "<M>" + text[a:b], "<S>" + text[b:]
        assert (got.prefix_chars, got.middle_chars) == (a, b - a)
        assert got.output == (suffix + prefix + middle if order % 100 < 20 else prefix + suffix + middle)


def test_chunks_follow_the_content():
    shared = " ".join(f"{k} {k * k}" for k in range(2000)).encode()
    one, other = fill_in_middle.chunks(b"before " + shared), fill_in_middle.chunks(b"something else before " + shared)
    assert b"".join(one) == b"before " + shared
    assert len(set(one) & set(other)) > 0.9 * len(one) > 10


def _tree(nodes: list[str]) -> list[list[str]]:
    layers = [nodes]
    while len(layers[-1]) > 1:
        layers.append([_sha(*layers[-1][k : k + 2]) for k in range(0, len(layers[-1]), 2)])
    return layers


def _siblings(layers: list[list[str]], place: int) -> list[tuple[str | None, int]]:
    path = []
    for layer in layers[:-1]:
        path.append((layer[place ^ 1] if place ^ 1 < len(layer) else None, place & 1))
        place >>= 1
    return path


@pytest.mark.parametrize("count", [1, 2, 129, 400])
def test_proofs_lead_to_the_root_unless_a_value_changed(spark, count):
    rows = [(k * 37 % 1009, f"text {k}" if k % 5 else None, None, (None, "de", "é")[(k % 10 > 0) + (k % 10 > 7)], k, "x", 0, 0) for k in range(count)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("got", F.when(F.col("doc_id") % 7 == 0, -1).otherwise(F.col("n_chars")))
    found = {r.doc_id: r for r in merkle.prove(docs, received={"n_chars": "got"}).collect()}
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r, n: _sha(*map(value, (r.doc_id, r.source, r.lang, n, r.text)))
    groups = defaultdict(list)
    for r in sorted(docs.collect(), key=lambda r: r.doc_id):
        groups[r.lang].append(r)
    groups = dict(sorted(groups.items(), key=lambda g: (g[0] is not None, (g[0] or "").encode())))
    trees = [_tree([leaf(r, r.n_chars) for r in group]) for group in groups.values()]
    top = _tree([tree[-1][0] for tree in trees])
    assert len(found) == count
    for g, group in enumerate(groups.values()):
        for k, r in enumerate(group):
            got, path = found[r.doc_id], _siblings(trees[g], k) + _siblings(top, g)
            assert (got.leaf, got.subroot, got.root) == (trees[g][0][k], trees[g][-1][0], top[-1][0])
            assert got.proof_sha256 == _sha(*(other for other, _ in path if other))
            folded = leaf(r, r.got)
            for other, right in path:
                folded = _sha(*([folded] if other is None else [other, folded] if right else [folded, other]))
            assert got.folded_root == folded and got.verified == (r.got == r.n_chars)


def test_missing_and_repeated_ids_have_proofs_too(docs):
    found = merkle.prove(docs).collect()
    assert len(found) == docs.count() and all(r.verified for r in found)


@pytest.mark.parametrize("job", [exact_copies.find_copies, fill_in_middle.transform, merkle.prove])
def test_empty_tables_give_no_rows(docs, job):
    assert job(docs.where("false")).count() == 0
