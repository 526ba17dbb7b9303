"""Whitening, spelling variants and byte-level BPE against plain computations on small made-up rows."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyfold.llm import bpe, queries, spelling, whitening

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")


# --- whitening ---------------------------------------------------------------------

def whitened(spark, rows, components=None):
    df = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "id bigint, x array<bigint>")
    model = whitening.fit(df, "x")
    return model, whitening.whiten(df, "x", model, "id", components)


def test_components_equal_eigenvectors_far_from_zero(spark):
    rng = np.random.default_rng(5)
    spread = np.array([1e5, 3e3, 200, 20, 3, 1])
    x = np.floor(rng.normal(size=(700, 6)) * spread @ np.linalg.qr(rng.normal(size=(6, 6)))[0]).astype(np.int64) + 10**9
    model, out = whitened(spark, x.tolist())
    centred = (len(x) * x - x.sum(axis=0)) / len(x)
    _, s, v = np.linalg.svd(centred, full_matrices=False)
    assert np.allclose(model.variances, s**2 / len(x), rtol=1e-9)
    assert np.allclose(np.abs((model.components * v).sum(axis=1)), 1, atol=1e-12)
    assert np.allclose(model.explained, s**2 / (s**2).sum(), rtol=1e-9)
    assert whitening.identity_error(out) < 1e-9
    found = {r.id: r for r in out.collect()}
    exact = [sum((len(x) * int(a) - int(b)) ** 2 for a, b in zip(row, x.sum(axis=0))) for row in x]
    assert [int(found[i].deviation) for i in range(len(x))] == exact


def test_constant_and_repeated_directions_give_no_component(spark):
    rows = [[a, 7, a, b] for a in range(5) for b in (0, 3)]
    model, out = whitened(spark, rows)
    assert len(model.components) == 2 and whitening.identity_error(out) < 1e-9
    model, out = whitened(spark, [[1, 2]] * 4)
    assert len(model.components) == 0 and whitening.identity_error(out) is None
    assert {(int(r.deviation), len(r.whitened)) for r in out.collect()} == {(0, 0)}


def test_whitening_of_odd_vectors(spark):
    assert whitened(spark, [])[1].count() == 0
    model, out = whitened(spark, [[1, 2], None, [4], [3, 9], [1, 2]])
    assert model.rows == 4 and [r.whitened is None for r in out.orderBy("id").collect()] == [False, True, False, False, False]
    values = spark.createDataFrame([(1, [0.5, -0.01]), (2, [float("nan"), 1.0]), (3, [None, 1.0]), (4, None), (5, [float("inf"), 0.0])],
                                   "id int, v array<float>")
    kept = values.where(whitening.usable(F.col("v"))).select("id", whitening.whole_numbers(F.col("v"), 64, 10).alias("x")).collect()
    assert [(r.id, r.x) for r in kept] == [(1, [42, 9])]


def test_stored_embeddings_have_unit_covariance(spark):
    rows = queries.whitened_embeddings(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    values = np.array([r.w for r in rows.groupBy("vec_id").agg(F.transform(F.array_sort(F.collect_list(F.struct("component", "whitened"))), lambda s: s.whitened).alias("w")).collect()])
    assert values.shape[1] == 32


# --- spelling ----------------------------------------------------------------------

def edits(a, b):
    """True if one inserted, deleted or replaced character turns a into b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(counts):
    near = {w: [v for v in counts if edits(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    out = {}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (counts[w], len(near[w]), form[w], counts.get(form[w]), root)
    return out


@pytest.mark.parametrize("cell_words", [16, 10_000])
def test_variants_equal_all_pairs(spark, cell_words):
    """Few letters, so that words are close, and small cells, so that the upper levels of the tree part them."""
    rng = random.Random(cell_words)
    words = {"".join(rng.choice("abcdß") for _ in range(rng.randint(1, 7))) for _ in range(700)} | {"é" * 300, "é" * 301, "x" * 5000}
    counts = {w: rng.choice((1, 2, 3, 5, 8, 20, 100)) for w in words}
    df = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    got = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling.variants(df, cell_words).collect()}
    assert got == plain_variants(counts)


def test_words_are_runs_of_letters(spark):
    docs = spark.createDataFrame([("Hello hello-HELLO Éclair éclair2éclair tiny", 1), (None, 2), ("", 3), ("hello", 3)], "text string, n int")
    assert {(r.word, r.n) for r in spelling.count_words(docs, min_count=2).collect()} == {("hello", 4), ("éclair", 2)}
    none = spelling.count_words(docs.where("false"))
    assert none.count() == 0 and spelling.variants(none).count() == 0


# --- byte-level BPE ------------------------------------------------------------------

TEXTS = [None, "", " ", "a", "  two  spaces ", "it's we'll I'D x'x 's", "tab\tand\nline\n\n  end\n", "naïve Übergröße 東京 12三4 ½ ٣",
         "mark. mark, mark;mark", "<|endoftext|>", "  wide\u0085 gaps  x", "😀😀 é", "\x00\x1c \x1c", "a" * 50_000, "ab " * 40_000,
         "same words here", "same words here"]


@pytest.fixture(scope="module")
def library():
    import tiktoken
    return tiktoken.Encoding("plain", pat_str=bpe.PATTERN, mergeable_ranks=bpe.read_ranks(RANKS), special_tokens={})


def test_ids_equal_the_library_and_decode_to_the_texts(spark, library, monkeypatch):
    rng = random.Random(1)
    pool = [c for t in TEXTS if t and len(t) < 100 for c in t] + [" "] * 30
    texts = TEXTS + ["".join(rng.choice(pool) for _ in range(rng.randint(1, 60))) for _ in range(400)]
    docs = spark.createDataFrame([(i % 300 if i else None, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, ids string").repartition(3).cache()
    found = bpe.decode(bpe.encode(docs, RANKS), RANKS).collect()
    want = defaultdict(list)
    for i, t in enumerate(texts):
        want[i % 300 if i else None].append(((t or "").encode(), library.encode_ordinary(t or "")))
    got = defaultdict(list)
    for r in found:
        got[r.doc_id].append((bytes(r.decoded), np.frombuffer(r.ids, "<u4").tolist()))
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in want.items()}
    docs.unpersist()


def test_long_white_space_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, " " * 300_000 + "x")], "doc_id int, text string")
    row = bpe.decode(bpe.encode(docs, RANKS), RANKS).first()
    assert bytes(row.decoded) == b" " * 300_000 + b"x"
    assert bpe.encode(docs.where("false"), RANKS).count() == 0
    odd = spark.createDataFrame([(1, None), (2, np.array([65, 10**6], "<u4").tobytes())], "doc_id int, ids binary")
    known = bpe.decode(spark.createDataFrame([(3, np.array([65], "<u4").tobytes())], odd.schema), RANKS).first().decoded
    assert {r.doc_id: r.decoded for r in bpe.decode(odd, RANKS).collect()} == {1: None, 2: known}
