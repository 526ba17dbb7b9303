"""Toxicity scores from nearest labelled examples."""

import os
import weakref
from types import SimpleNamespace

import numpy as np
import pytest

from keyfold.llm import token_store, toxicity


def test_rare_insults_find_their_examples(spark):
    # Made up for this test: eight mock insults, each in five of the forty toxic texts.
    insults = [f"{a}{b}" for a in ("grumble", "muddle") for b in ("foot", "nose", "wig", "sock")]
    plain = lambda i: f"plain{i % 7} words{i % 5} about{i % 3} weather"
    rows = [(i, plain(i), 0) for i in range(40)] + [(40 + i, f"{plain(i)} {insults[i % 8]}", 1) for i in range(40)]
    new = [(100 + i, f"{plain(i)} {w}", None) for i, w in enumerate(insults)] + [(200, plain(3), None)]
    docs = spark.createDataFrame(rows + new, "doc_id long, text string, toxic int")
    index = toxicity.fit(docs.drop("toxic"), docs.where("toxic is not null").select("doc_id", "toxic"))

    term = index.terms.find([b"grumblefoot"])[0]   # in five examples and one other document of 89
    assert np.isclose(index.idf[term], np.log(90 / 6) + 1)
    found = {r.doc_id: r for r in toxicity.score(docs.where("doc_id >= 100").select("doc_id", "text"), index).collect()}
    for i in range(len(insults)):
        assert found[100 + i].evidence[0].label == 1
        assert found[100 + i].score > found[200].score
    assert len(found[200].evidence) == 3


def test_one_class_scores_its_share_and_empty_texts_count(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None), (3, "other words")], "doc_id long, text string")
    clean = toxicity.fit(docs, spark.createDataFrame([(1, 0), (2, 0)], "doc_id long, toxic int"))
    assert len({r.score for r in toxicity.score(docs, clean).collect()}) == 1
    none = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r.score for r in toxicity.score(docs, none).collect()} == {0.5}


@pytest.mark.parametrize("dense_terms", [0, 20, 500])
def test_nearest_examples_equal_all_cosines(monkeypatch, dense_terms):
    """Blocks are skipped, yet the result is that of comparing all, for frequent and rare terms alike."""
    monkeypatch.setattr(toxicity, "DENSE_TERMS", dense_terms)
    rng = np.random.default_rng(0)
    examples, terms = 700, 300
    tf = np.zeros((examples, terms), int)
    for i in range(examples):   # seven topics with words of their own; some texts are empty, some repeated
        topic = 40 * (i % 7)
        tf[i, topic + rng.choice(60, rng.integers(0, 12), replace=False)] = rng.integers(1, 5)
    tf[600:650] = tf[50:100]
    idf = rng.uniform(1, 5, terms)
    of = lambda rows: toxicity.Terms(len(rows), *np.nonzero(rows), rows[np.nonzero(rows)])
    order = toxicity.likeness_order(of(tf), idf)
    assert sorted(order.tolist()) == list(range(examples))
    tf = tf[order]
    unit = np.where(tf > 0, 1 + np.log(np.maximum(tf, 1)), 0) * idf
    unit = unit / np.maximum(np.linalg.norm(unit, axis=1), 1e-9)[:, None]
    index = toxicity.BlockMaxIndex(of(tf), idf)
    for first in (None, 128):
        near = index.nearest(of(tf[128:256]), 15, first)
        for i in range(128):
            every = unit @ unit[128 + i]
            if first is not None:
                every[128 + i] = 0
            want = np.sort(every[every > 1e-6])[::-1][:15]
            found = near.example[near.text == i]
            assert np.allclose(near.cosine[near.text == i], want, atol=2e-6) and np.allclose(every[found], want, atol=2e-6)
            assert len(set(found.tolist())) == len(found)


def test_terms_are_counted_alike_after_forgetting(monkeypatch):
    texts = ["Planning plans, PLANNED twice: plans", None, "", "été étendue étendu", "plan " * 5000, "unknown"]
    terms = sorted({t for x in texts[:5] for w in toxicity.words_of(x) for t in toxicity.terms_of(w)})
    monkeypatch.setattr(toxicity, "MEMO_WORDS", 3)
    count = toxicity.TermCounter(toxicity.TermTable(terms))
    for _ in range(3):
        found = count(texts)
        got = {(t, terms[n]): k for t, n, k in zip(found.text.tolist(), found.term.tolist(), found.tf.tolist())}
        want = {}
        for i, x in enumerate(texts):
            for w in toxicity.words_of(x):
                for t in toxicity.terms_of(w):
                    if t in terms:
                        want[i, t] = want.get((i, t), 0) + 1
        assert got == want


def test_examples_are_searched_without_their_texts():
    """The index holds the examples' vectors, so judging each by all others needs nothing else."""
    rng = np.random.default_rng(1)
    tf = rng.integers(1, 4, (200, 90)) * (rng.random((200, 90)) < 0.1)
    of = lambda rows: toxicity.Terms(len(rows), *np.nonzero(rows), rows[np.nonzero(rows)])
    index = toxicity.BlockMaxIndex(of(tf), rng.uniform(1, 5, 90))
    for first, end in ((0, 128), (128, 200)):
        own, given = index.nearest_to_examples(first, end, 15), index.nearest(of(tf[first:end]), 15, first)
        assert np.array_equal(own.text, given.text) and np.array_equal(own.example, given.example)
        assert np.allclose(own.cosine, given.cosine, atol=2e-6) and not np.any(own.example == own.text + first)


def test_workers_drop_the_token_encoder_before_scoring():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder = weakref.ref(token_store.worker_encoder(path))
    assert token_store.worker_encoder(path) is encoder()   # kept for the next task
    assert not list(toxicity._scored(SimpleNamespace(terms=toxicity.TermTable([])), iter([]), 0))
    assert encoder() is None
