"""The corpus operations against plain computations on small rows made up for the test."""

import hashlib
import math
import os
import random
import re
from collections import Counter
from itertools import count

import numpy as np
import pytest

from keyfold.llm import (common, components, decontaminate, imatch, kneser_ney, mixing, pii, quality, queries, simhash,
                         token_store, toxicity, warc)

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def docs_of(spark, texts, schema=DOCS):
    return spark.createDataFrame([(i, t, None, None if i % 3 == 0 else f"s{i % 3}", None) for i, t in enumerate(texts)], schema)


def prose(rng, n, words="ab cd ef gh ij kl mn op qr st uv wx".split()):
    return " ".join(rng.choice(words) + rng.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty and blank texts, repeated rows, and one very long text."""
    rng = random.Random(3)
    same = prose(rng, 60)
    return docs_of(spark, [None, "", " \n\t ", same, same, "x", prose(rng, 40_000), "É " * 30, "1" * 5000])


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


# --- near duplicates -------------------------------------------------------------

def test_near_pairs_equal_counted_bits():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 80, dtype=np.uint64)
    flips = [base ^ (np.uint64(1) << rng.integers(0, 64, 80).astype(np.uint64)) for _ in range(3)]
    fps = np.unique(np.concatenate([base, *flips, flips[0] ^ flips[1] ^ base]))
    for radius in (0, 1, 3, 4, 7):
        want = {(i, j) for i in range(len(fps)) for j in range(i + 1, len(fps)) if (int(fps[i]) ^ int(fps[j])).bit_count() <= radius}
        got = {pair for i, j in simhash.near_pairs(fps, radius, rows=50) for pair in zip(i.tolist(), j.tolist())}
        assert got == want


def test_split_keys_keep_all_links(spark):
    """With keys cut into small parts, chains of near fingerprints still connect."""
    rng = np.random.default_rng(2)
    fps = [int(rng.integers(0, 2**62))]
    for _ in range(300):
        fps.append(fps[-1] ^ (1 << int(rng.integers(0, 62))) ^ (1 << int(rng.integers(0, 62))))
    df = spark.createDataFrame([(f,) for f in set(fps)], "fp bigint")
    for rows in (16, 4096):
        found = components.connected_components(simhash.near_links(df, 4, group_rows=rows)).collect()
        assert len(found) == len(set(fps)) and {r["component"] for r in found} == {min(fps)}


def test_components_of_a_chain_and_no_links(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (5, 5), (None, 3)], "a bigint, b bigint")
    found = {r["node"]: r["component"] for r in components.connected_components(chain).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}
    assert components.connected_components(chain.limit(0)).count() == 0


def test_few_links_are_stored_in_few_files(spark, tmp_path, monkeypatch):
    """However many partitions a shuffle has, a small table of links gets a file per core at most."""
    folders = count()
    monkeypatch.setattr(common, "shared_folder", lambda _, label: f"{tmp_path}/{label}-{next(folders)}")
    settings = {"spark.sql.shuffle.partitions": "24", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    rng = random.Random(4)
    text = prose(rng, 300)
    docs = docs_of(spark, [f"{text} {prose(rng, 2)}" for _ in range(120)])
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = simhash.near_duplicate_groups(docs).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert {r["component"] for r in found} == {0} and len({r["fp"] for r in found}) > 24
    files = [len(list(d.glob("part-*"))) for d in tmp_path.glob("links-*")]
    assert len(files) > 1 and max(files) <= spark.sparkContext.defaultParallelism


def test_near_duplicates_of_odd_rows(spark, odd, empty):
    found = {r["doc_id"]: r for r in simhash.near_duplicate_groups(odd).collect()}
    assert [found[i]["component"] for i in (0, 1, 2)] == [0, 0, 0] and found[1]["fp"] == 0
    assert found[4]["component"] == 3 and found[6]["component"] == 6
    assert simhash.near_duplicate_groups(empty).count() == 0


# --- benchmark passages ------------------------------------------------------------

def contamination_by_scan(docs, items, window):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    phrases = {}
    for k, t in items:
        w = words(t)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            phrases.setdefault(tuple(w[i:i + window]), set()).add(k)
    out = []
    for k, t in docs:
        w, hit, found = words(t), set(), set()
        for p, owners in phrases.items():
            for i in range(len(w) - len(p) + 1):
                if tuple(w[i:i + len(p)]) == p:
                    hit |= set(range(i, i + len(p)))
                    found |= owners
        out.append((k, len(w), len(hit), sorted(x for x in found if x is not None)))
    return sorted(out)


@pytest.mark.parametrize("query_words", [1 << 20, 20])
def test_contamination_equals_a_scan(spark, query_words):
    rng = random.Random(5)
    few = "Ab cd é7 gh".split()
    texts = [None, "", "ab", *(prose(rng, rng.randint(1, 80), few) for _ in range(30)), *(" ".join(rng.choices(few, k=40)) for _ in range(20))]
    items = [(1, "ab cd"), (2, None), (3, ""), (None, "gh, gh"), (4, " ".join(rng.choices(few, k=9))), (5, texts[10]), (5, "cd-AB gh")]
    got = decontaminate.contamination(docs_of(spark, texts), spark.createDataFrame(items, "item_id bigint, text string"), window=4,
                                      query_words=query_words)
    assert sorted((r["doc_id"], r["n_words"], r["n_hit"], sorted(r["items"])) for r in got.collect()) == \
        contamination_by_scan(list(enumerate(texts)), items, 4)


def test_proximity_matches(spark):
    index = decontaminate.build_index(docs_of(spark, ["a x b y c", "a x x x b c", "c b a", None]))
    found = {r["id"]: (r["first"], r["end"]) for r in decontaminate.proximity_matches(index, ["a", "b", "c"], within=5).collect()}
    assert found == {0: (0, 5), 2: (0, 3)}


# --- source mix --------------------------------------------------------------------

def test_mix_meets_targets_and_repeats(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice(["a", "b", None, "é", "z"]) if i % 3 else "a", rng.randint(0, 60)) for i in range(900)]
    texts = spark.createDataFrame(rows, "key bigint, source string, size bigint")
    options = {"block_words": 500, "shard_words": 4000}
    got = mixing.mix(texts, **options).collect()
    sizes, targets, taken = Counter(), {}, Counter()
    for r in got:
        sizes[r["source"]] += r["size"]
        targets[r["source"]] = r["target"]
        taken[r["source"]] += r["size"] * len(r["draws"])
        assert len(r["draws"]) <= 2
    assert len(got) == len(rows) and len({d["shard"] for r in got for d in r["draws"]}) > 3
    assert math.isclose(sum(targets.values()), 1.5 * sum(sizes.values()))
    assert all(abs(taken[s] - t) <= 30 and t <= 2 * sizes[s] + 1e-6 for s, t in targets.items())
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix(texts, **options).collect()))


def test_quotas_stay_exact_over_shards(spark):
    quotas = [40, 0, 7, 120]
    rows = mixing.split_quotas(spark.createDataFrame([(quotas,)], "quotas array<bigint>"), 7).collect()
    assert sorted(r["shard"] for r in rows) == list(range(7))
    assert np.sum([r["quotas"] for r in rows], axis=0).tolist() == quotas
    assert all(abs(sum(r["quotas"]) - 167 / 7) <= 2 for r in rows)


def test_mixed_rows_keep_their_columns_and_lie_shuffled(spark):
    rows = [(i, "ab"[i % 2], 10, f"t{i}", -i) for i in range(400)]
    texts = spark.createDataFrame(rows, "key bigint, source string, size bigint, block string, id bigint")
    mixed = mixing.mix(texts, block_words=200, shard_words=1000)
    assert {(r["key"], r["block"], r["id"]) for r in mixed.collect()} == {(r[0], r[3], r[4]) for r in rows}
    order = [r["key"] for r in mixing.shuffled(mixed).collect()]
    assert Counter(order) == {r["key"]: len(r["draws"]) for r in mixed.collect() if r["draws"]}
    assert sum(abs(a - b) == 1 for a, b in zip(order, order[1:])) < 20


def test_revisits_name_a_stored_response(spark, tmp_path, monkeypatch):
    pages = [(1, "u", "same"), (2, "u", "same"), (5, "u", "same"), (3, "u", "other"), (4, "u", None), (6, "u", ""), (7, "u", "x"), (7, "u", "x")]
    spark.createDataFrame(pages, "page_id bigint, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    monkeypatch.setattr(queries, "shared_folder", lambda s, label: str(tmp_path / label))
    found = sorted((r.page_id, r.record_type, r.refers_to or 0, r.payload_bytes, r.error) for r in queries.archived_pages(spark, str(tmp_path)).collect())
    assert found == [(1, "revisit", 5, 4, None), (2, "revisit", 5, 4, None), (3, "response", 0, 5, None), (4, "revisit", 6, 0, None),
                     (5, "response", 0, 4, None), (6, "response", 0, 0, None), (7, "response", 0, 1, None), (7, "response", 0, 1, None)]
    stored = warc.reassembled(warc.read_records(spark, str(tmp_path / "archives"))).collect()
    responses = {r.record_id for r in stored if r.type == "response"}
    assert len(responses) == 5 and {r.refers_to for r in stored if r.type == "revisit"} <= responses


def test_mix_of_nothing(spark):
    assert mixing.mix(spark.createDataFrame([], "key bigint, source string, size bigint")).count() == 0


# --- language model ----------------------------------------------------------------

def test_word_pair_probabilities_sum_to_one(spark):
    texts = ["a b a c", "a b", None, "c c A b d"]
    model = kneser_ney.train(spark.createDataFrame([(t,) for t in texts], "text string"), shard_bytes=4)
    assert (model.tokens, model.words) == (15, 5)
    scorer = kneser_ney.Scorer(model)

    def log_p(text):
        held = kneser_ney.Batch()
        held.add(text)
        return scorer(held)[3][0]

    # P(text + w + end) / P(end | w) over all w, and the end itself, after a given first word.
    for first in ("a", "c"):
        after = {w: 10 ** (log_p(f"{first} {w}") - log_p(w)) for w in "abcd"}
        start = {w: 10 ** log_p(w) for w in "abcd"}
        assert all(0 < p for p in after.values()) and all(0 < p < 1 for p in start.values())
    names = kneser_ney.hashed([b"a", b"b", b"c", b"d", kneser_ney.END, b"unseen", kneser_ney.START])
    known = scorer.words(names)
    assert known["count"].tolist() == [4, 3, 3, 1, 4, 0, 0]
    pairs = Counter(p for t in texts for w in [(t or "").lower().split()] for p in zip([" start", *w], [*w, " end"]))
    assert model.pairs == len(pairs)
    assert scorer.pairs(names[:1], names[1:2]).tolist() == [pairs["a", "b"]]
    level = lambda n, d: 0 if n == 0 else d[min(n, 3) - 1]
    spare = np.dot(model.word_discounts, model.word_levels) / model.pairs
    single = [(int(k) - level(int(k), model.word_discounts)) / model.pairs + spare / 6 for k in known["contexts"][:6]]
    assert math.isclose(sum(single), 1)


def test_large_counts_keep_five_digits():
    n = np.array([1, 8_388_607, 8_388_608, 10**12], np.uint64)
    assert np.allclose(kneser_ney._long(kneser_ney._short(n)).astype(float), n.astype(float), rtol=1e-5)


def test_language_model_of_odd_rows(spark, odd, empty):
    model = kneser_ney.train(odd)
    got = {r["doc_id"]: r for r in kneser_ney.score(odd, model).collect()}
    assert got[0]["n_tokens"] == got[1]["n_tokens"] == 1 and got[3]["score"] == got[4]["score"] > got[3]["base_score"]
    nothing = kneser_ney.train(empty)
    assert {r["score"] for r in kneser_ney.score(odd, nothing).collect()} == {0.0}


# --- token storage -----------------------------------------------------------------

def test_tokens_round_trip(spark, odd, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    tokens = token_store.tokenized(odd, path, files=3)
    stored = {r["key"]: r["ids"] for r in tokens.collect()}
    texts = {r["doc_id"]: r["text"] or "" for r in odd.collect()}
    assert stored == {k: plain.encode(t, add_special_tokens=False).ids + [token_store.END_ID] for k, t in texts.items()}
    at = 0
    for r in sorted(token_store.locate(tokens).collect()):
        assert (r["start"], r["n_tokens"]) == (at, len(stored[r["key"]]))
        at += r["n_tokens"]
    assert token_store.locate(token_store.tokenized(empty, path)).count() == 0


def test_pieces_equal_whole_texts():
    import pyarrow as pa

    encoder = token_store.PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(1)
    parts = [" ", "  ", "\n", "\t", "\xa0", "a", "The", "9", "'s", ".", "é", "日本", "!!", "\x1c", "_", " b", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000)]
    whole = [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert encoder.encode(pa.array(texts)).to_pylist() == whole


# --- web archives ------------------------------------------------------------------

def archive(spark, tmp_path, payloads, **options):
    rows = [(f"urn:{i}", "response", None, None, p) for i, p in enumerate(payloads)]
    pages = spark.createDataFrame(rows, "record_id string, type string, uri string, refers_to string, payload binary")
    warc.write_archives(pages, str(tmp_path / "a"), "2026-01-01T00:00:00Z", **options)
    return warc.read_records(spark, str(tmp_path / "a"))


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_archive_round_trip_in_segments(spark, tmp_path, compression):
    payloads = [b"", b"x", b"\r\n\r\nWARC/1.1\r\n" * 40, bytes(range(256)) * 90, "é".encode() * 3001]
    records = archive(spark, tmp_path, payloads, segment=500, compression=compression)
    assert records.count() > 60
    whole = {r["record_id"]: r for r in warc.reassembled(records).collect()}
    assert [bytes(whole[f"urn:{i}"]["payload"]) for i in range(5)] == payloads and not any(r["error"] for r in whole.values())
    assert whole["urn:1"]["digest"] == "sha1:" + warc.payload_digest(b"x")


def test_missing_segments_are_reported(spark, tmp_path):
    records = archive(spark, tmp_path, [b"a" * 3000, b"b" * 3000], segment=500)
    broken = records.where("not (origin = 'urn:0' and number = 3)").where("not (origin = 'urn:1' and total is not null)")
    assert all(r["payload"] is None and r["error"] for r in warc.reassembled(broken).collect())


def test_chunks_cut_short():
    assert warc.dechunked(b"3;x=1\r\nabc\r\n0\r\n\r\n") == b"abc"
    with pytest.raises(ValueError):
        warc.dechunked(b"5\r\nabc\r\n0\r\n\r\n")


# --- personal data -----------------------------------------------------------------

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind, value):
    digits = re.sub(r"\D", "", value)
    luhn = sum(sum(divmod(int(d) * 2, 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0
    return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in value.split(".")),
            "card": 16 <= len(digits) <= 19 and luhn, "phone": 8 <= len(digits) <= 15}[kind]


def test_formats_equal_plain_expressions(spark):
    rng = random.Random(2)   # the numbers and addresses are made up
    parts = ["@", "a", "b.c", "-", ".", "1", "256", "255", "+", "(", " ", "  ", "4041894974608795", "é", "x@y.z", "_", "\n", "1.2.3.4",
             "+1 (988) 555-2485", "4041 8949 7460 8795"]
    texts = [None, "1" * 9000, "a" * 9000 + "@", *("".join(rng.choices(parts, k=rng.randint(0, 20))) for _ in range(800))]
    got = {r["doc_id"]: [tuple(s) for s in r["base"]] for r in pii.personal_data(docs_of(spark, texts)).collect()}
    for i, t in enumerate(texts):
        assert got[i] == [(k, m.start(), m.end()) for k in pii.KINDS for m in re.finditer(PLAIN[k], t or "") if valid(k, m[0])]


def test_trusted_patterns_find_unknown_identifiers(spark):
    """Addresses after "reach me" are seeds (made up); an obfuscated one in the same place is found, one elsewhere isn't."""
    seeds = [f"so reach me u{i}@mail.example.com today" for i in range(20)]
    docs = docs_of(spark, [*seeds, "so reach me hidden42[at]example today", "the part number hidden77[at]example fits", None])
    found = {r["doc_id"]: [tuple(s) for s in r["found"]] for r in pii.personal_data(docs).collect()}
    assert found[20] == [("email", 12, 31)]
    assert not any(found[i] for i in found if i != 20)


# --- fingerprints ------------------------------------------------------------------

def test_edited_texts_and_likeness(spark):
    rng = random.Random(11)
    many = [f"w{i}" for i in range(60)]
    texts = [None, "", "é", *(prose(rng, rng.randint(20, 200), many) for _ in range(600))]
    texts[50] = texts[51] = texts[52]
    docs = docs_of(spark, texts)
    got = {r["doc_id"]: r for r in imatch.fingerprint_edits(docs, imatch.lexicon(docs)).collect()}
    for i, t in enumerate(texts):
        t, following = t or "", texts[i - 1] or ""
        half = len(t) // 2
        edited = t[:len(t) - half] + following[:half]
        assert (got[i]["n_chars"], got[i]["edited_sha256"]) == (len(t), hashlib.sha256(edited.encode()).hexdigest())
    assert len({got[i]["fingerprint"] for i in (50, 51, 52)}) == 1 and got[51]["near_next"] == 1.0
    nearer = [r["near_edited"] > r["near_next"] for i, r in got.items() if i > 2 and i not in (51, 52)]
    assert sum(nearer) > 0.8 * len(nearer)


def test_blocks_follow_each_other(spark, monkeypatch):
    numbers = sorted({*range(5000, 5100), *range(0, 20_000, 97), -70_000}, reverse=True)
    blocks = spark.createDataFrame([(n,) for n in numbers], "block bigint")
    want = dict(zip(numbers, numbers[1:] + numbers[:1]))
    for rows in (1 << 14, 50):
        monkeypatch.setattr(imatch, "WHOLE_ROWS", rows)
        assert {r["block"]: r["next"] for r in imatch.next_blocks(blocks).collect()} == want


# --- labels ------------------------------------------------------------------------

def labelled(spark, seed=4):
    """Insults and shouting are invented: the word "grobble" marks toxic texts, capitals and marks bad ones."""
    rng = random.Random(seed)
    texts, labels = [], []
    for i in range(600):
        text, toxic, good = prose(rng, rng.randint(20, 90)), int(i % 5 == 0), int(i % 4 != 1)
        if toxic:
            words = text.split()
            for _ in range(4):
                words.insert(rng.randrange(len(words)), "grobble" + rng.choice(["", "s", "r"]))
            text = " ".join(words)
        texts.append(text if good else "!! ".join(text.upper().split()))
        labels.append((i, good, toxic))
    return docs_of(spark, texts), spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")


def test_toxic_texts_are_found(spark, odd, empty):
    docs, labels = labelled(spark)
    index = toxicity.fit(docs, labels.where("doc_id % 3 != 0"))
    truth = {r["doc_id"]: r["toxic"] for r in labels.collect()}
    held_out = [r for r in toxicity.score(docs, index).collect() if r["doc_id"] % 3 == 0]
    assert sum((r["score"] >= 0.5) == truth[r["doc_id"]] for r in held_out) > 0.97 * len(held_out)
    assert toxicity.without_toxic(docs, index).columns == docs.columns
    assert toxicity.score(odd, index).count() == odd.count() and toxicity.score(empty, index).count() == 0
    assert toxicity.score(odd, toxicity.fit(empty, labels)).count() == odd.count()


def test_quality_needs_no_bad_examples(spark, odd, empty):
    docs, labels = labelled(spark)
    model = quality.fit(docs, labels.where("quality = 1 and doc_id % 3 != 0"), labels.where("doc_id % 3 != 0"))
    truth = {r["doc_id"]: r["quality"] for r in labels.collect()}
    held_out = [r for r in quality.score(docs, model).collect() if r["doc_id"] % 3 == 0]
    assert sum((r["score"] >= 0.5) == truth[r["doc_id"]] for r in held_out) > 0.95 * len(held_out)
    assert 0.6 < model.prior < 0.95
    assert quality.score(odd, model).count() == odd.count()
    assert {r["score"] for r in quality.score(odd, quality.fit(empty, labels, labels)).collect()} == {0.5}
