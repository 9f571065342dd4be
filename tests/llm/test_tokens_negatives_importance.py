"""Encoding, hard negatives and importance draws against brute force on small tables."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from fraglens.llm.encoding import SPLIT, _ranks, decoded, encoded
from fraglens.llm.hard_negatives import hard_negatives, labelled_vectors, strassen
from fraglens.llm.importance import joined_crc, resampled

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")


def _reference_encoder():
    import tiktoken
    return tiktoken.Encoding("reference", pat_str=SPLIT, mergeable_ranks=_ranks(VOCABULARY), special_tokens={}).encode_ordinary


def test_encoding_matches_the_library_and_decodes_to_the_text(spark, documents, prose):
    # Made-up texts with white space of every kind between and around words.
    spaces = ["  two  spaces ", " a", "a ", "\n\n a\tb \n", "it's 12 o'clock!! \x1c x\x85y　z", " x   y", "日本語 テキスト 👩‍💻", " ", "a \x1c b"]
    extra = spark.createDataFrame([(1000 + i, x, None, None, 0, 0) for i, x in enumerate(spaces)], documents.schema)
    rows = decoded(encoded(documents.union(extra), VOCABULARY), VOCABULARY).collect()
    encode = _reference_encoder()
    texts = dict(prose) | {1000 + i: x for i, x in enumerate(spaces)}
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r["row"]["doc_id"]] or ""
        assert r["ids"] == encode(text)
        assert bytes(r["decoded"]) == text.encode()
        assert r["row"]["shard"] in (8, 0)


def test_odd_tables_are_encoded_whole(spark, odd_documents):
    assert len(encoded(odd_documents, VOCABULARY).collect()) == 5
    assert encoded(odd_documents.limit(0), VOCABULARY).count() == 0
    ids = spark.createDataFrame([(1, None), (2, []), (3, [64, 65])], "row long, ids array<int>")
    assert [bytes(r["decoded"]) for r in decoded(ids, VOCABULARY).orderBy("row").collect()] == [b"", b"", b"ab"]
    with pytest.raises(Exception, match="missing from the vocabulary|out of bounds"):
        decoded(spark.createDataFrame([(1, [10 ** 9])], "row long, ids array<int>"), VOCABULARY).collect()


def test_strassen_is_exact():
    pick = np.random.default_rng(3)
    for rows, inner, columns, size in ((1, 1, 1, 9), (70, 67, 133, 1000), (129, 64, 200, 300), (80, 90, 70, 2 ** 30), (0, 64, 5, 9)):
        a, b = pick.integers(-size, size, (rows, inner)), pick.integers(-size, size, (inner, columns))
        assert (strassen(a, b) == a @ b).all()


def _hard_negatives_by_force(rows):
    found = []
    order = lambda scored: sorted(scored, key=lambda x: (-x[1], x[0]))
    for anchor, label, vector in rows:
        if anchor % 50:
            continue
        scores = [(i, other, int(vector @ v)) for i, other, v in rows if i != anchor]
        for positive, score in order([(i, s) for i, other, s in scores if other == label])[:5]:
            window = order([(i, s) for i, other, s in scores if other != label and 50 * score <= 100 * s <= 95 * score])[:3]
            found += [(anchor, positive, rank + 1, i, score, s) for rank, (i, s) in enumerate(window)]
    return found


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    pick = np.random.default_rng(8)
    centres = pick.normal(size=(4, 40))
    data = [(i, int(i * 7 % 3), [float(x) for x in (centres[i % 4] + pick.normal(size=40)).astype("f4").round(2)]) for i in range(600)]
    data += [(1000 + i, i % 2, data[50][2]) for i in range(40)]  # many equal vectors, so ties
    data += [(1100, 0, data[50][2][:7])]
    odd = [(2000, 1, None), (2050, 1, [None] * 40), (2100, 1, [math.nan] * 40), (2150, 1, [math.inf] * 40), (2200, None, data[0][2]),
           (None, 1, data[0][2])]
    table = spark.createDataFrame([(*r, "x", 5) for r in data + odd], "vec_id long, label int, embedding array<float>, vector string, rank int")
    vectors = labelled_vectors(table)
    monkeypatch.setattr("fraglens.llm.hard_negatives.SHARD_ROWS", 100)
    monkeypatch.setattr("fraglens.llm.hard_negatives.BLOCK_ROWS", 5)
    rows = hard_negatives(vectors, vectors.where("vec_id % 50 = 0")).collect()
    whole = [(i, label, np.floor(np.pad(np.array(v, "f4").astype(float), (0, 40 - len(v))) * 256).astype(int)) for i, label, v in data]
    expected = _hard_negatives_by_force(whole)
    assert expected and sorted(map(tuple, rows)) == sorted(expected)
    assert hard_negatives(vectors.limit(0), vectors.limit(0)).count() == 0


def test_joined_crc_equals_that_of_the_joined_text():
    parts = [b"", b"a", b" bc", "é日".encode() * 9, b"x" * 70_000]
    for left in parts:
        for right in parts:
            got = joined_crc(*(np.array([x], np.uint32) for x in (zlib.crc32(left), zlib.crc32(right))), np.array([len(right)]))
            assert got[0] == zlib.crc32(left + right)


def _draw_by_force(texts, target, percent, buckets=10_000):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % buckets for n in (1, 2, 3) for i in range(len(words) - n + 1)]

    own, wanted = (Counter(b for text in group for b in features(text)[1]) for group in ([t for _, t in texts], target))
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (own.total() + buckets) / ((own[b] + 1) * (wanted.total() + buckets))))
    rows = {}
    for doc, text in texts:
        n_words, found = features(text)
        h = int(hashlib.sha256(f"42:{doc}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        rows[doc] = [n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    drawn = sorted((-r[3], doc) for doc, r in rows.items() if r[0] >= 20)
    for rank, (_, doc) in enumerate(drawn[:percent * len(drawn) // 100]):
        rows[doc][4] = rank + 1
    return {doc: tuple(r) for doc, r in rows.items()}


def test_draws_match_brute_force(spark, documents, prose):
    # Made-up texts with marks, capitals and digits at word edges.
    extra = [(2000, "A-b_c  D9é;ÉÀ\x00z " * 30), (2001, "...!"), (2002, " lead and trail ")]
    docs = documents.union(spark.createDataFrame([(d, t, None, None, 0, 0) for d, t in extra], documents.schema))
    target = [prose[3][1], "D9é z a", None]
    table = spark.createDataFrame([(t,) for t in target], "text string")
    rows = resampled(docs, table, percent=30, carry=["doc_id", "n_words"]).collect()
    assert {r["row"]["doc_id"]: (r["n_words"], r["n_features"], r["weight"], r["score"], r["rank"]) for r in rows} == _draw_by_force(
        prose + extra, target, 30)


def test_draws_from_odd_tables(spark, odd_documents):
    assert resampled(odd_documents.limit(0), odd_documents).count() == 0
    rows = resampled(odd_documents, odd_documents.limit(0), percent=100).collect()
    assert sorted(r["rank"] or 0 for r in rows) == [0, 0, 1, 2, 3]
