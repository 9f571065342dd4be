"""Document operators against brute force on small tables, odd rows included."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fraglens.llm.languages import fit, held_out, with_language
from fraglens.llm.mixing import mixed
from fraglens.llm.near_duplicates import near_duplicates, without_near_duplicates
from fraglens.llm.packing import packed_pieces
from fraglens.llm.passages import STRING, Dealing, _super_kmers, cut_repeated_passages
from fraglens.llm.quality import good_documents, quality_verdicts
from fraglens.llm.shards import cut_points, sharded, smallest_capacity
from fraglens.llm.suffixes import cut_repeated_strings, suffix_array
from fraglens.llm.tokens import word_ids

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
OPERATORS = {
    "quality": quality_verdicts, "near": near_duplicates, "near kept": without_near_duplicates,
    "passages": cut_repeated_passages, "strings": cut_repeated_strings, "shards": sharded, "mixing": mixed,
    "packing": lambda docs: packed_pieces(docs, VOCABULARY), "languages": lambda docs: with_language(docs, fit(docs)),
}


def _words(text):
    return (text or "").encode().split()


@pytest.mark.parametrize("part_bytes", [16_000_000, 3_000])
def test_repeated_passages(documents, prose, part_bytes):
    first, expected = {}, {}
    for doc, text in sorted(prose):
        words = _words(text)
        gone = [False] * len(words)
        for i in range(len(words) - 49):
            if first.setdefault(tuple(words[i:i + 50]), doc) < doc:
                gone[i:i + 50] = [True] * 50
        expected[doc] = (len(words), sum(gone), [w for w, g in zip(words, gone) if not g])
    rows = cut_repeated_passages(documents, part_bytes=part_bytes).collect()
    assert {r["row"]["doc_id"]: (r["n_words"], r["n_removed"], _words(r["row"]["text"])) for r in rows} == expected


@pytest.mark.parametrize("part_bytes", [16_000_000, 3_000])
def test_repeated_strings(documents, prose, part_bytes):
    texts = {doc: (text or "").encode() for doc, text in prose}
    starts = Counter(t[i:i + 400] for t in texts.values() for i in range(len(t) - 399))
    expected = {}
    for doc, text in texts.items():
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 399):
            gone[i:i + 400] |= starts[text[i:i + 400]] > 1
        expected[doc] = (int(gone.sum()), int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum()),
                         np.frombuffer(text, np.uint8)[~gone].tobytes())
    rows = cut_repeated_strings(documents, part_bytes=part_bytes).collect()
    assert {r["row"]["doc_id"]: (r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in rows} == expected


def test_packets_keep_their_size_as_the_corpus_grows(sf01):
    rows = pq.read_table(f"{sf01}/documents.parquet", columns=["doc_id", "text"]).combine_chunks()
    batch = pa.RecordBatch.from_arrays([rows["doc_id"].chunk(0), rows["doc_id"].chunk(0), rows["text"].chunk(0)], ["doc_id", "text_hash", "text"])
    sent = []
    for gigabytes in (0.5, 30):
        dealing = Dealing(max(200, int(gigabytes * 1e9) // 32_000_000), 16_000_000, STRING)
        sent.append(sum(x.column("packet").nbytes for x in _super_kmers(50, dealing)(iter([batch]))))
    assert sent[1] < 1.1 * sent[0]


def test_suffix_array_on_short_alphabets():
    pick = np.random.default_rng(1)
    for size in range(80):
        text = pick.integers(1, 1 + size % 4 + 1, size)
        assert suffix_array(text).tolist() == sorted(range(size), key=lambda i: text[i:].tolist())


def test_near_duplicates(documents, prose):
    sets = {d: {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if (w := _words((text or "").lower())) else set()
            for d, text in prose}
    group = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    rows = near_duplicates(documents).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in rows} == {
        d: (len(sets[d]), group[d], group[d] == d) for d in sets}
    assert {r["doc_id"] for r in without_near_duplicates(documents).collect()} == {d for d in sets if group[d] == d}


def test_quality_limits_follow_the_source(spark):
    plain = " ".join(f"word{i}" for i in range(80))
    table = " | ".join(f"cell{i}" for i in range(80))
    rows = [(i, plain, "en", "news") for i in range(20)] + [(20, table, "en", "news")]
    rows += [(30 + i, " | ".join(f"cell{k}" for k in range(80 + 5 * i)), "en", "tables") for i in range(20)] + [(60, "too short", "en", "news")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert {d for d, *_ in rows} - {r["doc_id"] for r in good_documents(docs).collect()} == {20, 60}


def test_bad_documents_do_not_set_their_own_quality_limit(spark):
    # Made-up texts: plain words, and words followed by three symbols each.
    plain, heavy = (" ".join(f"word{i}{end}" for i in range(80)) for end in ("", "#$%"))
    rows = [(i, plain, "en", "news") for i in range(20)]
    rows += [(100 + i, heavy if i < 8 else plain, "en", "poor") for i in range(20)]
    rows += [(200, heavy, "en", "alone"), (210, plain, "en", "few"), (211, heavy, "en", "few"), (212, heavy, "en", "few")]
    rows += [(220, heavy, "fi", "rare language"), (230, heavy, None, None), (231, plain, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert {r["doc_id"] for r in good_documents(docs).collect()} == {d for d, text, *_ in rows if text == plain}


def _measured_by_force(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))


def test_quality_measures(documents, prose, spark):
    # Made-up texts with repeated lines, symbols and control characters.
    extra = [(900, "a b\n\na b\n a b\n\t\na b"), (901, "x #$ <é>|\x00|\x1f & %*"), (902, "a a a a"), (903, "a b a b a"), (904, "\x0b\x0c\r")]
    docs = documents.union(spark.createDataFrame([(d, t, None, None, 0, 0) for d, t in extra], documents.schema))
    rows = quality_verdicts(docs, ["doc_id", "lang", "source"]).collect()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    expected = {d: _measured_by_force(t) for d, t in prose + extra}
    assert {r["row"]["doc_id"]: tuple(r[n] for n in names) for r in rows} == expected
    for r in rows:
        n, repeated = r["n_words"], r["n_repeat_words"]
        assert r["base_failed"] == (n < 50 or 100 * repeated > 50 * n) and not (r["kept"] and r["base_failed"])


def test_one_more_document_hardly_moves_the_quality_limits(spark):
    # Made-up texts: a plain source, and a new one that grows around one text of very long words.
    text = lambda size: " ".join("w" * size + f"{i:02}" for i in range(100))
    plain = [(i, text(4 + i % 2), "en", "plain") for i in range(60)]
    for count in range(1, 16):
        rows = plain + [(100 + i, text(5), "en", "new") for i in range(count)] + [(200, text(30), "en", "new")]
        docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
        assert {r["doc_id"] for r in good_documents(docs).collect()} == {d for d, *_ in rows} - {200}


def test_shards(documents, prose):
    rows = sharded(documents, 4).collect()
    shard_of = {}
    for r in rows:
        text = r["row"]["text"] or ""
        assert (r["size"], r["text_crc32"]) == (len(text.encode()) + 1, zlib.crc32(text.encode()))
        assert shard_of.setdefault(text, r["shard"]) == r["shard"]
    for shard in range(4):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_smallest_capacity_is_optimal():
    def best(sizes, shards):
        if shards == 1:
            return sum(sizes)
        return min(max(sum(sizes[:i]), best(sizes[i:], shards - 1)) for i in range(len(sizes) + 1))
    pick = np.random.default_rng(2)
    for _ in range(60):
        sizes, shards = pick.integers(0, 9, 7), int(pick.integers(1, 5))
        capacity = smallest_capacity(sizes, shards)
        cuts = [0, *cut_points(sizes, shards), len(sizes)]
        assert capacity == best(sizes.tolist(), shards)
        assert max(sizes[a:b].sum() for a, b in zip(cuts, cuts[1:])) <= capacity


def test_packing_round_trip(documents, prose):
    from tokenizers import Tokenizer
    model = Tokenizer.from_file(VOCABULARY.replace(".tiktoken", ".json"))
    rows = packed_pieces(documents, VOCABULARY, sequence=128, piece=32).collect()
    found, sequences = {}, {}
    for r in sorted(rows, key=lambda r: (r["row"]["doc_id"], r["start"])):
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        own = found.setdefault(r["row"]["doc_id"], [])
        assert (r["start"], r["length"]) == (len(own), len(ids))
        own += ids
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert found == {d: model.encode(t or "", add_special_tokens=False).ids + [0] for d, t in prose}
    for number, parts in sequences.items():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]] and (ends[-1] == 128 or number == max(sequences))


def test_packed_sequences_hold_the_target_proportions(spark):
    docs = spark.createDataFrame([(i, "word " * (20 + i % 50), "ab"[i % 2]) for i in range(400)], "doc_id long, text string, source string")
    rows = packed_pieces(docs, VOCABULARY, sequence=256, piece=16, weights={"a": 3.0, "b": 1.0}, carry=["source"]).select(
        "row.source", "sequence_id", "length").collect()
    held = Counter()
    for r in rows:
        held[r["sequence_id"], r["source"]] += r["length"]
    last = max(i for i, source in held if source == "a")  # from here on only the other source is left
    assert last > 20
    for i in range(last):
        # A source may be one piece behind, and a sequence begins as far within a round; this never adds up over sequences.
        assert abs(sum(held[k, "a"] for k in range(i + 1)) - 192 * (i + 1)) <= 3 * 16
        assert abs(held[i, "a"] - 192) <= 3 * 16 and held[i, "a"] + held[i, "b"] == 256
    assert sum(held.values()) == sum(r["doc_tokens"] for r in packed_pieces(docs, VOCABULARY, carry=["doc_id"]).where("start = 0").collect())


def test_repetitions_match_the_inverted_distribution(spark):
    docs = spark.createDataFrame([(i, "ten bytes." * (1 + i % 3), "abc"[i % 3]) for i in range(600)], "doc_id long, text string, source string")
    weights = {"a": 1.0, "b": 4.0}
    found = Counter((r["doc_id"], r["source"]) for r in mixed(docs, weights).select("row.*").collect())
    drawn = docs.select("doc_id", "source", F.octet_length("text").alias("bytes"), F.xxhash64(F.xxhash64(F.lit(0), "doc_id", "text"), F.lit(1)).alias("h")).collect()
    total = {s: sum(r["bytes"] + 1 for r in drawn if r["source"] == s) for s in "abc"}
    for r in drawn:
        mean = weights.get(r["source"], 0) / 5 * sum(total.values()) / total[r["source"]]
        uniform, count, chance = ((r["h"] % 2 ** 64) >> 11) / 2 ** 53, 0, np.exp(-mean)
        upto = chance
        while upto <= uniform:
            count += 1
            chance *= mean / count
            upto += chance
        assert found[r["doc_id"], r["source"]] == count


def test_ids_of_added_tokens():
    from tokenizers import Tokenizer
    model, words = Tokenizer.from_file(VOCABULARY.replace(".tiktoken", ".json")), word_ids(VOCABULARY)
    # Made-up texts around the vocabulary's end-of-text mark.
    end = "<|endoftext|>"
    for text in (end, f"one two{end}three four", f"one  {end}  two {end}{end}\n three", f"a <|endoftext| > b {end} ", "<|endoftext|"):
        assert np.frombuffer(words.of(text), "<u2").tolist() == model.encode(text, add_special_tokens=False).ids


def test_mixture_meets_its_weights(spark):
    docs = spark.createDataFrame([(i, "ten bytes.", "a" if i < 9000 else "b") for i in range(10000)],
                                 "doc_id long, text string, source string")
    counts = {r["source"]: r["count"] for r in mixed(docs, {"a": 1.0, "b": 3.0}).groupBy("row.source").count().collect()}
    assert abs(counts["a"] - 2500) < 250 and abs(counts["b"] - 7500) < 450


def test_languages_on_held_out_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    unseen = held_out(F.col("doc_id"))
    rows = with_language(docs.where(unseen), fit(docs.where(~unseen), per_language=300)).select("row.lang", "lang_pred").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.95


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_empty_tables(odd_documents, name):
    assert OPERATORS[name](odd_documents.limit(0)).count() == 0
    found = OPERATORS[name](odd_documents).collect()
    if name in ("quality", "passages", "strings", "shards", "languages"):
        assert len(found) == 5
    if name == "near kept":
        assert sorted(str(r["doc_id"]) for r in found).count("None") == 2
