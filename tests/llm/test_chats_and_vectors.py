"""Chat snapshots and vector search on small tables made up for the tests."""

from __future__ import annotations

import numpy as np

from fraglens.llm.chats import rendered_chats
from fraglens.llm.vectors import top_neighbours, whole_vectors


def test_only_maximal_conversations_are_rendered(spark):
    # These chat turns are made up for the test.
    said = {1: "ab", 2: "abc", 3: "abc", 4: "abd", 5: "b", 6: "x"}
    rows = [(c, i, "user", t) for c, turns in said.items() for i, t in enumerate(turns)]
    rows += [(2, 0, "user", "a"), (7, 0, None, "x"), (7, None, "user", None), (None, 0, "user", "alone")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    chats = {r["conv_id"]: (r["n_turns"], r["chat"]) for r in rendered_chats(turns).collect()}
    assert set(chats) == {2, 4, 5, 6, 7, None}
    assert chats[2] == (3, "<|user|>\na\n<|user|>\nb\n<|user|>\nc\n")
    assert rendered_chats(turns.limit(0)).count() == 0


def test_best_vectors_match_brute_force(spark):
    pick = np.random.default_rng(4)
    data = [(i, [float(x) for x in pick.normal(size=24).astype("f4").round(1)]) for i in range(400)]
    data += [(1000 + i, data[0][1]) for i in range(30)]
    odd = [(2000, None), (2001, [None] * 24), (2002, [float("nan")] * 24), (2003, [float("inf")] * 24), (None, data[0][1])]
    vectors = whole_vectors(spark.createDataFrame(data + odd, "vec_id long, embedding array<float>"))
    rows = top_neighbours(vectors, vectors.where("vec_id % 20 = 0"), 20).orderBy("query_id", "rank").collect()
    ids = np.array([i for i, _ in data])
    whole = np.floor(np.array([v for _, v in data], "f4").astype(float) * 64).astype(int)
    expected = []
    for i, own in zip(ids, whole):
        if i % 20 == 0:
            scores = whole @ own
            order = [k for k in np.lexsort((ids, -scores)) if ids[k] != i][:20]
            expected += [(i, rank + 1, ids[k], scores[k]) for rank, k in enumerate(order)]
    assert [tuple(r) for r in rows] == expected
    assert top_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0
