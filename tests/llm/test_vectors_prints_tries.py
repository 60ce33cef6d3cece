"""Whitening, SimHash groups, list ranking and the conversation trie against plain versions on small tables."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from kirana.llm import list_ranking, prefix_trie, simhash, whitening


def test_whitening_equals_a_plain_one_and_leaves_out_unusable_vectors(spark):
    rng = np.random.default_rng(3)
    good = [[int(x) for x in rng.normal(0, 40, 5)] for _ in range(60)]
    good += [good[0]] * 40 + [good[1]] * 3  # one vector on a third of the rows
    rows = [(k, v, "mine") for k, v in enumerate(good)] + [(900, None, None), (901, [1, 2, 3], "short"), (None, good[2], None)]
    df = spark.createDataFrame(rows, "id long, v array<bigint>, weight string")
    out, model, error = whitening.whiten(df, "v", components=4)
    got = out.toPandas()
    x = np.array(good + [good[2]])
    n, apart = len(x), x - x.mean(axis=0)
    values, axes = np.linalg.eigh(apart.T @ apart / n)
    plain = np.abs(apart @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4]))
    assert len(got) == n and error < 1e-9 and model.n == n
    assert set(got["weight"].dropna()) == {"mine"}
    order = got["id"].fillna(n - 1).astype(int).to_numpy()
    assert np.allclose(np.abs(np.stack(got["whitened"])), plain[order])
    assert (got["deviation"].to_numpy() == ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)[order]).all()
    assert np.allclose(model.explained, values[::-1][:4] / values.sum())


def test_whitening_can_count_copies_once(spark):
    df = spark.createDataFrame([([0, 0],)] * 8 + [([4, 0],), ([0, 2],), ([4, 6],)], "v array<bigint>")
    assert whitening.whiten(df, "v")[1].n == 11
    assert whitening.whiten(df, "v", count_copies=False)[1].n == 4


def test_whitening_without_variance_or_rows_is_empty(spark):
    same = spark.createDataFrame([([5, 5],)] * 4, "v array<bigint>")
    assert whitening.whiten(same, "v")[0].count() == 0
    assert whitening.whiten(same.where("false"), "v")[0].count() == 0


def test_only_finite_vectors_get_on_the_grid(spark):
    rows = [([0.5, -0.001],), ([float("nan"), 0.0],), ([float("inf"), 0.0],), ([None, 0.0],), (None,), ([3e20, 0.0],)]
    df = spark.createDataFrame(rows, "v array<float>")
    found = [r[0] for r in df.select(whitening.on_grid(df["v"]).alias("x")).collect()]
    assert found == [[1_000_032, 999_999]] + [None] * 5


def _plain_print(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [b" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def test_fingerprints_of_odd_and_very_long_texts(monkeypatch):
    monkeypatch.setattr(simhash, "PART_WORDS", 5)
    long = " ".join(f"w{k % 97}" for k in range(403))
    for text in (None, "", " \t\n", "One", "one TWO  three", "a b c d", "Ä b c İ d e f", long, long + "\n"):
        assert simhash.simhash((text or "").encode()) == _plain_print(text), text


def test_near_fingerprints_are_joined_across_tiles(spark):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(40)]
    prints = {c for c in centres}
    for c in centres[:12]:  # chains of fingerprints, each three bits from the one before
        for _ in range(10):
            for bit in rng.sample(range(64), 3):
                c ^= 1 << bit
            prints.add(c)
    prints = sorted(prints | {0, 1, 2**64 - 1})
    df = spark.createDataFrame([(int(np.uint64(p).view(np.int64)),) for p in prints], "fingerprint long")
    for tile in (16, 1 << 17):
        links = [(r.a % 2**64, r.b % 2**64) for r in simhash.link_fingerprints(df, tile=tile).collect()]
        assert all((a ^ b).bit_count() <= 4 for a, b in links)
        assert _groups(prints, links) == _groups(prints, [(a, b) for a in prints for b in prints if (a ^ b).bit_count() <= 4])


def _groups(items, links) -> set:
    of = {x: {x} for x in items}
    for a, b in links:
        if of[a] is not of[b]:
            of[a] |= of[b]
            for x in of[b]:
                of[x] = of[a]
    return {frozenset(g) for g in of.values()}


def test_simhash_groups_keep_every_row(spark):
    text = " ".join(f"word{k}" for k in range(300))
    rows = [(7, text), (3, text.upper()), (3, text), (None, text), (9, text + " more"), (1, None), (2, " "), (5, "something else entirely here")]
    got = simhash.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in got) == [(0, 3), (1, 1), (2, 1), (3, 3), (3, 3), (5, 5), (7, 3), (9, 3)]
    assert simhash.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_lists_are_ranked_whether_contracted_or_not(spark):
    order = list(range(700))
    random.Random(2).shuffle(order)
    links = spark.createDataFrame(list(zip(order, order[1:] + [None])), "element long, next long")
    for solo in (200, 10_000):
        ranks = {r.element: r["rank"] for r in list_ranking.list_ranks(links, solo).collect()}
        assert ranks == {element: len(order) - place for place, element in enumerate(order)}


def test_trie_of_odd_conversations(spark):
    # Made-up chat turns.
    rows = [(1, 0, "user", "hello there"), (1, 1, "bot", "hi"), (2, 0, "user", "hello there"), (2, 1, "bot", "hi"), (2, 2, "user", "bye now ok"),
            (3, None, "user", "hello there"), (3, 5, None, None), (4, 0, "user", "x"), (None, 0, "user", "lost"), (5, 0, "", "x y"), (5, 0, "", "x y")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    nodes, ends = prefix_trie.conversation_trie(turns, spark.createDataFrame([(6,), (None,), (1,)], "conv_id long"))
    got = sorted((r.depth, r.first_member, r.parent_first_member, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens) for r in nodes.collect())
    assert got == [(0, 1, None, 6, 3, 4, 5), (1, 1, 1, 3, 2, 2, 5), (1, 4, 1, 1, 0, 1, 0), (1, 5, 1, 1, 1, 1, 0),
                   (2, 1, 1, 2, 1, 1, 1), (2, 3, 1, 1, 0, 1, 0), (2, 5, 5, 1, 0, 1, 0), (3, 2, 1, 1, 0, 1, 0)]
    assert {r.conversation for r in ends.collect()} == {1, 2, 3, 4, 5, 6}
    assert prefix_trie.conversation_trie(turns.where("false"))[0].count() == 0
