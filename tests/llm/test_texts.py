"""Operators on document texts, each against a plain Python version on small odd tables.

All texts here are made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken

from kirana.llm import byte_pairs, fingerprints, line_frequency, ngram_join, perplexity, quality_rules, tables
from kirana.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, _words string, size string, shard string"
WORD = r"[^\x20\x09-\x0D]+"
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANKS_FILE)


def odd_texts() -> list[str | None]:
    rng = random.Random(5)
    vocabulary = ["red", "Blue", "été", "x#", "a|b", "\u2003wide", "don't", "42", "\U0001f600"] + [f"w{i}" for i in range(60)]
    prose = [" ".join(rng.choices(vocabulary, k=n)) for n in (1, 2, 4, 5, 9, 12, 30, 80, 400)]
    near = prose[-2].split(" ")
    copies = [" ".join(near[:k] + ["new"] + near[k + 1:]) for k in (3, 40, 79)]
    return [None, "", " \n\t ", "same line\nsame line\n\nend", "a b c d e a b c d e f", "tail  \r\n", *prose, *copies, prose[-1],
            prose[-1], "long " * 30_000, "aaaa" * 50]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}" if i % 5 else None, 0, "own", "own", "own") for i, t in enumerate(odd_texts())]
    rows += [rows[8], (None, "a row without an id", None, None, None, None, None, None), (7, "the id of another row", "en", "s1", 1, "", "", "")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(WORD, text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    covered = {k for i, w in enumerate(windows) if times[w] > 1 for k in range(i, i + 5)}
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_quality_counts(docs):
    own = docs.drop("_words")
    got = Counter((r["doc_id"], *(r[c] for c in quality_rules.COUNTS)) for r in quality_rules.describe(own).collect())
    assert got == Counter((r["doc_id"], *plain_counts(r["text"])) for r in docs.collect())


def test_binomial_tail_is_exact(spark):
    rows = [(k, n) for n in (1, 7, 25, 400) for k in (0, 1, 3) if k <= n]
    df = spark.createDataFrame(rows, "k bigint, n bigint")
    p = 0.3
    for r in df.withColumn("t", quality_rules.binomial_tail(df["k"], df["n"], p)).collect():
        exact = sum(math.comb(r["n"], j) * p**j * (1 - p) ** (r["n"] - j) for j in range(r["k"] + 1))
        assert r["t"] == pytest.approx(exact if r["k"] < r["n"] * p else 1.0, rel=1e-9)


def test_cutoffs_need_proof(spark):
    """900 good and 100 poor documents prove a cutoff; 30 and 10 do not."""
    def table(n, lang, first):
        return [(first + i, lang, 50, 200, 40 if i % 10 == 0 else 0, 0, 0, 2, 0) for i in range(n)]
    rows = table(1000, "en", 0) + table(40, "fr", 5000)
    described = spark.createDataFrame(rows, "doc_id bigint, lang string, n_words bigint, word_chars bigint, n_symbols bigint, "
                                      "n_dup_lines bigint, n_repeat_words bigint, n_lines bigint, n_exclamations bigint")
    labels = spark.createDataFrame([(r[0], int(r[4] == 0)) for r in rows] + [(None, 1), (77777, None)], "doc_id bigint, quality int")
    cutoffs = quality_rules.choose_cutoffs(described, labels)
    kept = Counter((r["lang"], r["kept"], r["n_symbols"] > 0) for r in quality_rules.judge(described, cutoffs).collect())
    assert kept == {("en", True, False): 900, ("en", False, True): 100, ("fr", True, False): 36, ("fr", True, True): 4}


def test_lines_frequent_on_their_site_go(spark):
    pages = [("a", f"menu\nstory {i}\n\nmenu") for i in range(20)] + [("b", "menu\nonly here"), (None, "menu"), ("a", None)]
    pages += [("copy", "stored many times")] * 30
    df = spark.createDataFrame(pages, "site string, text string")
    got = Counter((r["site"], r["text"], r["lines_dropped"]) for r in line_frequency.drop_boilerplate(df, "site").collect())
    assert got == Counter([("a", f"story {i}\n", 2) for i in range(20)] + [("b", "menu\nonly here", 0), (None, "menu", 0), ("a", None, 0)]
                          + [("copy", "stored many times", 0)] * 30)


def test_footers_on_few_of_many_pages_go(spark):
    """A footer stands on 4 % of a site's pages; a line of four pages is none."""
    footer = {**{i: "footer" for i in range(8)}, **{i: "told again" for i in range(8, 12)}}
    df = spark.createDataFrame([("a", f"story {i}\n{footer.get(i, f'end {i}')}") for i in range(200)], "site string, text string")
    left = Counter(line for r in line_frequency.drop_boilerplate(df, "site").collect() for line in r["text"].split("\n"))
    assert left["footer"] == 0 and left["told again"] == 4 and len(left) == 200 + 188 + 1


def test_encoding_equals_the_reference_tokenizer(docs):
    tokens = byte_pairs.read_ranks(RANKS)
    reference = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    encoded = byte_pairs.encode(docs, RANKS)
    got = Counter((r["doc_id"], tuple(r["token_ids"])) for r in encoded.collect())
    assert got == Counter((r["doc_id"], tuple(reference.encode_ordinary(r["text"] or ""))) for r in docs.collect())
    decoded = Counter((r["doc_id"], bytes(r["decoded"])) for r in byte_pairs.decode(encoded, RANKS).collect())
    assert decoded == Counter((r["doc_id"], (r["text"] or "").encode()) for r in docs.collect())


def test_merge_replay_equals_one_merge_at_a_time():
    table = byte_pairs.MergeTable(byte_pairs.read_ranks(RANKS))
    rng = random.Random(3)
    words = [bytes(rng.choices(b"aeinrst' \xc3\xa9", k=rng.randrange(1, 40))) for _ in range(3000)]
    ids, starts = byte_pairs.replay_merges(words, table)
    assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == [byte_pairs.encode_alone(w, table) for w in words]


def shingles(text: str | None, words: int) -> set:
    found = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_groups_hold_every_link(spark, words, percent):
    """Random small edits of a few texts, so that many pairs lie close to the limit."""
    rng = random.Random(words)
    texts = [None, "", "one", "one", "two words"]
    for length in (9, 10, 11, 19, 25, 40, 120):
        base = [f"t{length}w{i}" for i in range(length)]
        for edits in [0, 0, *[rng.randrange(1, 1 + max(1, length // 12)) for _ in range(40)]]:
            changed = list(base)
            for _ in range(edits):
                changed[rng.randrange(length)] = f"n{rng.randrange(30)}"
            texts.append(" ".join(changed[: length - rng.randrange(2)]))
    sets, root = [shingles(t, words) for t in texts], list(range(len(texts)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                root[max(find(a), find(b))] = min(find(a), find(b))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.near_duplicate_groups(df, words=words, percent=percent).collect()}
    assert got == {i: (len(sets[i]), find(i)) for i in range(len(texts))}


def test_a_document_without_an_id_connects_others(spark):
    """Both others differ from it in one word, and from each other in two, which is too much."""
    base = [f"w{i}" for i in range(100)]
    texts = [(7, base[:20] + ["x"] + base[21:]), (None, base), (9, base[:70] + ["y"] + base[71:]), (None, ["apart"])]
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in texts], "doc_id bigint, text string")
    got = Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in ngram_join.near_duplicate_groups(df).collect())
    assert got == Counter([(7, 98, 7), (None, 98, 7), (9, 98, 7), (None, 1, None)])


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_ELEMENTS", 500)
    base = [f"w{i}" for i in range(60)]
    texts = [" ".join(base[:k] + [f"x{k}"] + base[k + 1:]) for k in range(60)] + [" ".join(base)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r["component_id"] for r in ngram_join.near_duplicate_groups(df).collect()} == {0}


@pytest.mark.parametrize("split", [0, 25])
@pytest.mark.parametrize("batch", [1, 7, 256])
def test_links_hold_together_what_all_links_would(monkeypatch, split, batch):
    monkeypatch.setattr(ngram_join, "BATCH_SETS", batch)
    draw = np.random.default_rng(3)
    sets = [np.unique(draw.integers(0, 2**63, 20, dtype=np.uint64)) for _ in range(12)]
    while len(sets) < 60:
        near = draw.permutation(sets[draw.integers(len(sets))])[draw.integers(0, 3):]
        sets.append(np.unique(np.append(near, draw.integers(0, 2**63, 1, dtype=np.uint64))))
    linked = {(a, b) for a in range(60) for b in range(a + 1, 60) if (not split or a < split <= b)
              and 100 * len(np.intersect1d(sets[a], sets[b])) >= 80 * len(np.union1d(sets[a], sets[b]))}

    def parts(links):
        part = np.arange(60)
        for a, b in links:
            part[part == max(part[a], part[b])] = min(part[a], part[b])
        return part.tolist()

    got = {(min(x), max(x)) for x in ngram_join.joining_links(sets, 80, split)}
    assert got <= linked and len(got) < len(linked) and parts(got) == parts(linked)


@pytest.mark.parametrize("percent", [80, 90])
def test_sketches_part_unrelated_sets_and_keep_every_link(percent):
    random.seed(percent)
    passage = [random.getrandbits(64) for _ in range(30)]
    sets = []
    for _ in range(60):  # families of sets of all sizes, all with one passage in common
        base = passage + [random.getrandbits(64) for _ in range(random.choice([1, 8, 60, 300, 900]))]
        for _ in range(3):
            changed = random.randrange(len(base) * (100 - percent) // 100 + 1)
            sets.append(np.unique(np.array(base[changed:] + [random.getrandbits(64) for _ in range(random.randrange(changed + 1))], np.uint64)))
    sizes = np.array([len(s) for s in sets])
    groups = ngram_join.possible_groups(sizes, [ngram_join.fragment_sketch(s, percent) for s in sets], percent)
    group_of = {int(x): g for g, group in enumerate(groups) for x in group}
    for x, y in ((x, y) for x in range(len(sets)) for y in range(x)):
        common = len(np.intersect1d(sets[x], sets[y]))
        if 100 * common >= percent * (sizes[x] + sizes[y] - common):
            assert group_of[x] == group_of[y]
    assert all(len({x // 3 for x in group.tolist()}) == 1 for group in groups if sizes[group].min() > 90)


def test_a_table_joined_in_parts_misses_nothing(spark):
    rows = spark.range(3000).selectExpr("id % 1000 AS k", "id AS v")
    table = tables.saved(spark.range(0, 1000, 3).selectExpr("id AS k", "-id AS w"), "joined-table")
    got = tables.joined_in_turns(rows, table, "k", ["v", "w"], most_rows=50)
    assert sorted(map(tuple, got.collect())) == [(v, -(v % 1000)) for v in range(3000) if v % 1000 % 3 == 0]


def test_one_of_each_group_stays(docs):
    kept = ngram_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    texts = Counter(r["text"] for r in kept.collect())
    assert texts[odd_texts()[-3]] == 1 and texts["the id of another row"] == 1 and texts["a row without an id"] == 1
    assert texts[None] == 1 and texts[""] == 1


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 101)], "a bigint, b bigint")
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_fingerprints_estimate_similarity(docs):
    rows = fingerprints.fingerprint(docs.select("doc_id", "text", docs["text"].alias("again")), {"again": "print"}).collect()
    for a in rows:
        for b in rows[::3]:
            x, y = shingles(a["text"], 5), shingles(b["text"], 5)
            true = len(x & y) / len(x | y) if x | y else 1.0
            assert fingerprints.estimate(a["print"], b["print"]) == pytest.approx(true, abs=0.15)
            assert a["text"] != b["text"] or a["print"] == b["print"]


def test_perplexity_tells_prose_from_noise(spark):
    rng = random.Random(2)
    syllables = ["ta", "re", "mi", "no", "sel", "ba", "ri"]
    prose = lambda: " ".join("".join(rng.choices(syllables, k=rng.randrange(1, 4))) for _ in range(60))
    noise = lambda: "".join(rng.choices("qwxyzkjv#%!", k=300))
    rows = [(i, "en", prose()) for i in range(300)] + [(i, "en", noise()) for i in range(300, 340)]
    rows += [(400, None, prose()), (401, "en", None), (402, "en", " \n"), (None, "en", prose())]
    df = spark.createDataFrame(rows, "doc_id bigint, lang string, text string")
    trusted = spark.createDataFrame([(i,) for i in range(0, 300, 2)] + [(None,)], "doc_id bigint")
    kept = {r["doc_id"]: r["kept"] for r in perplexity.classify(df, trusted).collect()}
    assert sum(kept[i] for i in range(1, 300, 2)) >= 140 and not any(kept[i] for i in range(300, 340))
    assert not kept[401] and not kept[402]


def plain_model(texts):
    """Interpolated modified Kneser-Ney over bytes, counted one n-gram at a time."""
    size = perplexity.ORDER
    padded = [b"\n" * (size - 1) + t.encode() for t in texts]
    counts = [Counter(t[i:i + size] for t in padded for i in range(len(t) - size + 1))]
    while size > 1:
        size -= 1
        counts.append(Counter(g[1:] for g in counts[-1]))
    less = [[0, *perplexity.discounts(*(sum(n == k for n in c.values()) for k in (1, 2, 3, 4)))] for c in counts]

    def p(gram, level=0):
        if not gram:
            return 1 / 256
        after = {g: n for g, n in counts[level].items() if g[:-1] == gram[:-1]}
        lower = p(gram[1:], level + 1)
        if not after:
            return lower
        n, spared = after.get(gram, 0), sum(less[level][min(n, 3)] for n in after.values())
        return (n - less[level][min(n, 3)] + spared * lower) / sum(after.values())
    return p


def test_perplexity_equals_a_plain_model(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choices("aab é\n", k=rng.randrange(1, 60))) + "x" for _ in range(24)] + ["x", "日本 x", "aab " * 9]
    df = spark.createDataFrame([(i, "en", t) for i, t in enumerate(texts)], "doc_id bigint, lang string, text string")
    half = {r[0]: r[1] for r in df.selectExpr("doc_id", "pmod(xxhash64(doc_id), 2)").collect()}
    trusted = [i for i in range(len(texts)) if i % 3]
    got = perplexity.classify(df, spark.createDataFrame([(i,) for i in trusted], "doc_id bigint")).collect()
    models = [plain_model([texts[i] for i in trusted if half[i] != h]) for h in (0, 1)]
    assert len(got) == len(texts)
    for row in got:
        data = b"\n" * (perplexity.ORDER - 1) + texts[row["doc_id"]].encode()
        chances = [models[half[row["doc_id"]]](data[i:i + perplexity.ORDER]) for i in range(len(data) - perplexity.ORDER + 1)]
        assert row["perplexity"] == pytest.approx(math.exp(-sum(map(math.log, chances)) / len(chances)), rel=1e-9)
    for context in (b"\n\n\n\n", b"aab ", b"zzzz"):
        assert sum(models[0](context + bytes([c])) for c in range(256)) == pytest.approx(1)


def test_empty_tables(spark, docs):
    none = docs.where("doc_id < 0")
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    assert quality_rules.keep_good(none, labels).count() == 0
    assert line_frequency.drop_boilerplate(none, "source").count() == 0
    assert byte_pairs.encode(none, RANKS).count() == 0
    assert ngram_join.near_duplicate_groups(none).count() == 0
    assert fingerprints.fingerprint(none, {"text": "print"}).count() == 0
    assert perplexity.classify(none, labels).count() == 0
