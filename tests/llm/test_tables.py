"""Mixing, sharding, URL rules and archives on small odd tables made up for the tests."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from kirana.llm import archives, mixing, sharding, url_filter

DOCS = "doc_id bigint, source string, text string, size string, shard string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, ["a", "b", "c", None][i % 4], " ".join(f"w{i}x{k}" for k in range(i % 90)), "own", "own") for i in range(400)]
    rows += [(1000 + i, "small", "few words here", "", "") for i in range(30)] + [(5, "a", None, "", ""), (None, None, "no id", "", "")]
    return spark.createDataFrame(rows, DOCS).repartition(4)


def even_targets(sizes: dict) -> dict:
    """Weights 5, 2, 1 over all words; what is over three times a source's size is shared again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    full = {}
    while True:
        left, rest = sum(sizes.values()) - sum(full.values()), [s for s in names if s not in full]
        target = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        over = {s: 3 * sizes[s] for s in rest if target[s] > 3 * sizes[s]}
        if not over:
            return target | full
        full |= over


def test_mix_meets_targets(docs):
    own = docs.drop("size", "shard")
    laid_out = mixing.lay_out(own)
    wanted = mixing.targets(laid_out)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in own.collect():
        sizes[r["source"]] += len((r["text"] or "").split())
    number = {r["source"]: r["source_no"] for r in laid_out.collect()}
    target = {r["source_no"]: r["target"] for r in wanted.collect()}
    assert {s: target[number[s]] for s in sizes} == pytest.approx(even_targets(sizes))
    words = Counter()
    for r in mixing.mix(laid_out, mixing.deal_slots(wanted, 16), block_words=16).collect():
        assert len(r["text"].split()) == r["piece_words"]
        taken[r["source"]] += r["piece_words"]
        words.update(r["text"].split() if r["source"] != "small" else [])
    assert all(abs(taken[s] - target[number[s]]) <= 32 for s in sizes)
    assert max(words.values()) <= 3


def test_small_sources_meet_their_targets(spark):
    """Sources of less than a block, or a little more, beside a large one."""
    sizes = {"a": 20_000, "b": 1, "c": 10, "d": 170, "e": 1100, "f": 700, "g": 2500, "h": 900, "i": 5000}
    rows = [(i, s, " ".join(["word"] * min(90, n - i))) for s, n in sizes.items() for i in range(0, n, 90)]
    laid_out = mixing.lay_out(spark.createDataFrame(rows, "doc_id bigint, source string, text string"))
    for weights in [(5.0, 2.0, 1.0), (1000.0, 2.0, 1.0)]:
        wanted = mixing.targets(laid_out, weights)
        taken = Counter()
        for r in mixing.mix(laid_out, mixing.deal_slots(wanted, 1024), block_words=1024).collect():
            assert len(r["text"].split()) == r["piece_words"]
            taken[r["source_no"]] += r["piece_words"]
        assert all(abs(taken[r["source_no"]] - r["target"]) <= 10 for r in wanted.collect())


def test_permutation_hits_every_block():
    for size in (1, 2, 3, 17, 1000):
        for key in (1, 99):
            assert sorted(mixing.permuted(np.arange(size), np.full(size, size), np.full(size, key))) == list(range(size))


def test_smallest_capacity():
    rng = np.random.default_rng(4)
    for _ in range(200):
        sizes, shards = rng.integers(0, 30, rng.integers(1, 14)), int(rng.integers(1, 6))
        best = [0] + [10**9] * len(sizes)  # smallest largest run, by dynamic programming
        for _ in range(shards):
            best = [0] + [min(max(best[i], int(sizes[i:j].sum())) for i in range(j + 1)) for j in range(1, len(sizes) + 1)]
        capacity, cuts = sharding.minimax_cuts(sizes, shards)
        runs = [int(sizes[a:b].sum()) for a, b in zip([0, *cuts], cuts)]
        assert len(cuts) == shards and cuts[-1] == len(sizes)
        assert capacity == best[-1] and max(runs) <= capacity


def test_shards_keep_copies_together(docs):
    rows = sharding.assign_shards(docs.drop("size", "shard"), shards=4).collect()
    slots, homes = defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        homes[r["text_crc32"]].add(r["shard"])
    assert len(rows) == docs.count() and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())


def test_longest_rule_wins(spark):
    cases = [("http://Example.NET/en/x?y", "example.net", "/en/x", "example.net/en/", "allow"), ("https://a.example.net/de", "a.example.net", "/de", "net/", "block"),
             ("http://notexample.com/de/", "notexample.com", "/de/", None, "allow"), ("http://net", "net", "", None, "allow"),
             ("x://m.example.com/de/1#f", "m.example.com", "/de/1", "example.com/de/", "block"), ("nothing", "", "", None, "allow"), (None, "", "", None, "allow")]
    df = spark.createDataFrame([(c[0], "own") for c in cases] * 2, "url string, host string")
    got = Counter((r["url"], r["host"], r["path"], r["rule"]) for r in url_filter.judge_urls(df).collect())
    assert got == Counter([c[:4] for c in cases] * 2)
    sure = {r["url"]: r["verdict"] for r in url_filter.judge_urls(df).collect()}
    assert all(sure[c[0]] == c[4] for c in cases if c[3] or not c[1])


def test_models_separate_undecided_urls(spark):
    urls = [(f"http://s{i}.org/fr/{'rose' * (i % 3 + 1)}{i}",) for i in range(200)] + [(f"http://s{i}.net/{'casino' * (i % 3 + 1)}{i}",) for i in range(200)]
    urls += [(f"http://t{i}.io/roserose{i}",) for i in range(20)] + [(f"http://t{i}.io/casinocasino{i}",) for i in range(20)]
    rows = url_filter.judge_urls(spark.createDataFrame(urls, "url string")).where("rule IS NULL").collect()
    assert sum((r["verdict"] == "allow") == ("rose" in r["url"]) for r in rows) >= 36


def test_rare_sequences_count_however_large_the_table(spark):
    """Half a million characters of other urls leave a word that was seen twice in the model."""
    rows = [("zqj", False)] * 2 + [(f"page{i}/" * 30, True) for i in range(2500)]
    weights = url_filter.sequence_weights(spark.createDataFrame(rows, "text string, accepted boolean"))
    assert weights.where("sequence = 'zqj' AND weight < 0").count() == 1


def arc_file(version: int, records: list[tuple[str, bytes]]) -> bytes:
    names = {1: "URL IP-address Archive-date Content-type Archive-length",
             2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}[version]
    block = f"{version} 0 test\n{names}\n".encode()
    more = "" if version == 1 else "200 - - 0 x.arc "
    out = f"filedesc://v{version}.arc 0.0.0.0 20050607 text/plain {len(block)}\n".encode() + block + b"\n"
    return out + b"".join(f"{url} 192.0.2.7 20050607080910 text/html {more}{len(body)}\n".encode() + body + b"\n" for url, body in records)


def response(key: int, payload: bytes) -> bytes:
    return b"HTTP/1.1 200 OK\r\nX-Capture-Key: %d\r\n\r\n" % key + payload


def test_archives_convert_and_read_back(spark, scratch):
    """Both versions, bytes that are no text, repeated and empty payloads, a plain record, a record cut short."""
    raw = bytes(range(256)) + b"\r\n\r\nWARC/1.1\r\n"
    files = {1: arc_file(1, [("http://a/with space", response(9, raw)), ("http://b/", response(2, b"")), ("dns:b", b"192.0.2.7")]),
             2: arc_file(2, [("http://c/", response(4, raw)), ("http://d/", response(7, b"")), ("http://e/", response(8, b"short"))])[:-3]}
    for version, content in files.items():
        with open(f"{scratch}/v{version}.arc", "wb") as out:
            out.write(content)
    archives.convert(spark, f"{scratch}/*.arc", f"{scratch}/warc")
    rows = {(r["key"], r["url"]): r for r in archives.read_warc(spark, f"{scratch}/warc").collect() if r["record_type"] != "warcinfo"}
    first, again = rows[4, "http://c/"], rows[9, "http://a/with space"]
    assert (first["record_type"], bytes(first["payload"]), first["payload_digest"]) == ("response", raw, archives.digest(raw))
    assert (again["record_type"], again["refers_to"], again["refers_to_id"]) == ("revisit", 4, first["record_id"])
    assert (again["payload_bytes"], again["payload_digest"], again["date"]) == (len(raw), archives.digest(raw), "2005-06-07T08:09:10Z")
    assert (rows[7, "http://d/"]["record_type"], rows[7, "http://d/"]["refers_to"]) == ("revisit", 2)
    assert (rows[None, "dns:b"]["record_type"], bytes(rows[None, "dns:b"]["payload"])) == ("resource", b"192.0.2.7")
    assert bytes(rows[8, "http://e/"]["payload"]) == b"sho"


def test_empty_tables(spark, docs):
    none = docs.where("doc_id < 0").drop("size", "shard")
    assert sharding.assign_shards(none).count() == 0
    assert mixing.mixed_text(none.selectExpr("*", "0L AS n_chars")).count() == 0
    assert url_filter.judge_urls(spark.createDataFrame([], "url string")).count() == 0
