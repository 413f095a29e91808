"""The joins over whole corpora against brute force, on the test corpus and on made-up rows."""

import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clusterloom.llm import components, decontaminate, groups, line_dedup, near_duplicates, sharding, url_filter


def contamination_by_hand(texts, items, words):
    windows = {}
    for item, text in items:
        w = words(text)
        n = min(13, len(w))
        for at in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[at : at + n]), set()).add(item)
    out = {}
    for doc, text in texts.items():
        w, hit, found = words(text), set(), set()
        for n in {len(k) for k in windows}:
            for at in range(len(w) - n + 1):
                if tuple(w[at : at + n]) in windows:
                    hit.update(range(at, at + n))
                    found |= windows[tuple(w[at : at + n])]
        out[doc] = (len(w), len(hit), sorted(map(str, found)), bool(hit) and 20 * len(hit) >= len(w))
    return out


@pytest.mark.parametrize("broadcast_rows", [decontaminate.BROADCAST_ROWS, 0])
def test_contamination_matches_every_window(spark, data_dir, corpus, words, monkeypatch, broadcast_rows):
    monkeypatch.setattr(decontaminate, "BROADCAST_ROWS", broadcast_rows)
    docs, texts = corpus
    table = spark.read.parquet(os.path.join(data_dir, "sf0.001", "benchmark.parquet")).select("item_id", "text")
    # Short items, one of a single common word, a repeated item and ones without words.
    odd = [(901, "One, two"), (902, "word " * 13), (903, None), (904, "!!"), (905, "the"), (905, "the")]
    items = table.union(spark.createDataFrame(odd, "item_id long, text string"))
    got = {r[0]: tuple(r)[1:] for r in decontaminate.contamination(docs, items).collect()}
    assert got == contamination_by_hand(texts, [tuple(r) for r in items.collect()], words)
    assert sum(r[3] for r in got.values()) > 3


def test_contamination_without_items_or_documents(spark, corpus, empty):
    docs, texts = corpus
    no_items = spark.createDataFrame([], "item_id long, text string")
    rows = decontaminate.contamination(docs, no_items).collect()
    assert len(rows) == len(texts) and not any(r["contaminated"] or r["n_hit"] for r in rows)
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert decontaminate.contamination(empty, items).count() == 0


def runs_of(text, n):
    words = re.findall(r"[^ \t\r\f\v\n]+", text or "")
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]


def test_repeated_passages_keep_their_first_occurrence(spark, corpus, empty):
    docs, texts = corpus
    made = {1000001: "a\nb\n\nc\nd\nx", 1000002: "y\na\n b\nc\nd\nz", 1000003: "r\nr\nr\nr\nr", 1000004: "a\nb"}
    docs = docs.select("doc_id", "text").union(spark.createDataFrame(list(made.items()), "doc_id long, text string"))
    seen, gone, runs, long = set(), {}, set(), set()
    for doc, text in sorted((texts | made).items()):
        for run in runs_of(text, line_dedup.RUN):
            if run in runs:
                long.add(doc)
            runs.add(run)
        lines = [(i, line.strip(" \t\r\f\v")) for i, line in enumerate((text or "").split("\n"))]
        lines = [x for x in lines if x[1]]
        gone[doc] = set()
        for at in range(max(1, len(lines) - 2) if lines else 0):
            window = tuple(x[1] for x in lines[at : at + 3])
            if window in seen:
                gone[doc].update(x[0] for x in lines[at : at + 3])
            seen.add(window)
    for r in line_dedup.remove_repeated_lines(docs).collect():
        text = (texts | made)[r["doc_id"]]
        if r["doc_id"] in long:  # words may be gone from within its lines, too
            assert set(r["removed_lines"]) >= gone[r["doc_id"]]
            continue
        assert r["removed_lines"] == sorted(gone[r["doc_id"]])
        left = None if text is None else "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone[r["doc_id"]])
        assert r["text"] == left
    assert gone[1000002] == {1, 2, 3, 4} and gone[1000003] == {1, 2, 3, 4}
    assert len(long) < len(texts) / 3
    assert line_dedup.remove_repeated_lines(empty).count() == 0


def test_long_passages_go_wherever_their_lines_end(spark, corpus):
    docs, texts = corpus
    # Made-up texts: a passage of 51 words inside one line, broken over two lines, and one of 26 words.
    passage = [f"p{i}" for i in range(51)]
    made = {
        1000001: "first a b " + " ".join(passage) + " c d",
        1000002: "second\n  e  f " + " ".join(passage[:20]) + "\r\n" + " ".join(passage[20:]) + " g\nlast",
        1000003: "third " + " ".join(passage[:26]) + " h",
    }
    docs = docs.select("doc_id", "text").union(spark.createDataFrame(list(made.items()), "doc_id long, text string"))
    got = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert got[1000001] == made[1000001] and got[1000003] == made[1000003]
    own = [w for w in got[1000002].split() if w not in passage]
    assert own == ["second", "e", "f", "g", "last"] and len(got[1000002].split()) <= 5 + 24
    seen = set()
    for doc, text in sorted(got.items()):
        own = set(runs_of(text, line_dedup.PASSAGE))
        assert not own & seen
        seen |= own | set(runs_of((texts | made)[doc], line_dedup.PASSAGE))


def near_duplicates_by_hand(texts, words, similarity=0.8):
    sets = {}
    for doc, text in texts.items():
        w = words(text)
        sets[doc] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    ids = sorted(sets)
    first, links = {i: i for i in ids}, dict.fromkeys(ids, 0)

    def root(i):
        while first[i] != i:
            i = first[i]
        return i

    for n, a in enumerate(ids):
        for b in ids[:n]:
            if sets[a] & sets[b] and len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]) - 1e-9:
                links[a] += 1
                links[b] += 1
                first[max(root(a), root(b))] = min(root(a), root(b))
    return {i: (root(i), links[i]) for i in ids}


@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 7])
def test_near_duplicates_match_all_pairs(spark, corpus, words, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    docs, texts = corpus
    # Made-up copies of one text with up to four words changed, so that some pairs are close and others are not.
    rng = random.Random(5)
    base = [f"w{i}" for i in range(120)]
    made = {}
    for i in range(40):
        own = list(base)
        for at in rng.sample(range(120), rng.randint(0, 4)):
            own[at] = f"x{rng.randint(0, 9999)}"
        made[1000000 + i] = " ".join(own)
    docs = docs.select("doc_id", "text").union(spark.createDataFrame(list(made.items()), "doc_id long, text string"))
    got = {r[0]: tuple(r)[1:] for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == near_duplicates_by_hand(texts | made, words)


def test_near_duplicates_of_empty_and_repeated_rows(spark, empty):
    assert near_duplicates.near_duplicate_classes(empty).count() == 0
    rows = [(1, "a b"), (1, "a b"), (2, "A, b!"), (3, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, near_duplicates.near_duplicate_classes(docs).collect()))
    assert got == [(1, 1, 1), (2, 1, 1), (3, 3, 0), (4, 4, 0)]


def test_band_layout_reaches_the_recall():
    bands, rows = near_duplicates.band_layout(0.8, 0.999)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999 and bands * rows <= near_duplicates.MOST_HASHES


def test_groups_meet_their_results_in_many_tasks(spark):
    rows = [("hot", i) for i in range(3000)] + [("pair", 1), ("pair", 1), ("one", 7), (None, 5), (None, 6)]
    table = spark.createDataFrame(rows, "k string, v int")
    found = groups.with_group(table, ["k"], ["v"], {"n": F.count("*"), "least": F.min("v")}, "n > 1")
    expected = [("hot", i, 3000, 0) for i in range(3000)] + [("pair", 1, 2, 1)] * 2
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    parts = table.where("k = 'hot'").groupBy(groups.part_of("v")).count().collect()
    assert len(parts) == groups.PARTS and max(p["count"] for p in parts) < 150


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    got = dict(map(tuple, components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 130)}, 200: 200, 201: 200}


def test_shards_are_even_and_keep_copies_together(spark, corpus, empty):
    docs, texts = corpus
    # One text makes up a third of all rows, more than a shard holds.
    many = spark.range(2_000_000, 2_000_120).select(F.col("id").alias("doc_id"), F.lit("the same line in many copies").alias("text"))
    docs = docs.select("doc_id", "text").union(many)
    rows = sharding.shard_documents(docs, n_shards=8).collect()
    texts = texts | {i: "the same line in many copies" for i in range(2_000_000, 2_000_120)}
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    by_shard, by_text = {}, {}
    for r in rows:
        by_shard.setdefault(r["shard"], []).append(r["slot"])
        by_text.setdefault(texts[r["doc_id"]], []).append(r["shard"])
    sizes = [len(s) for s in by_shard.values()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in by_shard.values())
    quota = len(texts) // 8
    assert all(len(set(s)) == 1 for s in by_text.values() if 1 < len(s) < quota // 2)
    # The many copies fill as few shards as can hold them, but for a few that make the sizes even.
    hot = Counter(by_text["the same line in many copies"])
    assert sum(n for _, n in hot.most_common(-(-120 // quota))) >= 0.8 * 120
    assert sharding.shard_documents(empty).count() == 0


@pytest.mark.parametrize("own_lines", [1, 20])
def test_shards_keep_linked_documents_together(spark, own_lines):
    # Made-up documents, two of which share a line each time.
    def text(i):
        return "\n".join([f"a line that two documents share {i // 2}", *(f"a line of one document only {i} {n}" for n in range(own_lines))])

    docs = spark.createDataFrame([(i, text(i)) for i in range(1600)], "doc_id long, text string")
    shard = {r["doc_id"]: r["shard"] for r in sharding.shard_documents(docs, n_shards=8).collect()}
    assert sum(shard[i] == shard[i + 1] for i in range(0, 1600, 2)) > 0.8 * 800


RULES = [("allow", "org", "/"), ("block", "a.org", "/x/"), ("block", "a.org", "/y/1"), ("allow", "com", "/z/"), ("block", "b.com", "/")]


def url_verdict(url):
    if not url or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    host = rest[: min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])]
    path = rest[len(host) :]
    path = path[: min([path.find(c) for c in "?#" if c in path] or [len(path)])]
    fits = [(len(h + p), len(h), h + p, v) for v, h, p in RULES if f".{host.lower()}".endswith(f".{h}") and path.startswith(p)]
    return (host.lower(), path, *(max(fits)[2:] if fits else (None, "allow")))


@pytest.mark.parametrize("n_ranges", [1, 3, 50])
def test_url_rules_match_a_search_of_all_rules(spark, n_ranges):
    rng = random.Random(3)
    hosts = ["org", "a.org", "A.org", "www.a.org", "ba.org", "com", "b.com", "x.b.com", "net", ""]
    paths = ["", "/", "/x/1", "/x", "/y/12", "/z/?q=/x/", "#/x/", "/y/2?u=http://b.com/"]
    urls = [rng.choice(["http", "https"]) + "://" + rng.choice(hosts) + rng.choice(paths) for _ in range(300)]
    urls += [None, "", "a.org/x/", "://org/"] + ["http://a.org/x/hot"] * 200
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame([*RULES, ("allow", None, "/"), ("allow", "b.com", "/")], "verdict string, host string, path string")
    got = sorted(map(tuple, url_filter.filter_urls(pages, rules, n_ranges=n_ranges).collect()))
    assert got == [(i, *url_verdict(u)) for i, u in enumerate(urls)]


def test_url_filter_without_pages_or_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    rules = spark.createDataFrame([], "verdict string, host string, path string")
    assert [tuple(r) for r in url_filter.filter_urls(pages, rules).collect()] == [(1, "a.org", "/", None, "allow")]
    assert url_filter.filter_urls(pages.limit(0), rules).count() == 0


def test_windows_are_stored_before_two_stages_read_them(spark, monkeypatch):
    stored = []
    grouped = line_dedup.with_group

    def look(rows, *rest):
        plan = rows._jdf.queryExecution().withCachedData()
        stored.append(plan.nodeName() == "InMemoryRelation" and plan.cacheBuilder().isCachedColumnBuffersLoaded())
        return grouped(rows, *rest)

    monkeypatch.setattr(line_dedup, "with_group", look)
    docs = spark.createDataFrame([(1, "one\ntwo\nthree"), (2, "one\ntwo\nthree")], "doc_id bigint, text string")
    assert line_dedup.repeated_passages(docs).count() == 1
    assert stored[0]
