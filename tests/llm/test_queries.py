"""The corpus jobs over whole folders of tables, against plain versions of what they return."""

import hashlib
import os
import re
from collections import Counter
from zlib import crc32

import pytest
from tokenizers import Tokenizer

from clusterloom.llm import queries

SPACED = re.compile("[^\x20\x09-\x0d]+")
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
SECRETS = (
    ("assign", re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 8),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile("[0-9a-f]+"), 0, 32),
)


@pytest.fixture(params=["sf0.001", "odd"], scope="module")
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def words_of(text):
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def rows(spark, folder, name, *columns):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(*columns).collect()]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def agree(found, columns, expected):
    assert Counter(tuple(r) for r in found.select(*columns).collect()) == Counter(expected)


def test_url_verdicts(spark, folder):
    def judge(url):
        after = url.split("://", 1)[1] if url and "://" in url else ""
        host = re.match("[^/?#]*", after)[0]
        path = re.match("[^?#]*", after[len(host) :])[0]
        host = re.sub("[A-Z]+", lambda m: m[0].lower(), host)
        fits = [(len(h + p), h + p, v) for v, h, p in queries.URL_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        return host, path, rule, verdict

    expected = [(i, *judge(url)) for i, url in rows(spark, folder, "pages", "page_id", "url")]
    agree(queries.filter_pages(spark, folder), ["page_id", "host", "path", "rule", "verdict"], expected)


def test_benchmark_passages(spark, folder):
    windows = {}
    for item, text in rows(spark, folder, "benchmark", "item_id", "text"):
        words = words_of(text)
        for i in range(max(len(words) - 12, 1) if words else 0):
            windows.setdefault(tuple(words[i : i + 13]), set()).add(item)
    expected = {}
    for doc_id, text in rows(spark, folder, "documents", "doc_id", "text"):
        words, hit, items = words_of(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if found := windows.get(tuple(words[i : i + size])):
                    hit |= set(range(i, i + size))
                    items |= found
        ids = digest(",".join(sorted(str(i) for i in items if i is not None)))
        new = (doc_id, len(words), len(hit), ids, bool(hit) and 20 * len(hit) >= len(words))
        expected[doc_id] = max(expected.get(doc_id, new), new, key=lambda r: r[1])
    agree(queries.contaminated_documents(spark, folder), ["doc_id", "n_words", "n_hit", "items_sha256", "contaminated"], expected.values())


def test_shards_are_even_and_gapless(spark, folder):
    texts = rows(spark, folder, "documents", "doc_id", "text")
    found = queries.document_shards(spark, folder)
    agree(found, ["doc_id", "size"], [(i, len((t or "").encode()) + 1) for i, t in texts])
    places = Counter(tuple(r) for r in found.select("shard", "slot").collect())
    sizes = Counter(shard for shard, _ in places)
    assert set(places) == {(s, i) for s in range(16) for i in range(sizes[s])} and max(places.values()) == 1
    assert max(sizes.values()) - min(sizes.values()) <= 1


def test_secrets(spark, folder):
    expected = []
    for doc_id, text in rows(spark, folder, "documents", "doc_id", "text"):
        spans = [(m.start(), k, m.end()) for k, (_, p, g, n) in enumerate(SECRETS) for m in p.finditer(text or "") if len(m[g]) >= n]
        count = Counter(k for _, k, _ in spans)
        listed = ",".join(f"{SECRETS[k][0]}:{a}:{b}" for a, k, b in sorted(spans))
        expected.append((doc_id, count[0], count[1], count[2], digest(listed)))
    found = queries.document_secrets(spark, folder)
    agree(found, ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256"], expected)
    for r in found.where("spans <> ''").collect():
        known = [s for s in r["spans"].split(",") if not s.startswith("entropy")]
        assert digest(",".join(known)) == r["base_sha256"]


def test_quality_counts(spark, folder):
    expected = []
    for doc_id, text in rows(spark, folder, "documents", "doc_id", "text"):
        text = text or ""
        words, seen, copies = SPACED.findall(text), set(), 0
        for line in text.split("\n"):
            copies += bool(SPACED.search(line)) and line in seen
            seen.add(line)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        repeated = len({i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(5)})
        failed = len(words) < 10 or 100 * repeated > 20 * len(words)
        expected.append((doc_id, len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), copies, repeated, failed))
    found = queries.document_quality(spark, folder)
    agree(found, ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"], expected)
    assert found.where("kept and base_failed").count() == 0 < found.where("kept").count()


def test_toxicity_columns(spark, folder):
    texts = rows(spark, folder, "documents", "doc_id")
    found = queries.document_toxicity(spark, folder)
    agree(found, ["doc_id", "held_out"], [(i, i is not None and crc32(str(i).encode()) % 5 == 0) for (i,) in texts])
    assert found.where("score between 0 and 1 and predicted = cast(score >= 0.5 as int)").count() == len(texts)


def test_tokens(spark, folder):
    library, expected = Tokenizer.from_file(queries.tokenizer_path()), []
    for doc_id, text in rows(spark, folder, "documents", "doc_id", "text"):
        ids = library.encode(text or "", add_special_tokens=False).ids
        packed = b"".join(i.to_bytes(4, "little") for i in ids)
        expected.append((doc_id, len(ids), hashlib.sha256(packed).hexdigest(), digest(library.decode(ids, skip_special_tokens=False))))
    agree(queries.encoded_documents(spark, folder), ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"], expected)


def test_licenses(spark, folder):
    expected = []
    for doc_id, text in rows(spark, folder, "documents", "doc_id", "text"):
        words = words_of(text)
        found = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + phrase.count(" ") + 1] == phrase.split()]
        at = [i for i, _ in found]
        expected.append((doc_id, len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in found}))))
    found = queries.document_licenses(spark, folder)
    agree(found, ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"], expected)
    assert found.where("score < 0 or score > 1 or (n_base > 0 and score < 1)").count() == 0
