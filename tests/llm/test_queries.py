"""Corpus queries over a folder of small made-up tables, against plain Python."""

import hashlib
import re
import zlib
from collections import defaultdict

import pytest

from hirescope.llm import queries

WORDS = [f"w{'abcdefghij'[k % 10]}{'abcdefghij'[k // 10 % 10]}{'xyz'[k // 100]}" for k in range(300)]
SHARED = "A line that many of the documents share"
ITEM = " ".join(WORDS[200:220])


def text_of(k: int) -> str | None:
    """Made-up texts: copies, near copies, shared lines, benchmark passages and odd rows."""
    if k % 23 == 0:
        return (None, "", " \t", "\n\n", "two words")[k // 23 % 5]
    body = " ".join(WORDS[(k // 4 * 17 + j) % 180] for j in range(60))
    return body + ("", f" changed{k}", f"\n  {SHARED.upper()}\t", f"\n{ITEM}\n{SHARED}")[k % 4]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(k, text_of(k), "en", f"s{k % 3}") for k in range(120)],
                          "doc_id long, text string, lang string, source string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("b1", ITEM), ("b2", " ".join(WORDS[230:250])), ("b3", "Two words"), ("b4", None)],
                          "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(k, k % 2, k % 2) for k in range(120)],
                          "doc_id long, toxic int, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_near_copy_components(spark, folder):
    sets = {}
    for k in range(120):
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text_of(k)))
        sets[k] = {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
    component = {k: k for k in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {k: low if c == high else c for k, c in component.items()}
    found = queries.near_copy_components(spark, folder).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == {
        k: (len(sets[k]), component[k], component[k] == k) for k in sets}
    assert len(set(component.values())) < 100


def test_benchmark_passages(spark, folder):
    word = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows = defaultdict(set)
    for item, text in (("b1", ITEM), ("b2", " ".join(WORDS[230:250])), ("b3", "two words")):
        words = re.findall(word, text)
        for i in range(max(1, len(words) - 12)):
            windows[tuple(words[i:i + 13])].add(item)
    expected = {}
    for k in range(120):
        words, hit, items = re.findall(word, lower(text_of(k))), set(), set()
        for window, holders in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    items |= holders
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        expected[k] = (len(words), len(hit), len(items), digest, bool(hit) and 20 * len(hit) >= len(words))
    found = {r["doc_id"]: tuple(r[c] for c in ("n_words", "n_hit", "n_items", "items_sha256", "contaminated"))
             for r in queries.benchmark_passages(spark, folder).collect()}
    assert found == expected and sum(e[4] for e in expected.values()) > 20


def test_repeated_line_digests(spark, folder):
    texts = {k: (text_of(k) or "").split("\n") for k in range(120)}
    key = lambda line: lower(line.strip("\t\n\v\f\r "))
    holders = defaultdict(set)
    for k, lines in texts.items():
        for line in lines:
            holders[key(line)].add(k)
    expected = {}
    for k, lines in texts.items():
        kept = [l for l in lines if len(key(l)) < 20 or len(holders[key(l)]) < 3 or k == max(holders[key(l)])]
        expected[k] = (len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    found = queries.repeated_line_digests(spark, folder).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in found} == expected
    assert sum(e[1] for e in expected.values()) > 50


@pytest.mark.parametrize("query, parts, fold, least", [
    (queries.toxicity_scores, 3, 1, 0.7), (queries.quality_scores, 5, 0, 0.3)])
def test_scores_hold_out_their_fold(spark, folder, query, parts, fold, least):
    rows = query(spark, folder).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(120))
    for r in rows:
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % parts == fold)
        assert 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= least)
