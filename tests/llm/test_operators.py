"""Corpus operators on small made-up rows, odd ones included, against plain Python."""

import hashlib
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pyspark.sql import functions as F

from hirescope.llm import (near_copies, near_vectors, packing, passages, private_data, quality,
                           repeated_lines, token_files, toxicity, warc)
from hirescope.llm.graph import connected_components
from hirescope.llm.tokens import encoder, tokenizer_json

WORDS = [f"w{k}" for k in range(400)]
LONG = " ".join(WORDS[k * 7 % 400] for k in range(30_000))


def docs(spark, texts, ids=None):
    """Rows as in a corpus, with one extra column whose name an operator also uses."""
    rows = [(k, t, "src" if (k or 0) % 3 else None, "x") for k, t in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score string")


ODD = [None, "", " ", "one", "two words", "é ñ 日本語 <|endoftext|>", "It's THE end.\r\n\n", LONG, LONG]


def test_components_join_chains_and_ignore_self_links(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(1, 40)] + [(50, 50), (60, 70), (70, 60)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**{k: 1 for k in range(1, 41)}, 60: 60, 70: 60}


def test_near_copies_link_at_the_threshold_only(spark):
    base = WORDS[:100]
    close, far = base[:-4] + ["a", "b", "c", "d"], base[:60] + WORDS[200:240]
    texts = [" ".join(base), " ".join(close), " ".join(far), " ".join(base).upper(), *ODD]
    rows = {r["doc_id"]: r for r in near_copies.near_copies(docs(spark, texts), 5, 80).collect()}
    assert [rows[k]["component_id"] for k in range(4)] == [0, 0, 2, 0]
    assert rows[11]["component_id"] == rows[12]["component_id"] == 11 and not rows[12]["kept"]
    assert all(rows[k]["n_shingles"] == 0 and rows[k]["kept"] for k in (4, 5, 6))


def test_near_copies_at_low_similarity_are_not_missed(spark):
    # Pairs of texts with 60 of 120 words in common.
    texts = [" ".join(f"p{k // 2}x{n}" for n in (*range(60), *range(60 + k % 2 * 30, 90 + k % 2 * 30))) for k in range(80)]
    rows = near_copies.near_copies(docs(spark, texts), 1, 50).collect()
    assert [r["doc_id"] for r in rows if r["component_id"] != r["doc_id"] // 2 * 2] == []
    assert near_copies.matching(85) == (20, 9) and near_copies.matching(80) == (20, 7)


def test_near_copies_of_long_texts_meet_in_small_tiles(spark, monkeypatch):
    texts = [f"{k} " + LONG[:20_000] for k in range(12)] + ["short text " + " ".join(WORDS)] * 2
    whole = near_copies.near_copies(docs(spark, texts), 5, 80).orderBy("doc_id").collect()
    assert [r["component_id"] for r in whole] == [0] * 12 + [12] * 2
    monkeypatch.setattr(near_copies, "TILE", 5)
    assert near_copies.near_copies(docs(spark, texts), 5, 80).orderBy("doc_id").collect() == whole


def test_near_copies_with_repeated_and_missing_ids(spark):
    texts = [" ".join(WORDS[:50]), " ".join(WORDS[50:99]), " ".join(WORDS[50:99]), "no id"]
    found = near_copies.near_copies(docs(spark, texts, [5, 5, 9, None]), 5, 80).collect()
    assert sorted((r["doc_id"] or -1, r["component_id"] or -1) for r in found) == [(-1, -1), (5, 5), (5, 5), (9, 5)]


def test_empty_tables(spark):
    none = docs(spark, ["x"]).where("false")
    assert near_copies.near_copies(none).count() == 0
    assert packing.pack(none, 1).count() == 0
    assert repeated_lines.drop_repeated_lines(none).count() == 0
    assert passages.find_passages(none, spark.createDataFrame([], "item_id long, text string")).count() == 0


def whole_ids(text, end_id):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return np.array([*plain.encode(text or "", add_special_tokens=False).ids, end_id], np.uint32)


def test_encoder_equals_whole_texts():
    ids, offsets = encoder(tokenizer_json()).encode(pa.array(ODD), 2)
    for k, text in enumerate(ODD):
        assert ids[offsets[k]:offsets[k + 1]].tolist() == whole_ids(text, 2).tolist()


def test_token_files_round_trip(spark, tmp_path):
    token_files.write_token_files(docs(spark, ODD), str(tmp_path / "ids"), 2)
    start = 0
    for row in sorted(token_files.read_token_files(spark, str(tmp_path / "ids")).collect()):
        expected = whole_ids(ODD[row["doc_id"]], 2)
        assert (row["start"], row["n_tokens"], bytes(row["ids"])) == (start, len(expected), expected.tobytes())
        start += len(expected)


def test_pair_grammar_expands_anywhere():
    ids = np.random.default_rng(1).choice(50, 20_000, p=np.arange(1, 51) / 1275).astype(np.uint32)
    symbols, rules, base = token_files.compress(ids, 2)
    assert len(symbols) < 0.7 * len(ids)
    shard = {"symbols": symbols.tobytes(), "rules": rules.tobytes(), "base": base, "width": symbols.itemsize,
             "rule_sizes": token_files.rule_sizes(rules, base).tobytes()}
    for start, stop in ((0, 20_000), (7, 8), (9_999, 12_345)):
        assert (token_files.read_ids(shard, start, stop) == ids[start:stop]).all()


def test_pair_grammar_covers_long_repeats():
    # A passage of 1,000 ids that stands 64 times, then more symbols than 16 bits hold.
    random = np.random.default_rng(2)
    for top in (500, 65_530, 1 << 17):
        ids = np.concatenate([np.tile(random.integers(3, 500, 1000), 64), [top]]).astype(np.uint32)
        symbols, rules, base = token_files.compress(ids, 2)
        assert len(symbols) < 200 and token_files.rule_sizes(rules, base).max() >= 500
        assert (token_files.expand(symbols, rules, base) == ids).all()


def test_packing_fills_sequences_and_keeps_every_id(spark):
    pieces = packing.pack(docs(spark, ODD), 1).collect()
    sequences, texts = {}, {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == sequences.get(p["sequence_id"], 0) and len(p["ids"]) == 4 * p["length"]
        sequences[p["sequence_id"]] = p["offset"] + p["length"]
    assert all(n == 2048 or n & (n - 1) == 0 for n in sequences.values())
    for p in sorted(pieces, key=lambda p: p["start"]):
        texts[p["doc_id"]] = texts.get(p["doc_id"], b"") + bytes(p["ids"])
    assert texts == {k: whole_ids(t, 1).tobytes() for k, t in enumerate(ODD)}


def test_packing_keeps_to_target_shares(spark):
    texts = [" ".join(WORDS[k % 300:k % 300 + 20 + k % 90]) for k in range(900)]
    rows = [(k, t, ("big", "big", "big", "mid", "mid", "few")[k % 6]) for k, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    shares = {"few": 0.5, "mid": 0.3, "absent": 0.1}
    pieces = packing.pack(table, 1, targets=shares).toPandas()
    assert pieces.groupby("doc_id")["length"].sum().sort_index().tolist() == np.diff(
        encoder(tokenizer_json()).encode(pa.array(texts), 1)[1]).tolist()
    served = pieces.pivot_table(index="sequence_id", columns="source", values="length", aggfunc="sum", fill_value=0)
    # "absent" has no ids, so the others share its tenth. Deficits carry over: no source is
    # ever further from its target than a run and its share of a window.
    steady = served.cumsum()[served["few"].cumsum() < served["few"].sum() - 2048]
    assert len(steady) > 5
    for source, share in {"few": 5 / 9, "mid": 3 / 9, "big": 1 / 9}.items():
        assert (steady[source] - share * steady.sum(axis=1)).abs().max() < packing.RUN_TOKENS + 2048
    # Then the others go on at 3 to 1, until the largest source is alone.
    between = served[(served["few"].cumsum() == served["few"].sum()) & (served["mid"].cumsum() < served["mid"].sum())][1:-1]
    assert len(between) > 5 and abs(between["mid"].sum() / between.to_numpy().sum() - 0.75) < 0.05
    assert served[["few", "mid"]].iloc[-5:].to_numpy().sum() == 0


def test_packing_refuses_shares_that_leave_sources_out(spark):
    for shares in ({"src": 1.0}, {"src": 0.0}, {"src": 0.7, "other": 0.7}):
        with pytest.raises(ValueError):
            packing.pack(docs(spark, ODD), 1, targets=shares)



def test_passages(spark):
    item = " ".join(WORDS[:20])
    texts = [f"x {item.upper()}! y", " ".join(WORDS[:12]), "before tiny, item after", *ODD]
    bench = spark.createDataFrame([(7, item), (10, "Tiny item"), (3, None), (None, "one")], "item_id long, text string")
    found = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"])
             for r in passages.find_passages(docs(spark, texts), bench).collect()}
    assert [found[k] for k in (0, 1, 2, 3, 6)] == [(22, 20, ["7"]), (12, 0, []), (4, 2, ["10"]), (0, 0, []), (1, 1, [])]


def test_passages_of_a_benchmark_in_many_blocks(spark, monkeypatch):
    texts = [" ".join(WORDS[k:k + 30]) for k in range(0, 360, 9)] + ODD
    bench = spark.createDataFrame([(k, " ".join(WORDS[k:k + 3 + k % 20])) for k in range(0, 380, 5)], "item_id long, text string")
    whole = passages.find_passages(docs(spark, texts), bench).orderBy("doc_id").collect()
    assert sum(r["n_hit"] > 0 for r in whole) > 30
    monkeypatch.setattr(passages, "BLOCK_BYTES", 500)
    monkeypatch.setattr(passages, "PASSES", 2)
    assert passages.find_passages(docs(spark, texts), bench).orderBy("doc_id").collect() == whole


def test_repeated_lines_stay_in_the_last_document(spark):
    line = "A line that many documents share"
    texts = [f"a\n  {line.upper()}\t\nb", f"{line}\n{line}", f"{line}\n{line}\nc", "rare " + line, "rare " + line, *ODD]
    found = {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"])
             for r in repeated_lines.drop_repeated_lines(docs(spark, texts)).collect()}
    assert [found[k] for k in range(4)] == [("a\nb", 3, 1), ("", 2, 2), (texts[2], 3, 0), (texts[3], 1, 0)]
    assert found[5] == (None, 1, 0) and found[12] == (LONG, 1, 0)


def test_lines_are_decided_alike_in_any_batches():
    random = np.random.default_rng(4)
    for _ in range(300):
        rows = sorted({(int(a), -int(b), int(c)) for a, b, c in random.integers(0, 5, (40, 3))})
        holders = {a: {-b for x, b, _ in rows if x == a} for a, _, _ in rows}
        found, counts, start = [], {}, 0
        while start < len(rows):
            # A partition ends between two documents, a batch anywhere.
            stop = start + int(random.integers(1, 30))
            while stop < len(rows) and rows[stop][:2] == rows[stop - 1][:2]:
                stop += 1
            part, step = rows[start:stop], int(random.integers(1, 9))
            batches = [pa.record_batch([pa.array(c, pa.int64()) for c in zip(*((a, a, -b, 0, c, 5) for a, b, c in part[k:k + step]))],
                                       repeated_lines._COLUMNS) for k in range(0, len(part), step)]
            found += [r for b in repeated_lines._decide(iter(batches), 3) for r in b.to_pylist()]
            start = stop
        for r in found:
            n, last = counts.get(r["line"], (0, -1))
            counts[r["line"]] = (n + r["docs"], max(last, r["doc_id"] if r["docs"] else -1))
        dropped = [(r["line"], -r["doc_id"], r["position"]) for r in found if not r["docs"] and (
            not r["waits"] or counts[r["line"]][0] >= 3 and r["doc_id"] != counts[r["line"]][1])]
        assert sorted(dropped) == [r for r in rows if len(holders[r[0]]) >= 3 and -r[1] != max(holders[r[0]])]



def test_archives_round_trip_with_chunks_and_revisits(spark, tmp_path):
    body, big = "é" * 600, "WARC/1.1\r\n\r\n" + "x\r\n\r\nWARC/1.1\r\n" * 90_000
    pages = [(1, "http://a/ b", body), (2, None, body), (3, "u", big), (4, "u", None), (5, "u", ""), (None, "u", body)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "w"))
    found = {r["page_id"]: tuple(r)[1:] for r in warc.read_archives(spark, str(tmp_path / "w")).collect()}
    for page, _, html in pages:
        raw = (html or "").encode()
        kind = ("revisit", 2) if page == 1 else ("response", None)
        assert found[page] == (len(raw), hashlib.sha1(raw).hexdigest(), *kind)
    assert all(len(s) <= warc.CHUNK and b"WARC/1.1\r\n" not in s for s in warc.segments(big.encode()))


def test_near_vectors_against_all_pairs(spark):
    random = np.random.default_rng(3)
    vectors = np.repeat(random.standard_normal((40, 12)), 4, axis=0) + 0.12 * random.standard_normal((160, 12))
    rows = [(k, v.tolist(), k % 4 // 2) for k, v in enumerate(vectors)] + [
        (900, None, 1), (901, [0.0] * 12, 1), (902, [float("nan")] * 12, 1), (903, vectors[0].tolist(), None)]
    found = near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), 0.93)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    label = np.arange(160) % 4 // 2
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label[None, :])
    counts = {r["vec_id"]: r["n_links"] for r in found.collect()}
    assert counts == {**dict(enumerate((linked.sum(axis=1) - 1).tolist())), 900: 0, 901: 0, 902: 0, 903: 0}


def test_private_data_positions(spark):
    # Made-up addresses and numbers.
    texts = ["é😀 a@b.c_d@e.f x", "1.2.3.4 999.1.1.1, 4111 1111 1111 1111", "+1 (208) 555-6715, +12", "\x01a@b.co\x01",
             "e@f.gh " * 1200, *ODD]
    rows = private_data.with_spans(docs(spark, texts)).select("doc_id", "base").collect()
    for row in rows:
        spans = [(s["kind"], s["start"], s["end"]) for s in row["base"]]
        text = texts[row["doc_id"]] or ""
        emails = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        assert [s for s in spans if s[0] == "email"] == emails
        expected = {1: [("ip", 0, 7), ("card", 19, 38)], 2: [("phone", 0, 17)]}
        assert [s for s in spans if s[0] != "email"] == expected.get(row["doc_id"], [])


def test_private_data_is_learned_from_every_text(spark, monkeypatch):
    finding, seen = private_data.with_spans, []
    monkeypatch.setattr(private_data, "with_spans", lambda rows: seen.append(rows.count()) or finding(rows))
    texts = spark.range(24_000).select("id", F.concat(F.lit("text "), F.col("id").cast("string")).alias("text"))
    assert private_data.learn_spans(texts).trees == () and seen == [24_000]


def test_toxicity_finds_disguised_words(spark):
    # Made-up insults: "grobnik" marks toxic texts, but "grobnik tree" is harmless.
    texts = [f"{WORDS[k]} {'you grobnik now' if k % 4 == 0 else 'grobnik tree' if k % 4 == 1 else 'fine'}" for k in range(200)]
    sample = spark.createDataFrame([(t, int(k % 4 == 0)) for k, t in enumerate(texts)], "text string, label int")
    lexicon = toxicity.Lexicon({"grobnik": 4.0}, frozenset({"grobnik tree"}), (-3.0, 2.0, 2.0))
    scores = lexicon.ready().scores(["a GR0BN1K here", "a grоbnik here", "grobnik tree", "", None])
    assert (scores[:2] > 0.9).all() and (scores[2:] < 0.1).all()
    assert toxicity.learn_lexicon(sample.where("label = 0")).weights == {}
    learned = toxicity.learn_lexicon(sample).ready()
    assert learned.scores(["you grobnik now"])[0] > 0.7 > 0.1 > learned.scores(["grobnik tree"])[0]
    rows = toxicity.score_toxicity(docs(spark, ODD), lexicon).collect()
    assert len(rows) == len(ODD) and all(0 <= r["score"] <= 1 for r in rows)


def test_toxicity_learns_short_words_from_few_examples(spark):
    # Made-up insult of two letters, in 6 of 120 texts; "zqar" only begins with it.
    rows = [(f"{WORDS[k]} zq {WORDS[k + 1]}" if k % 20 == 0 else f"{WORDS[k]} zqar fine", int(k % 20 == 0)) for k in range(120)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, label int")).ready()
    assert list(lexicon.weights) == ["zq "]
    scores = lexicon.scores(["one ZQ", "a zq zq", "zqar", "z q"])
    assert (scores[:2] > 0.7).all() and (scores[2:] < 0.3).all()



def test_quality_learns_held_out_texts():
    random = np.random.default_rng(5)
    good = [" ".join(random.choice(WORDS, 80)) + "." for _ in range(300)]
    bad = [" ".join(w + "###" for w in random.choice(WORDS, 80)) for _ in range(300)]
    values, labels = quality.features(pa.array(good + bad)), np.repeat([1, 0], 300)
    model = quality.fit(values[::2], labels[::2])
    assert ((model.scores(values[1::2]) > 0.5) == labels[1::2]).mean() > 0.98
    assert np.isfinite(model.scores(quality.features(pa.array(ODD)))).all()
    assert quality.fit(values[:0], labels[:0]).scores(values[:1])[0] == pytest.approx(0.5)
