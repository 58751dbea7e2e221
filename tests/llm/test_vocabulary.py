"""Phrases, spelling variants, languages and word hashes on small made-up texts,
odd ones included, against plain Python."""

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from hirescope.llm import languages, phrases, spellings, tokens
from hirescope.llm.tokens import encoder, tokenizer_json
from hirescope.llm.wordspans import span_hashes

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
ODD = [None, "", " ", ".", "é", "ÀB c\td,e\x0bf", "a b " * 3000, "a b " * 3000, "x" * 70_000]


def corpus(spark, texts, langs=("en", None, "fr")):
    """Rows with an extra column named like one that the operators add."""
    rows = [(k, t, langs[k % len(langs)], 1.0) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")


def random_texts(seed, count, words):
    random = np.random.default_rng(seed)
    weights = 1 / np.arange(1, len(words) + 1)
    return ["".join(random.choice(words, p=weights / weights.sum()) + random.choice([" ", "  ", ", ", "\n", "\t", " "])
                    for _ in range(60)) for _ in range(count)]


def best_phrases(texts, langs, support, top):
    f, n, out = defaultdict(Counter), Counter(), set()
    for k, text in enumerate(texts):
        lang = langs[k % len(langs)] or "und"
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            f[lang].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    for lang, counts in f.items():
        often = {p: a for p, a in counts.items() if a >= support}
        inner = {(p[i:i + k], a) for p, a in often.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)}
        found = []
        for p, a in often.items():
            if len(p) > 1 and (p, a) not in inner:
                score, cut = min((1000 * a * n[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), counts[p[:cut]], counts[p[cut:]]))
        out |= {(lang, rank, phrase.decode(), -a, left, right, n[lang], -score)
                for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1)}
    return out


@pytest.mark.parametrize("shard", [40, 3_000_000])
def test_collocations_equal_full_counts(spark, monkeypatch, shard):
    monkeypatch.setattr(phrases, "SHARD", shard)
    texts = random_texts(1, 60, ["the", "of", "New", "york", "é", "City", "a-b", "x", "日本"]) + ODD
    found = phrases.collocations(corpus(spark, texts).repartition(5), support=12, top=40).collect()
    assert {tuple(r) for r in found} == best_phrases(texts, ("en", None, "fr"), 12, 40)
    assert len(found) > 60


def test_scores_beyond_64_bits(spark):
    # Half a million words: 1000 * a * n is computed without overflow or rounding.
    texts = ["alpha beta " * 250_000]
    found = phrases.collocations(corpus(spark, texts), support=200_000).collect()
    assert {tuple(r) for r in found} == best_phrases(texts, ("en",), 200_000, 2000)


def nearby(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


@pytest.mark.parametrize("tile", [7, 100_000])
def test_spellings_equal_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(spellings, "TILE", tile)
    random = np.random.default_rng(2)
    words = ["".join(random.choice(list("abéÀ"), random.integers(3, 7))) for _ in range(250)]
    texts = random_texts(3, 200, words) + ODD
    found = spellings.group_spellings(corpus(spark, texts), least_letters=4, least_count=3, ratio=3).collect()
    n = Counter(w.translate(LOWER) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in n.items() if len(w) >= 4 and c >= 3}
    near = {w: [v for v in n if nearby(w, v)] for w in n}
    best = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if n[v] >= 3 * n[w]}

    def root(word):
        return root(form[word]) if word in form else word

    assert {tuple(r) for r in found} == {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}
    assert len(form) > 20 and any(root(w) != v for w, v in form.items())


def test_long_chains_of_forms(spark):
    forms = spark.createDataFrame([(f"w{k}", f"w{k + 1}") for k in range(9)], "word string, form string")
    assert {r["root"] for r in spellings.roots(forms).collect()} == {"w9"}


def test_languages_of_held_out_texts(spark):
    # Made-up languages with words of their own letters; every tenth text is held out.
    random = np.random.default_rng(4)
    letters = {"aa": "aeioutr", "bb": "öäüschz", "cc": "日本語中文"}
    texts = [" ".join("".join(random.choice(list(letters[("aa", "bb", "cc")[k % 3]]), 4)) for _ in range(1 + k % 50))
             for k in range(600)]
    docs = corpus(spark, texts, ("aa", "bb", "cc"))
    model = languages.learn_languages(docs.union(corpus(spark, ODD, (None,))), docs.doc_id % 10 != 0)
    found = languages.identify_languages(docs.where("doc_id % 10 = 0"), model)
    assert found.where("lang_pred = lang").count() >= 57
    assert found.columns == ["doc_id", "text", "lang", "lang_pred", "score", "trusted"]
    odd = {r["doc_id"]: r for r in languages.identify_languages(corpus(spark, ODD), model).collect()}
    assert [odd[k]["lang_pred"] for k in range(4)] == ["und"] * 4 and odd[4]["lang_pred"] != "und"
    assert all(0 <= r["score"] <= 1 for r in odd.values()) and not odd[1]["trusted"]


def test_uncertain_languages_are_rejected():
    right = np.array([True] * 300 + [False] * 5 + [True] * 5)
    least = languages.least_score(np.linspace(1, 0.3, 310), right)
    assert np.linspace(1, 0.3, 310)[302] == least
    assert languages.least_score(np.array([0.9]), np.array([False])) > 1


def test_empty_tables(spark):
    none = corpus(spark, ["x"]).where("false")
    assert phrases.collocations(none).count() == 0
    assert spellings.group_spellings(none).count() == 0
    model = languages.learn_languages(none)
    assert languages.identify_languages(none, model).count() == 0
    assert [r["lang_pred"] for r in languages.identify_languages(corpus(spark, ["abc"]), model).collect()] == ["und"]


def test_words_of_two_letters_in_a_chosen_order_differ():
    # A sequence and its opposite, which sums of powers modulo 2**64 cannot tell apart.
    order = [bin(k).count("1") % 2 for k in range(4096)]
    one, two = bytes(97 + x for x in order), bytes(98 - x for x in order)
    for size in (8, 64, 1024, 4096):
        data = np.frombuffer(one[:size] + two[:size], np.uint8)
        for seed in (0, 1):
            assert len(np.unique(span_hashes(data, np.array([0, size]), np.array([size, 2 * size]), seed))) == 2
    whole = encoder(tokenizer_json())
    both, offsets = whole.encode(pa.array([one.decode(), two.decode()]), 2)
    assert both[:offsets[1]].tolist() == whole.encode(pa.array([one.decode()]), 2)[0].tolist()
    assert both[offsets[1]:].tolist() == [*whole.tokenizer.encode(two.decode(), add_special_tokens=False).ids, 2]


def test_accented_words_are_encoded_without_the_whole_tokenizer(monkeypatch):
    fresh, asked = tokens.Encoder(tokenizer_json()), []
    whole = fresh._whole
    monkeypatch.setattr(fresh, "_whole", lambda texts: asked.extend(texts) or whole(texts))
    fresh.encode(pa.array(["Garçon, où?", "(Été) GARÇON où&&&"]), 2)
    assert sorted(asked) == ["&&&", "(", ")", ",", "?"]


@pytest.mark.parametrize("remembered", [0, 2000, 1 << 20])
def test_ids_of_odd_letters_equal_whole_texts(monkeypatch, remembered):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", remembered)
    letters = [chr(c) for c in (*range(0xA1, 0x180), 0x301, 0x338, 0x3A3, 0x3C3, 0x65E5)] + list("aeZ0'&,<(") * 12
    random = np.random.default_rng(3)
    texts = ["".join(random.choice(letters + [" "] * 60, 200)) for _ in range(60)]
    texts[7] = "a" * 5000 + "1 " + "é" * 5000 + "_1"
    fresh = tokens.Encoder(tokenizer_json())
    for some in (texts[:20], texts[20:], texts):
        ids, offsets = fresh.encode(pa.array(some), 2)
        for k, text in enumerate(some):
            expected = fresh.tokenizer.encode(text, add_special_tokens=False).ids
            assert ids[offsets[k]:offsets[k + 1]].tolist() == [*expected, 2]


def test_remembered_pieces_with_equal_hashes_are_told_apart():
    known = tokens.Remembered()
    known.add(np.array([5, 9], np.uint64), [b"one", b"two"], [[1], [2, 3]])
    data, starts, sizes = np.frombuffer(b"onetwosix", np.uint8), np.array([0, 6, 3]), np.full(3, 3)
    entry = known.find(np.array([5, 5, 9], np.uint64), data, starts, sizes)
    assert entry[1] == -1 and known.ids_of(entry[[2, 0]])[0].tolist() == [2, 3, 1]
