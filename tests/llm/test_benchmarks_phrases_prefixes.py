"""Decontamination, collocations and prefix tries against brute force. All texts are made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from nearcopy.llm.collocations import collocations, frequent_phrases
from nearcopy.llm.decontamination import benchmark_matches, suffix_array, without_benchmark
from nearcopy.llm.prefix_trie import block_minima, find_close, prefix_trie

# The last columns clash with names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, row string, n_words int, phrase string, doc int"


def plain(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    words = ["the", "of", "Ünï", "漢字", "x-ray", "A1", *("".join(rng.choices("abcde", k=4)) for _ in range(60))]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", " - "]) for _ in range(n))
    items = [text(n) for n in (3, 9, 10, 11, 25, 40)] + [None, "", " .,- ", "short one"]
    items += [items[4]]
    found = [None, "", "...", "one", *(text(n) for n in (5, 12, 60, 300, 4000))]
    found += [text(20) + item + text(20) for item in items if item]
    found += [items[4].upper(), " ".join(items[5].split()[3:18]), " ".join(items[5].split()[3:7]), "same words here " * 500]
    return found + found[6:9], items


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(None if i == 5 else i, t, [None, "en", "de"][i % 3], "r", 1, "p", 2) for i, t in enumerate(texts[0])]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_suffix_array_orders_by_the_next_words():
    rng = np.random.default_rng(1)
    for size, depth in ((1, 10), (300, 10), (300, 1), (300, 4)):
        hashes = rng.integers(1, 4, size).astype(np.uint64)
        ends = np.where(np.arange(size) < size // 3, size // 3, size)
        suffix = [tuple(hashes[i : min(i + depth, ends[i])].tolist()) for i in range(size)]
        assert [suffix[i] for i in suffix_array(hashes, ends, depth)] == sorted(suffix)


@pytest.mark.parametrize("block", [500_000, 20])
def test_benchmark_matches_equal_brute_force(spark, docs, texts, block):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(texts[1])], "item_id long, text string")
    wanted = []
    for text in texts[0]:
        words, hit, items = word.findall(plain(text)), set(), set()
        for item, said in enumerate(texts[1]):
            window = word.findall(plain(said))
            for k in range(max(len(window) - 9, min(len(window), 1))):
                for i in range(len(words)):
                    if words[i : i + 10][: len(window)] == window[k : k + 10]:
                        hit.update(range(i, i + len(window[k : k + 10])))
                        items.add(str(item))
        wanted.append((text, len(words), sorted(hit), sorted(items)))
    got = []
    for row in benchmark_matches(docs, benchmark, block=block).collect():
        hit = [w for m in row.matches for w in range(m.word, m.word + m.n_words)]
        assert row.row.phrase == "p"
        for m in row.matches:
            assert len(word.findall(plain(row.row.text.encode()[m.start : m.end].decode()))) == m.n_words
        got.append((row.row.text, row.n_words, hit, row["items"]))
    key = lambda r: (r[0] or "", r[0] is None)
    assert sorted(got, key=key) == sorted(wanted, key=key)
    if block > 20:
        clean = without_benchmark(docs, benchmark)
        assert clean.columns == docs.columns
        assert sorted(r.text or "" for r in clean.collect()) == sorted(w[0] or "" for w in wanted if not w[3])


def test_benchmark_matches_of_empty_tables(spark, docs):
    none = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_matches(docs.limit(0), none).count() == 0
    assert without_benchmark(docs, none).count() == docs.count()


def phrase_counts(texts):
    counts, n = defaultdict(Counter), Counter()
    for i, text in enumerate(texts):
        lang = ["und", "en", "de"][i % 3]
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", plain(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, 6):
                for k in range(len(words) - size + 1):
                    counts[lang][tuple(words[k : k + size])] += 1
    return counts, n


@pytest.mark.parametrize("bits", [64, 9])
def test_frequent_phrases_whatever_the_fingerprints(docs, texts, bits):
    counts, n = phrase_counts(texts[0])
    wanted = {(lang, " ".join(p), a) for lang in counts for p, a in counts[lang].items() if a >= 5} | {(lang, "", a) for lang, a in n.items()}
    got = [tuple(r) for r in frequent_phrases(docs, 5, bits=bits).collect()]
    assert len(got) == len(set(got)) and set(got) == wanted


def test_collocations_equal_brute_force(docs, texts):
    counts, n = phrase_counts(texts[0])
    wanted = []
    for lang in counts:
        frequent = {p: a for p, a in counts[lang].items() if len(p) > 1 and a >= 4}
        rows = []
        for p, a in frequent.items():
            around = [b for q, b in frequent.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if max(around, default=0) < a:
                score, k = min((1000 * a * n[lang] // (counts[lang][p[:k]] * counts[lang][p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), counts[lang][p[:k]], counts[lang][p[k:]]))
        wanted += [(lang, i + 1, p.decode(), -a, left, right, n[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(rows)[:40])]
    assert sorted(tuple(r) for r in collocations(docs, 4, 40).collect()) == sorted(wanted)
    assert collocations(docs.limit(0)).count() == 0


def test_find_close_matches_a_stack():
    rng = random.Random(3)
    for size in (1, 2, 7, 300):
        signs, depth = [], 0
        while len(signs) < 2 * size:
            up = depth == 0 or (2 * size - len(signs) > depth and rng.random() < 0.6)
            depth += 1 if up else -1
            signs.append(1 if up else -1)
        stack, wanted = [], {}
        for i, sign in enumerate(signs):
            if sign > 0:
                stack.append(i)
            else:
                wanted[stack.pop()] = i
        opens = np.flatnonzero(np.array(signs) > 0)
        assert find_close(block_minima(np.cumsum(signs)), opens).tolist() == [wanted[i] for i in opens]


@pytest.mark.parametrize("rows_per_shard", ["3", "10000"])
def test_prefix_trie_equals_brute_force(spark, rows_per_shard):
    rng = random.Random(5)
    turn = lambda: (rng.choice(["user", "assistant", None]), rng.choice(["hi", "hé", "", None, "ok ok"]))
    talks = [[turn() for _ in range(rng.randint(0, 5))] for _ in range(80)] + [[("user", "hi")]] * 40 + [None, [turn() for _ in range(300)]]
    rng.shuffle(talks)
    rows = [(i * 7 % 1000, t, "k") for i, t in enumerate(talks)]
    members, ends = defaultdict(list), defaultdict(list)
    for i, talk, _ in sorted(rows, key=lambda r: r[0]):
        path = tuple((r or "", t or "") for r, t in talk or [])
        ends[path].append(i)
        for k in range(len(path) + 1):
            members[path[:k]].append(i)
    kids = Counter(p[:-1] for p in members if p)
    leaves, saved = Counter(), Counter()
    for path, ids in members.items():
        for k in range(len(path) + 1):
            leaves[path[:k]] += not kids[path]
            saved[path[:k]] += (len(ids) - 1) * len(path[-1][1].encode()) if path else 0
    digest = lambda ids: hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    wanted = [(m[0], len(p), members[p[:-1]][0] if p else -1, len(m), kids[p], leaves[p], saved[p], digest(ends[p])) for p, m in members.items()]

    given = spark.createDataFrame(rows + [(None, [("user", "no id")], "k")], "conv_id long, turns array<struct<role:string,text:string>>, key string")
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, rows_per_shard)
    try:
        got = [(r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in map(tuple, prefix_trie(given).collect())]
    finally:
        spark.conf.set(name, before)
    assert sorted(got) == sorted(wanted)
    assert prefix_trie(given.limit(0)).count() == 0
