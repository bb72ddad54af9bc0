"""Text operators against brute force, on small tables with odd rows. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from nearcopy.llm.jaccard_join import keep_one_of_each, near_duplicates
from nearcopy.llm.mixing import mix, mixed_rows
from nearcopy.llm.packing import Limits, pack
from nearcopy.llm.passages import partners, repeated_passages, without_repeats
from nearcopy.llm.quality_rules import keep_good, quality_ledger, rule_ablation
from nearcopy.llm.repeated_bytes import LENGTH, without_repeated_bytes

# The last columns clash with names that the operators use themselves.
SCHEMA = "doc_id long, text string, source string, id long, spans string, passes int, row string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_documents():
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(900)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    texts = [None, "", " \n\t ", "one", "one two", "one two", "é ü ß 漢字 🙂", "same words " * 3000, "x" * 5000]
    texts += [text(n) for n in (60, 80, 200, 200, 400, 3000)]
    passage = text(70)
    texts += [f"{text(90)} {passage} {text(90)}" for _ in range(4)]
    words = texts[11].split()
    for _ in range(4):  # near copies
        words = list(words)
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [texts[12]] * 5  # exact copies
    return [(i, t, [None, "a", "b", "ä"][i % 4], 0, "s", 1, "r") for i, t in enumerate(texts)], passage


DOCUMENTS, PASSAGE = made_up_documents()
TEXTS = {row[0]: row[1] or "" for row in DOCUMENTS}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(DOCUMENTS, SCHEMA).repartition(3).cache()


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    for operator in (quality_ledger, near_duplicates, repeated_passages, mix, pack, without_repeated_bytes):
        assert operator(none).count() == 0
    for stage in (keep_good, keep_one_of_each, without_repeats, mixed_rows):
        assert stage(none).columns == none.columns


def test_quality_measurements_and_ablation(docs):
    ledger = quality_ledger(docs)
    for row in ledger.collect():
        text = TEXTS[row["row"]["doc_id"]]
        words = WORD.findall(text)
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
    kept = keep_good(docs, "base")
    assert kept.columns == docs.columns
    rules = {r["rule"]: r for r in rule_ablation(ledger, "base").collect()}
    assert rules["few_words"]["n_failed"] == sum(len(WORD.findall(t)) < 50 for t in TEXTS.values())
    assert rules["repeated_words"]["n_only"] == 1


def shingle_set(text):
    words = WORD.findall(text)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_all_pairs(docs):
    sets = {k: shingle_set(t) for k, t in TEXTS.items()}
    links = {k: {j for j in sets if j != k and sets[k] and len(sets[k] & sets[j]) >= 0.8 * len(sets[k] | sets[j])} for k in sets}
    found = {r["id"]: r for r in near_duplicates(docs).collect()}
    assert {k: r["n_links"] for k, r in found.items()} == {k: len(v) for k, v in links.items()}
    assert all(found[k]["class_id"] == found[j]["class_id"] for k in links for j in links[k])
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({r["class_id"] for r in found.values()})


def test_one_row_stays_of_rows_that_repeat_an_id(spark):
    one, two, three = (" ".join(f"{c}{i}" for i in range(60)) for c in "abc")
    rows = [(1, one), (1, one), (1, two), (2, two + " end"), (3, one + " end"), (None, three), (None, three), (4, None), (4, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    links = sorted((r["id"], r["class_id"], r["n_links"]) for r in near_duplicates(table.where("doc_id < 4")).collect())
    assert links == [(1, 1, 1), (1, 1, 2), (1, 1, 2), (2, 1, 1), (3, 1, 2)]
    kept = [tuple(r) for r in keep_one_of_each(table).collect()]
    assert sorted(kept, key=str) == sorted([(1, one), (1, two), (None, three), (4, None), (4, None)], key=str)


def test_shared_passage_stays_once(docs):
    found = repeated_passages(docs).collect()
    holders = [k for k, t in TEXTS.items() if PASSAGE in t]
    assert {r["id"] for r in found} >= set(holders[1:]) and holders[0] not in {r["id"] for r in found}
    for row in found:
        ours, theirs = (shingle_set(TEXTS[row[i]].encode()[row[s] : row[e]].decode()) for i, s, e in (("id", "start", "end"), ("of_id", "of_start", "of_end")))
        assert row["n_words"] >= 50 and len(ours & theirs) >= 0.8 * len(ours | theirs)
    left = {r["doc_id"]: r["text"] for r in without_repeats(docs).collect()}
    assert [k for k, t in left.items() if PASSAGE in (t or "")] == holders[:1]
    assert left[9] == TEXTS[9] and left[0] is None


def test_repeated_phrase_is_found_wherever_a_text_has_it(spark):
    rng = random.Random(6)
    filler = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    # Made up for the test: one word repeated in two places of both texts.
    texts = {k: f"{filler(150)} {'again ' * 160}{filler(150)} {'again ' * 160}{filler(40)}" for k in (1, 2)}
    left = without_repeats(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    kept = {r["doc_id"]: r["text"].split() for r in left}
    assert kept[1] == texts[1].split()
    assert kept[2].count("again") < 10 and [w for w in kept[2] if w != "again"] == [w for w in texts[2].split() if w != "again"]


def test_passage_is_found_though_earlier_documents_have_its_phrases(spark):
    rng = random.Random(8)
    filler = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    # Made up for the test: passages of 50 words whose every part of 12 words is quoted in some earlier document.
    passages = [filler(50) for _ in range(20)]
    quotes = [filler(40) + p[at : at + 12] + filler(40) for at in range(0, 39, 2) for p in passages]
    holders = [filler(60) + p + filler(60) for _ in range(2) for p in passages]
    texts = [" ".join(t) for t in quotes + holders]
    left = {r["doc_id"]: r["text"] for r in without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    later = len(texts) - len(passages)
    assert all(left[i] == texts[i] for i in range(later))
    assert all(len(left[i].split()) == 120 for i in range(later, len(texts)))


def test_passages_begin_and_end_with_whole_words(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("éüaö", k=rng.randint(8, 14)))
    texts = []
    for _ in range(40):
        words = [word() for _ in range(1200)]
        for _ in range(4):  # each copy changes a few more words
            texts.append(" ".join(words))
            words = [word() if rng.randrange(250) == 0 else w for w in words]
    found = repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(found) >= 120
    for row in found:
        for i, start, end in (("id", "start", "end"), ("of_id", "of_start", "of_end")):
            text = f" {texts[row[i]]} ".encode()
            assert text[row[start] : row[start] + 1] == text[row[end] + 1 : row[end] + 2] == b" "


def test_every_window_finds_a_partner_if_there_is_one():
    rng = np.random.default_rng(3)
    key, ids = np.sort(rng.integers(0, 12, 400)), rng.integers(0, 30, 400)
    ids = ids[np.lexsort((ids, key))]
    middle = np.full(400, 1000)
    rows = np.stack([key, ids, middle - rng.integers(0, 200, 400), middle, middle + rng.integers(0, 200, 400)])

    def overlap(i, j):
        return min(1000 - rows[2, i], 1000 - rows[2, j]) + min(rows[4, i], rows[4, j]) - 1000

    expected = {i for i in range(400) if any(key[i] == key[j] and ids[i] != ids[j] and overlap(i, j) >= 220 for j in range(i))}
    found, others = partners(rows, 0, 220)
    assert set(found.tolist()) == expected
    assert all(j < i and ids[i] != ids[j] and overlap(i, j) >= 220 for i, j in zip(found, others, strict=True))


def test_repeated_bytes_equal_brute_force(docs):
    data = {k: t.encode() for k, t in TEXTS.items()}
    often = Counter(t[i : i + LENGTH] for t in data.values() for i in range(len(t) - LENGTH + 1))
    for row in without_repeated_bytes(docs).collect():
        text, gone = data[row["id"]], set()
        for i in range(len(text) - LENGTH + 1):
            if often[text[i : i + LENGTH]] > 1:
                gone.update(range(i, i + LENGTH))
        assert bytes(row["kept"]) == bytes(b for i, b in enumerate(text) if i not in gone)


def test_mix_meets_its_targets(docs):
    rows = mix(docs).collect()
    assert sorted((r["id"], r["size"]) for r in rows) == sorted((k, len(WORD.findall(t))) for k, t in TEXTS.items())
    taken, targets = defaultdict(int), {r["source"]: r["target"] for r in rows}
    for row in rows:
        assert 0 <= row["taken"] <= 3 * row["size"]
        taken[row["source"]] += row["taken"]
    assert all(abs(taken[s] - t) <= 1 for s, t in targets.items())
    assert sum(targets.values()) == pytest.approx(sum(r["size"] for r in rows))
    assert sorted(rows) == sorted(mix(docs.repartition(2)).collect())
    assert mixed_rows(docs).columns == docs.columns


def test_packed_pieces_cover_every_token_within_the_limits(docs):
    limits = Limits(tokens=256, segments=4, loss_tokens=200)
    examples = docs.withColumn("prompt", F.lit("say it"))
    sequences, pieces = defaultdict(list), defaultdict(list)
    for row in pack(examples, prompt_col="prompt", limits=limits).collect():
        sequences[row["sequence_id"]].append(row)
        pieces[row["id"]].append(row)
    assert set(pieces) == set(TEXTS)
    for own in pieces.values():
        own.sort(key=lambda r: r["start"])
        assert [r["start"] for r in own] == [sum(p["length"] for p in own[:i]) for i in range(len(own))]
        assert sum(r["length"] for r in own) == own[0]["example_tokens"]
    for own in sequences.values():
        own.sort(key=lambda r: r["offset"])
        assert [r["offset"] for r in own] == [sum(p["length"] for p in own[:i]) for i in range(len(own))]
        assert sum(r["length"] for r in own) <= 256 and len(own) <= 4 and sum(r["loss_tokens"] for r in own) <= 200


def test_passages_of_rows_that_repeat_an_id_are_cut_from_their_own_text_only(spark):
    rng = random.Random(12)
    text = lambda n: " ".join("".join(rng.choices("äbcdé", k=5)) for _ in range(n))
    passage, other = text(80), text(200)
    rows = [(1, f"{text(30)} {passage} {text(30)}"), (2, f"{text(50)} {passage} {text(9)}"), (2, other), (None, passage)]
    got = {(r.doc_id, r.text) for r in without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (2, other) in got and (None, passage) in got and len(got) == 4
    assert sum(passage in said for _, said in got) == 2
