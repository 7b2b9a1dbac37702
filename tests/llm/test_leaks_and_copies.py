"""Benchmark passages and copies in documents that lack ids or repeat, on texts that are made up here."""

import collections
import random

from corpus_pipeline import drop_benchmark_leaks
from reelmetrics.llm import decontamination, near_duplicates
from reelmetrics.llm.decontamination import BenchmarkIndex, find_contaminated
from reelmetrics.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from reelmetrics.llm.quality_model import score_quality, train_quality_model
from reelmetrics.llm.rows import WordHashes, word_codes
from test_corpus_operators import DOCS, docs, words


def bag(run):
    return collections.Counter(tuple(run[k:k + 5]) for k in range(max(1, len(run) - 4)))


def alike(a, b):
    both = sum((bag(a) & bag(b)).values())
    return both / (sum(bag(a).values()) + sum(bag(b).values()) - both)


def edited_passages():
    rng = random.Random(12)
    items = {k: words(f"item{k}", rng.randint(14, 60)) for k in range(30)}
    texts = []
    for k, item in items.items():
        passage = list(item)
        for _ in range(rng.randint(0, 4)):
            passage[rng.choice([0, 1, len(item) - 1, rng.randrange(len(item))])] = "edited"
        texts.append(words(f"a{k}", rng.randint(0, 80)) + passage + words(f"b{k}", rng.randint(0, 80)))
    return items, texts


def test_edited_passages_equal_brute_force(monkeypatch):
    items, texts = edited_passages()
    expected = set()
    for number, text in enumerate(texts):
        for key, item in items.items():
            if any(alike(text[k:k + len(item)], item) >= 0.8 for k in range(max(1, len(text) - len(item) + 1))):
                expected.add((number, key))
    index, hashes = BenchmarkIndex([(k, " ".join(t)) for k, t in items.items()], 0.8), WordHashes()
    find = lambda: {(n, found[0]) for n, text in enumerate(texts) for found in index.find(word_codes(" ".join(text), hashes))}
    assert 15 < len(expected) < 30 and find() == expected
    monkeypatch.setattr(decontamination, "_STEP", 7)  # long texts are worked through in steps
    assert find() == expected
    monkeypatch.setattr(BenchmarkIndex, "candidates", lambda self, size, windows: decontamination.np.zeros((0, 2), int))
    assert find() == set()  # nothing is found but through the index


def test_short_items_are_found_inside_texts(spark):
    bench = spark.createDataFrame([(1, "Blue moon."), (2, "one two three four"), (3, "")], "item_id long, text string")
    found = find_contaminated(docs(spark, ["once in a blue moon", "one two three, four", "one two three", "moon blue", None]), bench).collect()
    assert sorted(tuple(r) for r in found) == [(0, 1, 1.0, 3, 2), (1, 2, 1.0, 0, 4)]


def test_leaks_without_an_id_go(spark, tmp_path):
    item = " ".join(words(1, 30))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, item), (None, "clean text"), (7, "and " + item), (8, None)]
    table = spark.createDataFrame([(k, t, "en", "s", 1, "x", 1) for k, t in rows], DOCS)
    kept = drop_benchmark_leaks(spark, table, str(tmp_path))
    assert sorted(str(r.text) for r in kept.collect()) == ["None", "clean text"] and kept.columns == table.columns


def test_one_document_of_each_group_stays(spark):
    base = words(5, 60)
    near, other = " ".join([*base[:-1], "changed"]), " ".join(words(6, 40))
    base = " ".join(base)
    rows = [(4, base), (4, base), (9, near), (None, base), (None, other), (None, other), (5, "short"), (5, "other"), (None, None), (None, "")]
    kept = drop_near_duplicates(spark.createDataFrame([(k, t, "en", "s", 1, "x", 1) for k, t in rows], DOCS)).collect()
    assert sorted((str(r.doc_id), r.text or "") for r in kept) == sorted([("4", base), ("None", other), ("5", "short"), ("5", "other"), ("None", "")])


def test_quality_without_labels_is_even(spark):
    table = docs(spark, ["some text", None])
    model = train_quality_model(table.withColumn("quality", table.n_chars.cast("int")).limit(0), "text", "quality")
    assert [r.score for r in score_quality(table, model, "text").collect()] == [0.5, 0.5]


def test_a_chain_of_loosely_similar_texts_costs_in_proportion_to_its_length(spark, monkeypatch):
    """Neighbours share 60 % of their words, so all texts hang together as candidates, but none are near duplicates."""
    compared = spark.sparkContext.accumulator(0)
    plain = near_duplicates._elements

    def counting(text, hashes):
        compared.add(1)
        return plain(text, hashes)

    monkeypatch.setattr(near_duplicates, "_elements", counting)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 1_000)
    work = []
    for length in (100, 400):
        stream = words(length, 100 * length + 200)
        texts = [" ".join(stream[k * 50:k * 50 + 200]) for k in range(length)]
        before = compared.value
        groups = group_near_duplicates(docs(spark, texts)).collect()
        assert all(r.doc_id == r.group_id for r in groups) and len(groups) == length
        work.append(compared.value - before)
    assert 0 < work[1] < 6 * work[0]


def test_different_texts_under_one_id_stay_apart(spark):
    one, two = " ".join(words(1, 50)), " ".join(words(2, 50))
    table = spark.createDataFrame([(5, one), (5, two), (3, one), (8, two)], "doc_id long, text string")
    found = sorted(tuple(r) for r in group_near_duplicates(table).collect())
    assert found == [(3, 3), (5, 3), (5, 5), (8, 5)]
