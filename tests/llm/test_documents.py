"""Document operators against brute-force versions, on small made-up texts with
odd rows: nulls, empty and one-word texts, repeats, and columns whose names the
operators use themselves."""

import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from cinerank.llm import decontaminate, near_duplicates, quality_classifier, quality_rules, repeated_bytes

SCHEMA = "doc_id long, text string, kept string, node int, spans string"


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdeé") for _ in range(pick.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    shared, base = prose(1, 70), prose(2, 200).split()
    texts = [prose(3, 80) + " " + shared + " " + prose(4, 60), shared + "\n" + prose(5, 90), " ".join(base)]
    for k in range(8):  # near copies
        copy = list(base)
        copy[k * 20] = "zz"
        texts.append(" ".join(copy))
    texts += [texts[2], texts[2], None, None, "", " \n ", "word", "Word", "two words", "ab. " * 300, prose(6, 30), prose(7, 5000)]
    return spark.createDataFrame([(k, text, "x", 1, None) for k, text in enumerate(texts)], SCHEMA)


def shingles(text, n):
    words = (text or "").encode().lower().split()
    return {tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicate_groups(docs, words):
    sets = {row.doc_id: shingles(row.text, words) for row in docs.collect()}
    component = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    got = {row.doc_id: (row.n_shingles, row.component_id, row.kept) for row in near_duplicates.find_groups(docs, words).collect()}
    assert got == {k: (len(sets[k]), component[k], component[k] == k) for k in sets}


def test_near_copies_of_one_text_that_differ_from_each_other(spark):
    base, pick = prose(20, 200).split(), random.Random(21)
    texts = [base] + [list(base) for _ in range(1500)]
    for k, copy in enumerate(texts[1:]):
        for at in pick.sample(range(5, 195, 5), 3):  # 0.86 similar to the base, mostly 0.73 to each other
            copy[at] = f"w{k}"
    rows = spark.createDataFrame([(k, " ".join(words)) for k, words in enumerate(texts)], "doc_id long, text string")
    assert [row.doc_id for row in near_duplicates.find_groups(rows).filter("kept").collect()] == [0]


def test_repeated_bytes(docs):
    texts = {row.doc_id: (row.text or "").encode() for row in docs.collect()}
    times = Counter(text[k : k + 200] for text in texts.values() for k in range(len(text) - 199))
    for row in repeated_bytes.remove_repeats(docs).collect():
        text, gone = texts[row.doc_id], set()
        for k in range(len(text) - 199):
            if times[text[k : k + 200]] > 1:
                gone.update(range(k, k + 200))
        assert row.n_bytes == len(text) and bytes(row.kept) == bytes(code for k, code in enumerate(text) if k not in gone)
        assert sum(row.ends) - sum(row.starts) == len(gone)


def test_benchmark_questions(spark, docs):
    question = "If Anna has 12 apples and gives Tom 5 apples each day for 3 weeks then how many apples does Anna have"  # made up
    texts = [question, "Well, " + question.replace("Anna", "Maria").replace("12", "40") + ". Good.", question.replace("does Anna", "does Peter"), prose(8, 50), None, ""]
    rows = spark.createDataFrame([(k, text, "x", 1, None) for k, text in enumerate(texts)], SCHEMA)
    items = spark.createDataFrame([(7, question, 0), (8, None, 0), (9, "too short", 0)], "item_id long, text string, hash int")
    assert sorted((row.doc_id, row.item_id) for row in decontaminate.find_leaks(rows, items).collect()) == [(0, 7), (1, 7)]
    assert decontaminate.find_leaks(docs, items).count() == decontaminate.find_leaks(rows.limit(0), items).count() == 0


def test_names_that_begin_sentences(spark):
    question = "{0} has {2} apples. {1} has {3} apples. {0} gives {1} one apple. Who has more apples now, {0} or {1}?"  # made up
    texts = [
        question.format("Anna", "Tom", 12, 5), question.format("Maria", "Paul", 31, 7), "Now: " + question.format("Eve", "Ida", 8, 9),
        "Maria has 31 apples. Paul has 7 apples. Paul gives Maria one apple. Who has more apples now, Eve or Paul?",
        question.format("Anna", "Tom", 12, 5).lower(), "The farm has many apples. Nobody has counted all of the apples there.",
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, texts[0])], "item_id long, text string")
    assert sorted(row.doc_id for row in decontaminate.find_leaks(rows, items).collect()) == [0, 1, 2]


def test_short_benchmark_questions(spark):
    texts = ["We asked What is the capital of France? Nobody knew.", "What is the capital of Spain", "The capital of France is large.", "Why?", "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, "What is the capital of France?"), (2, "Why"), (3, ""), (4, "?!"), (5, "12")], "item_id long, text string")
    found = decontaminate.find_leaks(rows, items).collect()
    assert sorted((row.doc_id, row.item_id, row.share) for row in found) == [(0, 1, 1.0), (1, 1, 1.0), (3, 2, 1.0)]


def test_quality(spark):
    good = [prose(k, 120) for k in range(60)]
    bad = [" ".join(word + "$$$" for word in prose(k, 120).split()) for k in range(60, 120)]
    rows = spark.createDataFrame([(k, text, "x", 1, None) for k, text in enumerate([*good, *bad, None, "", "a b\na b\n\na b"])], SCHEMA)
    labels = spark.createDataFrame([(k, int(k < 60)) for k in range(120) if k % 3] + [(None, 1), (5, None)], "doc_id long, quality int")
    model = quality_rules.fit(rows, labels)
    judged = {row.doc_id: row for row in quality_rules.judge(rows, model).collect()}
    assert all(judged[k].kept == (k < 60) for k in range(120) if k % 3 == 0)
    assert judged[120].base_failed and not judged[121].kept
    assert judged[122][1:7] == (6, 6, 0, 2, 6, True)
    assert quality_rules.keep_good(rows, model).columns == rows.columns
    scores = {row.doc_id: row for row in quality_classifier.score(rows, quality_classifier.fit(rows, labels, "quality")).collect()}
    assert np.mean([scores[k].predicted == (k < 60) for k in range(120) if k % 3 == 0]) > 0.9 and len(scores) == 123
    nothing = labels.limit(0)
    assert quality_rules.judge(rows, quality_rules.fit(rows, nothing)).filter("kept").count() == 120


def test_pipeline(spark, sf0001):
    kept = spark.read.parquet(f"{sf0001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, kept, sf0001).cache()
        assert after.columns == kept.columns and 0 < after.count() <= kept.count(), name
        kept = after
    packed = corpus_pipeline.pack_sequences(spark, kept, sf0001)
    assert packed.select("doc_id").distinct().count() == kept.count()
