"""The Jaccard join against comparing all pairs of small, made-up documents."""

import random
import re

import pytest

from wolens.llm.jaccard import similar_documents


def edited(draw, words, edits):
    words = list(words)
    for _ in range(edits):
        words[draw.randrange(len(words))] = draw.choice(["new", "word", "Ünique", "x"]) + str(draw.randrange(1000))
    return words


def made_up_documents(seed=5):
    """Clusters of edited copies at all distances, texts around a common passage, and odd texts."""
    draw = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = draw.choices(vocabulary, k=60)
    texts = []
    for length in (6, 30, 80, 200):
        for _ in range(4):
            base = draw.choices(vocabulary, k=length)
            texts += [" ".join(edited(draw, base, draw.randrange(0, max(2, length // 12)))) for _ in range(12)]
            texts += [" ".join(base[: -draw.randrange(1, length // 4 + 2)]) for _ in range(4)]
    texts += [" ".join([*draw.choices(vocabulary, k=draw.choice([3, 12, 60])), *passage]) for _ in range(60)]
    texts += ["", None, "  \n", "one", "ONE", "one two", "one  two", "two one", "a b c d", "A b\tc d", "a b c d e", "a b c d e f", "x " * 500]
    draw.shuffle(texts)
    return [(i * 7 % 1009, t) for i, t in enumerate(texts)]


def expected(rows, size, percent):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                root[find(i)] = find(j)
    smallest = {}
    for i, (doc_id, _) in enumerate(rows):
        smallest[find(i)] = min(doc_id, smallest.get(find(i), doc_id))
    return sorted((rows[i][0], len(sets[i]), smallest[find(i)]) for i in range(len(rows)))


@pytest.mark.parametrize("size,percent,seed", [(5, 80, 5), (5, 80, 6), (3, 60, 7), (2, 95, 8)])
def test_groups_agree_with_all_pairs(spark, size, percent, seed):
    rows = made_up_documents(seed)
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as set", "2 as key").repartition(6)
    found = similar_documents(docs, size, percent)
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(map(tuple, found.collect())) == expected(rows, size, percent)


def test_small_batches_give_the_same_groups(spark, monkeypatch):
    rows = made_up_documents(9)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 5, 80)
        assert sorted(map(tuple, found.collect())) == expected(rows, 5, 80)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_rows_without_an_id_and_empty_tables(spark):
    rows = [(None, "a b c d e f g"), (4, "a b c d e f g"), (4, "a b c d e f g"), (2, None), (None, None)]
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted([(None, 3, None), (4, 3, 4), (4, 3, 4), (2, 0, 2), (None, 0, None)], key=str)
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
