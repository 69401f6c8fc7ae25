"""Collocations against a plain count over small, made-up documents."""

import random
import re
from collections import Counter

import pytest

from wolens.llm import phrases
from wolens.llm.phrases import collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_documents(n=240, seed=3):
    draw = random.Random(seed)
    phrases = ["new York city", "San\tFrancisco  bay area", "école élémentaire", "a b a b a", "x x x x x x", "of the people by the people"]
    rows = []
    for i in range(n):
        words = [draw.choice(phrases) if draw.random() < 0.3 else draw.choice(["the", "cat", "Of", "sat", "É", "and", "-", "new"]) for _ in range(40)]
        text = "".join(w + draw.choice([" ", " ", " ", ", ", ".\n", "\x0b", " "]) for w in words)
        rows.append((draw.choice(["en", "en", "fr", None]), text))
    return [*rows, ("en", None), ("en", ""), ("fr", " ,. "), ("en", "word"), ("zz", "lone text"), rows[0], rows[0]]


def expected(rows, min_count, longest, top, share=100):
    n, f = Counter(), {}
    for lang, text in rows:
        lang = lang or "und"
        counts = f.setdefault(lang, Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            counts.update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, counts in f.items():
        candidates = {p: a for p, a in counts.items() if len(p) > 1 and a >= min_count}
        covered = {
            p[i : i + k] for p, a in candidates.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= share * counts[p[i : i + k]]
        }
        scored = []
        for p, a in candidates.items():
            if p not in covered:
                score, k = min((1000 * a * n[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return out


@pytest.mark.parametrize("min_count,longest,top,share,shards", [(8, 5, 30, 100, 3), (3, 3, 1000, 60, 2), (1, 2, 50, 100, 4)])
def test_phrases_agree_with_a_plain_count(spark, min_count, longest, top, share, shards):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 as n", "2 as phrase").repartition(5)
    found = collocations(docs, min_count, longest, top, share, shards)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(expected(rows, min_count, longest, top, share))


def test_empty_table_has_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_a_phrase_is_not_written_out_wherever_it_occurs(spark, monkeypatch):
    written, materialize = {}, phrases.materialize

    def record(df, job):
        written[job] = materialize(df, job)
        return written[job]

    monkeypatch.setattr(phrases, "materialize", record)
    collocations(spark.createDataFrame(made_up_documents(), "lang string, text string").repartition(12), min_count=30)
    found = written["spelled-phrases"].filter("phrase is not null")
    assert 0 < found.count() <= 1.5 * found.select("phrase").distinct().count()
