"""Corpus operators against plain Python on small made-up texts, odd rows included."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wolens.llm import contamination, language, lengths, line_dedup, packing, quality_model, quality_rules, simhash, tokenfile, toxicity
from wolens.llm.components import connected_components
from wolens.llm.tokens import tokenizer_json
from wolens.session import new_work_area

SCHEMA = "doc_id long, text string, verdict string, fingerprint string, task int, owners string"
WORDS = [a + b for a in "bcdfglmnprst" for b in ("a", "en", "or", "il", "u")]


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + ("\n" if pick.random() < 0.1 else "") for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made up for the test: nulls, blanks, copies, near copies, shared passages and one very long text."""
    long = prose(1, 300)
    shared = "\n".join(prose(s, 12).replace("\n", "") for s in (50, 51, 52, 53))
    return {
        1: long, 2: long, 3: long + " end", 4: None, 5: "", 6: " \n\n ", 7: prose(2, 9000), 8: prose(3, 60) + "\n" + shared, 9: shared + "\n" + prose(4, 70),
        10: "the the the the", 11: "É É*** " * 40, 12: prose(5, 80), 13: "Une. deux trois\tquatre", 14: shared,
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y", 1, "z") for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def encode(name, text, end):
    tokenizer = Tokenizer.from_str(tokenizer_json(name))
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end], "<u4")


def test_packing_places_every_id_once(docs, empty, texts):
    text = tokenizer_json("word_bpe_49k.json")
    rows = packing.pack_documents(docs, text, capacity=256, open_sequences=4).collect()
    expected = []
    for i, t in texts.items():
        ids = encode("word_bpe_49k.json", t, 1)
        expected += [(i, k, a, len(ids[a : a + 256]), zlib.crc32(ids[a : a + 256].tobytes())) for k, a in enumerate(range(0, len(ids), 256))]
    assert sorted(tuple(r)[:5] for r in rows) == sorted(expected)
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 256
    assert packing.pack_documents(empty, text).count() == 0


def test_best_fit_takes_the_tightest_sequence_and_closes_the_fullest():
    packer = packing.BestFit(10, 2)
    assert [packer.place(n) for n in (6, 7, 3, 4)] == [(0, 0), (1, 0), (1, 7), (0, 6)]
    packer = packing.BestFit(10, 2)
    assert [packer.place(n) for n in (6, 7, 8, 3, 4)] == [(0, 0), (1, 0), (2, 0), (0, 6), (3, 0)]


def test_contamination_matches_every_window(spark, docs, empty, texts):
    long = texts[7].split()
    items = {1: " ".join(long[100:130]).upper(), 2: "the the", 3: None, 4: " ".join(texts[12].split()[:9]), 5: "not in any text of this table at all my friend no", 6: " ".join(long[100:130])}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = contamination.benchmark_overlap(docs, benchmark)
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words = {i: word.findall((t or "").lower()) for i, t in texts.items()}
    expected = []
    for i, w in words.items():
        hit, owners = set(), set()
        for item, t in items.items():
            x = word.findall((t or "").lower())
            n = min(10, len(x))
            windows = {tuple(x[k : k + n]) for k in range(len(x) - n + 1)} if n else set()
            for k in range(len(w)):
                if tuple(w[k : k + n]) in windows:
                    hit.update(range(k, k + n))
                    owners.add(item)
        expected.append((i, len(w), len(hit), sorted(owners)))
    assert sorted((r[0], r[1], r[2], sorted(r[3])) for r in found.collect()) == expected
    assert contamination.benchmark_overlap(empty, benchmark).count() == 0
    assert contamination.benchmark_overlap(docs, benchmark.limit(0)).agg({"n_hit": "sum"}).first()[0] == 0


def test_linked_fingerprints_connect_as_all_pairs_do(spark):
    pick = np.random.default_rng(5)
    seeds = pick.integers(0, 2**63, 40, dtype=np.uint64) << np.uint64(1)
    prints = np.unique([s ^ np.uint64(sum(1 << int(b) for b in pick.choice(64, k, replace=False))) for s in seeds for k in pick.integers(0, 5, 12)])
    roots = list(range(len(prints)))

    def root(i):
        while roots[i] != i:
            i = roots[i]
        return i

    for i in range(len(prints)):
        for j in np.flatnonzero(np.bitwise_count(prints[:i] ^ prints[i]) <= 4):
            a, b = root(i), root(int(j))
            roots[max(a, b)] = min(a, b)
    expected = Counter(Counter(root(i) for i in range(len(prints))).values())
    table = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fingerprint long")
    for block in (10_000, 7):  # with and without splitting of frequent values
        found = connected_components(simhash.linked_fingerprints(table, 4, block)).collect()
        sizes = Counter(n + 1 for n in Counter(r.root for r in found).values())
        sizes[1] = len(prints) - sum(size * n for size, n in sizes.items())
        assert +sizes == expected


def test_near_duplicates_of_odd_rows(docs, empty):
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert found[2].component_id == found[3].component_id == 1
    assert {found[i].component_id for i in (4, 5, 6)} == {4} and found[4].fingerprint == 0
    assert found[7].component_id == 7
    assert simhash.near_duplicates(empty).count() == 0


def test_line_dedup_keeps_the_first_of_repeated_passages(docs, empty, texts):
    cut = line_dedup.drop_repeated_lines(docs)
    assert cut.columns == docs.columns
    seen, expected = set(), {}
    for i, t in texts.items():
        lines = (t or "").split("\n")
        full = [(k, " ".join(line.split())) for k, line in enumerate(lines) if line.strip(" \t\n")]
        gone = set()
        for k in range(len(full) - 2):
            window = tuple(x for _, x in full[k : k + 3])
            if window in seen:
                gone.update(range(full[k][0], full[k + 2][0] + 1))
            seen.add(window)
        expected[i] = "\n".join(x for k, x in enumerate(lines) if k not in gone) if gone else t
    assert {r.doc_id: r.text for r in cut.collect()} == expected
    assert expected[14] == "" and expected[1] == texts[1]
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_line_dedup_finds_long_passages_of_one_or_two_lines(spark):
    long, fifty, upper, lower = (prose(s, n).replace("\n", "") for s, n in ((60, 51), (61, 50), (62, 30), (63, 21)))
    cases = [
        (long, long),
        (long, ""),
        (f"bon\n{long}\nsol", "bon\nsol"),
        (f"{upper}\n{lower}", f"{upper}\n{lower}"),
        (f"{upper} \n\n{lower}", ""),
        (f"bon\n{upper}\n{lower}", "bon"),
        (upper, upper),
        (fifty, fifty),
        (fifty, fifty),
    ]
    table = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string").repartition(3)
    assert {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(table).collect()} == {i: left for i, (_, left) in enumerate(cases)}


def test_token_files_read_back_any_id(spark, docs, empty, texts):
    path = new_work_area(spark, "test")
    tokenfile.write_token_files(docs, tokenizer_json("byte_bpe_50k.json"), path, segment_ids=100)
    start, expected = 0, []
    for i, t in texts.items():
        ids = encode("byte_bpe_50k.json", t, 0)
        expected.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, tokenfile.documents_of(tokenfile.read_token_files(spark, path)).collect())) == expected
    ids = np.array([0, 255, 256, 65535, 65536, 2**32 - 1, 7] * 40, np.uint32)
    places = np.array([279, 5, 0, 100, 5])
    assert tokenfile.read_ids(tokenfile.encode_ids(ids), places).tolist() == ids[places].tolist()
    report = {r.context_limit: r for r in lengths.limit_report(lengths.length_histogram(docs, tokenizer_json("byte_bpe_50k.json"))).collect()}
    sizes = [n - 1 for _, _, n, _ in expected]
    for limit, r in report.items():
        assert (r.docs_longer, r.tokens_kept) == (sum(n > limit for n in sizes), sum(min(n, limit) for n in sizes))
    assert lengths.length_histogram(empty, tokenizer_json("byte_bpe_50k.json")).count() == 0


def test_quality_measures_and_verdicts(docs, empty, texts):
    judged = quality_rules.judge(docs)
    assert judged.columns.count("verdict") == 1
    for r in judged.collect():
        words = [w for w in re.split(r"[\x20\x09-\x0d]+", texts[r.doc_id] or "") if w]
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        n = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if n[w] > 1 for j in range(3)}
        assert (r.verdict.n_words, r.verdict.n_repeat_words) == (len(words), len(repeated))
        assert r.verdict.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
    kept = {r.doc_id for r in judged.filter("verdict.kept").collect()}
    assert {1, 7, 8, 12} <= kept and not kept & {4, 5, 6, 10, 11}
    assert quality_rules.judge(empty).count() == 0
    left = quality_rules.drop_poor(docs)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == kept


def test_quality_rules_that_take_long_come_last(spark):
    sample = spark.createDataFrame([(prose(k, 200),) for k in range(200)], "text string")
    many = F.col("text").contains("ba")
    slow = F.length(F.regexp_replace(F.repeat("text", 60), r"(\w+) (\w+)", "$2 $1")) > 0
    assert quality_rules.order_rules(sample, {"slow": slow & many, "never": F.col("text") == "", "quick": many}) == ["quick", "slow", "never"]


def test_quality_rules_keep_scripts_that_write_vowels_as_marks(spark):
    # Both texts are made up for the test.
    hindi = """हमारे गाँव के पास एक छोटी नदी बहती है। सुबह बच्चे वहाँ खेलने जाते हैं और किसान अपने खेतों में पानी देते हैं।
    बारिश के दिनों में नदी का पानी बढ़ जाता है, इसलिए लोग पुल से होकर दूसरी ओर जाते हैं। शाम को बूढ़े लोग पेड़ के नीचे बैठकर
    पुरानी कहानियाँ सुनाते हैं। मेरी दादी कहती हैं कि पहले यहाँ घना जंगल था और रात में शेर की आवाज़ सुनाई देती थी।"""
    signs = " ".join(f"{k}{k + 1}-{k}" for k in range(100, 180))
    table = spark.createDataFrame([(1, hindi), (2, signs)], "doc_id long, text string")
    assert {r.doc_id: (r.verdict.base_failed, r.verdict.kept) for r in quality_rules.judge(table).collect()} == {1: (False, True), 2: (False, False)}


def test_quality_rules_judge_long_runs_by_their_share(spark):
    # The texts are made up for the test; the last two are deliberately damaged.
    ruled = f"{prose(70, 200)}\n{'-' * 40}\n{prose(71, 100)}\nbor {'.' * 30} 7"
    texts = [ruled, f"{prose(72, 100)} {'a' * 300}", f"{prose(73, 9000)} {'é' * 100_000}"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: (r.verdict.base_failed, r.verdict.kept) for r in quality_rules.judge(table).collect()} == {0: (False, True), 1: (False, False), 2: (False, False)}


def test_classifiers_on_held_out_texts(spark, docs, empty):
    rows = [(i, prose(i, 80) + (" vile scum filth" if i % 3 == 0 else "") + (" |#|" * 60 if i % 2 else ""), "aa") for i in range(200)]
    rows += [(i, " ".join(w[::-1] + "ß" for w in prose(i, 60).split()), "bb") for i in range(200, 300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0), int(i % 2 == 0)) for i in range(200)], "doc_id long, toxic int, quality int")
    learned, new = labels.filter("doc_id < 150"), table.filter("doc_id >= 150 and doc_id < 200")
    toxic = toxicity.score_toxicity(new, toxicity.fit_toxicity(table, learned)).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 3 == 0) for r in toxic)
    assert all((r.passages[0].first, r.passages[0].last) == (80, 82) for r in toxic if r.doc_id % 3 == 0)
    quality = quality_model.score_quality(new, quality_model.fit_quality(table, learned)).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 2 == 0) for r in quality)
    model = language.fit_languages(table.filter("doc_id % 5 > 0"))
    assert all(r.lang_pred == ("aa" if r.doc_id < 200 else "bb") for r in language.identify(table.filter("doc_id % 5 = 0"), model).collect())
    assert {r.doc_id for r in language.identify(docs, model).filter("lang_pred = 'und'").collect()} == {4, 5, 6}
    none = labels.limit(0)
    assert {r.score for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(table, none)).collect()} == {0.0}
    assert quality_model.score_quality(empty, quality_model.fit_quality(table, none)).count() == 0


def test_segments_are_all_maximal_ones():
    assert toxicity.segments(np.array([4.0, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5])) == [(0, 1, 4.0), (2, 3, 3.0), (4, 11, 7.0)]
