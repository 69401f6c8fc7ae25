"""The source audit against a plain count over the same small, made-up documents."""

import re
from collections import Counter, defaultdict

from wolens.llm.source_audit import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
ROWS = [
    ("en", "a", "The cat saw the dog; the dog-cat (Cat) ran."),
    ("en", "a", "the end cat,cat don't"),
    ("en", "b", "Dog dog DOG, \tcat!\nÉcole école end end"),
    ("en", "b", "dog's cat École ran to the end"),
    ("en", "c", "123 ... --"),
    ("en", "c", None),
    ("en", None, "ran ran ran école cat"),
    (None, "a", "solo words here"),
    (None, "b", ""),
    ("de", "a", "katze hund katze"),
    ("de", "a", "katze hund katze"),
    ("de", "b", "hund. katze? hund"),
    # One term over several chunks of two documents, and one in three documents by different chunks.
    ("fr", "a", "x-rare rare-x rare"),
    ("fr", "a", "rare-y thrice"),
    ("fr", "b", "a-thrice"),
    ("fr", "b", "thrice-b " * 3),
    ("fr", "a", "autre"),
    ("fr", "a", "Autre."),
    ("fr", "a", "(autre)"),
]


def expected(rows, min_docs=3, top=200):
    cells = [tuple(x or "" for x in r) for r in rows]
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    docs_of, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in cells:
        terms = TERM.findall(text.translate(lower))
        groups[lang].add(source)
        docs_of[lang].update(set(terms))
        counts[lang, source].update(terms)
        counts[lang].update(terms)
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in docs_of[lang].items() if n >= min_docs]

        def shares(c):
            total = sum(c[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (c[t] + 1) // total for t in kept}

        whole = shares(counts[lang])
        p = {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o.encode(), o) for o in sources if o != s]
            terms = [(-((p[s][t] - whole[t]) ** 2 // whole[t]), t.encode(), t) for t in kept if counts[lang, s][t] and p[s][t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out.update((lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(found, 1))
    return out


def test_counts_and_ranks_agree_with_a_plain_count(spark):
    docs = spark.createDataFrame(ROWS, "lang string, source string, text string").selectExpr("*", "1 as term", "2 as grp").repartition(3)
    found = source_divergence(docs)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == expected(ROWS)
    assert ("fr", "b", "term", "thrice") in {r[:4] for r in rows}


def test_empty_table_has_no_rows(spark):
    assert source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
