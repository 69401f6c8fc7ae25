"""Each stage of the corpus pipeline on small made-up texts with odd rows, then all of them in turn."""

import random

import pytest

import corpus_pipeline as pipeline
from wolens.llm.quality_rules import drop_poor

# Some columns have names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, n_chars long, verdict string, fingerprint string, component_id int, n_hit string, start int"
WORDS = [a + b + c for a in "bcdfglmnprst" for b in ("a", "en", "or", "il", "u") for c in ("", "ta", "mo")]


def prose(seed, lines, words=12):
    pick = random.Random(seed)
    return "\n".join(" ".join(pick.choice(WORDS) for _ in range(words)) for _ in range(lines))


SHARED, ITEM = prose(90, 5), prose(91, 1, 14)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    items = [(1, ITEM), (2, None), (3, "")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    texts = {
        1: prose(1, 30), 2: prose(1, 30), 3: prose(1, 30) + " end", 4: None, 5: "", 6: "ba ba ba", 7: prose(7, 10) + "\n" + SHARED,
        8: SHARED + "\n" + prose(8, 10), 9: prose(9, 10) + " " + ITEM.upper() + " " + prose(10, 10), None: prose(11, 10), 12: prose(12, 900),
    }
    rows = [(i, t, "x", len(t or ""), "v", "f", 3, "h", 0) for i, t in [*texts.items(), (12, texts[12])]]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    return folder


@pytest.fixture(scope="module")
def docs(spark, root):
    return spark.read.parquet(f"{root}/documents.parquet")


def ids(table):
    return sorted((r.doc_id for r in table.collect()), key=lambda i: (i is not None, i))


def test_poor_documents_go(spark, docs, root):
    kept = pipeline.keep_good_quality(spark, docs, root)
    assert kept.columns == docs.columns and ids(kept) == [None, 1, 2, 3, 7, 8, 9, 12, 12]


def test_later_copies_of_a_passage_go(spark, docs, root):
    cut = pipeline.drop_repeated_passages(spark, docs, root)
    assert cut.columns == docs.columns and ids(cut) == ids(docs)
    texts = {r.doc_id: r for r in cut.filter("doc_id in (7, 8)").collect()}
    assert texts[7].text == prose(7, 10) + "\n" + SHARED
    assert texts[8].text.strip() == prose(8, 10) and texts[8].n_chars == len(texts[8].text)


def test_one_of_each_group_of_near_duplicates_stays(spark, docs, root):
    kept = pipeline.keep_one_of_near_duplicates(spark, drop_poor(docs), root)
    assert kept.columns == docs.columns and ids(kept) == [None, 1, 7, 8, 9, 12, 12]


def test_documents_with_benchmark_passages_go(spark, docs, root):
    kept = pipeline.drop_benchmark_passages(spark, docs, root)
    assert kept.columns == docs.columns and ids(kept) == [None, 1, 2, 3, 4, 5, 6, 7, 8, 12, 12]


def test_stages_in_turn(spark, root):
    packed = pipeline.run(spark, root).collect()
    assert {r.doc_id for r in packed if r.length} >= {None, 1, 7, 8, 12} and 9 not in {r.doc_id for r in packed}
    places = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == places.get(r.sequence_id, 0)
        places[r.sequence_id] = r.offset + r.length
    assert max(places.values()) <= 4096


@pytest.mark.parametrize("name, stage", pipeline.STAGES)
def test_a_table_without_rows(spark, docs, root, name, stage):
    assert stage(spark, docs.limit(0), root).count() == 0
