"""The stages that prepare a corpus, one by one, on made-up documents with columns named like those the stages use."""

import os
import random

import numpy as np
import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, n_chars long, quality string, _removed int, row string, found string"


@pytest.fixture(scope="module")
def words():
    rng = random.Random(9)
    common = "the of and to in a is that for it as was with be by on are or this from".split()
    return lambda n: " ".join(rng.choice(common) if rng.random() < 0.5 else f"w{rng.randrange(5000)}" for _ in range(n))


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", -1, "good", 7, "r", "f") for i, t in enumerate(texts)], SCHEMA)


def checked(stage, spark, docs, folder=""):
    """Texts by id of what ``stage`` keeps; the other columns stay as they were."""
    out = stage(spark, docs, folder)
    assert out.columns == docs.columns
    rows = out.collect()
    assert all((r.quality, r["_removed"], r.row, r.found) == ("good", 7, "r", "f") for r in rows)
    assert stage(spark, docs.where("false"), folder).count() == 0
    return {r.doc_id: r.text for r in rows}


def test_low_quality_goes(spark, words):
    good = [words(200) for _ in range(20)]
    bad = [None, "", "too short", "one two three four five six seven eight\n" * 9]
    assert checked(corpus_pipeline.drop_low_quality, spark, documents(spark, [*good, *bad])) == dict(enumerate(good))


def test_repeated_lines_go(spark, words):
    shared = "\n".join(words(20) for _ in range(3))
    texts = [f"{words(9)}\n{shared}", f"{words(9)}\n{shared}", shared, None, "", "alone"]
    got = checked(corpus_pipeline.drop_repeated_lines, spark, documents(spark, texts))
    assert got == {0: texts[0], 1: texts[1].split("\n")[0] + "\n", 3: None, 4: "", 5: "alone"}


def test_one_of_near_duplicates_stays(spark, words):
    base = words(200)
    texts = [base, f"{base} end", words(200), None, ""]
    got = checked(corpus_pipeline.drop_near_duplicates, spark, documents(spark, texts))
    assert got == {i: texts[i] for i in (0, 2, 3, 4)}


def test_benchmark_passages_go(spark, words, tmp_path):
    item = " ".join(f"item{i}" for i in range(30))
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    before, after = words(150), words(150)
    got = checked(corpus_pipeline.drop_benchmark_passages, spark, documents(spark, [f"{before} {item} {after}", before, item, None]), str(tmp_path))
    assert item not in got[0] and before in got[0] and after in got[0]
    assert got[1] == before and 2 not in got and got[3] is None


def test_tokens_stand_for_the_texts(spark, words):
    texts = [words(50), "é 中文 🎉", None, ""]
    rows = corpus_pipeline.tokenize(spark, documents(spark, texts), "").collect()
    assert {r.doc_id: r.text for r in rows} == {i: t or "" for i, t in enumerate(texts)}
    assert all(r.n_tokens == len(np.frombuffer(r.token_ids, "<u4")) for r in rows)


def test_stages_in_a_row(spark, small_dir):
    out = corpus_pipeline.run(spark, small_dir)
    documents = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    assert 0 < out.count() < documents.count()
    assert out.join(documents, "doc_id", "left_anti").count() == 0
