"""The stages of the corpus pipeline on documents made up for these tests."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

ENGLISH = "the and with this from have they would there which river stone window garden market winter letter".split()
GERMAN = "der und mit dieser von haben sie würde dort welche fluss stein fenster garten markt winter brief".split()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    pick = random.Random(12)
    rows = []
    for i in range(400):
        words = pick.choices(GERMAN if i % 4 == 1 else ENGLISH, k=60)
        if i % 5 == 0:
            words[7:7] = ["grumblix", "you", "grumblo"]  # insults made up for the test
        rows.append((i, " ".join(words), "de" if i % 4 == 1 else "en", f"s{i % 3}", "x"))
    rows += [(1000 + i, rows[3][1] + " end" * (i % 2), "en", "s1", None) for i in range(6)]  # near copies
    rows += [(2000, None, None, None, None), (2001, "", "en", "s0", ""), (2002, "12 !", "en", None, "y"), (2003, rows[2][1], None, None, None)]
    where = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, Language string").write.parquet(f"{where}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)], "doc_id long, toxic int").write.parquet(f"{where}/labels.parquet")
    return where


def test_each_stage_does_its_part(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    whole = set(map(tuple, docs.collect()))
    mild = corpus_pipeline.drop_toxic(spark, docs, folder)
    ids = {r["doc_id"] for r in mild.collect()}
    assert ids >= {i for i in range(400) if i % 5} | {2000, 2001, 2002, 2003} and not ids & {i for i in range(400) if i % 5 == 0}

    clear = corpus_pipeline.keep_clear_languages(spark, mild, folder)
    assert {r["doc_id"] for r in clear.collect()} == ids - {2000, 2001, 2002}

    single = corpus_pipeline.keep_one_of_near_duplicates(spark, clear, folder)
    assert {r["doc_id"] for r in single.collect()} == {i for i in range(400) if i % 5}

    mixed = corpus_pipeline.mix_sources(spark, single, folder)
    assert max(Counter(r["doc_id"] for r in mixed.collect()).values()) == 2
    for frame in (mild, clear, single, mixed):
        assert frame.columns == docs.columns
        assert set(map(tuple, frame.collect())) <= whole  # rows come out as they went in


@pytest.mark.parametrize("lang", ["en", None])
def test_documents_with_letters_stay_without_a_second_language(spark, lang):
    rows = [(i, " ".join(ENGLISH), lang, "s0") for i in range(5)] + [(5, "12 !", lang, "s0"), (6, None, None, None), (7, "window", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert {r["doc_id"] for r in corpus_pipeline.keep_clear_languages(spark, docs, "").collect()} == {0, 1, 2, 3, 4, 7}


def test_a_run_ends_in_token_ids(spark, folder):
    found = corpus_pipeline.run(spark, folder)
    assert found.where(F.size("ids") > 0).count() == found.count() > 0


def test_no_documents(spark, folder, tmp_path):
    spark.read.parquet(f"{folder}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    os.symlink(f"{folder}/labels.parquet", f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
