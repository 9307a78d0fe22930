from collections import Counter

import pytest

import corpus_pipeline


def test_stages_keep_the_columns_and_take_effect(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    out = corpus_pipeline.run(spark, small)
    assert out.columns == [*docs.columns, "token_ids"]
    kept = {r.doc_id for r in out.collect()}
    assert 0.5 * docs.count() < len(kept) < docs.count()


# Made-up documents with missing and repeated ids.
ODD = [
    (None, "A first plain sentence about the weather of this week, as people write it."),
    (None, "Another text on how bread is made at home, with flour, water and some salt."),
    (3, "The third one tells of a long train ride along the coast in early spring."),
    (3, "The third one tells of a long train ride along the coast in early spring."),
    (3, "Same number, but a story of two cats that live in an old house by the sea."),
]


@pytest.fixture()
def odd(spark, workdir):
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{workdir}/labels.parquet")
    rows = [(i, text, "en", "site") for i, text in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), workdir


def stage_output(spark, odd, stage):
    docs, folder = odd
    out = stage(spark, docs, folder)
    assert out.columns[: len(docs.columns)] == docs.columns
    return Counter((r.doc_id, r.text) for r in out.collect())


def test_quality_judges_rows_with_missing_and_repeated_ids(spark, odd):
    assert stage_output(spark, odd, corpus_pipeline.keep_good_documents) == Counter(ODD)


def test_one_row_of_each_near_copy_group_stays(spark, odd):
    assert stage_output(spark, odd, corpus_pipeline.keep_one_of_near_copies) == Counter(set(ODD))


def test_removing_lines_keeps_each_row_once(spark, odd):
    assert stage_output(spark, odd, corpus_pipeline.drop_repeated_lines) == Counter(ODD)


def test_the_mixture_repeats_each_row_by_its_own_epochs(spark, odd):
    assert stage_output(spark, odd, corpus_pipeline.balance_sources) == Counter(ODD)
