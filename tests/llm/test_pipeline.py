"""The corpus pipeline and the document jobs on small made-up tables with odd rows."""

import pytest

import corpus_pipeline
from tariffline.llm import contamination, language, mixing, secret_scan, simhash, substrings, token_files, toxicity

from .test_operators import prose

# Columns beyond the usual ones bear names that the operators use for their results.
COLUMNS = ("doc_id long, text string, lang string, source string, n_chars long, "
           "score double, fp long, component_id long, tokens double, spans string, found string, items string")
EXTRA = (None,) * 8
ITEM = "which of the seven bridges was closed on the day the paper boats were counted by the quiet birds"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Clean, toxic, copied, leaked, NULL, empty, repeated and long documents."""
    root = str(tmp_path_factory.mktemp("corpus"))
    # The insult is made up for the test.
    texts = {i: prose(i, 60) + (f" grumblix{'abcdefgh'[i % 8]}" if i % 5 == 0 else "") for i in range(400)}
    texts |= {400: texts[1], 401: texts[2] + " indeed", 402: prose(3000, 40) + " " + ITEM + " " + prose(3001, 40),
              403: None, 404: "", 405: prose(3002, 40_000)}
    rows = [(i, t, "en" if i % 3 else None, "web" if i % 2 else None, *EXTRA) for i, t in texts.items()]
    spark.createDataFrame([*rows, rows[7]], COLUMNS).write.parquet(f"{root}/documents.parquet")
    labels = [(i, None, int(i % 5 == 0)) for i in range(400)] + [(403, 1, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    items = [(1, ITEM), (2, None), (None, ITEM), (3, "")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


@pytest.fixture(scope="module")
def empty_folder(spark, folder, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{root}/{name}.parquet")
    return root


def ids(docs):
    return sorted(r["doc_id"] for r in docs.select("doc_id").collect())


def test_each_stage_keeps_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    clean = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert set(range(400)) - set(ids(clean)) == set(range(0, 400, 5)) and clean.columns == docs.columns
    unique = corpus_pipeline.drop_near_duplicates(spark, clean, folder)
    assert set(ids(clean)) - set(ids(unique)) == {400, 404} | ({401} - set(ids(unique)))
    assert len(ids(unique)) == len(set(ids(unique))) and unique.columns == docs.columns
    fit = corpus_pipeline.drop_contaminated(spark, unique, folder)
    assert set(ids(unique)) - set(ids(fit)) == {402} and fit.columns == docs.columns


def test_near_duplicates_keep_texts_without_or_with_a_shared_id(spark):
    texts = [prose(5000 + i, 60) for i in range(4)]
    rows = [(None, texts[0]), (7, texts[1]), (7, texts[2]), (9, texts[3]), (8, texts[3]), (None, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert {tuple(r) for r in found.collect()} == {*rows[:3], rows[4]} and found.count() == 4


def test_pipeline_places_each_kept_document(spark, folder):
    rows = sorted(corpus_pipeline.run(spark, folder).collect(), key=lambda r: r["doc_id"])
    at = 0
    for row in rows:
        assert row["start"] == at
        at += row["n_tokens"]
    assert rows and not {r["doc_id"] for r in rows} & {0, 5, 400, 402}


def test_pipeline_of_nothing(spark, empty_folder):
    assert corpus_pipeline.run(spark, empty_folder).count() == 0


JOBS = [simhash.document_groups, mixing.document_mixture, token_files.document_tokens, language.document_languages,
        secret_scan.document_secrets, substrings.document_repeats, toxicity.document_toxicity]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_document_jobs_answer_for_every_document(spark, folder, empty_folder, job):
    assert set(ids(job(spark, folder))) == set(range(406))
    assert job(spark, empty_folder).count() == 0


def test_leaks_of_odd_and_empty_tables(spark, folder, empty_folder):
    assert [tuple(r) for r in contamination.document_leaks(spark, folder).collect()] == [(402, 1, 0)]
    assert contamination.document_leaks(spark, empty_folder).count() == 0
