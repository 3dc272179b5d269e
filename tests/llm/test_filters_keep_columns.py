"""Filters return rows with all their columns, whatever these are called."""

import pytest

from stormcell.llm import decontaminate, exact_dedup, near_duplicates, toxicity

EXTRA = ["_hash", "_digest", "_word", "_bits", "_stays", "_row", "hash", "digest", "doc", "copied", "gone_id", "row", "severity", "toxic"]
LONG = " ".join(f"word{i}" for i in range(40))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [LONG, LONG, LONG + " more", "something else entirely", None, "", "a line that stays"]
    return spark.createDataFrame([(i, *(f"{c}{i}" for c in EXTRA), t) for i, t in enumerate(texts)], ["doc_id", *EXTRA, "text"])


def stays(docs, left, ids):
    assert left.columns == docs.columns
    rows = {r.doc_id: tuple(r) for r in docs.collect()}
    got = {r.doc_id: tuple(r) for r in left.collect()}
    assert got == {i: rows[i] for i in got} and set(got) in ids


def test_exact_duplicates(docs):
    stays(docs, exact_dedup.drop_exact_duplicates(docs), [{1, 2, 3, 5, 6}])


def test_near_duplicates(docs):
    stays(docs, near_duplicates.drop_near_duplicates(docs), [{0, 1, 3, 4, 5, 6}, {0, 3, 4, 5, 6}, {1, 3, 4, 5, 6}, {2, 3, 4, 5, 6}])


def test_benchmark_leaks(spark, docs):
    items = spark.createDataFrame([(1, "something else entirely and more"), (2, " ".join(LONG.split()[5:25]))], "item_id long, text string")
    stays(docs, decontaminate.drop_leaked(docs, items), [{3, 4, 5, 6}])


def test_toxic_documents(spark, docs):
    # Labelled texts are made up: "vile" is the only toxic word.
    taught = spark.createDataFrame([(i, f"vile {i}" if i % 4 == 0 else f"kind {i}") for i in range(100, 500)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(100, 500)], "doc_id long, toxic int")
    model = toxicity.fit_severity(taught, labels)
    stays(docs, toxicity.drop_toxic(docs, model), [{0, 1, 2, 3, 4, 5, 6}])
