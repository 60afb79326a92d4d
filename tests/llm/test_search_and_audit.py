"""Lexical search and the audit of sources against their SQL, on the tables and on rows made up for the test."""

import os

import pytest

from oracle import assert_same
from sparkmart.llm.lexical_search import search
from sparkmart.llm.queries import run_lexical_search, run_source_audit
from sparkmart.llm.source_divergence import audit_sources
from sparkmart.plans import reference_sql


@pytest.fixture(scope="module")
def odd_texts(spark, scratch):
    """Copies, ties, words in odd cases, a long text, a language without kept words, and nulls in every column."""
    root = os.path.join(scratch, "odd_texts")
    texts = ["red fox RED", "red fox red", "Red fox", "a b 12 12 é É", "fox", "", None, "...", "red " * 5000, "blue fox", "É é blue", "fox"] * 2 + ["other"]
    rows = [(i, t, ["de", None, "en"][i % 3] if t != "other" else "xx", [None, "a", "b", "", "é"][i % 5], "x", 1) for i, t in enumerate(texts)]
    rows += [(100, "lonely words", "xx", "c", "y", 2), (101, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, term string, n int")
    items = [("q1", "RED fox"), ("q2", "fox fox blue"), ("q3", None), ("q4", "unknown"), ("q5", "é 12"), ("q6", "")]
    docs.repartition(3).write.mode("overwrite").parquet(f"{root}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.mode("overwrite").parquet(f"{root}/benchmark.parquet")
    for table in ("documents", "benchmark"):
        # One file each, under the name that the SQL's tables have.
        spark.read.parquet(f"{root}/{table}.parquet").toPandas().to_parquet(f"{root}/{table}-flat.parquet")
    flat = os.path.join(scratch, "odd_texts_flat")
    os.makedirs(flat, exist_ok=True)
    for table in ("documents", "benchmark"):
        os.replace(f"{root}/{table}-flat.parquet", f"{flat}/{table}.parquet")
    return flat


@pytest.mark.parametrize("run,sql", [(run_lexical_search, "lexical_search"), (run_source_audit, "source_audit")])
def test_equal_to_sql(spark, sf0001, odd_texts, run, sql):
    for root in (sf0001, odd_texts):
        assert assert_same(run(spark, root), root, reference_sql("sparkmart.llm", sql)) > 0


def test_passes_and_shards_change_nothing(spark, odd_texts):
    docs, items = (spark.read.parquet(f"{odd_texts}/{t}.parquet") for t in ("documents", "benchmark"))
    rows = lambda df: sorted(map(tuple, df.collect()))
    assert rows(search(docs, items)) == rows(search(docs.repartition(5), items, words_at_once=2))
    assert rows(audit_sources(docs)) == rows(audit_sources(docs.repartition(5), rows_per_shard=3))


def test_no_documents_or_items(spark, odd_texts):
    docs, items = (spark.read.parquet(f"{odd_texts}/{t}.parquet") for t in ("documents", "benchmark"))
    assert search(docs.limit(0), items).count() == search(docs, items.limit(0)).count() == audit_sources(docs.limit(0)).count() == 0
    assert search(docs.selectExpr("cast(null as bigint) doc_id", "text"), items).count() == 0
