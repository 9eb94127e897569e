"""The whole pipeline over small made-up documents."""

import random
from collections import defaultdict

import corpus_pipeline
import pytest

from ridewise.llm import jobs
from tests.llm.conftest import made_up_text


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Documents with exact and near copies, nulls, texts without letters, and columns that stages use themselves."""
    rng = random.Random(8)
    rows = [(i, made_up_text(rng, "en de fr".split()[i % 3], 80), "en de fr".split()[i % 3], "big" if i % 4 else f"s{i % 3}") for i in range(90)]
    rows += [(200 + i, rows[4][1], "de", "big") for i in range(5)]
    rows += [(300, rows[7][1] + " und", None, None), (301, None, "en", "big"), (302, "", "en", None), (303, "12 -- 34", "en", "big")]
    folder = tmp_path_factory.mktemp("tables")
    docs = spark.createDataFrame([(*r, 0.5, 3) for r in rows], "doc_id long, text string, lang string, source string, weight double, copies int")
    docs.write.parquet(f"{folder}/some/documents.parquet")
    docs.limit(0).write.parquet(f"{folder}/none/documents.parquet")
    return folder


def test_stages_keep_columns_and_drop_copies(spark, tables):
    docs = jobs.documents(spark, f"{tables}/some")
    columns, kept = docs.columns, [{r["doc_id"] for r in docs.collect()}]
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, f"{tables}/some").checkpoint()
        assert docs.columns == columns
        kept.append({r["doc_id"] for r in docs.collect()})
    everything, identified, different, apart, mixed = kept
    assert everything - identified == {301, 302, 303}
    assert identified - different == {4, 200, 201, 202, 203}
    assert different - apart <= {7, 300}
    assert mixed <= apart and len(mixed) > 60


def test_packed_copies_are_told_apart(spark, tables):
    rows = corpus_pipeline.run(spark, f"{tables}/some").collect()
    assert len({(r["doc_id"], r["piece"], r["copy"]) for r in rows}) == len(rows)
    ends = defaultdict(int)
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 4096


def test_no_documents(spark, tables):
    assert corpus_pipeline.run(spark, f"{tables}/none").count() == 0
