"""The corpus pipeline: every stage's decisions show in the result."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest
from conftest import data_dir
from pyarrow.fs import FileSelector

from hitpath.llm import queries
from hitpath.llm.common import file_system, shared_folder


def test_stages_keep_clean_documents_and_drop_the_rest(spark, tmp_path):
    draw = random.Random(12)
    # made-up sentences of invented words
    line = lambda: " ".join("".join(draw.choice("aeioubdgklmnrst") for _ in range(draw.randrange(2, 9))) for _ in range(14)) + "."
    text = lambda: "\n".join(line() for _ in range(8))
    docs = {i: text() for i in range(200)}
    junk = {i: " ### ".join(text().upper().split()) for i in range(1000, 1060)}
    words = docs[3].replace("\n", " ").split()
    copies = {2000: docs[5], 2001: " ".join([*words[:-1], "changed"]), 2002: text() + "\n" + docs[7].split("\n")[2]}
    item = text()
    leaks = {3000: text() + " " + " ".join(item.split()[5:40]) + " " + line()}
    rows = [(k, t, "en", "made up", len(t)) for k, t in (docs | junk | copies | leaks).items()] + [(4000, None, None, None, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(k, int(k < 1000)) for k in [*docs, *junk]]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(docs) <= set(got) and 2002 in got
    assert not set(got) & {*junk, 2000, 2001, 3000}
    assert all(r.lossless and r.n_tokens == len(r.ids) for r in got.values())
    assert all(len(r.starts) == len(r.ends) == r.n_tokens for r in got.values())
    assert all(r.ends[-1] == len(docs[k].encode()) for k, r in got.items() if k in docs)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_stages_return_the_columns_of_documents(spark, name):
    docs = queries.table(spark, data_dir(name), "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, data_dir(name))
        assert found.dtypes == docs.dtypes
        assert 0 < found.count() <= docs.count()


def test_only_the_result_stays_in_the_shared_folder(spark):
    system, path = file_system(shared_folder(spark, "none").rpartition("/")[0])
    tables = lambda: {f.base_name for f in system.get_file_info(FileSelector(path, allow_not_found=True))}
    before = tables()
    found = corpus_pipeline.run(spark, data_dir("sf0.001"))
    (left,) = tables() - before
    assert left.startswith("piece-encoding-") and found.count() > 0
