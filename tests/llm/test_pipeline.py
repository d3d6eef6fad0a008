"""The corpus pipeline on texts made up for the test."""

from __future__ import annotations

import os
import random

import numpy as np

import corpus_pipeline
from meterflow.llm import bpe
from meterflow.session import recorded_tables

from .test_corpus import made_up_texts


def test_stages_run_on_odd_rows_and_clean_up(spark, tmp_path):
    draw = random.Random(7)
    texts = made_up_texts(80)
    docs = [(i, t, draw.choice(["en", None]), draw.choice(["a", "b", None]), None) for i, t in enumerate(texts)]
    docs += [docs[0], (len(docs), "write to a.b@example.com " + texts[1], "en", "c", 3)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    made: list[str] = []
    with recorded_tables(made):
        rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    with open(bpe.ranks_path(), "rb") as f:
        encoder = bpe.Encoder(f.read())
    found = [encoder.decode(r.ids).decode() for r in rows]
    assert found and not any("a.b@example.com" in t for t in found)
    assert {r.doc_id for r in rows} <= {d[0] for d in docs} and all(len(np.frombuffer(r.ids, "<u4")) for r in rows)
    # Of what the stages wrote for themselves, only the last one's tables are left.
    kept = [p for p in made if os.path.exists(p.removeprefix("file:")) and p.split("/")[-2] not in dict(corpus_pipeline.STAGES)]
    assert set(kept) <= set(corpus_pipeline._left_over)
