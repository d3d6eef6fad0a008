"""Language identification with a string kernel.

Two texts are as alike as the byte n-grams that both contain, summed over several n and
normalised for each (a blended spectrum of presences). A sample of the labelled texts
serves as Nyström landmarks; one ridge regression per language on the kernel values to the
landmarks gives the scores. The kernel is linear in the presences, so the landmarks fold
into one weight matrix and a batch of texts is scored by a matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.llm.common import documents, mix64, ship_library

ORDERS = (1, 2, 3, 4)
CELLS = 4096  # hashed n-grams of each order


def presences(texts: list[str]) -> np.ndarray:
    """One row per text: for every order, which hashed n-grams occur, scaled to length 1.

    Letters are lower-cased; digits, punctuation and runs of white space count as one gap.
    """
    rows = np.zeros((len(texts), len(ORDERS), CELLS), np.float32)
    for row, text in zip(rows, texts):
        plain = " " + " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split()) + " "
        codes = np.frombuffer(plain.encode(errors="replace"), np.uint8).astype(np.uint64)
        gram = np.zeros(len(codes), np.uint64)
        for k, cells in enumerate(row):
            gram = (gram[:len(codes) - k] << np.uint64(8)) | codes[k:]
            cells[mix64(gram + np.uint64(k)) % np.uint64(CELLS)] = 1
    norms = np.sqrt(rows.sum(axis=2, keepdims=True))
    return (rows / np.maximum(norms, 1)).reshape(len(texts), len(ORDERS) * CELLS)


def fit_kernel(texts: list[str], langs: list[str], landmarks: int = 400,
               ridge: float = 1e-2) -> tuple[list[str], np.ndarray]:
    """The languages in order and a weight for every n-gram and language.

    The first texts serve as landmarks. Every language weighs the same, however few its texts.
    """
    names = sorted(set(langs))
    seen = presences(texts)
    chosen = seen[:max(landmarks, len(names))]
    kernel, inner = seen @ chosen.T, chosen @ chosen.T
    goal = np.array([[lang == name for name in names] for lang in langs], np.float32).reshape(len(texts), len(names))
    weighted = kernel.T * (goal @ (len(texts) / len(names) / goal.sum(axis=0)) if names else 1)
    alpha = np.linalg.solve(weighted @ kernel + ridge * len(texts) * (inner + np.eye(len(inner)) * 1e-3), weighted @ goal)
    return names, (chosen.T @ alpha).astype(np.float32)


def training_sample(docs: DataFrame, usable: Column, rows: int = 2000, most_chars: int = 20_000) -> tuple[list, list]:
    """Texts and languages of at most ``rows`` labelled documents of at most ``most_chars`` characters.

    Copies count once. Languages take turns, each in the order of a hash of its texts, so a
    rare one is there with all it has and the first texts are of all languages.
    """
    labelled = (docs.filter(usable & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
                .filter(F.length("text") <= most_chars).select("text", "lang", F.xxhash64("text").alias("hash")))
    sizes = dict(labelled.groupBy("lang").agg(F.approx_count_distinct("hash")).collect())
    if not sizes:
        return [], []
    turns = next((q for q in range(1, rows) if sum(min(n, q) for n in sizes.values()) >= rows), rows)
    # Hashes are spread evenly: below this bound lie about twice the texts that a language needs.
    bounds = docs.sparkSession.createDataFrame(
        [(lang, int(min(1, (2 * turns + 40) / max(n, 1)) * (2**64 - 2**12)) - 2**63) for lang, n in sizes.items()],
        "lang string, bound long")
    turn = F.row_number().over(Window.partitionBy("lang").orderBy("hash", "text"))
    chosen = (labelled.join(F.broadcast(bounds), "lang").filter(F.col("hash") <= F.col("bound"))
              .select("text", "lang", "hash").distinct().withColumn("turn", turn)
              .orderBy("turn", "lang").limit(rows).collect())
    return [r.text for r in chosen], [r.lang for r in chosen]


def identify(docs: DataFrame, names: list[str], weights: np.ndarray, keep: list[str], batch: int = 64) -> DataFrame:
    """``keep`` columns with ``lang_pred`` and ``score``, the winner's share of all scores.

    A text that is null or has no letters is ``und`` with score 0; so is every text if there
    was nothing to learn from.
    """
    spark = docs.sparkSession
    ship_library(spark)
    model = spark.sparkContext.broadcast((np.array([*names, "und"], object), weights))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        labels, matrix = model.value
        for frame in frames:
            best, share = np.full(len(frame), len(labels) - 1), np.zeros(len(frame))
            texts = frame["text"].fillna("")
            known = np.flatnonzero([len(labels) > 1 and any(map(str.isalpha, t)) for t in texts])
            for at in range(0, len(known), batch):
                some = known[at:at + batch]
                scores = np.exp(5 * (presences([texts.iat[i] for i in some]) @ matrix).astype(float))
                best[some], share[some] = scores.argmax(axis=1), scores.max(axis=1) / scores.sum(axis=1)
            yield frame[keep].assign(lang_pred=labels[best], score=share)

    kept = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in keep)
    return docs.select(*keep, "text").mapInPandas(run, f"{kept}, lang_pred string, score double")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    docs = documents(spark, data_dir).select("doc_id", "text", "lang", held_out.alias("held_out"))
    names, weights = fit_kernel(*training_sample(docs, ~F.col("held_out")))
    return identify(docs, names, weights, ["doc_id", "held_out"])
