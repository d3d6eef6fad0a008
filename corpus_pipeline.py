"""A training corpus from raw documents, stage by stage.

Every stage takes the documents that the one before kept, as a table, and all but the
last return documents again.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from meterflow.llm import bpe, mixing, parity_join, pii, quality_rules
from meterflow.llm.common import documents
from meterflow.session import materialize, recorded_tables, remove_recorded

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_left_over: list[str] = []


def stage(function: Stage) -> Stage:
    """A stage that first removes what the one before wrote for itself.

    The result of a stage must be written before the next one starts, as ``run`` does.
    """
    @wraps(function)
    def start(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        remove_recorded(spark, _left_over)
        with recorded_tables(_left_over):
            return function(spark, docs, sf_dir)

    return start


@stage
def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the learned quality rules accept."""
    return quality_rules.keep_good(docs, quality_rules.read_labels(spark, sf_dir))


@stage
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return parity_join.keep_one_per_group(docs)


@stage
def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, personal data replaced by its kind."""
    return pii.redact(docs)


@stage
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The sources at their target weights; a document may occur up to three times."""
    return mixing.mixed_documents(docs)


@stage
def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document in the mix, as little-endian unsigned 32-bit integers."""
    return bpe.Codec(spark).encode(docs.select("doc_id", "source", "text"))


STAGES = [
    ("quality_rules", drop_poor_texts),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each one's result is written and read again."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
