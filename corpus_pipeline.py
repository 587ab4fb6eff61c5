"""A training corpus from raw documents, in five stages.

Each stage takes the documents that its predecessor kept and returns those it
keeps, with their columns; the last also says how often to read each. Stages
are written as Parquet between one another, so a lost executor costs a re-read
of the last stage and not the whole run. A run that fails starts afresh.

Edge cases: a null or empty text, which no language claims, goes in the first
stage; documents that share a ``doc_id`` go together there; nulls in other
columns and further columns of any name pass through; an empty table gives an
empty selection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usage_segments.llm.common import read, saved
from usage_segments.llm.decontamination import remove_contaminated
from usage_segments.llm.language import identify, train
from usage_segments.llm.mixture import mix
from usage_segments.llm.near_duplicates import keep_one_of_each
from usage_segments.llm.surrogates import pseudonymise

#: A text with a smaller share of words in its main language is rejected.
LEAST_SHARE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are mostly in one known language."""
    unclear = saved(identify(docs, train(docs)).where(F.col("score") < LEAST_SHARE).select("doc_id").distinct(), "unclear")
    return docs.join(unclear, "doc_id", "left_anti").select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that hold no question of the benchmark."""
    return remove_contaminated(docs, read(spark, sf_dir, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and secrets by surrogates."""
    return pseudonymise(docs, b"corpus-surrogates").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents, and how often each is read, by target weights."""
    return mix(docs)


STAGES = [
    ("language", known_language),
    ("near-duplicates", without_near_copies),
    ("decontamination", without_benchmarks),
    ("personal data", without_personal_data),
    ("mixture", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents to train on, with ``domain``, ``n_tokens`` and ``epochs``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
