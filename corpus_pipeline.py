"""Prepares a training corpus: documents in, packed sequences out.

``STAGES`` run in order; each reads what the one before has written. A stage that filters states which ids
it rejects, so documents without a decision stay.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewchain.llm.id_joins import copied_if_small
from brewchain.llm.language_id import UNDETERMINED, fit_languages, identify_languages
from brewchain.llm.near_duplicates import near_duplicates
from brewchain.llm.packing import pack_documents
from brewchain.llm.source_mixing import mix_sources
from brewchain.llm.text_quality import score_quality
from brewchain.sources.work import WorkTables

LEAST_LANGUAGE_SCORE = 0.3
MOST_PASSES = 2.0
SEQUENCE_TOKENS = 1024
END_ID = 2


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rejected ids, which are written first; while they are few, the texts stay in place."""
    ids = WorkTables(docs.sparkSession, "rejected").save("ids", rejected.select(F.col("doc_id").alias("_rejected")).distinct())
    return docs.join(copied_if_small(ids), F.col("doc_id") == F.col("_rejected"), "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters and those that are hardly like any language of the corpus."""
    found = identify_languages(docs, fit_languages(docs))
    return _without(docs, found.where((F.col("lang_pred") == UNDETERMINED) | (F.col("score") < LEAST_LANGUAGE_SCORE)))


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that a language model of the documents labelled as good finds too unlikely."""
    trusted = spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality = 1")
    return _without(docs, score_quality(docs, trusted).where("not accepted"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return _without(docs, near_duplicates(docs, words=5, threshold=0.8).where("not kept"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Evens out the sources: all documents stay, in mixed order, and those of small sources come up to twice."""
    return mix_sources(docs, max_passes=MOST_PASSES).sort("mix_rank").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents' tokens into sequences of ``SEQUENCE_TOKENS``."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), END_ID, SEQUENCE_TOKENS)


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_text),
    ("near duplicates", keep_one_of_each_group),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each written and read again; returns the last one's rows."""
    work = WorkTables(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (name, stage) in enumerate(STAGES):
        docs = work.save(f"{k}-{name.replace(' ', '-')}", stage(spark, docs, sf_dir))
        if k > 0:
            work.drop(f"{k - 1}-{STAGES[k - 1][0].replace(' ', '-')}")
    return docs
