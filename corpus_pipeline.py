"""Prepare a corpus for training a language model, stage by stage.

Each stage takes (spark, docs, folder) and returns a table, which is written as
Parquet and read again as the next stage's documents.  All stages but the last
return the columns of ``documents``:

1. drop documents in which no language can be recognised;
2. keep one document of every group of near duplicates;
3. mask personal identifiers in the texts;
4. mix the sources to their target weights, documents repeated as needed;
5. encode the texts as token ids, and check them by decoding.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guidescope.llm.bpe import checked_tokens, load_codec
from guidescope.llm.identifiers import mask_identifiers
from guidescope.llm.language import UNKNOWN, fit_language_model, has_letters, identify_languages
from guidescope.llm.mixing import mix_documents
from guidescope.llm.near_duplicates import drop_near_duplicates
from guidescope.session import workspace

MIX_WEIGHTS, MIX_SHARE = [5, 2, 1], 1.5


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a recognisable language; one without letters has none.

    Where no document is labelled, no language can be learned, and all with letters stay.
    """
    model = fit_language_model(docs)
    if not model.langs:
        return docs.where(has_letters(F.col("text")))
    found = identify_languages(docs.withColumnsRenamed({"lang_pred": "__lang_pred", "score": "__score"}), model)
    kept = found.where(F.col("lang_pred") != UNKNOWN).drop("lang_pred", "score")
    return kept.withColumnsRenamed({"__lang_pred": "lang_pred", "__score": "score"}).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return drop_near_duplicates(docs)


def without_identifiers(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal identifiers masked."""
    return mask_identifiers(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that a weighted mix of all sources takes."""
    return mix_documents(docs, MIX_WEIGHTS, MIX_SHARE)


def tokenized(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, source, token_ids, restored): ``restored`` tells that decoding gives the text back."""
    codec = load_codec(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return checked_tokens(docs.select("doc_id", "source", "text"), codec)


STAGES = [
    ("language", known_language),
    ("near duplicates", without_near_duplicates),
    ("identifiers", without_identifiers),
    ("mix", mixed_sources),
    ("tokens", tokenized),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; every stage's result is kept as Parquet."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    place = workspace(spark, "corpus")
    for k, (name, stage) in enumerate(STAGES, 1):
        path = f"{place}/{k}-{name.replace(' ', '-')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
