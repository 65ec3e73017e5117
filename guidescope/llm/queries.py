"""One function of (spark, input folder) per operator, over the folder's whole tables."""

from __future__ import annotations

import hashlib
import os

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from guidescope.llm import bpe, fingerprints, identifiers, language, mixing, near_duplicates, neighbours, pages, quality, repeated_passages, top_products
from guidescope.llm.labelled_pages import labelled_pages

# Weights that the sources take in turn, and the size of the mix against that of all sources.
MIX_WEIGHTS, MIX_SHARE = [5, 2, 1], 1.5
# Passages of this many bytes are removed where they occur again.
PASSAGE_BYTES = 400
# Documents from this score on count as good.
LEAST_QUALITY = 0.3
# Every n-th vector is a query of the searches, for its k best rows.
QUERY_EVERY, NEIGHBOURS = 20, 20


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """An input table of the folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether a row falls into a fold of a fixed split by its key."""
    return F.pmod(F.crc32(F.col(key).cast("string")), F.lit(folds)) == fold


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = table(spark, folder, "documents")
    model = language.fit_language_model(docs.where(~in_fold("doc_id", 4, 2)))
    found = language.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a weighted mix of all sources takes."""
    queue = mixing.fair_queue(table(spark, folder, "documents"), MIX_WEIGHTS, MIX_SHARE)
    return queue.groupBy("doc_id").agg(
        *[F.first(c).alias(c) for c in ("size", "source_size", "target")], F.sum("taken").alias("taken")
    )


def document_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal identifiers in every document.

    Counts and ``base_sha256`` cover the strict formats, ``spans`` and
    ``n_added`` also what the words before an identifier gave away.
    """
    docs = table(spark, folder, "documents").select("doc_id", "text")
    spans = identifiers.spans_by_document(identifiers.find_identifiers(docs))
    own = F.coalesce("spans", F.array())
    seeds = F.filter(own, lambda s: s["seed"])

    def count(kind: str) -> Column:
        return F.size(F.filter(seeds, lambda s: s["kind"] == kind)).cast("long")

    def listed(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return docs.select("doc_id").join(spans, "doc_id", "left").select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in identifiers.KINDS],
        F.sha2(listed(seeds), 256).alias("base_sha256"),
        listed(own).alias("spans"),
        (F.size(own) - F.size(seeds)).cast("long").alias("n_added"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return near_duplicates.similar_groups(table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    model = pages.fit_content_model(spark.createDataFrame([(page,) for page in labelled_pages()], "html string"))
    text = pages.main_text_column(F.col("html"), model, spark)
    return table(spark, folder, "pages").select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def largest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The vectors with the largest whole-number inner products, for every n-th vector."""
    vectors = table(spark, folder, "embeddings")
    return top_products.top_products(vectors, F.col("vec_id") % QUERY_EVERY == 0, NEIGHBOURS, scale=64)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, by rules learned from four fifths of the labels."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    rules = quality.fit_rules(docs, table(spark, folder, "labels").where(~in_fold("doc_id", 5, 0)), "quality")
    scored = quality.score_quality(docs, rules)
    return scored.select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest vectors by inner product, for every n-th vector."""
    return neighbours.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0, NEIGHBOURS)


def unrepeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that occur again anywhere.

    A character that a cut splits is shown as the replacement character in ``kept_text``;
    the digest covers the bytes themselves.
    """

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, spans):
            data = (text or "").encode()
            removed = repeated_passages.merged(found) if found is not None else []
            kept = b"".join(data[a:b] for a, b in zip([0, *(b for _, b in removed)], [*(a for a, _ in removed), len(data)]))
            rows.append((len(data), len(data) - len(kept), len(removed), hashlib.sha256(kept).hexdigest(), kept.decode(errors="replace")))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])

    docs = repeated_passages.with_repeated_spans(table(spark, folder, "documents"), PASSAGE_BYTES)
    return docs.select("doc_id", cut("text", "spans").alias("d")).select("doc_id", "d.*")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document, and the group of those that differ in few bits."""
    return fingerprints.fingerprint_groups(table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    codec = bpe.load_codec(spark, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for ids in codec.value.encode_all(texts):
            ids = ids.tolist()
            listed = ",".join(map(codec.value.text_of.__getitem__, ids))
            rows.append((len(ids), sha256(listed), sha256(codec.value.decode(ids))))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return table(spark, folder, "documents").select("doc_id", digest("text").alias("d")).select("doc_id", "d.*")


def sha256(text: str) -> str:
    """Lowercase hexadecimal SHA-256 of a text in UTF-8."""
    return hashlib.sha256(text.encode()).hexdigest()
