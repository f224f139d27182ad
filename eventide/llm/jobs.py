"""The corpus jobs over a folder of tables: documents, embeddings, pages and labels.

Each is a function (spark, root) -> DataFrame. Classifiers learn from labelled documents outside a
held-out part, which a hash of the id marks, so that their results can be judged on it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.bpe_codec import decode, encode
from eventide.llm.embedding_duplicates import embedding_duplicates
from eventide.llm.encodings import token_lengths
from eventide.llm.languages import languages
from eventide.llm.near_duplicates import near_duplicates
from eventide.llm.packing import pack
from eventide.llm.prefix_trees import as_sequences, prefix_tree
from eventide.llm.quality_classifier import quality_score
from eventide.llm.quality_rules import judge_quality
from eventide.llm.source_mixing import mix_sources
from eventide.llm.token_alignment import token_alignment
from eventide.llm.token_counts import token_count
from eventide.llm.toxicity import toxicity
from eventide.llm.url_filters import judge_urls

TOXIC_FROM = 0.7
GOOD_FROM = 0.3
LONG_FROM = 1024     # tokens that a document may have at most
VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def read_vocabulary(name: str = VOCABULARY) -> str:
    """The text of a vocabulary file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to one of ``parts`` parts by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def embedding_classes(spark: SparkSession, root: str) -> DataFrame:
    """Vectors linked at a cosine of 0.95: number of links, component and the one kept."""
    return embedding_duplicates(_table(spark, root, "embeddings"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score, verdict and toxic words of every document."""
    out = held_out(3, 1)
    labels = _table(spark, root, "labels").where(~out)
    scored = toxicity(_table(spark, root, "documents"), labels)
    return scored.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "spans")


def quality_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality score and verdict of every document."""
    docs, out = _table(spark, root, "documents"), held_out(5, 0)
    score = quality_score(docs, _table(spark, root, "labels").where(~out))
    scored = docs.select("doc_id", score.alias("score"))
    return scored.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, root: str, vocabulary: str = VOCABULARY) -> DataFrame:
    """Every document's place in training sequences of three permitted lengths, in tokens of
    ``vocabulary``, a file in the folder that TOKENIZER_DIR names."""
    docs = _table(spark, root, "documents")
    return pack(docs, token_lengths(docs, read_vocabulary(vocabulary)))


def document_tokens(spark: SparkSession, root: str, vocabulary: str = VOCABULARY) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the limit. ``vocabulary`` is a
    file in the folder that TOKENIZER_DIR names."""
    docs = _table(spark, root, "documents")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counted = docs.select("doc_id", size.alias("n_bytes"), token_count(docs, read_vocabulary(vocabulary)).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > LONG_FROM)


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    judged = judge_quality(_table(spark, root, "documents"))
    return judged.select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "char_distance", "word_distance",
    )


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The order in which to read all documents so that sources keep their target shares."""
    return mix_sources(_table(spark, root, "documents")).select("doc_id", "source", "mix_slot", "mix_place")


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on every page's url. A page's outcome is that of the labelled document whose id
    stands in its url; toxic or poor documents count against the host."""
    pages = _table(spark, root, "pages").select("page_id", "url")
    number = F.regexp_extract("url", r"://[^/?#]*/(?:[^?#]*/)?(\d{1,18})", 1)
    labels = _table(spark, root, "labels").select("doc_id", ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad"))
    outcomes = pages.select("url", number.try_cast("bigint").alias("doc_id")).join(labels, "doc_id").select("url", "bad")
    return judge_urls(pages, outcomes, URL_RULES)


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class of every document, and the one kept of each."""
    return near_duplicates(_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Main language of every document, with the share of each."""
    docs, out = _table(spark, root, "documents"), held_out(4, 2)
    found = languages(docs, docs.where(~out).select("doc_id", "lang"))
    return found.select("doc_id", out.alias("held_out"), "lang_pred", "score", "shares")


def encoded_documents(spark: SparkSession, root: str, vocabulary: str = WORD_VOCABULARY) -> DataFrame:
    """Checksums of every document's token ids, and of the text that they decode to. ``vocabulary``
    is a file in the folder that TOKENIZER_DIR names."""
    text = read_vocabulary(vocabulary)
    docs = _table(spark, root, "documents")
    encoded = docs.select("doc_id", encode(docs, text).alias("ids"))
    decoded = encoded.select("doc_id", "ids", decode(spark, F.col("ids"), text).alias("decoded"))
    return decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def aligned_documents(spark: SparkSession, root: str, vocabulary: str = VOCABULARY, model: str = PIECE_MODEL) -> DataFrame:
    """How the tokens of two vocabularies line up in every document. Both are files in the folder that
    TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], model), "rb") as file:
        pieces = file.read()
    return token_alignment(_table(spark, root, "documents"), read_vocabulary(vocabulary), pieces)


def conversation_tree(spark: SparkSession, root: str) -> DataFrame:
    """The tree of all beginnings that conversations share, with the bytes that sharing them saves."""
    return prefix_tree(as_sequences(_table(spark, root, "conversations")))
