"""Each operator over the whole of its table: functions of (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewchain.llm import fingerprints as fp
from brewchain.llm.language_id import fit_languages, identify_languages
from brewchain.llm.main_text import extract_main_text
from brewchain.llm.near_duplicates import near_duplicates
from brewchain.llm.packing import pack_documents
from brewchain.llm.source_mixing import mix_sources
from brewchain.llm.text_quality import score_quality
from brewchain.llm.token_counts import token_counts
from brewchain.llm.url_filter import filter_urls
from brewchain.llm.vector_search import top_inner_products
from brewchain.llm.warc import archive_pages
from brewchain.session import new_work_dir
from brewchain.sources.work import WorkTables

END_ID = 2
# (host, path, verdict): the pages that are taken or left whatever their URL looks like
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from the four fifths that aren't ``held_out``."""
    docs = _table(spark, folder, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    model = fit_languages(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the highest integer inner product for every twentieth vector."""
    return top_inner_products(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20, scale=64.0)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in mixed order; small sources are read up to twice."""
    return mix_sources(_table(spark, folder, "documents"), max_passes=2.0).select("doc_id", "source", "mix_pass", "mix_rank")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, by shingles of three words."""
    return near_duplicates(_table(spark, folder, "documents"), words=3, threshold=0.85)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens each document has, and which exceed 4096."""
    return token_counts(_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"), limit=4096)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under a model of the documents labelled as good, and whether it passes."""
    trusted = _table(spark, folder, "labels").where("quality = 1")
    return score_quality(_table(spark, folder, "documents"), trusted)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of sequences of 1024 tokens."""
    return pack_documents(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), END_ID, length=1024)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, whose last third is the next document's start.

    ``n_near`` is given for every hundredth document: how many documents have a fingerprint within 5 bits
    of its own, itself included.
    """
    work = WorkTables(spark, "fingerprints")
    size = F.char_length("text")
    cut = F.floor(size / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - cut), F.substring("next_text", F.lit(1), cut))
    texts = fp.with_next_text(_table(spark, folder, "documents")).select("id", "next_id", size.cast("long").alias("n_chars"), "text", edited.alias("edited"))
    versions = texts.select(
        "id",
        "next_id",
        F.explode(F.array(F.struct("text", "n_chars", F.lit(None).cast("string").alias("sha256")), F.struct(F.col("edited").alias("text"), F.lit(None).cast("long").alias("n_chars"), F.sha2("edited", 256).alias("sha256")))).alias("v"),
    ).select("id", "next_id", "v.*")
    found = work.save("fingerprints", fp.simhash(versions, ("id", "next_id", "n_chars", "sha256")))
    own = found.where("sha256 is null").select("id", "next_id", "n_chars", F.col("fingerprint").alias("own"))
    edits = found.where("sha256 is not null").select("id", "sha256", F.col("fingerprint").alias("edit"))
    following = own.select(F.col("id").alias("next_id"), F.col("own").alias("next"))

    shared = own.groupBy(F.col("own").alias("found")).agg(F.count(F.lit(1)).alias("n"))
    asked = own.where("id % 100 = 0").select(F.col("own").alias("fingerprint"))
    near = fp.within_radius(asked, own.select(F.col("own").alias("fingerprint"))).join(shared, "found").groupBy("query").agg(F.sum("n").alias("n"))
    near = own.where("id % 100 = 0").join(near, F.col("own") == F.col("query")).select("id", F.col("n").alias("n_near"))
    return (
        own.join(edits, "id").join(following, "next_id").join(near, "id", "left")
        .select(
            F.col("id").alias("doc_id"),
            "n_chars",
            F.col("sha256").alias("edited_sha256"),
            fp.as_text(F.col("own")).alias("fingerprint"),
            fp.as_text(F.col("edit")).alias("edited_fingerprint"),
            fp.likeness(F.col("own"), F.col("edit")).alias("near_edited"),
            fp.likeness(F.col("own"), F.col("next")).alias("near_next"),
            "n_near",
        )
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, folder, "pages")
    texts = extract_main_text(pages.select(F.struct("page_id", "url").alias("page"), "html"), id_col="page")
    return texts.select("page.page_id", "page.url", "text", F.char_length("text").cast("long").alias("n_chars"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as a record of new WARC archives, as read back from them."""
    return archive_pages(_table(spark, folder, "pages"), new_work_dir(spark, "archives"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page is taken, by its URL."""
    return filter_urls(_table(spark, folder, "pages"), URL_RULES).select("page_id", "host", "path", "rule", "verdict", "risk")
