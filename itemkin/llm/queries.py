"""The operators applied to a folder of Parquet tables: ``documents``, ``labels``, ``pages`` and ``embeddings``.

Each function takes the session and the folder and judges every row of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from itemkin.llm import fingerprints, page_text, url_rules
from itemkin.llm.chat_format import chat_text, format_chats, learnt_texts, read_chat
from itemkin.llm.compression_quality import fit_quality_model, quality_score
from itemkin.llm.line_dedup import without_shared_lines
from itemkin.llm.mixing import mix_sources
from itemkin.llm.packing import pack_documents
from itemkin.llm.passages import without_repeated_passages
from itemkin.llm.quality_rules import apply_quality_rules
from itemkin.llm.simhash import near_duplicate_groups
from itemkin.llm.whitening import on_grid, whiten

TOKENIZER = "word_bpe_49k.json"
#: Hosts and paths whose rules come before the spam words; a rule also holds for subdomains.
SITE_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
              ("net", "/es/", "block"), ("net", "/fr/", "block")]
GOOD = 0.7


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """Whether a document's labels are kept for testing: one in four, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for each document."""
    return apply_quality_rules(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return near_duplicate_groups(_table(spark, tables_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding site rule and verdict of each page's address."""
    rules = [(f"||{host}{path}", verdict, 0) for host, path, verdict in SITE_RULES] + url_rules.spam_rules(rank=1)
    judged = url_rules.judge_urls(
        _table(spark, tables_dir, "pages").select("page_id", "url"), url_rules.rule_table(spark, rules))
    site_rule = F.when(F.col("judged.pattern").startswith("||"), F.expr("substring(judged.pattern, 3)"))
    return judged.select("page_id", "judged.host", "judged.path", site_rule.alias("rule"), "judged.verdict",
                         F.col("judged.pattern").alias("pattern"))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of each page."""
    return _table(spark, tables_dir, "pages").select(
        "page_id", "url", page_text.main_text(spark, "html").alias("text")).withColumn(
        "n_chars", F.length("text").cast("bigint"))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Place of each document's tokens in training sequences of 4096 tokens.

    ``tokenizers`` is the folder of the tokenizer's file, by default ``TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER)
    return pack_documents(_table(spark, tables_dir, "documents"), path).select(
        "doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "sequence_id", "offset")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    return mix_sources(_table(spark, tables_dir, "documents").select("doc_id", "text", "source")).select(
        "doc_id", "__mix.size", "__mix.source_size", "__mix.target",
        (F.col("__mix.size") * F.col("__mix.copies")).alias("taken"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that each document loses because an earlier one has the passage."""
    return without_repeated_passages(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def compression_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of each document, learnt from the labels that are not held out."""
    docs = _table(spark, tables_dir, "documents")
    labels = _table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       quality_score(fit_quality_model(docs, labels), "text").alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD).cast("int"))


def line_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's text without the lines that an earlier document has."""
    return without_shared_lines(_table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "__lines.n_lines", "__lines.n_removed", "text")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of each document and of an edited copy, and how alike they and the next document are.

    The edit replaces the text's second half by the beginning of the next document.
    """
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id", text.alias("text"), fingerprints.fingerprint(text).alias("fingerprint"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next.text", F.lit(1), half))
    rows = fingerprints.with_next(docs).select(
        "doc_id", F.length("text").cast("bigint").alias("n_chars"), "fingerprint",
        F.col("next.fingerprint").alias("next_fingerprint"), edited.alias("edited"))
    rows = rows.select("*", fingerprints.fingerprint(F.col("edited")).alias("edited_fingerprint"))
    own, other = F.col("fingerprint"), F.col("edited_fingerprint")
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), own, other,
        fingerprints.likeness(own, other).alias("near_edited"),
        fingerprints.likeness(own, F.col("next_fingerprint")).alias("near_next"),
        F.size(fingerprints.changed_paragraphs(own, other)).alias("n_changed_paragraphs"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first eight whitened components of each embedding, one row each."""
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", on_grid(F.col("embedding")).alias("grid"))
    white, model, error = whiten(vectors, "grid", count=8)
    explained = [float(e / model.total_variance) for e in model.eigenvalues] if model else []
    return white.select("vec_id", "__white.deviation", F.posexplode("__white.values").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n if model else 0).cast("bigint").alias("n"),
        "deviation", "whitened", F.get(F.lit(explained).cast("array<double>"), F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"))


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Formats conversations, reads the turns back and sums up what a model would see and learn.

    ``turns`` has ``conv_id, turn, role, text``.
    """
    chats = format_chats(turns).select("*", chat_text(F.col("segments")).alias("formatted"),
                                       F.array_join(learnt_texts(F.col("segments")), "").alias("learnt"))
    said = F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chats.withColumn("read", read_chat(F.col("formatted"))).select(
        "conv_id", F.size("read").cast("bigint").alias("n_turns"), F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("bigint").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"), "misplaced", "complete")
