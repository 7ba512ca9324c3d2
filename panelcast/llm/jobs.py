"""Ready-made jobs ``job(spark, data_dir) -> DataFrame`` over documents and pages."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.context_mixing import score_texts
from panelcast.llm.conversation_repair import COUNTS, conversation_digests, repair_conversations
from panelcast.llm.decontaminate import benchmark_overlaps
from panelcast.llm.html_text import extract_main_text
from panelcast.llm.mixing import mix_sources
from panelcast.llm.pii import KINDS, find_personal_data
from panelcast.llm.quality import judge_quality
from panelcast.llm.simhash import near_duplicates
from panelcast.llm.substring_dedup import remove_repeated_passages
from panelcast.llm.token_files import read_token_files, write_token_files
from panelcast.llm.toxicity import score_toxicity
from panelcast.llm.warc import read_archives, write_archives
from panelcast.llm.word_runs import find_word_runs
from panelcast.session import scratch_path
from panelcast.sources.tables import read_table

TOXIC_SCORE = 0.3
TOKENIZER = "word_bpe_49k.json"


def held_out(id_col: str, parts: int) -> Column:
    """A fixed pseudo-random part of the ids, kept out of learning."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % parts == 2, F.lit(False))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest document it links to."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with target weights per source takes."""
    return mix_sources(read_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "rate", "copies")


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels outside the held-out part."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    scored = score_toxicity(docs, labels, ~held_out("doc_id", 4))
    return scored.select("doc_id", held_out("doc_id", 4).alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"), "evidence")


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that repeat an earlier passage, and a digest of what is kept."""
    cut = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["begin"])
    return cut.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept_text", 256).alias("kept_sha256"))


def language_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under word counts and under the context-mixing model."""
    scored = score_texts(read_table(spark, data_dir, "documents"), ~held_out("doc_id", 7))
    return scored.select(
        "doc_id", held_out("doc_id", 7).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"
    )


def web_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, read the archives back and list their records."""
    pages, path = read_table(spark, data_dir, "pages"), scratch_path(spark, "archives")
    write_archives(pages, path)
    kind = pages.schema["page_id"].dataType
    return read_archives(spark, path).select(
        F.col("record_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to"), "intact"
    )


def benchmark_overlaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark passages, with the place and size of each overlap."""
    return benchmark_overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition counts of every document and whether it is fit to keep."""
    judged = judge_quality(read_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "quality.*")
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ngram_share", "line_share"
    )


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts per kind, and the places of all spans."""
    found = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "personal")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("personal.base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, KINDS), F.sha2(listed("personal.base"), 256).alias("base_sha256"),
        listed(F.concat("personal.base", "personal.more")).alias("spans"),
    )


def page_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars")
    )


def token_files_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token ids, read the files back and list each document's place, size and checksum.

    The tokenizer lies in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names.
    """
    docs, path = read_table(spark, data_dir, "documents"), scratch_path(spark, "tokens")
    write_token_files(docs, path, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER), by_words=True)
    found = read_token_files(spark, path, id_type=docs.schema["doc_id"].dataType.simpleString())
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def word_run_report(docs: DataFrame) -> DataFrame:
    """Number of periodic runs per document, the one that repeats most often, and digests of all runs and of the collapsed text."""
    found = find_word_runs(docs)
    rank = F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("a"), (-r["period"]).alias("b"), r.alias("run")))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = F.array_max(rank)["run"]
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best["start"].alias("start"), best["length"].alias("length"), best["period"].alias("period"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"), "n_words",
    ).withColumn("exponent_milli", F.expr("1000 * length DIV period"))


def conversation_repair_report(turns: DataFrame) -> DataFrame:
    """Faults, cost and edits of every conversation, and a digest of the repaired one."""
    plans, repaired = repair_conversations(turns)
    digests = conversation_digests(repaired).withColumnRenamed("conv_id", "digest_id")
    return plans.join(digests, F.col("conv_id").eqNullSafe(F.col("digest_id")), "left").select(
        "conv_id", *COUNTS, "audit", F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    )
