"""Training corpus pipeline: from raw documents to a mixed, clean training set.

Each stage takes (spark, docs, data_dir) and returns the documents it leaves;
``run`` writes every stage's result as Parquet and hands the written table on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.decontaminate import drop_contaminated
from panelcast.llm.mixing import write_out_mix
from panelcast.llm.pii import find_personal_data
from panelcast.llm.quality import judge_quality
from panelcast.llm.simhash import drop_near_duplicates
from panelcast.llm.storage import free_name, stored
from panelcast.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves; null and empty texts go."""
    verdict = free_name(docs, "quality")
    return judge_quality(docs, into=verdict).where(F.col(verdict)["kept"]).drop(verdict)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain benchmark passages."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and count the characters anew; null texts stay null."""
    found = free_name(docs, "personal")
    masked = find_personal_data(docs, into=found).withColumn("text", F.col(found)["masked"])
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    return write_out_mix(docs)


STAGES = [
    ("quality rules", keep_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", keep_uncontaminated),
    ("personal data", mask_personal_data),
    ("source mix", mix_by_source),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over the documents table and return the training set."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
