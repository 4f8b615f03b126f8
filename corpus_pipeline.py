"""Prepares a corpus for training: keeps good documents, one of each group of
near duplicates and none that leaks a benchmark, takes personal data out of
their texts, and packs them into training sequences.

Each stage takes the session, the documents that the stage before it kept, and the
folder with the other tables. All stages but the last return rows like their input;
the last returns where each document lies in which sequence. Rows without a
``doc_id`` can't be named by a decision about ids and stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewell.llm import decontamination, packing, privacy, quality_model, simhash
from farewell.runtime import new_location, read_table


def without(docs: DataFrame, named: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is not in ``named``."""
    return docs.join(named, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = read_table(spark, base_dir, "labels")
    return quality_model.good_documents(docs, quality_model.train_on_labels(docs, labels))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    copies = simhash.near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return without(docs, copies)


def keep_clean(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    leaks = decontamination.benchmark_overlap(docs, read_table(spark, base_dir, "benchmark"))
    return without(docs, leaks.select("doc_id").distinct())


def remove_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    return privacy.sanitise_rows(docs)


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Each document's place in the training sequences."""
    return packing.pack(packing.token_counts(docs))


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", keep_clean),
    ("personal data", remove_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table. Each result is written to
    the shared folder and read back, so a lost executor costs one stage at most."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        path = new_location(spark, name.replace(" ", "-"))
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
