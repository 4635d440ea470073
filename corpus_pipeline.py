"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame. ``run`` writes the result of
every stage as Parquet and hands it to the next. All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.benchmarks import drop_contaminated
from strata.llm.components import materialize
from strata.llm.language import UNKNOWN, identify_language, train_language_model
from strata.llm.packing import packed_documents
from strata.llm.personal import replace_personal_data
from strata.llm.simhash import simhash_groups


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, longer if the documents have such a column."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def keep_languages(spark, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are in no language: null texts and texts without a letter."""
    language, score = _unused(docs, "found_language"), _unused(docs, "found_score")
    found = identify_language(docs, train_language_model(docs), language, score)
    return found.where(F.col(language) != UNKNOWN).select(docs.columns)


def keep_one_of_each_group(spark, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, and one of equal rows."""
    kept_id = _unused(docs, "kept_id")
    kept = simhash_groups(docs).where("doc_id <=> component_id").select(F.col("doc_id").alias(kept_id)).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col(kept_id)), "left_semi").dropDuplicates(["doc_id", "text"])


def keep_uncontaminated(spark, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts contain none."""
    return drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def hide_personal_data(spark, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by surrogates that nobody can turn back; ``n_chars`` follows the new text.
    Null and empty texts stay as they are."""
    entities = _unused(docs, "entities")
    replaced = replace_personal_data(docs, entities=entities)
    changed = F.when(F.size(entities) > 0, F.length("text")).otherwise(F.col("n_chars"))
    return replaced.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack(spark, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Lay the documents out in training sequences. A null or empty text takes up its end token."""
    return packed_documents(docs)


STAGES = [
    ("language", keep_languages),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmarks", keep_uncontaminated),
    ("personal data", hide_personal_data),
    ("packing", pack),
]


def run(spark, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
