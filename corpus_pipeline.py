"""A training corpus from the documents table: filtered, de-duplicated, mixed and packed.

Each stage takes the documents that the one before it kept, as a stored table, and all
but the last give back the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.llm.exact_dedup import drop_exact_duplicates
from fleetlens.llm.language import keep_known_languages
from fleetlens.llm.mixing import repeat_to_mix
from fleetlens.llm.near_dedup import drop_near_duplicates
from fleetlens.llm.packing import pack_documents
from fleetlens.llm.tables import read, stored

STAGES = [
    ("language", lambda spark, docs, sf_dir: keep_known_languages(docs)),
    ("exact duplicates", lambda spark, docs, sf_dir: drop_exact_duplicates(docs)),
    ("near duplicates", lambda spark, docs, sf_dir: drop_near_duplicates(docs)),
    ("mix", lambda spark, docs, sf_dir: repeat_to_mix(docs)),
    ("pack", lambda spark, docs, sf_dir: pack_documents(docs)),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed pieces of the whole corpus; every stage's documents are stored before the next begins."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
