"""From raw documents to encoded training text, in stages that each pass on a Parquet table.

Each stage takes a session, the documents that the stage before kept, and the folder of source
tables, and returns a DataFrame. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.llm import mixing, near_duplicates, personal_data, pieces, quality
from strata.llm.frames import stored
from strata.session import source_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.drop_poor_texts(docs, source_dir)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal_data.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: not at all, once or twice."""
    return mixing.mix(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The pieces of every document."""
    return pieces.encode(docs, pieces.default_model())


STAGES = [
    ("quality", keep_good_texts),
    ("near duplicates", keep_one_of_each),
    ("personal data", redact_personal_data),
    ("mixing", mix_sources),
    ("pieces", encode_texts),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written before the next reads it."""
    docs = source_table(spark, source_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, source_dir)
