"""Prepares a table of documents for training a language model, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that it keeps, with
the columns they came with; the last one returns their pieces.  Every stage's result is
written as Parquet and read again, so a lost executor never reaches back further.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickfeatures.llm import decontaminate, language_id, line_dedup, near_dedup, sentencepiece
from tickfeatures.llm.common import other_columns, read_table, stored


# A document of which common lines make up more than this is a copy of others as a whole.
# It keeps its lines, so that the search for near duplicates finds it.
MAX_SHARE_OF_COMMON_LINES = 0.7


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told, with the language filled in where it was not
    given; those without a letter go.  If no document has a language, all stay as they are."""
    return language_id.fill_languages(docs, language_id.labelled_samples(docs))


def drop_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that many of them share.  Each such line stays in the
    document of smallest id, so that no text is lost."""
    return line_dedup.drop_common_lines(docs, runs=line_dedup.LineRuns(keep_first=True),
                                        max_share=MAX_SHARE_OF_COMMON_LINES).select(
        *other_columns(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return decontaminate.remove_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The sampled pieces of every document, checked by decoding them."""
    return sentencepiece.encoded_and_decoded(docs, sentencepiece.default_model())


STAGES = [
    ("language", identify_language),
    ("common lines", drop_common_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("pieces", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents and returns the pieces of those that stay."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline/{name.replace(' ', '-')}")
    return docs
