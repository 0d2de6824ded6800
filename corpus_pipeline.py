"""From raw documents to piece ids, in five stages; each is written before the next one reads it.

Every stage takes (spark, docs, sf_dir): the documents that the stage before it kept, and the folder of the corpus's
tables. All stages but the last return documents with the columns of the first table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlake.llm.decontamination import find_contamination
from ballotlake.llm.language import UNDETERMINED, held_out, identify_languages, learn_languages
from ballotlake.llm.near_duplicates import near_duplicates
from ballotlake.llm.pieces import encode_documents
from ballotlake.llm.secrets import redact_secrets
from ballotlake.llm.tables import corpus_table, numbered, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the models know, which becomes their `lang`; texts without a letter go.

    Each row is judged by its own text, so rows without a doc_id or with a repeated one are treated like all others.
    """
    found = identify_languages(docs, learn_languages(docs.filter(~held_out())), whole_rows=True).filter(F.col("lang_pred") != UNDETERMINED)
    return found.select(*(F.col("lang_pred").alias("lang") if c == "lang" else F.col("row").getField(c).alias(c) for c in docs.columns))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates, whatever their doc_ids."""
    rows, key = numbered(docs, "numbered")
    kept = near_duplicates(rows.select(F.col(key).alias("doc_id"), "text")).filter("kept").select(F.col("doc_id").alias(key))
    return rows.join(kept, key, "left_semi").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rows whose text holds no benchmark item, whatever their doc_ids."""
    rows, key = numbered(docs, "numbered")
    found = find_contamination(rows.select(F.col(key).alias("doc_id"), "text"), corpus_table(spark, sf_dir, "benchmark"))
    return rows.join(stored(found.select(F.col("doc_id").alias(key)).distinct(), "contaminated"), key, "left_anti").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mark and n_chars counted anew."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of all documents, by the model in the folder that TOKENIZER_DIR names."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret redaction", hide_secrets),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
