"""Preprocess a corpus: filter toxic text, deduplicate, redact secrets, mix sources and tokenize.

Each stage consumes the full output of the previous one. All but the last preserve their input
columns, including extra ones. Empty input gives empty output, and null text is treated as empty.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallyhouse.llm import bpe, mixing, queries
from tallyhouse.llm.secret_scan import SecretScanner
from tallyhouse.llm.text_dedup import drop_near_duplicates
from tallyhouse.llm.vocabulary import ENGLISH, MULTILINGUAL, read_vocabulary
from tallyhouse.session import build_session
from tallyhouse.sources.scratch import create_scratch_folder, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the labels in ``sf_dir`` and keep documents more likely to be clean than toxic."""
    return queries.train_toxicity_model(docs, sf_dir).drop_toxic(docs)


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. No rows are dropped."""
    masked = SecretScanner(read_vocabulary(ENGLISH)).redact(docs)
    return masked.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to approximate the target source mix."""
    return mixing.mix_documents(docs, queries.MIX)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, replacing ``text`` with ``token_ids`` and ``n_tokens``."""
    return bpe.encode_texts(docs, read_vocabulary(MULTILINGUAL)).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared storage."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{create_scratch_folder(spark, name)}/rows"
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "--input", required=True, help="the folder with documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the token ids"
    )
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.input).write.parquet(args.output)
