"""Run the corpus operators with production settings on a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    sort_array,
    transform,
    zeroifnull,
)

from tallyhouse.llm import bpe, merkle, mixing, url_filter
from tallyhouse.llm.embedding_dedup import link_similar_embeddings
from tallyhouse.llm.language_id import fit_language_model
from tallyhouse.llm.license_templates import CORE_PHRASES, TEMPLATES
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.secret_scan import PATTERN_KINDS, SecretScanner
from tallyhouse.llm.text_dedup import cluster_near_duplicates
from tallyhouse.llm.toxicity import ToxicityModel, fit_toxicity
from tallyhouse.llm.url_filter import ALLOW, BLOCK, SiteRule
from tallyhouse.llm.vocabulary import ENGLISH, MULTILINGUAL, read_vocabulary

MIX = mixing.MixConfig(weights=(3, 1, 2), budget=1.5, max_epochs=2)

SITE_RULES = (
    SiteRule(ALLOW, "org", "/"),
    SiteRule(BLOCK, "example.org", "/es/"),
    SiteRule(BLOCK, "example.org", "/en/1"),
    SiteRule(ALLOW, "com", "/fr/"),
    SiteRule(BLOCK, "com", "/de/"),
)


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's links at cosine similarity >= 0.95 and its resulting cluster."""
    return link_similar_embeddings(read(spark, folder, "embeddings"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's Merkle tree, for diffing against a later version of the corpus."""
    return merkle.with_fingerprints(read(spark, folder, "documents")).select(
        "doc_id", "tree"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out one fifth from training."""
    docs = read(spark, folder, "documents")
    return (
        train_toxicity_model(docs, folder)
        .score(docs)
        .select(
            "doc_id",
            (_fold_id(5) == 0).alias("held_out"),
            "score",
            (col("score") >= 0.5).cast("int").alias("predicted"),
        )
    )


def train_toxicity_model(docs: DataFrame, folder: str) -> ToxicityModel:
    """Train on the documents in the folder's labels table, excluding the holdout fold."""
    return fit_toxicity(
        docs, read(docs.sparkSession, folder, "labels").filter(_fold_id(5) != 0)
    )


def text_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and similarity >= 0.8."""
    return cluster_near_duplicates(read(spark, folder, "documents"))


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report where each document mentions the four core licenses, plus all its matched labels."""
    core_indices = [TEMPLATES.index(phrase) for phrase in CORE_PHRASES]
    matches = col("matches")
    core_matches = F.filter(matches, lambda match: match["template"].isin(core_indices))

    def format_labels(match_array: Column) -> Column:
        return array_join(sort_array(array_distinct(match_array["label"])), ",")

    return scan_licenses(read(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        size(core_matches).cast("long").alias("n_base"),
        array_min(core_matches["start"]).alias("first_word"),
        array_max(core_matches["start"]).alias("last_word"),
        format_labels(core_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        zeroifnull(array_max(matches["score"])).alias("score"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page's URL, using site rule matches as training labels for the rest."""
    pages = read(spark, folder, "pages")
    label = url_filter.match_site_rule(col("url"), SITE_RULES)["verdict"]
    token_rules = url_filter.mine_token_rules(
        pages.select("url", label.alias("verdict"))
    )
    classified = url_filter.classify_urls(pages, SITE_RULES, token_rules)
    return classified.select("page_id", "host", "path", "rule", "verdict", "mined_rule")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the pattern-based ones."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    scanned = SecretScanner(read_vocabulary(ENGLISH)).scan(
        read(spark, folder, "documents")
    )
    return scanned.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count in the training mix and its source's target."""
    plan = mixing.plan_mix(read(spark, folder, "documents"), MIX)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "copies")


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out one third from training."""
    docs = read(spark, folder, "documents")
    held_out = _fold_id(3) == 1
    predictions = fit_language_model(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    encoded = bpe.verify_round_trip(
        read(spark, folder, "documents"), read_vocabulary(MULTILINGUAL)
    )
    return encoded.select(
        "doc_id",
        (length("packed_ids") / bpe.PACKED_ID.itemsize).cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _fold_id(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds
