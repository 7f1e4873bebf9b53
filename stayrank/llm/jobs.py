"""Jobs that run the corpus operators on a data directory with production settings."""

import json
import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrank.llm.bpe import Vocabulary, encode
from stayrank.llm.columns import null_to_empty
from stayrank.llm.embeddings import ProjectionSearch, find_near_duplicate_vectors
from stayrank.llm.language_model import SHARD_BYTES, score_documents
from stayrank.llm.line_chunks import remove_repeated_chunks
from stayrank.llm.mixing import MixRules, cyclic_weights, plan_mix
from stayrank.llm.quality import evaluate_quality
from stayrank.llm.sharding import shard_by_bytes
from stayrank.llm.simhash import SimHash, assign_simhash_groups
from stayrank.llm.tool_calls import link_tool_calls, build_transcripts
from stayrank.llm.url_filter import ALLOW, BLOCK, UrlModel, UrlRule, classify_urls
from stayrank.operators.skew import repartition_if_small

URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning a single small file so expensive text processing doesn't run in one task."""
    documents = read_table(spark, data_dir, "documents")
    return (
        repartition_if_small(documents)
        if len(documents.inputFiles()) == 1
        else documents
    )


def load_vocabulary(tokenizer: str | None = None) -> Vocabulary:
    """Load a tokenizer file, defaulting to the production tokenizer in ``TOKENIZER_DIR``."""
    return Vocabulary.from_file(
        tokenizer or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def classify_pages(pages: DataFrame, labelled_urls: DataFrame) -> DataFrame:
    """Classify page URLs using the production rules and a model fitted to ``labelled_urls``."""
    classified = classify_urls(
        pages.select("page_id", "url"), UrlModel.fit(labelled_urls), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_chance"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each URL in ``pages`` as allowed or blocked, training on the ``labelled_urls`` table (url, blocked)."""
    return classify_pages(
        read_table(spark, data_dir, "pages"),
        read_table(spark, data_dir, "labelled_urls"),
    )


def embedding_duplicates(
    spark: SparkSession,
    data_dir: str,
    *,
    min_cosine: float = ProjectionSearch.min_cosine,
) -> DataFrame:
    """Group near-duplicate ``embeddings`` within each label by cosine similarity and mark one per group as kept."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), ProjectionSearch(min_cosine)
    )


def document_shards(
    spark: SparkSession, data_dir: str, *, shards: int = 8
) -> DataFrame:
    """Return each document's shard, slot and checksum, with shards balanced by size in bytes.

    ``law`` is the balancing strategy. ``grown_shard`` is null because adding a shard would move every boundary.
    """
    documents = read_table(spark, data_dir, "documents").withColumn(
        "text_crc32", F.crc32(null_to_empty("text"))
    )
    return shard_by_bytes(documents, shards).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate document text by removing chunks of lines that occur earlier in the corpus."""
    return remove_repeated_chunks(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, *, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Score every document with a language model trained on an 80% split of the corpus."""
    is_train = F.expr("crc32(CAST(doc_id AS STRING)) % 5 <> 1")
    return score_documents(
        read_documents(spark, data_dir), is_train, shard_bytes=shard_bytes
    ).selectExpr(
        "doc_id",
        "NOT trained AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and flag whether it resembles typical text in its language."""
    evaluated = evaluate_quality(read_documents(spark, data_dir), carry=["doc_id"])
    return evaluated.select("document.doc_id", "*").drop("document")


def near_duplicate_documents(
    spark: SparkSession, data_dir: str, *, max_distance: int = SimHash.max_distance
) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id among its near-duplicates."""
    groups = assign_simhash_groups(
        read_documents(spark, data_dir), SimHash(max_distance=max_distance)
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def source_mix(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: tuple[float, ...] = SOURCE_WEIGHTS,
    max_epochs: int = MixRules.max_epochs,
    seed: int = MixRules.seed,
) -> DataFrame:
    """Return each document's sample count in the training mix, cycling ``weights`` over the sorted sources."""
    documents = read_table(spark, data_dir, "documents")
    return plan_mix(
        documents,
        cyclic_weights(documents, weights),
        MixRules(max_epochs=max_epochs, seed=seed),
    )


def chat_transcripts(
    spark: SparkSession, data_dir: str, *, tools: str | None = None
) -> DataFrame:
    """Format ``conversations`` as canonical JSON. ``tools`` is a JSON file of argument schemas by tool name."""
    schemas = json.loads(Path(tools).read_text(encoding="utf-8")) if tools else {}
    return build_transcripts(
        link_tool_calls(read_table(spark, data_dir, "conversations"), schemas)
    )


def token_digests(
    spark: SparkSession, data_dir: str, *, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode every document and return SHA-256 digests of both outputs for comparing runs."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    return encode(
        documents, load_vocabulary(tokenizer), packed=True, decoded=True
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


JOBS = {
    job.__name__: job
    for job in (
        url_verdicts,
        embedding_duplicates,
        document_shards,
        texts_without_repeats,
        language_model_scores,
        document_quality,
        near_duplicate_documents,
        source_mix,
        chat_transcripts,
        token_digests,
    )
}
