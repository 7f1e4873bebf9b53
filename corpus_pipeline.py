"""Pipeline that turns raw documents into training tokens: filter, deduplicate, mix and encode.

Each stage consumes the output of the previous one. Results are written as Parquet to the shared checkpoint
directory and read back, so losing an executor only requires recomputing part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrank.llm.bpe import encode
from stayrank.llm.columns import has_word, unique_column_name
from stayrank.llm.jobs import SOURCE_WEIGHTS, load_vocabulary, read_documents
from stayrank.llm.line_chunks import remove_repeated_chunks
from stayrank.llm.mixing import cyclic_weights, mix_sources
from stayrank.llm.quality import filter_by_quality
from stayrank.llm.simhash import drop_near_duplicates
from stayrank.sources.scratch import scratch_scope
from stayrank.sources.workspace import Workspace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or atypical of their language. Other rows are unchanged."""
    return filter_by_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate line chunks and recompute ``n_chars``, dropping documents that this leaves without words.

    Unaffected rows, including null and empty texts, and all other columns are unchanged.
    """
    removed_count_col = unique_column_name(docs, "removed")
    is_modified = F.col(removed_count_col) > 0
    df = remove_repeated_chunks(docs, count_as=removed_count_col).filter(
        ~is_modified | has_word(F.col("text"))
    )
    return df.withColumn(
        "n_chars", F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
    ).drop(removed_count_col)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster. Null and empty texts form one cluster; rows without an id are kept."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample rows to match the source weights, preserving ids. Null counts as its own source."""
    return mix_sources(docs, cyclic_weights(docs, SOURCE_WEIGHTS))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with ``n_tokens``, ``token_ids`` and ``decoded_sha256``.

    The digest is computed on the decoded text so consumers can verify their own tokenizer against it. Null and
    empty texts produce no tokens. Other columns pass through, unless named ``decoded`` or after an output column.
    """
    encoded_df = encode(docs, load_vocabulary(), decoded=True)
    return encoded_df.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop(
        "decoded"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, dropping scratch tables after each stage."""
    workspace = Workspace(spark)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = workspace.write(stage(spark, docs, sf_dir), name)
    return docs
