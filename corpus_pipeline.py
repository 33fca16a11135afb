"""Pipeline from raw documents to token ids: quality filtering, boilerplate removal, dedup, mixing and tokenization.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All stages except
the last preserve their input columns, including any extra ones. Empty input produces empty output.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.llm import boilerplate, bpe, mixing, quality, simhash
from fitmill.llm.columns import WORD_PATTERN
from fitmill.llm.queries import load_corpus_vocabulary, read_table
from fitmill.storage import materialise, passing_folder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including those with null or empty text.

    Each row is evaluated independently on its untruncated text, so duplicate rows are all kept or all dropped.
    """
    return quality.filter_by_policy(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated across distinct texts of the same source and recompute ``n_chars``. No rows are dropped.

    Duplicate texts and rows count as one page, and a text that would lose all its words is left unchanged, so the
    next stage can keep one copy of each. Null and empty texts pass through, and long texts are processed in full.
    """
    cleaned_df = boilerplate.drop_boilerplate(
        _pack_documents(docs), host="source", copies_count=False
    )
    text = F.when(F.col("text").rlike(WORD_PATTERN), F.col("text")).otherwise(
        F.col("doc.text")
    )
    doc = (
        F.col("doc")
        .withField("text", F.col("text"))
        .withField("n_chars", F.length("text").cast("long"))
    )
    return cleaned_df.withColumn("text", text).select(doc.alias("doc")).select("doc.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster (nulls last, ties broken by row hash).

    Duplicate rows share a cluster, as do all null texts and texts without words. Long texts are hashed in full.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, radius=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, emitting a document once per epoch that includes it.

    Null texts and texts without words are dropped, and documents without a source are treated as a separate source.
    Documents are never truncated: one is included if it brings its source closer to its budget, and excluded on a
    tie. Duplicate rows are sampled together.
    """
    return mixing.mix(_pack_documents(docs)).select("doc.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_bytes``, its token ids as little-endian 32-bit integers; null text has no tokens.

    Also adds ``n_tokens`` and ``round_trip`` (whether the ids decode back to the text). All three overwrite existing
    columns of the same name. Every row is encoded in full, including duplicates; very long texts are chunked.
    """
    encoded_df = bpe.round_trip(_pack_documents(docs), load_corpus_vocabulary())
    doc = F.col("doc").dropFields("text").withField("token_bytes", F.col("token_bytes"))
    doc = doc.withField("n_tokens", F.expr("length(token_bytes) div 4"))
    doc = doc.withField("round_trip", F.col("decoded") == F.coalesce("text", F.lit("")))
    return encoded_df.select(doc.alias("doc")).select("doc.*")


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each output as Parquet in shared scratch storage.

    A stage's output is deleted once the next one is written; the final output is kept until the application exits.
    """
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with ExitStack() as stack:
        for stage in intermediate_stages:
            with stack.pop_all():
                stage_dir = stack.enter_context(passing_folder(spark, "stage"))
                docs = materialise(stage(spark, docs, sf_dir), stage_dir)
        return materialise(final_stage(spark, docs, sf_dir))


def _pack_documents(docs: DataFrame) -> DataFrame:
    """Select the operator input columns, plus the full row as a ``doc`` struct so operators cannot overwrite it."""
    return docs.select("doc_id", "source", "text", F.struct("*").alias("doc"))
