"""Queries that apply each corpus operator to a full table with its production settings.

Every query takes a SparkSession and a directory with the ``documents``, ``embeddings`` and ``pages`` Parquet tables.
"""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.llm import (
    boilerplate,
    bpe,
    language,
    mixing,
    neighbours,
    quality,
    secrets,
    sharding,
    simhash,
    warc,
)
from fitmill.llm.archive import Archive
from fitmill.llm.digests import with_running_sha256
from fitmill.llm.prefix_trie import NODE_METRICS, build_trie
from fitmill.llm.repair import (
    COUNT_COLUMNS,
    conversation_aggregates,
    repair_conversations,
)
from fitmill.storage import materialise, passing_folder, create_scratch_folder

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
NUM_NEIGHBOURS = 5
QUERY_ID_MODULUS = 50
NUM_SHARDS = 24
# Per-record overhead in a shard, in bytes: the text length stored as a 64-bit integer.
RECORD_OVERHEAD = 8
# IDs are batched for hashing into buckets whose members differ only in this many low-order bits.
ID_RUN_BITS = 12


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_corpus_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the multilingual vocabulary from the given directory, defaulting to ``$TOKENIZER_DIR``."""
    return bpe.Vocabulary.read(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token IDs and decoded text."""
    return bpe.round_trip(
        read_table(spark, data_dir, "documents"), load_corpus_vocabulary()
    ).select(
        "doc_id",
        F.expr("length(token_bytes) div 4").alias("n_tokens"),
        F.sha2("token_bytes", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose ID is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.where(F.col("vec_id") % QUERY_ID_MODULUS == 0)
    return neighbours.search_by_dimension(embeddings, queries, NUM_NEIGHBOURS)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every web page (``page_id``) and document (``doc_id``).

    The text model is fitted on the labelled documents. Pages provide their markup and URL as additional signals;
    documents have neither, so their source is used as the host.
    """
    documents = read_table(spark, data_dir, "documents")
    null_col = F.lit(None)
    pages = read_table(spark, data_dir, "pages").select(
        null_col.cast("long").alias("doc_id"),
        "page_id",
        language.extract_visible_text("html").alias("text"),
        language.extract_declared_language("html").alias("declared"),
        language.extract_host("url").alias("host"),
    )
    docs_with_host = documents.select("doc_id", "text", F.col("source").alias("host"))
    combined_df = pages.unionByName(docs_with_host, allowMissingColumns=True)
    model = language.fit_text_model(documents)
    return language.identify_languages(
        combined_df, model, ["doc_id", "page_id"], declared="declared", host="host"
    )


def secret_report(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Return each document's match count per pattern, a digest of those spans, and all spans including the model's.

    The neural network model is trained on the labelled ``findings``.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    return secrets.scan_secrets(documents, secrets.fit_scanner(findings)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in secrets.PATTERNS
        ),
        F.sha2(secrets.format_spans(filter_spans(*secrets.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        secrets.format_spans(F.col("secrets")).alias("spans"),
        F.size(filter_spans("model")).cast("long").alias("n_model"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics, whether it fails the base policy, and whether it passes the current one."""
    metrics_df = materialise(
        quality.compute_quality_metrics(read_table(spark, data_dir, "documents"))
    )
    return quality.apply_policy(metrics_df).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        (~quality.BASE_POLICY.keeps(F.col("failed_bits"))).alias("base_failed"),
        *("kept", "failed_bits", "policy_version"),
    )


def quality_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each quality rule, count the failing documents and the extra documents and words kept without it."""
    return quality.compute_ablations(
        quality.compute_quality_metrics(read_table(spark, data_dir, "documents"))
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum ID in its connected component of near-duplicates."""
    groups = simhash.group_by_simhash(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines repeated within each source, and count the dropped lines per document."""
    cleaned_df = boilerplate.drop_boilerplate(
        read_table(spark, data_dir, "documents"), host="source"
    )
    return cleaned_df.select("doc_id", "source", "text", "n_lines", "n_dropped_lines")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards balanced by byte size. The shard key is a hash of the text."""
    text_bytes = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("long") + RECORD_OVERHEAD).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.xxhash64(text_bytes).alias("key"),
    )
    settings = sharding.ShardSettings(NUM_SHARDS)
    sharded_df = sharding.assign_shards(
        materialise(records), F.col("key"), F.col("size"), F.col("doc_id"), settings
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training mix: one row each time a document is sampled, with its source weight and training position."""
    mixed_df = mixing.mix(read_table(spark, data_dir, "documents"))
    return mixed_df.select(
        "doc_id",
        "source",
        "epoch",
        "n_tokens",
        "weight",
        "realised_share",
        "exponent",
        "progress",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC files, ingest them into a content-addressed archive, and return the record metadata."""
    archive = Archive(spark, create_scratch_folder(spark, "archive"))
    with passing_folder(spark, "crawl") as temp_dir:
        warc.write_warc(
            warc.build_page_records(
                read_table(spark, data_dir, "pages"), datetime.now(UTC)
            ),
            f"{temp_dir}/warc",
        )
        archive.add(f"{temp_dir}/warc")
    return archive.records().select(
        warc.warc_field("WARC-Page-ID").cast("long").alias("page_id"),
        F.length("full_payload").cast("long").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        warc.warc_field("WARC-Type").alias("record_type"),
        warc.warc_field("WARC-Refers-To-Page-ID").cast("long").alias("refers_to"),
    )


def repair_report(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return each conversation's error counts, repair cost and audit, and a digest of its repaired ``role:text`` lines."""
    lines = F.transform(
        "turns", lambda turn: F.concat_ws(":", turn["role"], turn["text"])
    )
    text = F.array_join(lines, "\n")
    is_single_chunk = F.col("last") & (F.col("piece") == 0)
    # Hash single-chunk conversations in the repair stage, so only the text of longer ones is shuffled again.
    chunks = repair_conversations(turns, conversations).select(
        *("conv_id", "piece", *COUNT_COLUMNS, "audit"),
        F.when(is_single_chunk, F.sha2(text, 256)).alias("whole_sha256"),
        F.when(~is_single_chunk & (F.size("turns") > 0), text).alias("text"),
    )
    digest = F.max_by(F.coalesce("whole_sha256", "sha256"), "piece").alias(
        "repaired_sha256"
    )
    hashed_df = with_running_sha256(chunks, "conv_id", "piece", "text", "\n")
    return hashed_df.groupBy("conv_id").agg(*conversation_aggregates(), digest)


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Return each distinct prefix's metrics and a digest of the sorted IDs of the conversations that end there."""
    nodes, ends = build_trie(turns, conversations)
    ids_csv = F.array_join(
        F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
    ).alias("ids")
    buckets = ends.groupBy(
        "node_id", F.shiftright("conv_id", ID_RUN_BITS).alias("run")
    ).agg(ids_csv)
    hashed_df = with_running_sha256(buckets, "node_id", "run", "ids", ",")
    digests = hashed_df.groupBy("node_id").agg(
        F.max_by("sha256", "run").alias("sha256")
    )
    ends_sha256 = F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    return nodes.join(digests, "node_id", "left").select(
        "conv_id", "depth", "parent_conv_id", *NODE_METRICS, ends_sha256
    )
