"""Queries that run the corpus operators with production settings on a folder's `documents` table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.llm import packing
from hemicycle.llm.boilerplate import remove_boilerplate
from hemicycle.llm.bpe import encode_texts
from hemicycle.llm.jaccard import find_similarity_groups
from hemicycle.llm.license_texts import KEY_PHRASES
from hemicycle.llm.licenses import scan_licenses
from hemicycle.llm.pseudo_likelihood import score_documents, train_model
from hemicycle.llm.repetition import compute_repetition_signals
from hemicycle.llm.sharding import assign_shards
from hemicycle.llm.token_files import read_token_files, write_token_files
from hemicycle.llm.tokenizing import tokenize, resolve_tokenizer_path
from hemicycle.sources.scratch import new_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
STREAM_END_ID = 1
PACKING_END_ID = 0
SHARDS = 40
RECORD_OVERHEAD_BYTES = 16


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license labels, key phrase positions and all verified matches.

    `score` is the similarity of the best match, or 0 if there are no matches.
    """

    def concat_labels(matches_col: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(f"{matches_col}.label")), ",")

    key_phrase_matches = F.filter(
        "matches", lambda match: match.template < len(KEY_PHRASES)
    )
    return (
        scan_licenses(read_documents(spark, folder))
        .withColumn("base", key_phrase_matches)
        .select(
            "doc_id",
            "n_words",
            F.size("base").cast("long").alias("n_base"),
            F.array_min("base.start").alias("first_word"),
            F.array_max("base.start").alias("last_word"),
            concat_labels("base").alias("base_labels"),
            concat_labels("matches").alias("labels"),
            F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("score"),
            "matches",
        )
    )


def boilerplate_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines repeated within a source, returning each cleaned text and its removed line count."""
    return remove_boilerplate(
        read_documents(spark, folder).select("doc_id", "source", "text")
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_documents(spark, folder)
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER)
    return encode_texts(docs, tokenizer_path, decode_too=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write temporary token files and read back each document's offset, length and checksum."""
    tokens = tokenize(
        read_documents(spark, folder),
        resolve_tokenizer_path(WORD_TOKENIZER),
        STREAM_END_ID,
    )
    path = new_scratch_path(spark, "tokens")
    write_token_files(tokens, path)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group at Jaccard threshold 0.75 on five-word shingles."""
    return find_similarity_groups(read_documents(spark, folder))


def repetition_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the training quality filter."""
    return compute_repetition_signals(read_documents(spark, folder))


def pseudo_likelihood_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a masked language model trained on the whole corpus."""
    docs = read_documents(spark, folder)
    return score_documents(docs, train_model(docs))


def ring_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum.

    The balancing policy (`law`) is `rows`: shard sizes differ by at most one row. Assignment depends
    on shard load, so the shard cannot be derived from the id alone and `grown_shard` is null.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    records = read_documents(spark, folder).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return assign_shards(records, SHARDS).withColumn(
        "grown_shard", F.lit(None).cast("int")
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece after packing into 2,048-token sequences."""
    return build_sequence_layout(read_documents(spark, folder))


def build_sequence_layout(docs: DataFrame) -> DataFrame:
    """Return the `pack` layout of the documents, with checksums computed over 4-byte token ids."""
    tokens = tokenize(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER), PACKING_END_ID, id_bytes=4
    )
    return packing.pack(packing.split_into_pieces(tokens))
