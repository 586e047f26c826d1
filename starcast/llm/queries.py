"""Predefined corpus jobs. Each takes ``(spark, data_dir)`` and processes a full input table.

The tables are ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``labels`` (``doc_id``,
``quality``, ``toxic``), ``embeddings`` (``vec_id``, ``embedding``) and ``conversations``
(``conv_id``, ``turn``, ``role``, ``text``). Vocabulary files are loaded from the directory set in
``TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm.bloom_lm import BloomLanguageModel
from starcast.llm.conversation_repair import ConversationRepair
from starcast.llm.exact_dedup import mark_duplicates
from starcast.llm.filter_audit import audit_filter_orders, evaluate_filters
from starcast.llm.jaccard_join import JaccardJoin
from starcast.llm.language_id import LanguageDictionaries, identify_languages
from starcast.llm.neighbours import VectorIndex
from starcast.llm.packing import SEQUENCE_TOKENS, pack_documents
from starcast.llm.piece_coding import round_trip_pieces
from starcast.llm.sharding import ShardTable, write_shards
from starcast.llm.spot_signatures import SpotSigs
from starcast.llm.token_counts import (
    max_prefix_length,
    total_tokens,
    with_prefix_counts,
)
from starcast.llm.token_files import read_token_files, write_token_files
from starcast.llm.workers import resolve_tokenizer_path, sanitize_text
from starcast.sources.scratch import new_scratch_path

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"
TOKEN_FILE_END_ID, PACKING_END_ID = 2, 1
NUM_SHARDS = 64
NEIGHBOURS, QUERY_SPACING = 5, 50


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the conversations table, which has one row per turn."""
    return spark.read.parquet(f"{data_dir}/conversations.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter from training to measure accuracy."""
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(folds=4)
    predictions = identify_languages(
        docs, LanguageDictionaries.fit(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out, "lang_pred", "score", "margin", "rejected"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of near-duplicates (Jaccard threshold 0.75, five-word shingles)."""
    return JaccardJoin.of(read_documents(spark, data_dir)).components()


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens and how many of its characters fit in one training sequence."""
    token_counts = with_prefix_counts(
        read_documents(spark, data_dir), resolve_tokenizer_path(WORD_BPE)
    )
    return token_counts.select(
        "doc_id",
        _n_bytes(),
        total_tokens().alias("n_tokens"),
        (total_tokens() > SEQUENCE_TOKENS).alias("over_limit"),
        max_prefix_length(SEQUENCE_TOKENS).cast("long").alias("chars_within_limit"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is a multiple of 50."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    queries = vectors.where(F.col("vec_id") % QUERY_SPACING == 0)
    return VectorIndex.build(vectors, NEIGHBOURS).search(queries)


def token_file_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as seekable token files and return each document's offset and checksum."""
    output_path = output_dir or new_scratch_path(spark, "token-files")
    docs = read_documents(spark, data_dir)
    write_token_files(
        docs, output_path, resolve_tokenizer_path(WORD_BPE), TOKEN_FILE_END_ID
    )
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", _ids_crc32()
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a bigram model trained on six sevenths of the corpus."""
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(folds=7)
    model = BloomLanguageModel.fit(docs.where(~held_out))
    train_tokens = F.lit(model.totals.n_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def document_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus to 64 balanced shards and return each document's shard assignment."""
    output_path = output_dir or new_scratch_path(spark, "shards")
    sharded_docs = write_shards(
        read_documents(spark, data_dir), output_path, ShardTable.fill(range(NUM_SHARDS))
    )
    return sharded_docs.select("doc_id", "slot", "shard", _n_bytes())


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document as SentencePiece ids and flag whether the round trip is lossless."""
    encoded = round_trip_pieces(
        read_documents(spark, data_dir), resolve_tokenizer_path(PIECE_BPE)
    )
    n_tokens = F.size("piece_ids").cast("long").alias("n_tokens")
    is_lossless = (F.col("decoded") == sanitize_text()).alias("round_trip")
    return encoded.select("doc_id", n_tokens, "piece_ids", is_lossless)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 2,048-token sequences and return each chunk's position."""
    return pack_for_training(read_documents(spark, data_dir)).drop("token_ids")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's canonical copy among its exact duplicates, ignoring whitespace."""
    return mark_duplicates(read_documents(spark, data_dir))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count what five quality filters remove per source, for each of their 120 permutations."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return audit_filter_orders(
        evaluate_filters(read_documents(spark, data_dir)), labels
    )


def fingerprint_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with near-duplicate body text, ignoring surrounding boilerplate."""
    return SpotSigs().classes(read_documents(spark, data_dir))


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each conversation into alternating user and assistant turns at minimum edit cost."""
    return ConversationRepair.of(read_conversations(spark, data_dir)).turns()


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack documents using byte-level BPE and return each chunk with its token ids and checksum."""
    chunks = pack_documents(docs, resolve_tokenizer_path(BYTE_BPE), PACKING_END_ID)
    position_cols = "doc_tokens", "sequence_id", "offset"
    return chunks.select(
        "doc_id", "start", "length", _ids_crc32(), *position_cols, "token_ids"
    )


def _is_held_out(folds: int) -> Column:
    fold = F.crc32(F.col("doc_id").cast("string")) % folds
    return fold.eqNullSafe(2).alias("held_out")


def _n_bytes() -> Column:
    return F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes")


def _ids_crc32() -> Column:
    return F.crc32("token_ids").alias("ids_crc32")
