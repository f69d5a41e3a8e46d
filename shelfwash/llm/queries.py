"""Queries that run each corpus operator on a full corpus table with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    lit,
    size,
    sort_array,
)

from shelfwash.llm import packing, sharding, token_files, warc_reader, warc_writer
from shelfwash.llm.corpus import Corpus, text_or_empty
from shelfwash.llm.decontamination import with_contamination
from shelfwash.llm.licenses import with_licenses
from shelfwash.llm.near_duplicates import near_duplicate_classes
from shelfwash.llm.tokens import read_tokenizer
from shelfwash.llm.toxicity import THRESHOLD, fit_toxicity_model, is_held_out
from shelfwash.workspace import materialize, new_run_folder

NUM_SHARDS = 16
END_ID = 1
PACKING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_FILE_TOKENIZER = "word_bpe_49k.json"


def slot_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 16 size-balanced shards. `slot` is its position there."""
    doc_stats = sharding.with_size_and_hash(Corpus(spark, data_dir).documents)
    checksum = crc32(text_or_empty().cast("binary")).alias("text_crc32")
    doc_stats = materialize(doc_stats.select("doc_id", "size", "text_hash", checksum))
    store = sharding.SlotMapStore(spark, new_run_folder(spark, "slot_maps"))
    slot_map = store.rebalance(doc_stats, NUM_SHARDS)
    return sharding.with_positions(sharding.with_shards(doc_stats, slot_map)).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        lit(slot_map.version).alias("map_version"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as segmented WARC records, read them back, and compute payload digests."""
    folder = new_run_folder(spark, "warc")
    warc_writer.write_warc(Corpus(spark, data_dir).pages, folder)
    return warc_reader.compute_page_digests(warc_reader.read_warc(spark, folder))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 2,048-token training sequences and return each piece's location."""
    documents = Corpus(spark, data_dir).documents
    return packing.pack_examples(
        documents, read_tokenizer(PACKING_TOKENIZER), END_ID
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip documents through Simple-8b token files and return their offsets and checksums."""
    folder = new_run_folder(spark, "tokens")
    tokenizer = read_tokenizer(TOKEN_FILE_TOKENIZER)
    token_files.write_token_files(
        Corpus(spark, data_dir).documents, folder, tokenizer, END_ID
    )
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% holdout's labels."""
    corpus = Corpus(spark, data_dir)
    held_out = is_held_out(col("doc_id"))
    model = fit_toxicity_model(corpus.documents, corpus.labels.filter(~held_out))
    return model.with_scores(corpus.documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, based on word bigrams."""
    return near_duplicate_classes(Corpus(spark, data_dir).documents, width=2)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report the item with highest coverage."""
    corpus = Corpus(spark, data_dir)
    return with_contamination(corpus.documents, corpus.benchmark).select(
        "doc_id", "contaminated", "leaked_items", "item_id", "coverage", "tiles"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document mentions and the positions of its base phrase matches."""
    base_matches = col("base_matches")
    return with_licenses(Corpus(spark, data_dir).documents).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["start"]).cast("long").alias("first_word"),
        array_max(base_matches["start"]).cast("long").alias("last_word"),
        array_join(sort_array(array_distinct(base_matches["label"])), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )
