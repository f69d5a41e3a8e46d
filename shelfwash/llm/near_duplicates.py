"""Detect near-duplicate documents with a multi-index Hamming join on their MinHash signatures.

1. Deduplicate documents with identical shingle sets.
2. Index each signature chunk once per symbol, with that symbol masked out. Any two signatures
   within the radius then share a bucket (Norouzi et al., "Fast search in Hamming space with
   multi-index hashing", 2012).
3. Within each bucket, connect signatures that are within the radius to form candidate groups.
4. Within each candidate group, verify matches against the full shingle sets.

Steps 3 and 4 both emit spanning forests, so no duplicate cluster is ever expanded into all pairs.
"""

from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    xxhash64,
)

from shelfwash.llm.corpus import text_or_empty
from shelfwash.llm.expressions import unwrap_row, wrap_row
from shelfwash.llm.linking import Comparison, connected_components, build_spanning_edges
from shelfwash.llm.minhash import JaccardComparison, MinHashScheme, compute_shingle_sets
from shelfwash.llm.tasks import Batches, map_batches, slice_by_text_bytes
from shelfwash.operators.joins import lookup_join, salted_join, with_group_totals
from shelfwash.session import shuffle_partitions
from shelfwash.workspace import materialize

# Composite key that identifies a document even when merged sources reuse an id for different texts.
_IDENTITY_COLUMNS = ["doc_id", "text_hash"]

_SKETCH_SCHEMA = """doc_id long, text_hash long, n_shingles long, bytes int, digest binary,
    signature array<long>"""


def near_duplicate_classes(
    documents: DataFrame,
    width: int = 5,
    percent: int = 80,
    signatures: MinHashScheme = MinHashScheme(),
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` and `kept` flag.

    Two documents match if their sets of `width`-word shingles have a Jaccard similarity of at least
    `percent`. Each connected component is labelled with its smallest id, and rows with that id are
    marked as kept.

    Texts are not truncated. A text that is null or has no words matches nothing. A row with a null
    id is kept and excluded from matching. Rows with duplicate ids each get an output row and are
    matched on text alone. Empty input produces no rows, and other columns are ignored.
    """
    component_id = col("leader.doc_id")
    return _with_representatives(
        _with_identity(documents), width, percent, signatures
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    width: int = 5,
    percent: int = 80,
    signatures: MinHashScheme = MinHashScheme(),
) -> DataFrame:
    """Return one document per `near_duplicate_classes` component, with all of its columns.

    Ties on the smallest id are broken by text hash. Rows with the same id and text are also
    deduplicated.
    """
    keyed = _with_identity(documents)
    is_representative = col("leader") == struct(*_IDENTITY_COLUMNS)
    key_counts = (
        _with_representatives(keyed, width, percent, signatures)
        .groupBy(*_IDENTITY_COLUMNS, is_representative.alias("kept"))
        .agg(count("doc_id").alias("rows"))
    )
    key_counts = materialize(key_counts.filter("NOT kept OR rows > 1"))
    deduplicated = lookup_join(
        keyed, key_counts.select(_IDENTITY_COLUMNS), _IDENTITY_COLUMNS, "anti"
    )
    duplicate_keys = key_counts.filter("kept").select(_IDENTITY_COLUMNS)
    if not duplicate_keys.isEmpty():
        exact_duplicates = lookup_join(keyed, duplicate_keys, _IDENTITY_COLUMNS, "semi")
        deduplicated = deduplicated.unionByName(
            exact_duplicates.dropDuplicates(_IDENTITY_COLUMNS)
        )
    return unwrap_row(deduplicated)


def _with_identity(documents: DataFrame) -> DataFrame:
    text_hash = xxhash64(text_or_empty()).alias("text_hash")
    return documents.select(col("doc_id").cast("long"), text_hash, wrap_row())


def _with_representatives(
    keyed: DataFrame, width: int, percent: int, signatures: MinHashScheme
) -> DataFrame:
    """Return each row's identity, `n_shingles` and `leader`, its component's smallest identity."""
    texts = keyed.select(*_IDENTITY_COLUMNS, text_or_empty("row.text").alias("text"))
    sketch_fn = partial(_compute_sketches, width=width, signatures=signatures)
    sketches = materialize(map_batches(texts, sketch_fn, _SKETCH_SCHEMA))
    unique_sketches = materialize(
        sketches.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.min(struct(*_IDENTITY_COLUMNS, "bytes", "signature")).alias("first"))
        .select(monotonically_increasing_id().alias("id"), "digest", "first.*")
    )
    candidates = _find_candidate_groups(unique_sketches, signatures)
    candidate_texts = lookup_join(
        texts, candidates.select(*_IDENTITY_COLUMNS, "id"), _IDENTITY_COLUMNS
    )
    payloads = materialize(
        candidate_texts.select("id", col("text").alias("payload")).distinct()
    )
    comparison_factory = partial(_build_text_comparison, width=width, percent=percent)
    components = connected_components(
        build_spanning_edges(candidates, payloads, comparison_factory)
    )

    identity = struct(*_IDENTITY_COLUMNS)
    matched = lookup_join(candidates, components, "id")
    representatives = with_group_totals(
        matched, "component", leader=F.min(identity)
    ).select("id", "leader")
    classes = lookup_join(unique_sketches, materialize(representatives), "id", "left")
    classes = classes.select("digest", coalesce("leader", identity).alias("leader"))
    shingle_counts = sketches.select(*_IDENTITY_COLUMNS, "n_shingles", "digest")
    return salted_join(shingle_counts, classes, "digest", "left").select(
        *_IDENTITY_COLUMNS, "n_shingles", coalesce("leader", identity).alias("leader")
    )


def _find_candidate_groups(sketches: DataFrame, signatures: MinHashScheme) -> DataFrame:
    """Return documents with a signature within the radius of another, for `build_spanning_edges`."""
    repartitioned = sketches.repartition(
        shuffle_partitions(sketches.sparkSession), "id"
    )
    # Similar signatures share most of their buckets, so deduplicate buckets with the same members.
    buckets = (
        _build_lsh_index(repartitioned, signatures)
        .groupBy("group")
        .agg(count("*").alias("size"), bit_xor(xxhash64("id")).alias("roll"))
        .filter("size > 1")
        .groupBy("size", "roll")
        .agg(F.min("group").alias("group"), F.sum("size").alias("company"))
    )
    buckets = materialize(buckets.select("group", "company"))
    bucket_members = materialize(
        lookup_join(_build_lsh_index(sketches, signatures), buckets, "group")
    )
    candidate_edges = build_spanning_edges(
        bucket_members.withColumns(
            {"centrality": F.hash("id"), "bytes": lit(8 * signatures.chunks)}
        ),
        sketches.select("id", col("signature").alias("payload")),
        partial(_build_signature_comparison, signatures=signatures),
    )
    candidate_groups = connected_components(candidate_edges).toDF("id", "group")
    members = lookup_join(
        sketches.select("id", *_IDENTITY_COLUMNS, "bytes"), candidate_groups, "id"
    )
    centralities = bucket_members.groupBy("id").agg(
        F.sum("company").alias("centrality")
    )
    return materialize(members.join(centralities, "id"))


def _build_lsh_index(sketches: DataFrame, signatures: MinHashScheme) -> DataFrame:
    """Return one row per document and LSH bucket, with the bucket key in `group`."""
    masked_chunk = col("chunk").bitwiseAND(col("mask"))
    return (
        sketches.select("id", posexplode("signature").alias("place", "chunk"))
        .withColumn("mask", explode(lit(signatures.error_masks).cast("array<long>")))
        .select("id", xxhash64("place", "mask", masked_chunk).alias("group"))
    )


def _compute_sketches(
    batches: Batches, width: int, signatures: MinHashScheme
) -> Batches:
    for batch in slice_by_text_bytes(batches):
        shingle_sets = compute_shingle_sets(batch["text"], width)
        digests = [
            xxhash.xxh3_128_digest(shingles) if has_id and len(shingles) else None
            for shingles, has_id in zip(
                shingle_sets, batch["doc_id"].is_valid().to_pylist()
            )
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "bytes": pc.binary_length(batch["text"]).cast(pa.int32()),
                "digest": pa.array(digests, pa.binary()),
                "signature": list(signatures.of(shingle_sets)),
            }
        )


def _build_signature_comparison(
    payloads: pa.Array, signatures: MinHashScheme
) -> Comparison:
    chunks = payloads.flatten().to_numpy().reshape(len(payloads), -1)
    return lambda left, right: signatures.are_close(chunks[left], chunks[right])


def _build_text_comparison(texts: pa.Array, width: int, percent: int) -> Comparison:
    return JaccardComparison(compute_shingle_sets(texts, width), percent)
