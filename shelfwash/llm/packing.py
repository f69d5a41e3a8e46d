"""Pack examples into training sequences subject to multiple capacity limits.

Each piece of an example has a demand vector: tokens, one segment, and loss tokens. A sequence is
filled greedily by selecting the piece that fits and has the largest dot product with the remaining
capacity (Panigrahy et al., "Heuristics for vector bin packing", 2011). When a sequence runs low on
one resource, this favors pieces that use little of it.

Examples are hash-partitioned into pools of a few megabytes, which are packed independently. Pools
are sorted so that a retried task produces the same sequences.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from shelfwash.llm.corpus import text_or_empty
from shelfwash.llm.tasks import (
    Batches,
    to_binary_array,
    group_batches,
    map_batches,
    lengths_to_offsets,
    slice_by_text_bytes,
)
from shelfwash.llm.tokens import TOKEN_ID, ChunkTokenizer, worker_tokenizer
from shelfwash.operators.skew import HotKeys
from shelfwash.session import shuffle_partitions

BYTES_PER_POOL = 4 * 1024 * 1024

# Fixed overhead added to each example's text size, which bounds the number of examples per pool.
BYTES_PER_EXAMPLE = 512

_PIECES_SCHEMA = """sequence_id long, offset long, doc_id long, start long, length long, loss_tokens long,
    doc_tokens long, token_ids binary"""


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single sequence."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError(f"Nothing fits within {self}")


def pack_examples(
    examples: DataFrame,
    tokenizer: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt: str | None = None,
) -> DataFrame:
    """Tokenize and pack rows of `doc_id` and `text`, returning one row per packed piece.

    An example consists of the token ids of the optional `prompt` column, then those of its text,
    then `end_id`. Prompt tokens are excluded from the loss. An example is split only if it exceeds
    a limit on its own.

    Each piece is located at `offset` in sequence `sequence_id`. It contains `length` of the
    example's `doc_tokens` ids, beginning at `start`; the last `loss_tokens` count toward the loss.
    `token_ids` stores them as little-endian unsigned 32-bit integers.

    Null texts and prompts are treated as empty. Rows with null or duplicate ids are packed
    normally, empty input produces no pieces, and other columns are ignored.
    """
    df = examples.select(
        col("doc_id").cast("long"),
        (text_or_empty(prompt) if prompt else lit("")).alias("prompt"),
        text_or_empty().alias("text"),
    )
    row_bytes = (
        octet_length("prompt").cast("long") + octet_length("text") + BYTES_PER_EXAMPLE
    )
    num_pools = (df.agg(F.sum(row_bytes)).first()[0] or 0) // BYTES_PER_POOL + 1
    df = HotKeys.find(df, "doc_id").salt(df)
    pooled_df = (
        df.withColumn("pool", pmod(xxhash64(*df.columns), lit(num_pools)).cast("int"))
        .repartitionById(min(num_pools, shuffle_partitions(df.sparkSession)), "pool")
        .sortWithinPartitions("pool", "doc_id", "text", "prompt")
    )
    pack = partial(_pack_pools, tokenizer=tokenizer, end_id=end_id, limits=limits)
    return map_batches(pooled_df, pack, _PIECES_SCHEMA)


def assemble_sequences(pieces: DataFrame, length: int, pad_id: int) -> DataFrame:
    """Return one row per sequence, with `token_ids` padded to `length` and ordered `segments`."""
    segment_cols = ["offset", "length", "loss_tokens", "doc_id", "start"]
    sorted_pieces = sort_array(collect_list(struct(*segment_cols, "token_ids")))
    ids = aggregate(sorted_pieces["token_ids"], lit(b""), lambda acc, x: concat(acc, x))
    pad_bytes = np.array(pad_id, TOKEN_ID).tobytes()
    return pieces.groupBy("sequence_id").agg(
        rpad(ids, length * TOKEN_ID.itemsize, lit(pad_bytes)).alias("token_ids"),
        transform(sorted_pieces, lambda piece: piece.dropFields("token_ids")).alias(
            "segments"
        ),
    )


def pack_bins(demands: np.ndarray, capacity: np.ndarray) -> Iterator[list[int]]:
    """Yield the item indices of each bin. `demands` has shape (resources, items)."""
    if (demands > capacity[:, None]).any():
        raise ValueError("An item is too large for an empty bin")
    unassigned = np.ones(demands.shape[1], bool)
    weighted = demands / capacity[:, None] ** 2.0
    while unassigned.any():
        remaining = capacity[:, None].copy()
        items = []
        candidates = np.flatnonzero(unassigned)
        while len(candidates):
            best = candidates[
                (weighted.take(candidates, axis=1) * remaining).sum(axis=0).argmax()
            ]
            items.append(best)
            unassigned[best] = False
            remaining[:, 0] -= demands[:, best]
            fits = (demands.take(candidates, axis=1) <= remaining).all(axis=0)
            candidates = candidates[fits & (candidates != best)]
        yield items


def _pack_pools(
    batches: Batches, tokenizer: str, end_id: int, limits: SequenceLimits
) -> Batches:
    next_id = 0
    # Identical rows all hash to the same pool, so an oversized pool is packed in chunks.
    for pool in group_batches(
        slice_by_text_bytes(batches), "pool", most_bytes=4 * BYTES_PER_POOL
    ):
        examples, prompt_lengths = zip(
            *_tokenize_examples(pool, worker_tokenizer(tokenizer), end_id)
        )
        pieces = [
            (example_idx, *piece)
            for example_idx, ids in enumerate(examples)
            for piece in _split_example(len(ids), prompt_lengths[example_idx], limits)
        ]
        _, _, lengths, loss_tokens = pieces = np.array(pieces).T
        demands = np.stack([lengths, np.ones_like(lengths), loss_tokens])
        bins = list(pack_bins(demands, np.array(astuple(limits))))

        example_indices, starts, lengths, loss_tokens = pieces[:, np.concatenate(bins)]
        bin_sizes = [len(items) for items in bins]
        offsets = lengths_to_offsets(lengths)
        ids = [
            examples[i][start : start + size]
            for i, start, size in zip(example_indices, starts, lengths)
        ]
        first_id = max(next_id, pool["pool"][0].as_py() << 32)
        next_id = first_id + len(bins)
        yield pa.record_batch(
            {
                "sequence_id": np.arange(first_id, next_id).repeat(bin_sizes),
                "offset": offsets[:-1]
                - offsets[lengths_to_offsets(bin_sizes)[:-1]].repeat(bin_sizes),
                "doc_id": pool["doc_id"].take(example_indices),
                "start": starts,
                "length": lengths,
                "loss_tokens": loss_tokens,
                "doc_tokens": np.array([len(example) for example in examples])[
                    example_indices
                ],
                "token_ids": to_binary_array(np.concatenate(ids), offsets),
            }
        )


def _tokenize_examples(
    pool: pa.RecordBatch, tokenizer: ChunkTokenizer, end_id: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield each example's token ids and its prompt length in tokens."""
    for batch in slice_by_text_bytes([pool]):
        prompt_ids, prompt_offsets = tokenizer.encode(batch["prompt"])
        text_ids, text_offsets = tokenizer.encode(batch["text"], end_id)
        for prompt, text in zip(
            np.split(prompt_ids, prompt_offsets[1:-1]),
            np.split(text_ids, text_offsets[1:-1]),
        ):
            yield np.concatenate([prompt, text]) if len(prompt) else text, len(prompt)


def _split_example(
    tokens: int, prompt_tokens: int, limits: SequenceLimits
) -> Iterator[tuple[int, int, int]]:
    """Split an example into the fewest pieces that fit, yielding (start, length, loss tokens)."""
    start = 0
    while start < tokens:
        loss_start = max(start, prompt_tokens)
        stop = min(tokens, start + limits.tokens, loss_start + limits.loss_tokens)
        yield start, stop - start, max(stop - loss_start, 0)
        start = stop
