"""Tests for tokenization, token files and sequence packing, using full-text tokenization as the reference."""

import io
import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from shelfwash.llm import packing, queries, simple8b, token_files, tokens
from shelfwash.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack_bins,
    pack_examples,
)
from shelfwash.llm.tokens import ChunkTokenizer, read_tokenizer
from tests.llm.texts import EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.support import assert_same_rows, connect_duckdb, create_df, collect_rows

BYTES = queries.PACKING_TOKENIZER
WORDS = queries.TOKEN_FILE_TOKENIZER


def reference_token_ids(
    tokenizer_name: str, texts: list[str | None], end: tuple = (1,)
) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(read_tokenizer(tokenizer_name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, *end] for encoding in encodings]


def read_ids_and_texts(folder: str) -> list[tuple]:
    rows = connect_duckdb(folder).sql(
        "SELECT doc_id, text FROM documents ORDER BY doc_id"
    )
    return list(zip(*rows.fetchall()))


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_cached_chunk_tokenization_matches_full_text_tokenization(name, monkeypatch):
    monkeypatch.setattr(tokens, "MOST_CACHED_BYTES", 3_000)
    monkeypatch.setattr(tokens, "CACHE_SLOTS", 64)
    fragments = [*"   \n\n\t\r..,'^sa1Σéß漢́ \u0085 　\x1c\x00", "'ll", "<|endoftext|>"]
    rng = random.Random(0)
    tokenizer = ChunkTokenizer(Tokenizer.from_str(read_tokenizer(name)))
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(5_000)]
    actual = []
    for start in range(0, len(texts), 50):
        ids, offsets = tokenizer.encode(pa.array(texts).slice(start, 50), end_id=1)
        actual += [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]
    assert actual == reference_token_ids(name, texts)


EDGE_CASE_TOKEN_IDS = [0, 1, 2, 14, 254, 32_766, 32_767, 2**32 - 1]
TOKEN_RUNS = st.tuples(st.sampled_from(EDGE_CASE_TOKEN_IDS), st.integers(1, 600))


@settings(deadline=None, database=None)
@given(
    st.lists(TOKEN_RUNS | st.tuples(st.integers(0, 70_000), st.just(1)), max_size=30)
)
def test_simple8b_round_trips_full_array_and_individual_blocks(runs):
    ids = np.array([value for value, count in runs for _ in range(count)], np.uint32)
    words, offsets = simple8b.encode(ids)
    assert simple8b.decode(words, offsets, len(ids)).tolist() == ids.tolist()
    for block in range(len(offsets) - 1):
        block_ids = ids[block * simple8b.IDS_PER_BLOCK :][: simple8b.IDS_PER_BLOCK]
        assert (
            simple8b.decode(words, offsets[block : block + 2], len(block_ids)).tolist()
            == block_ids.tolist()
        )


def test_simple8b_picks_densest_selector_and_escapes_large_ids():
    words, _ = simple8b.encode(
        np.array([0] * 60 + [200] * 7 + [9_000, 49_000, 1, 2], np.uint32)
    )
    assert (words >> 60).tolist() == [2, 9, 12, 15]
    assert words[-1] & 2**60 - 1 == 49_000 - simple8b.ESCAPE_THRESHOLD


def test_rejects_corrupt_frames():
    frame = token_files.encode_frame(
        pa.array([1]), np.arange(9, dtype="u4"), np.array([0, 9])
    )
    for corrupt_frame in (frame[:-8], frame[:-1] + b"?", frame[1:], frame + frame[:9]):
        with pytest.raises(ValueError):
            list(token_files.decode_frames(io.BytesIO(corrupt_frame)))


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []])
def test_token_files_round_trip_edge_case_documents_in_id_order(spark, tmp_path, rows):
    output_dir = str(tmp_path / "tokens")
    token_files.write_token_files(
        documents(spark, rows), output_dir, read_tokenizer(WORDS), 1
    )
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0]))
    ids_per_doc = reference_token_ids(WORDS, [text for _, text in rows])
    starts = accumulate(map(len, ids_per_doc), initial=0)
    expected = [
        (row[0], start, len(ids), pack_token_ids(ids))
        for row, start, ids in zip(rows, starts, ids_per_doc)
    ]
    assert_same_rows(token_files.read_token_files(spark, output_dir), expected)


def test_stored_token_ids_query_matches_reference_tokenizer(spark, given_data):
    doc_ids, texts = read_ids_and_texts(given_data)
    ids_per_doc = reference_token_ids(WORDS, texts)
    checksums = (zlib.crc32(pack_token_ids(ids)) for ids in ids_per_doc)
    expected = zip(
        doc_ids,
        accumulate(map(len, ids_per_doc), initial=0),
        map(len, ids_per_doc),
        checksums,
    )
    assert_same_rows(queries.stored_token_ids(spark, given_data), expected)


def count_packed_sequences(segments: list, limits: SequenceLimits) -> int:
    sequences = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == sum(
            previous.length for previous in sequences[segment.sequence_id]
        )
        sequences[segment.sequence_id].append(segment)
    for sequence in sequences.values():
        assert sum(segment.length for segment in sequence) <= limits.tokens
        assert sum(segment.loss_tokens for segment in sequence) <= limits.loss_tokens
        assert len(sequence) <= limits.segments
    return len(sequences)


def test_dot_product_heuristic_pairs_complementary_items():
    demands = np.array([[6, 1], [6, 1], [4, 9], [4, 9], [4, 1], [4, 1]]).T
    bins = list(pack_bins(demands, np.array([10, 10])))
    assert sorted(map(sorted, bins)) == [[0, 2], [1, 3], [4, 5]]


def test_instruction_packing_respects_token_segment_and_loss_limits(spark, monkeypatch):
    monkeypatch.setattr(packing, "BYTES_PER_POOL", 100_000)
    rows = [
        (n, generate_text(n % 23, n) if n % 9 else None, generate_text(n * n % 17, -n))
        for n in range(400)
    ]
    rows.append((400, generate_text(100, 0), generate_text(100, 1)))
    examples_df = create_df(spark, rows, "doc_id long, ask string, text string")
    limits = SequenceLimits(tokens=128, segments=3, loss_tokens=60)
    segments_df = pack_examples(
        examples_df, read_tokenizer(BYTES), 1, limits, prompt="ask"
    ).cache()
    segments = sorted(segments_df.collect(), key=lambda segment: segment.start)

    prompts = reference_token_ids(BYTES, [row[1] for row in rows], end=())
    responses = reference_token_ids(BYTES, [row[2] for row in rows])
    for doc_id, (prompt, response) in enumerate(zip(prompts, responses)):
        doc_segments = [segment for segment in segments if segment.doc_id == doc_id]
        assert b"".join(
            segment.token_ids for segment in doc_segments
        ) == pack_token_ids(prompt + response)
        assert sum(segment.loss_tokens for segment in doc_segments) == len(response)
        assert len(doc_segments) == 1 or doc_id == 400
    lower_bound = max(
        sum(map(len, prompts + responses)) / 128,
        len(segments) / 3,
        sum(map(len, responses)) / 60,
    )
    assert count_packed_sequences(segments, limits) < 1.15 * lower_bound

    repartitioned_df = pack_examples(
        examples_df.repartition(3), read_tokenizer(BYTES), 1, limits, "ask"
    )
    assert_same_rows(repartitioned_df, collect_rows(segments_df))
    sequences = {
        row.sequence_id: row.token_ids
        for row in assemble_sequences(segments_df, 128, 7).collect()
    }
    for segment in segments:
        assert sequences[segment.sequence_id][4 * segment.offset :].startswith(
            segment.token_ids
        )
    assert {len(ids) for ids in sequences.values()} == {4 * 128}
    assert any(ids.endswith(pack_token_ids([1, 7, 7])) for ids in sequences.values())


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []])
def test_packs_edge_case_documents_without_losing_tokens(spark, rows):
    segments = pack_examples(documents(spark, rows), read_tokenizer(BYTES), 1).collect()
    count_packed_sequences(segments, SequenceLimits())
    expected = [
        (doc_id, start, len(ids), pack_token_ids(ids[start : start + 2048]))
        for (doc_id, _), ids in zip(
            rows, reference_token_ids(BYTES, [text for _, text in rows])
        )
        for start in range(0, len(ids), 2048)
    ]
    assert_same_rows(
        [(s.doc_id, s.start, s.doc_tokens, s.token_ids) for s in segments], expected
    )


def test_packs_many_duplicate_rows_in_batches(spark, monkeypatch):
    monkeypatch.setattr(packing, "BYTES_PER_POOL", 100_000)
    text = generate_text(150, seed=1)
    duplicates_df = spark.range(0, 3_000, 1, 1).select(
        lit(1).alias("doc_id"), lit(text).alias("text")
    )
    segments = (
        pack_examples(duplicates_df, read_tokenizer(BYTES), 1)
        .drop("token_ids")
        .collect()
    )
    docs_per_sequence = 2048 // len(reference_token_ids(BYTES, [text])[0])
    assert len(segments) == 3_000
    assert (
        count_packed_sequences(segments, SequenceLimits())
        < 3_000 / docs_per_sequence + 4
    )


def test_packed_documents_query_has_low_padding_overhead(spark, given_data):
    segments = queries.packed_documents(spark, given_data).collect()
    doc_ids, texts = read_ids_and_texts(given_data)
    ids_by_doc = dict(zip(doc_ids, reference_token_ids(BYTES, texts)))
    for segment in segments:
        segment_token_ids = ids_by_doc[segment.doc_id][
            segment.start : segment.start + segment.length
        ]
        assert segment.ids_crc32 == zlib.crc32(pack_token_ids(segment_token_ids))
    total_tokens = sum(map(len, ids_by_doc.values()))
    assert sum(segment.length for segment in segments) == total_tokens
    assert (
        count_packed_sequences(segments, SequenceLimits()) * 2048 < 1.02 * total_tokens
    )
