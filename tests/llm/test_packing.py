import collections
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from litlode.llm import jobs
from litlode.llm.packing import assemble_sequences, pack_chunks
from litlode.llm.packing_plan import build_linear_groups, plan_packing
from litlode.llm.pieces import tokenize_and_chunk, make_text_encoder
from litlode.llm.token_ids import pack_ids, get_tokenizer_path
from tests.files import sample_folder
from tests.llm.rows import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    make_documents,
    prose,
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path(jobs.WORD_VOCABULARY))


def validate_and_count_sequences(placements, capacity) -> int:
    """Assert that (sequence, offset, length) rows start at 0 with no gaps or overflow; return the sequence count."""
    sequence_lengths = collections.Counter()
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def count_planned_sequences(counts, capacity, groups=160, small_share=1 / 8) -> int:
    placements = []
    placed_counts = collections.Counter()
    for (
        length,
        first_rank,
        num_chunks,
        first_sequence,
        per_sequence,
        offset,
    ) in plan_packing(counts, capacity, groups, small_share):
        assert first_rank == placed_counts[length]
        placed_counts[length] += num_chunks
        placements += [
            (
                first_sequence + i // per_sequence,
                offset + i % per_sequence * length,
                length,
            )
            for i in range(num_chunks)
        ]
    assert placed_counts == counts
    return validate_and_count_sequences(placements, capacity)


def expected_pieces(tokenizer, rows, capacity):
    for row in rows:
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [0]
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            yield row.doc_id, chunk_index, start, len(
                chunk := ids[start : start + capacity]
            ), pack_ids(chunk)


def test_linear_groups_have_equal_cardinality_and_round_lengths_up():
    assert build_linear_groups({90: 1, 80: 4, 70: 1, 60: 2}, 3) == {
        90: {90: 1, 80: 2},
        80: {80: 2, 70: 1},
        60: {60: 2},
    }


@settings(max_examples=150, deadline=None)
@given(st.dictionaries(st.integers(1, 60), st.integers(1, 40)), st.integers(1, 30))
def test_plan_places_each_chunk_exactly_once(counts, groups):
    count_planned_sequences(counts, 60, groups)


def test_configuration_lp_finds_optimum_where_best_fit_does_not():
    counts = {510: 600, 270: 600, 260: 600, 230: 1200}
    assert count_planned_sequences(counts, 1000, small_share=1) == 1100
    assert count_planned_sequences(counts, 1000, groups=5) == 900


def test_reaching_pivot_limit_is_logged_and_all_chunks_are_placed(monkeypatch, caplog):
    counts = {length: 50 + length % 7 for length in range(130, 600, 9)}
    baseline_count = count_planned_sequences(counts, 1000)
    assert not caplog.records
    monkeypatch.setattr("litlode.llm.packing_plan._PIVOTS_PER_SIZE", 1)
    assert count_planned_sequences(counts, 1000) <= baseline_count * (
        1 + caplog.records[-1].args[0] / 100
    )


def test_plan_for_billions_of_chunks_is_compact_and_near_optimal():
    lengths = np.random.default_rng(0).lognormal(6.5, 1, 100_000).astype(int) % 2048 + 1
    counts = {
        length: count * 100_003
        for length, count in collections.Counter(lengths.tolist()).items()
    }
    plan = plan_packing(counts, 2048, 256, 1 / 4)
    num_sequences = max(
        placement.first_sequence + placement.pieces // placement.per_sequence
        for placement in plan
    )
    assert len(plan) < 50_000 and num_sequences < 1.005 * lengths.sum() * 100_003 / 2048


@pytest.mark.parametrize("name", [jobs.WORD_VOCABULARY, "byte_bpe_50k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    rng = random.Random(0)
    alphabet = [*map(chr, range(0x530)), *"  ..,,''aest!|<" * 60, "<|endoftext|>"]
    texts = [
        *filter(None, EDGE_CASE_TEXTS),
        *("".join(rng.choices(alphabet, k=30)) for _ in range(3000)),
    ]
    encode = make_text_encoder(tokenizer.to_str())
    assert encode(pa.array(["", ""])).to_pylist() == [b"", b""]
    for text, ids in zip(
        texts, encode(pa.array(["skipped", *texts]).slice(1)).to_pylist(), strict=True
    ):
        assert ids == pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)


@pytest.mark.parametrize("known_bytes", [0, 9000, 1 << 20])
def test_word_cache_preserves_token_ids_across_batches(
    tokenizer, monkeypatch, known_bytes
):
    monkeypatch.setattr("litlode.llm.pieces._KNOWN_WORD_BYTES", known_bytes)
    encode = make_text_encoder(tokenizer.to_str())
    for text in [
        prose(0, 300),
        "12 34",
        prose(0, 300).upper(),
        *(prose(seed, 300) for seed in range(6)),
    ]:
        assert encode(pa.array([text])).to_pylist() == [
            pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)
        ]


def test_edge_case_documents_round_trip_through_packing(spark, tokenizer):
    docs = make_edge_case_documents(spark, "ids", "length")
    chunks_df = tokenize_and_chunk(
        docs, get_tokenizer_path(jobs.WORD_VOCABULARY), 64, 0
    )
    packed_df = pack_chunks(
        chunks_df.selectExpr("*", "1 AS offset", "2 AS rank", "3 AS row", "4 AS lane"),
        64,
    )
    rows = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert validate_and_count_sequences(
        [(row.sequence_id, row.offset, row.length) for row in rows], 64
    ) == len(sequences)
    assert collections.Counter(row[:5] for row in rows) == collections.Counter(
        expected_pieces(tokenizer, docs.collect(), 64)
    )
    for row in rows:
        assert (
            sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)
            and row.rank == 2
        )
        assert (row.offset, row.length, row.doc_id, row.piece) in sequences[
            row.sequence_id
        ].pieces


def test_packing_handles_empty_input_and_rejects_invalid_lengths(spark):
    empty_df = pack_chunks(jobs.build_training_chunks(make_documents(spark, [])))
    assert empty_df.collect() == assemble_sequences(empty_df).collect() == []
    chunks_df = spark.createDataFrame(
        [(1, 0, None), (2, 0, 0), (3, 0, 9), (4, 0, 8)],
        "doc_id int, piece int, length int",
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_chunks(chunks_df, 8)


def test_job_padding_overhead_is_under_one_percent(spark, tokenizer):
    rows = jobs.packed_pieces(spark, sample_folder()).collect()
    expected = expected_pieces(
        tokenizer, jobs.read_table(spark, sample_folder(), "documents").collect(), 2048
    )
    assert sorted(row[:5] for row in rows) == sorted(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected
    )
    num_sequences = validate_and_count_sequences(
        [(row.sequence_id, row.offset, row.length) for row in rows], 2048
    )
    assert num_sequences < 1.01 * sum(row.length for row in rows) / 2048
