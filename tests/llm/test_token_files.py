"""Round-trip tests for range-coded blocks and token files."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from labelmend.llm import token_files
from labelmend.llm.range_coder import MAX_VOCABULARY, decode_block, encode_block
from labelmend.llm.token_files import (
    TokenFile,
    compute_file_offsets,
    read_token_files,
    write_token_files,
)
from labelmend.llm.tokens import Vocabulary
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
)


def measure_bits_per_token(ids, vocab_size):
    encoded = encode_block(ids, vocab_size)
    assert np.array_equal(decode_block(encoded, len(ids), vocab_size), ids)
    return 8 * len(encoded) / len(ids)


@settings(max_examples=25, deadline=None, database=None)
@given(
    st.sampled_from([1, 2, 256, 257, 65_536, 70_000]),
    st.integers(1, 3000),
    st.floats(1.05, 4),
)
def test_blocks_round_trip(vocab_size, num_tokens, skew):
    ranks = np.random.default_rng(num_tokens).zipf(skew, num_tokens)
    measure_bits_per_token(-ranks % vocab_size, vocab_size)


def test_compression_uses_every_context_order():
    rng = np.random.default_rng(0)
    num_tokens = 1 << 17
    assert measure_bits_per_token(rng.integers(1024, size=num_tokens), 1024) < 10.5
    assert measure_bits_per_token(rng.integers(4, size=num_tokens) * 200, 1024) < 2.6
    assert (
        measure_bits_per_token(np.resize(rng.permutation(1000), num_tokens), 1024) < 0.6
    )
    second_order_ids = [0, 1]
    while len(second_order_ids) < num_tokens:
        second_order_ids.append((second_order_ids[-1] + 3 * second_order_ids[-2]) % 101)
    assert measure_bits_per_token(np.array(second_order_ids), 1024) < 1.5


@pytest.mark.parametrize(
    "ids, vocabulary", [([5], 5), ([], 5), ([0], MAX_VOCABULARY + 1)]
)
def test_rejects_invalid_blocks(ids, vocabulary):
    with pytest.raises(ValueError):
        encode_block(np.array(ids), vocabulary)


def test_corrupt_block_raises_and_other_blocks_remain_readable(monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 100)
    ids = np.arange(250, dtype="<u4")
    index = np.array([(1, True, 250)], token_files._DOCUMENT)
    content = token_files._file_content(0, index, ids, 250)
    assert TokenFile(content).ids(90, 210).tolist() == list(range(90, 210))
    # Simulate corruption by flipping one bit.
    corrupt_file = TokenFile(content[:-9] + bytes([content[-9] ^ 1]) + content[-8:])
    assert corrupt_file.ids(100, 200).tolist() == list(range(100, 200))
    with pytest.raises(ValueError, match="Block 2"):
        corrupt_file.ids()
    with pytest.raises(ValueError, match="tables"):
        TokenFile(content[:33] + b"\xff" + content[34:])
    with pytest.raises(ValueError, match="Not a token file"):
        TokenFile(b"text")


def test_files_contain_all_rows_sorted_by_doc_id(spark, tmp_path):
    rows = [
        (i * 37 % 101, generate_text(i, i)) for i in range(101)
    ] + make_edge_case_documents()
    vocabulary = Vocabulary.load("byte_bpe_50k.json", end_id=2)
    output_dir = tmp_path / "tokens"
    write_token_files(
        documents(spark, rows), vocabulary, str(output_dir), ids_per_file=3000
    )
    tokens_df = read_token_files(spark, str(output_dir)).join(
        compute_file_offsets(spark, str(output_dir)), "file"
    )
    actual = sorted(
        tokens_df.collect(), key=lambda row: row.file_start + row.start_in_file
    )

    tokenizer = Tokenizer.from_str(vocabulary.definition)
    expected = [
        (i, np.uint32([*tokenizer.encode(t or "").ids, 2]).tobytes()) for i, t in rows
    ]
    assert collect_multiset(
        [(row.doc_id, row.ids) for row in actual]
    ) == collect_multiset(expected)
    sorted_doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in actual] == [*sorted_doc_ids, None, None]
    offsets = np.cumsum([0, *(row.n_tokens for row in actual)])
    assert [row.file_start + row.start_in_file for row in actual] == offsets[
        :-1
    ].tolist()
    files = [TokenFile(path.read_bytes()) for path in sorted(output_dir.glob("part-*"))]
    assert len(files) > 3
    assert b"".join(file.ids().tobytes() for file in files) == b"".join(
        row.ids for row in actual
    )


def test_duplicate_rows_are_written_by_multiple_tasks(spark, configure, tmp_path):
    configure("spark.sql.adaptive.enabled", False)
    vocabulary = Vocabulary.load("byte_bpe_50k.json", end_id=2)
    output_dir = tmp_path / "tokens"
    write_token_files(
        documents(spark, [(None, None)] * 9000), vocabulary, str(output_dir)
    )
    doc_counts = [
        len(TokenFile(path.read_bytes()).documents)
        for path in output_dir.glob("part-*")
    ]
    assert sum(doc_counts) == 9000 and max(doc_counts) < 4500


def test_task_retry_after_partial_write_leaves_no_duplicates(spark, tmp_path):
    original_file_content = token_files._file_content

    def fail_first_attempt(file_index, *args):
        if file_index % 2 and TaskContext.get().attemptNumber() == 0:
            raise OSError("a made-up loss of this task")
        return original_file_content(file_index, *args)

    rows = [(i, generate_text(i, 50)) for i in range(30)]
    output_dir = str(tmp_path / "tokens")
    vocabulary = Vocabulary.load("byte_bpe_50k.json", end_id=2)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(token_files, "_file_content", fail_first_attempt)
        write_token_files(
            documents(spark, rows), vocabulary, output_dir, ids_per_file=400
        )
    assert collect_multiset(
        read_token_files(spark, output_dir), "doc_id"
    ) == collect_multiset([(i,) for i in range(30)])


def test_empty_input_round_trips(spark, tmp_path):
    output_dir = str(tmp_path / "tokens")
    write_token_files(
        documents(spark, []), Vocabulary.load("byte_bpe_50k.json", 2), output_dir
    )
    assert (
        read_token_files(spark, output_dir).count()
        == compute_file_offsets(spark, output_dir).count()
        == 0
    )
