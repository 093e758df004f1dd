"""Read and write compressed binary files of token ids, in ascending ``doc_id`` order.

Each file is self-describing and contains only whole documents. All numbers are little-endian.

=========  ===============================================================================
header     magic ``LMT1``, vocabulary size (u32), file sort key ``place`` (i64),
           token count (i64), document count (i64)
documents  per document: id (i64), id-is-not-null flag (u8), token count (i64)
blocks     per 2 ** 21 ids: compressed size, CRC-32 of the payload and of the ids (3 u32)
checksum   CRC-32 of all the above (u32)
payload    the range-coded blocks, followed by one line feed
=========  ===============================================================================
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelmend.llm import tables
from labelmend.llm.batches import to_binary_array
from labelmend.llm.lots import chunk_duplicates
from labelmend.llm.range_coder import BLOCK_IDS, decode_block, encode_block
from labelmend.llm.tokens import ID_TYPE, EncodedBatch, Vocabulary, make_batch_encoder

IDS_PER_FILE = 8_000_000

_MAGIC = b"LMT1"
_HEADER = "<4sIqqq"
_HEADER_BYTES = struct.calcsize(_HEADER)
_PLACE_AT, _COUNT_AT = 8, 16
_CHECKSUM_BYTES = 4
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("size", "<i8")])
_BLOCK = np.dtype([("size", "<u4"), ("code_crc", "<u4"), ("ids_crc", "<u4")])
# A file's ``place`` is its partition id followed by this many bits for its index in the partition.
_FILE_BITS = 24
_READ = "doc_id long, file long, start_in_file long, n_tokens long, ids binary"


class TokenFile:
    """Reader for one token file. Corruption raises ``ValueError`` instead of returning wrong ids."""

    def __init__(self, content: bytes | memoryview) -> None:
        if len(content) < _HEADER_BYTES or content[: len(_MAGIC)] != _MAGIC:
            raise ValueError("Not a token file")
        header = struct.unpack_from(_HEADER, content)
        _, self._vocabulary, self.place, self.count, num_documents = header
        blocks_offset = _HEADER_BYTES + num_documents * _DOCUMENT.itemsize
        checksum_offset = blocks_offset + -(-self.count // BLOCK_IDS) * _BLOCK.itemsize
        payload_offset = checksum_offset + _CHECKSUM_BYTES
        if content[checksum_offset:payload_offset] != _compute_checksum(
            content[:checksum_offset]
        ):
            raise ValueError("The tables of a token file are damaged")
        self.documents = np.frombuffer(content[_HEADER_BYTES:blocks_offset], _DOCUMENT)
        self._blocks = np.frombuffer(content[blocks_offset:checksum_offset], _BLOCK)
        self._code_stops = payload_offset + np.cumsum(
            self._blocks["size"], dtype=np.int64
        )
        self._content = content

    def ids(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, decoding only the overlapping blocks."""
        start, stop, _ = slice(start, stop).indices(self.count)
        if start >= stop:
            return np.empty(0, ID_TYPE)
        block_numbers = range(start // BLOCK_IDS, -(-stop // BLOCK_IDS))
        offset = block_numbers.start * BLOCK_IDS
        return np.concatenate(list(map(self._block, block_numbers)))[
            start - offset : stop - offset
        ]

    def _block(self, number: int) -> np.ndarray:
        size, payload_crc, ids_crc = self._blocks[number].tolist()
        payload = self._content[
            self._code_stops[number] - size : self._code_stops[number]
        ]
        if crc32(payload) != payload_crc:
            raise ValueError(f"Block {number} of a token file is damaged")
        ids = decode_block(
            payload, min(BLOCK_IDS, self.count - number * BLOCK_IDS), self._vocabulary
        )
        if crc32(ids) != ids_crc:
            raise ValueError(
                f"The ids of block {number} of a token file fail their checksum"
            )
        return ids


def write_token_files(
    documents: DataFrame,
    vocabulary: Vocabulary,
    folder: str,
    ids_per_file: int = IDS_PER_FILE,
) -> None:
    """Tokenize documents and write files of about ``ids_per_file`` token ids to a new folder.

    A null or empty text produces only the end id. Every row is written: null ids sort last, and
    rows sharing an id are ordered by text hash. Heavily duplicated rows are spread across tasks to
    avoid skew. A document is never split across files. Other columns are ignored. Files are
    published through Spark's commit protocol, so a failed task leaves no partial output.
    """
    encode = make_batch_encoder(documents.sparkSession, vocabulary)
    vocab_size = vocabulary.size()

    def serialize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_file_id = TaskContext.get().partitionId() << _FILE_BITS
        for file_id, (doc_table, ids) in enumerate(
            _group_into_files(encode(batches), ids_per_file), first_file_id
        ):
            yield pa.record_batch(
                {"content": [_file_content(file_id, doc_table, ids, vocab_size)]}
            )

    sort_cols = (F.asc_nulls_last("doc_id"), "text_hash", "lot")
    chunked_df = chunk_duplicates(
        documents.select(tables.doc_id(), tables.text()), F.col("doc_id")
    )
    chunked_df = chunked_df.withColumn("text_hash", F.xxhash64("text"))
    sorted_df = chunked_df.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    # The text writer outputs a string's bytes unchanged, on any file system.
    contents_df = sorted_df.mapInArrow(serialize_partition, "content binary").select(
        F.col("content").cast("string")
    )
    contents_df.write.option("maxRecordsPerFile", 1).text(folder, compression="none")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``doc_id``, ``file``, ``start_in_file``, ``n_tokens`` and 32-bit ``ids`` per document."""
    return _read_file_contents(spark, folder).mapInArrow(_decode_documents, _READ)


def compute_file_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ``file`` with ``file_start``, the total token count of all preceding files.

    Running totals are computed within the partition that wrote the files, so the single-task
    global window only processes one total per partition.
    """
    headers_df = _read_file_contents(spark, folder).select(
        _read_header_field(_PLACE_AT).alias("file"),
        _read_header_field(_COUNT_AT).alias("size"),
    )
    files_df = tables.materialize_result(
        headers_df.withColumn("part", F.shiftright("file", _FILE_BITS)), "headers"
    )
    partition_offset = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    offset_in_partition = F.sum("size").over(
        Window.partitionBy("part").orderBy("file")
    ) - F.col("size")
    partition_sizes_df = files_df.groupBy("part").agg(F.sum("size").alias("size"))
    with_offset_df = files_df.join(
        partition_sizes_df.select("part", partition_offset.alias("before")), "part"
    )
    return with_offset_df.select(
        "file", (F.col("before") + offset_in_partition).alias("file_start")
    )


def _read_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .load(folder)
        .filter("length > 0")
        .select("content")
    )


def _read_header_field(offset: int) -> Column:
    big_endian = F.concat(
        *(F.substring("content", offset + byte, 1) for byte in range(8, 0, -1))
    )
    return F.conv(F.hex(big_endian), 16, 10).cast("long")


def _group_into_files(
    encoded_batches: Iterable[EncodedBatch], ids_per_file: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each file's document table and token ids, rolling over at ``ids_per_file`` ids."""
    doc_chunks = []
    id_chunks = []
    remaining = ids_per_file
    for batch, ids, bounds in encoded_batches:
        doc_table = np.empty(len(batch), _DOCUMENT)
        doc_table["doc_id"] = batch["doc_id"].fill_null(0)
        doc_table["has_id"], doc_table["size"] = batch["doc_id"].is_valid(), np.diff(
            bounds
        )
        start = 0
        while start < len(doc_table):
            stop = min(
                np.searchsorted(bounds, bounds[start] + remaining), len(doc_table)
            )
            doc_chunks.append(doc_table[start:stop])
            id_chunks.append(ids[bounds[start] : bounds[stop]])
            start = stop
            remaining = remaining - len(id_chunks[-1])
            if remaining <= 0:
                yield _concat_and_clear(doc_chunks), _concat_and_clear(id_chunks)
                remaining = ids_per_file
    if id_chunks:
        yield _concat_and_clear(doc_chunks), _concat_and_clear(id_chunks)


def _concat_and_clear(chunks: list[np.ndarray]) -> np.ndarray:
    combined = np.concatenate(chunks)
    chunks.clear()
    return combined


def _compute_checksum(content: bytes | memoryview) -> bytes:
    return crc32(content).to_bytes(_CHECKSUM_BYTES, "little")


def _file_content(
    place: int, documents: np.ndarray, ids: np.ndarray, vocabulary: int
) -> bytes:
    payloads, block_table = [], []
    for start in range(0, len(ids), BLOCK_IDS):
        block = ids[start : start + BLOCK_IDS]
        payloads.append(encode_block(block, vocabulary))
        block_table.append((len(payloads[-1]), crc32(payloads[-1]), crc32(block)))
    header = struct.pack(_HEADER, _MAGIC, vocabulary, place, len(ids), len(documents))
    metadata = header + documents.tobytes() + np.array(block_table, _BLOCK).tobytes()
    return b"".join([metadata, _compute_checksum(metadata), *payloads])


def _decode_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch["content"]:
            token_file = TokenFile(memoryview(content.as_py()))
            doc_table = token_file.documents
            bounds = np.append(0, np.cumsum(doc_table["size"]))
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        doc_table["doc_id"].copy(), mask=~doc_table["has_id"]
                    ),
                    "file": np.full(len(doc_table), token_file.place),
                    "start_in_file": bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": to_binary_array(token_file.ids(), bounds * ID_TYPE.itemsize),
                }
            )
