"""Exact substring deduplication: remove every passage of a given length that repeats in a corpus.

A *window* is any ``window`` consecutive bytes of a document. Its *anchor* is its shorter substring
with the minimum hash (see ``winnowing``). Equal windows have equal anchors, and adjacent windows
usually share one, so a sparse suffix array over the anchors that occur more than once is enough.
Spark partitions it by anchor. Each task sorts the suffixes that start at its anchors and the
reversed prefixes that end there; the two longest-common-prefix (LCP) arrays identify the equal
windows around the anchors. Hashes are only used for partitioning; matches compare actual bytes.

A skewed anchor that is too frequent for one task is salted into parts. Each part finds its local
repeats and forwards its distinct excerpts to another pass with longer, more selective anchors.
Once anchors span whole windows, each part forwards a single excerpt, which guarantees termination.

Windows can also be measured in words, in which case the same steps run on words instead of bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelmend.core.joins import lookup_join
from labelmend.core.ranking import top_n_per_group
from labelmend.llm import tables, winnowing
from labelmend.llm.batches import (
    to_binary_array,
    split_batches_by_size,
    map_batches,
    rebatch_by_group,
)
from labelmend.llm.suffix_sort import Suffixes
from labelmend.llm.symbols import ByteSymbols, SymbolUnit, Words

WINDOW_BYTES = 400
PASSAGE_WORDS = 51
MAX_GROUP_SIZE = 8192

# Bounds task memory: each suffix in a group needs eight bytes of hashes per window byte.
_MAX_WINDOW = 1000
# Long documents are split into overlapping sections, each with this many window start positions.
_SECTION_WINDOWS = 1 << 14
_BATCH_BYTES = 4 << 20
# Words can be arbitrarily long, so an excerpt counts towards the group limit once per this many
# bytes.
_EXCERPT_BYTES = 2 * _MAX_WINDOW
_SLACK_SHRINK_FACTOR = 8

_PIECE_KEY = ["document", "offset"]
_LOCATION_SCHEMA = f"document {tables.DOCUMENT_KEY_TYPE}, offset int"
_ANCHORS_SCHEMA = (
    f"{_LOCATION_SCHEMA}, anchor long, start int, before int, size int, echo int"
)
_SORTED_SPANS_SCHEMA = f"{_LOCATION_SCHEMA}, start int, stop int, content binary"
# Matches a truncated UTF-8 sequence at either end of a segment decoded as Latin-1.
_PARTIAL_UTF8_PATTERN = (
    r"\A[\x80-\xBF]+|(?:[\xC0-\xFF]|[\xE0-\xFF][\x80-\xBF]|[\xF0-\xFF][\x80-\xBF]{2})\z"
)


def find_repeated_spans(
    documents: DataFrame, window: int = WINDOW_BYTES, group_limit: int = MAX_GROUP_SIZE
) -> DataFrame:
    """Return the ``document`` key and maximal repeated byte ``spans`` of documents with repeats.

    ``group_limit`` is the approximate maximum number of suffixes a task sorts for one anchor. It
    does not affect the results.
    """
    return _find_spans(documents, [(ByteSymbols, window)], group_limit)


def find_repeated_word_spans(
    documents: DataFrame, words: int = PASSAGE_WORDS, group_limit: int = MAX_GROUP_SIZE
) -> DataFrame:
    """Like ``find_repeated_spans``, but for repeated sequences of ``words`` consecutive words.

    Words are compared exactly, ignoring differences in the ASCII whitespace between them. A span
    runs from the first byte of its first word to the last byte of its last word.
    """
    return _find_spans(documents, [(Words, words)], group_limit)


def remove_repeats(
    documents: DataFrame,
    window: int = WINDOW_BYTES,
    group_limit: int = MAX_GROUP_SIZE,
    words: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte sequence that occurs elsewhere in the corpus.

    If ``words`` is set, the spans from ``find_repeated_word_spans`` are also removed, regardless of
    their byte length. Both kinds of span are detected on the original input.

    All occurrences are removed, including overlapping ones and those within a single document.
    Every row is returned with these columns added or replaced: ``spans`` (``start`` and ``stop`` of
    each maximal removed range), ``kept_bytes`` (the exact remaining bytes) and ``kept_text`` (the
    same, without partial UTF-8 characters at span boundaries). Null text is treated as empty and
    stays null. Duplicate rows count as repeats regardless of id. Empty input gives empty output.
    """
    join_key = tables.unique_column_name(documents, "document")
    window_specs = (
        [(ByteSymbols, window)]
        if words is None
        else [(ByteSymbols, window), (Words, words)]
    )
    spans = _find_spans(documents, window_specs, group_limit).withColumnRenamed(
        "document", join_key
    )
    joined = (
        documents.drop("spans")
        .withColumn(join_key, tables.document_key())
        .join(spans, join_key, "left")
    )
    content = tables.text().cast("binary")
    is_unchanged = F.col("spans").isNull()
    segments = F.zip_with(
        F.array_prepend("spans.stop", 0),
        F.array_append("spans.start", F.length(content)),
        lambda start, stop: F.decode(
            content.substr(start + 1, stop - start), "ISO-8859-1"
        ),
    )
    trimmed_segments = F.transform(
        segments, lambda segment: F.regexp_replace(segment, _PARTIAL_UTF8_PATTERN, "")
    )
    return joined.drop(join_key).withColumns(
        {
            "spans": F.coalesce("spans", F.array()),
            "kept_bytes": F.when(is_unchanged, content).otherwise(
                _concat_bytes(segments)
            ),
            "kept_text": F.when(
                ~is_unchanged, _concat_bytes(trimmed_segments).cast("string")
            ).otherwise(F.col("text")),
        }
    )


def _concat_bytes(latin_1_segments: Column) -> Column:
    return F.encode(F.array_join(latin_1_segments, ""), "ISO-8859-1")


def _find_spans(
    documents: DataFrame, window_specs: list[tuple[SymbolUnit, int]], group_limit: int
) -> DataFrame:
    """Return the maximal spans covered by repeated windows of any given (unit, length) pair."""
    if (
        not all(1 <= window <= _MAX_WINDOW for _, window in window_specs)
        or group_limit < 4
    ):
        raise ValueError(
            f"window must be from 1 to {_MAX_WINDOW} and group_limit at least 4"
        )
    with tables.workspace(documents.sparkSession) as materialize:
        spans = [
            _run_passes(documents, *spec, group_limit, materialize)
            for spec in window_specs
        ]
        return tables.materialize_result(
            _merge_spans(reduce(DataFrame.union, spans)), "repeats"
        )


def _run_passes(
    documents: DataFrame,
    unit: SymbolUnit,
    window: int,
    group_limit: int,
    materialize: tables.Materializer,
) -> DataFrame:
    """Return possibly overlapping byte spans whose union covers exactly the repeated windows."""
    pieces = (_split_word_sections if unit is Words else _split_byte_sections)(
        documents, window
    )
    slack, spans = window * 3 // 4, []
    excerpt_weight = F.least(
        F.ceil(F.col("size") / _EXCERPT_BYTES), F.lit(group_limit // 4)
    )
    num_parts = F.ceil(F.sum(excerpt_weight) / group_limit).alias("parts")
    while not spans or not pieces.isEmpty():
        anchors = materialize(
            map_batches(
                pieces, partial(_find_anchors, unit, window, slack), _ANCHORS_SCHEMA
            )
        )
        counts = anchors.groupBy("anchor").agg(F.count("*").alias("count"), num_parts)
        part_counts = materialize(counts.filter("count > 1").drop("count"))
        excerpts = _extract_excerpts(
            pieces, lookup_join(anchors, part_counts, "anchor", "inner"), len(spans)
        )
        grouped = excerpts.repartition("anchor", "part").sortWithinPartitions(
            "anchor", "part"
        )
        results = materialize(
            map_batches(
                grouped,
                partial(_sort_groups, unit, window, slack),
                _SORTED_SPANS_SCHEMA,
            )
        )
        repeated = results.filter("start IS NOT NULL").select(
            "document", "start", "stop"
        )
        spans.append(repeated.union(_find_periodic_spans(anchors)))
        pieces = results.filter("content IS NOT NULL").select(*_PIECE_KEY, "content")
        slack //= _SLACK_SHRINK_FACTOR
    return reduce(DataFrame.union, spans)


def _select_contents(documents: DataFrame, min_bytes: int) -> DataFrame:
    return documents.select(
        tables.document_key().alias("document"),
        tables.text().cast("binary").alias("content"),
    ).filter(F.length("content") >= min_bytes)


def _split_byte_sections(documents: DataFrame, window: int) -> DataFrame:
    """Split documents into bounded-size sections so that each window falls in exactly one."""
    contents = _select_contents(documents, window)
    offsets = F.sequence(
        F.lit(0), F.length("content") - window, F.lit(_SECTION_WINDOWS)
    )
    section = F.substring("content", F.col("offset") + 1, _SECTION_WINDOWS + window - 1)
    return contents.withColumn("offset", F.explode(offsets)).select(
        *_PIECE_KEY, section.alias("content")
    )


def _split_word_sections(documents: DataFrame, window: int) -> DataFrame:
    """Split documents at word boundaries into sections that overlap by ``window - 1`` words."""
    contents = _select_contents(documents, 2 * window - 1)
    size = F.length("content")
    pattern = F.lit(
        rf"(?s).{{1,{_SECTION_WINDOWS}}}+\S*+(?=((?:\s++\S++){{0,{window - 1}}}+))"
    )
    strides, overlaps = (
        F.transform(
            F.regexp_extract_all(F.decode("content", "ISO-8859-1"), pattern, i),
            F.length,
        )
        for i in (0, 1)
    )
    offsets = F.aggregate(
        strides,
        F.array(F.lit(0)),
        lambda acc, n: F.array_append(acc, F.element_at(acc, -1) + n),
    )
    extents = F.arrays_zip(
        offsets.alias("offset"),
        F.zip_with(strides, overlaps, lambda a, b: a + b).alias("size"),
    )
    full_extent = F.array(F.struct(F.lit(0).alias("offset"), size.alias("size")))
    exploded = contents.select(
        "*", F.inline(F.when(size > _SECTION_WINDOWS, extents).otherwise(full_extent))
    )
    section = F.substring("content", F.col("offset") + 1, F.col("size"))
    # This filter also drops the final offset, which has no stride and therefore a null section.
    has_window = section.cast("string").rlike(rf"\A\s*+(?:\S++\s++){{{window - 1}}}+\S")
    return exploded.filter(has_window).select(*_PIECE_KEY, section.alias("content"))


def _extract_excerpts(
    pieces: DataFrame, repeated_anchors: DataFrame, seed: int
) -> DataFrame:
    """For each occurrence of a repeated anchor, extract the text of the windows that share it."""
    occurrence = F.struct("anchor", "parts", "start", "before", "size")
    occurrences = repeated_anchors.groupBy(*_PIECE_KEY).agg(
        F.collect_set(occurrence).alias("wanted")
    )
    # Salting cannot spread identical rows across parts, and two copies suffice to detect a repeat.
    capped_pieces = top_n_per_group(pieces, _PIECE_KEY, [F.lit(0)], 2, "copy")
    exploded = capped_pieces.join(occurrences, _PIECE_KEY).select(
        *_PIECE_KEY, "content", F.inline("wanted")
    )
    offset = F.col("offset") + F.col("start")
    return exploded.select(
        "anchor",
        F.pmod(F.xxhash64("document", offset, F.lit(seed)), "parts").alias("part"),
        (F.col("parts") > 1).alias("is_split"),
        "document",
        offset.alias("offset"),
        "before",
        F.substring("content", F.col("start") + 1, F.col("size")).alias("content"),
    )


def _find_periodic_spans(anchors: DataFrame) -> DataFrame:
    start = F.col("offset") + F.col("start")
    stop = start + F.col("size") + F.col("echo")
    return anchors.filter("echo > 0").select("document", start, stop)


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    document_window = Window.partitionBy("document").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        document_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_run_start = F.coalesce(F.col("start") > prev_max_stop, F.lit(True))
    runs = spans.distinct().withColumn("is_first", is_run_start.cast("int"))
    runs = runs.withColumn("run", F.sum("is_first").over(document_window)).groupBy(
        "document", "run"
    )
    merged = runs.agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    return merged.groupBy("document").agg(
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans")
    )


def _find_anchors(
    unit: SymbolUnit, window: int, slack: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of windows that share an anchor of ``window - slack`` symbols.

    ``before`` is measured in symbols; ``start`` and ``size`` are in bytes. ``echo`` is the number
    of bytes by which consecutive copies of the excerpt extend it.
    """
    for batch in split_batches_by_size(batches, "content", _BATCH_BYTES):
        tokenized = unit(batch["content"])
        excerpts = winnowing.extract_excerpts(
            tokenized.hashes(), tokenized.bounds, window, slack
        )
        excerpts, extension = winnowing.collapse_periodic_excerpts(
            tokenized.symbols, tokenized.bounds, excerpts
        )
        start, stop = tokenized.byte_spans(
            excerpts.text, excerpts.start, excerpts.start + excerpts.size
        )
        _, extended_stop = tokenized.byte_spans(
            excerpts.text, excerpts.start, excerpts.start + excerpts.size + extension
        )
        span_columns = np.int32(
            [start, excerpts.before, stop - start, extended_stop - stop]
        )
        columns = [
            *batch.select(_PIECE_KEY).take(excerpts.text).columns,
            excerpts.anchor,
            *span_columns,
        ]
        yield pa.record_batch(
            columns, [*_PIECE_KEY, "anchor", "start", "before", "size", "echo"]
        )


def _sort_groups(
    unit: SymbolUnit, window: int, slack: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each excerpt's repeated span, if any, and its content if it needs another pass."""
    for batch, groups in rebatch_by_group(batches, ("anchor", "part")):
        tokenized = unit(batch["content"])
        rows = np.arange(len(batch))
        symbols = tokenized.symbols
        bounds = tokenized.bounds
        anchor_offset = batch["before"].to_numpy()
        anchor_pos = bounds[:-1] + anchor_offset
        forward_sort = Suffixes(symbols, anchor_pos, bounds[1:], window).sort(groups)
        reversed_prefixes = Suffixes(
            symbols[::-1], len(symbols) - anchor_pos, len(symbols) - bounds[:-1], slack
        )
        backward_sort = reversed_prefixes.sort(groups)
        min_lead, max_lead = _find_repeat_lead_bounds(
            forward_sort, backward_sort, window, slack
        )

        needs_next_pass = np.zeros(len(batch), bool)
        salted_rows = np.flatnonzero(batch["is_split"].to_numpy(zero_copy_only=False))
        serialized = to_binary_array(symbols.view(np.uint8), bounds * symbols.itemsize)
        content_ids = (
            serialized.take(salted_rows).dictionary_encode().indices.to_numpy()
        )
        # Deduplicate within each part only, since copies in different parts have not been compared.
        needs_next_pass[
            salted_rows[
                np.unique(groups[salted_rows] << 32 | content_ids, return_index=True)[1]
            ]
        ] = True

        offset = batch["offset"].to_numpy()
        is_unique = max_lead < 0
        first_start, last_start = np.where(
            is_unique, 0, [anchor_offset - max_lead, anchor_offset - min_lead]
        )
        start, stop = np.int32(
            tokenized.byte_spans(rows, first_start, last_start + window)
        )
        results = {
            "document": batch["document"],
            "offset": batch["offset"],
            "start": pa.array(offset + start, mask=is_unique),
            "stop": pa.array(offset + stop, mask=is_unique),
            "content": batch["content"].take(pa.array(rows, mask=~needs_next_pass)),
        }
        yield pa.record_batch(results).filter(needs_next_pass | ~is_unique)


def _find_repeat_lead_bounds(
    forward_sort: tuple[np.ndarray, np.ndarray],
    backward_sort: tuple[np.ndarray, np.ndarray],
    window: int,
    slack: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum lead of the repeated windows around each anchor.

    A window's *lead* is the number of symbols from its start to its anchor. The maximum is -1 if no
    window repeats. Windows with lead ``n`` are equal if their anchors fall in the same run of the
    backward order with LCP at least ``n``, and of the forward order with LCP at least
    ``window - n``. All windows contain the anchor, so the outermost two cover those between them.
    """
    (forward_order, forward_lcp), (backward_order, backward_lcp) = (
        forward_sort,
        backward_sort,
    )
    count = len(forward_order)
    backward_rank = np.argsort(backward_order)[forward_order]
    min_lead = np.full(count, slack, np.int32)
    max_lead = np.full(count, -1, np.int32)
    for lead in range(slack + 1):
        class_ids = (
            np.cumsum(forward_lcp < window - lead) * count
            + np.cumsum(backward_lcp < lead)[backward_rank]
        )
        class_ids, rows = np.divmod(np.sort(class_ids * count + forward_order), count)
        equals_previous = np.pad(class_ids[1:] == class_ids[:-1], 1)
        repeated_rows = rows[equals_previous[1:] | equals_previous[:-1]]
        min_lead[repeated_rows[max_lead[repeated_rows] < 0]] = lead
        max_lead[repeated_rows] = lead
    return min_lead, max_lead
