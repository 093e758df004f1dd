"""Queries that run each corpus operator on a full table, replacing large outputs with digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmend.core.scratch import new_scratch_path
from labelmend.core.sizes import repartition_if_small
from labelmend.llm import (
    decontamination,
    main_text,
    packing,
    repeats,
    sharding,
    simhash,
    tables,
    token_files,
    toxicity,
)
from labelmend.llm.neighbours import IndexSettings, NeighbourIndex
from labelmend.llm.tokens import Vocabulary
from labelmend.sources.tables import load_table


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        load_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def load_packing_vocabulary() -> Vocabulary:
    return Vocabulary.load("word_bpe_49k.json", end_id=1)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    pieces = packing.split_into_pieces(
        _load_documents(spark, data_dir), load_packing_vocabulary()
    )
    digest = F.crc32("ids").alias("ids_crc32")
    return packing.pack_pieces(
        pieces.select("doc_id", "start", "length", digest, "doc_tokens")
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on ``labels``, holding out a fifth of the document ids."""
    train_labels = load_table(spark, data_dir, "labels").filter(~_is_held_out())
    return toxicity.fit_toxicity(load_table(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag those held out from training."""
    scored = toxicity.add_toxicity_score(
        _load_documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def coded_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write range-coded token files, then read them back and summarize each document."""
    output_path = new_scratch_path(spark, "tokens")
    vocabulary = Vocabulary.load("byte_bpe_50k.json", end_id=2)
    token_files.write_token_files(
        load_table(spark, data_dir, "documents"), vocabulary, output_path
    )
    decoded = token_files.read_token_files(spark, output_path).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    start = (F.col("file_start") + F.col("start_in_file")).alias("start")
    with_offsets = decoded.join(
        token_files.compute_file_offsets(spark, output_path), "file"
    )
    return with_offsets.select("doc_id", start, "n_tokens", "ids_crc32")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte passages and summarize what each document loses and retains.

    A repeated passage of over 50 words can be too short to be removed. ``n_repeated_word_bytes``
    counts the bytes in all such passages, removed or not.
    """
    documents = _load_documents(spark, data_dir)
    num_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    digests = repeats.remove_repeats(documents).select(
        tables.document_key().alias("document"),
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
    covered_bytes = F.aggregate(
        F.coalesce("spans", F.array()),
        F.lit(0).cast("long"),
        lambda total, span: total + span["stop"] - span["start"],
    )
    joined = digests.join(
        repeats.find_repeated_word_spans(documents), "document", "left"
    )
    return joined.withColumn("n_repeated_word_bytes", covered_bytes).drop(
        "document", "spans"
    )


def hashed_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to shards of at most 16 MiB and return the shard assignments."""
    documents = load_table(spark, data_dir, "documents")
    return sharding.write_shards(documents, new_scratch_path(spark, "shards")).select(
        "doc_id",
        "shard",
        "n_bytes",
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings = load_table(spark, data_dir, "embeddings")
    index = NeighbourIndex.build(embeddings, IndexSettings(neighbours=5))
    return index.search(embeddings.filter(F.col("vec_id") % 50 == 0))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = load_table(spark, data_dir, "pages").select("page_id", "url", "html")
    texts = main_text.extract_main_text(
        repartition_if_small(pages), main_text.fit_block_labeller(pages)
    )
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its connected component.

    Documents are linked when their fingerprints are within a Hamming distance of two.
    """
    return simhash.group_near_duplicates(_load_documents(spark, data_dir)).select(
        "document.doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    marked = decontamination.mark_contamination(
        _load_documents(spark, data_dir), load_table(spark, data_dir, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return marked.select(
        "doc_id",
        "n_words",
        F.size("hit_positions").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.size("hit_positions") > 0).alias("contaminated"),
    )


_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, {_WORDS_SQL} AS words FROM documents),
windows AS (
    SELECT item_id, least(len(words), 10) AS size, words[start:start + 9] AS run
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 8, 2))) AS start
        FROM (SELECT item_id, {_WORDS_SQL} AS words FROM benchmark) WHERE len(words) > 0)),
runs AS (
    SELECT row_no, unnest(range(1, len(words) + 1)) AS start,
        unnest([words[i:i + size - 1] FOR i IN range(1, len(words) + 1)]) AS run
    FROM texts, (SELECT DISTINCT size FROM windows)),
hits AS (
    SELECT row_no, CAST(item_id AS VARCHAR) AS item, unnest(range(start, start + size)) AS place
    FROM runs JOIN windows USING (run))
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM (SELECT row_no, doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (row_no)
GROUP BY row_no, doc_id, n_words"""
