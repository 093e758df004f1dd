"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Every stage except the last returns a DataFrame of documents.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmend import build_session
from labelmend.core.scratch import new_scratch_path
from labelmend.functions.columns import named
from labelmend.llm import decontamination, packing, repeats, simhash, tables, toxicity
from labelmend.llm.queries import load_packing_vocabulary, toxicity_model
from labelmend.sources.tables import load_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents flagged as toxic by the classifier trained on ``labels``.

    Remaining rows are unchanged. Null text is scored as an empty string, and duplicate rows are
    either all kept or all dropped.
    """
    return toxicity.drop_toxic(docs, toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the row with the lowest id in each near-duplicate cluster.

    Remaining rows are unchanged. Null and empty texts form a single cluster. Exact duplicates are
    reduced to one row, and null ids sort last.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated passages of at least 400 bytes or more than 50 words.

    Rows left empty by the removal are dropped, and ``n_chars`` is recomputed for modified texts.
    All other rows, including those with null or empty text, are unchanged.
    """
    nested_df = docs.select(
        "doc_id", "text", F.struct(*map(named, docs.columns)).alias("row")
    )
    deduped_df = repeats.remove_repeats(nested_df, words=repeats.PASSAGE_WORDS)
    is_unchanged = F.size("spans") == 0
    updated_row = F.col("row").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        length = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", length)
    row = F.when(is_unchanged, F.col("row")).otherwise(updated_row).alias("row")
    return (
        deduped_df.filter(is_unchanged | (F.col("kept_text") != ""))
        .select(row)
        .select("row.*")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that share a word 10-gram with any item in ``benchmark``.

    Remaining rows are unchanged. Null and empty texts have no words and are kept. Duplicate rows
    are either all kept or all dropped.
    """
    return decontamination.drop_contaminated(
        docs, load_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, split them into chunks and pack those into 2,048-token sequences.

    Returns one row per chunk with its token ids and position in a sequence. Null or empty text
    yields only the end-of-text token. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    packed_df = packing.pack_pieces(
        packing.split_into_pieces(docs, load_packing_vocabulary())
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    scratch_dir = new_scratch_path(spark, "corpus")
    df = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        df = tables.store(stage(spark, df, sf_dir), f"{scratch_dir}/{name}")
    return df


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "tables", help="folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new Parquet table for the padded sequences")
    options = parser.parse_args()
    packing.assemble_sequences(run(build_session(), options.tables)).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
