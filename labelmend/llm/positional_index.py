"""A positional inverted index with exact phrase and proximity search, in pure Spark SQL."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmend.core.joins import null_safe_join_condition
from labelmend.llm import tables

# Number of rarest terms per phrase whose posting lists are used to generate candidates.
_LEADING_TERMS = 2
# Listing characters individually compiles to a bitset, which Java matches much faster than ranges.
_NOT_IN_WORDS = "".join(
    f"\\x{code:02x}" for code in range(128) if not chr(code).isalnum()
)
_SEPARATORS = f"[{_NOT_IN_WORDS}]+"
_DOCUMENT_KEY = ["doc_id", "text_hash"]
_MATCH_KEY = ["phrase_id", *_DOCUMENT_KEY, "start"]
_POSTINGS_SCHEMA = "term string, doc_id long, text_hash long, position int"


def words(text: Column) -> Column:
    """Split text into runs of ASCII alphanumeric and non-ASCII characters, preserving case."""
    return F.array_remove(F.split(text, _SEPARATORS), "")


def term_of(word: Column) -> Column:
    """Normalize a word to an index term by lowercasing ASCII letters only."""
    is_ascii = F.octet_length(word) == F.length(word)
    translated = F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return (
        F.when(is_ascii, F.lower(word))
        .when(word.rlike("[A-Z]"), translated)
        .otherwise(word)
    )


class PositionalIndex:
    """A Parquet index of the ``term``, document key and ``position`` of every word in a corpus.

    The index is partitioned by document, so building it needs no shuffle and frequent terms are
    spread across all files. Each file is sorted by term hash, then by document and position.
    """

    def __init__(self, documents: DataFrame, path: str) -> None:
        """Open the index at ``path``, which must have been built from ``documents``."""
        self.texts = _select_keyed_texts(documents)
        self.postings = documents.sparkSession.read.schema(_POSTINGS_SCHEMA).parquet(
            path
        )

    @classmethod
    def build(cls, documents: DataFrame, path: str) -> PositionalIndex:
        """Build a full-text index in a new directory. Null or empty texts produce no postings."""
        # A two-byte key lets Spark use its radix sort, which is fast and stable.
        sort_key = F.hash("term").bitwiseAND(0xFFFF)
        _build_postings(_select_keyed_texts(documents)).sortWithinPartitions(
            sort_key
        ).write.parquet(path)
        return cls(documents, path)

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return ``phrase_id``, ``document`` and ``start`` for each match of a phrase's ``terms``.

        The first term is at ``start``. With zero ``slop`` the other terms must follow it exactly.
        Otherwise each may be up to ``slop`` positions from its expected position, and one word may
        match several identical terms. ``phrase_id`` must be a unique long. An empty phrase matches
        nothing. Duplicate corpus rows count as one document.
        """
        with tables.workspace(phrases.sparkSession) as materialize:
            exploded = phrases.select(
                "phrase_id", F.posexplode("terms").alias("place", "term")
            )
            query_terms = materialize(
                exploded.withColumn(
                    "slop", F.when(F.col("place") > 0, slop).otherwise(0)
                )
            )
            frequencies = self._frequencies(
                materialize(query_terms.select("term").distinct())
            )
            ranked = materialize(_rank_terms_by_rarity(query_terms, frequencies))
            is_leading = F.col("rank") < _LEADING_TERMS
            candidates = materialize(
                _intersect_postings(self.postings, ranked.filter(is_leading))
            )
            matches = _verify_candidates(
                self.texts, ranked.filter(~is_leading), candidates
            )
            document = F.struct(*_DOCUMENT_KEY).alias("document")
            return tables.materialize_result(
                matches.select("phrase_id", document, "start"), "matches"
            )

    def _frequencies(self, terms: DataFrame) -> DataFrame:
        """Count postings per term, for at least the given terms. Only the counts are shuffled."""
        postings = self.postings
        if tables.is_broadcastable(terms, "term"):
            postings = postings.join(F.broadcast(terms), "term", "semi")
        return postings.groupBy("term").count()


def _select_keyed_texts(documents: DataFrame) -> DataFrame:
    keyed = documents.select(tables.document_key().alias("key"), tables.text())
    return keyed.select("key.*", "text")


def _build_postings(texts: DataFrame) -> DataFrame:
    trimmed_text = F.regexp_replace("text", f"^{_SEPARATORS}", "")
    exploded_words = F.posexplode(F.split(trimmed_text, _SEPARATORS)).alias(
        "position", "word"
    )
    tokens = texts.select(*_DOCUMENT_KEY, exploded_words).filter("word != ''")
    return tokens.select(
        term_of(F.col("word")).alias("term"), *_DOCUMENT_KEY, "position"
    )


def _rank_terms_by_rarity(query_terms: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Rank each phrase's terms from 0, rarest first. Drop phrases containing an unindexed term."""
    term_counts = query_terms.join(frequencies, "term", "left").fillna({"count": 0})
    sorted_terms = F.sort_array(
        F.collect_list(F.struct("count", "place", "slop", "term"))
    )
    phrases = (
        term_counts.groupBy("phrase_id")
        .agg(sorted_terms.alias("terms"))
        .filter("terms[0].count > 0")
    )
    ranked = phrases.select(
        "phrase_id",
        F.size("terms").alias("size"),
        F.posexplode("terms").alias("rank", "entry"),
    )
    return ranked.select(
        "phrase_id", "size", "rank", "entry.place", "entry.slop", "entry.term"
    )


def _allowed_offsets() -> Column:
    """Explode a term into one row per allowed offset from the start of its phrase."""
    return F.explode(
        F.sequence(F.col("place") - F.col("slop"), F.col("place") + F.col("slop"))
    )


def _intersect_postings(postings: DataFrame, leading_terms: DataFrame) -> DataFrame:
    """Find candidate starts by intersecting the leading terms' offset-adjusted posting lists."""
    term_postings = postings.join(
        tables.broadcast_if_small(leading_terms, "term"), "term"
    )
    with_offsets = term_postings.withColumn("distance", _allowed_offsets())
    starts = with_offsets.withColumn(
        "start", F.col("position") - F.col("distance")
    ).filter("start >= 0")
    num_matched = F.expr("bit_count(bit_or(shiftleft(1, rank)))").alias("found")
    match_counts = starts.groupBy(*_MATCH_KEY, "size").agg(num_matched)
    return match_counts.filter(F.col("found") == F.least("size", F.lit(_LEADING_TERMS)))


def _verify_candidates(
    texts: DataFrame, remaining_terms: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Keep the candidates that also match the remaining, more frequent terms of their phrase.

    Postings for the candidate documents are rebuilt from the texts, which are far cheaper to join
    than the stored postings.
    """
    candidate_hashes = tables.broadcast_if_small(
        candidates.select("text_hash").distinct()
    )
    candidate_postings = _build_postings(
        texts.join(candidate_hashes, "text_hash", "semi")
    )
    expected = candidates.join(remaining_terms.drop("size"), "phrase_id")
    expected = expected.withColumn("distance", _allowed_offsets())
    expected = expected.withColumn("position", F.col("start") + F.col("distance"))
    join_condition = null_safe_join_condition(
        expected, candidate_postings, [*_DOCUMENT_KEY, "position", "term"]
    )
    matched = expected.join(candidate_postings, join_condition, "semi")
    grouped = candidates.unionByName(matched, allowMissingColumns=True).groupBy(
        *_MATCH_KEY
    )
    num_missing = F.max(F.col("size") - F.col("found")) - F.size(F.collect_set("rank"))
    return (
        grouped.agg(num_missing.alias("missing"))
        .filter("missing = 0")
        .select(*_MATCH_KEY)
    )
