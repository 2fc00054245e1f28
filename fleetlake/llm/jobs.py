"""The corpus operators applied to a folder of tables.

Every job takes ``(spark, data_dir)`` and returns one row per document with
the figures a corpus team reviews.  ``data_dir`` holds ``documents.parquet``
and, for the leak search, ``benchmark.parquet``.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from fleetlake.llm.decontamination import find_leaks
from fleetlake.llm.fingerprints import compare_with_next, fingerprint, likeness
from fleetlake.llm.language_model import score_texts
from fleetlake.llm.languages import identify_languages, train_languages
from fleetlake.llm.licenses import scan_licenses
from fleetlake.llm.mixing import mix_sources
from fleetlake.llm.near_duplicates import near_duplicates
from fleetlake.llm.nearest_neighbours import build_index, search
from fleetlake.llm.repeats import remove_repeats
from fleetlake.llm.secrets import STRONG, find_secrets
from fleetlake.llm.token_counts import count_tokens
from fleetlake.llm.vector_codes import compress_vectors

CONTEXT_TOKENS = 512


def read_table(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def fold(folds: int) -> Column:
    """The fold of a document, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def word_count(column: str = "text") -> Column:
    """The number of words between white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(column, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and an edited copy, whose second half is the start of the next document.

    Shows how the likeness of fingerprints follows that of the texts.
    """

    def compare(pairs):
        known: dict[str, str] = {}
        held = None
        for doc_id, text, following in pairs:
            half = len(text) // 2
            edited = text[: len(text) - half] + following[:half]
            own = held[1] if held and held[0] == text else fingerprint(text, known)
            changed, after = fingerprint(edited, known), fingerprint(following, known)
            held = following, after
            if len(known) > 20_000:
                known.clear()
            digest = hashlib.sha256(edited.encode()).hexdigest()
            yield doc_id, len(text), digest, own, changed, likeness(own, changed), likeness(own, after)

    schema = "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return compare_with_next(read_table(spark, data_dir).select("doc_id", "text"), schema, compare)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all sources to weights 1, 2 and 3 by turns, and show the words taken from each document."""
    mixed = mix_sources(read_table(spark, data_dir), word_count())
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with the licences whose notices or texts it holds."""
    found = scan_licenses(read_table(spark, data_dir))
    starts = F.transform("places", lambda place: place["at"].cast("bigint"))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(F.transform("places", lambda place: place["label"]))), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how much of every document is left once repeated passages of 200 bytes and more are gone."""
    found = remove_repeats(read_table(spark, data_dir))
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, span: n + span["end"] - span["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"), "kept_sha256")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the places of secrets in every document."""
    found = find_secrets(read_table(spark, data_dir).select("doc_id", "text")).select("doc_id", "secrets")
    base = F.filter("secrets", lambda span: span["kind"].isin(*STRONG))

    def listed(spans) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *(_count_kind(kind).alias(f"n_{kind}") for kind in STRONG),
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed("secrets").alias("spans"),
    )


def _count_kind(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda span: span["kind"] == kind)).cast("bigint")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words of every document that stand in a passage of a benchmark item."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    found = find_leaks(docs, read_table(spark, data_dir, "benchmark"), keep_text=False)
    n_hit = F.aggregate("hits", F.lit(0).cast("bigint"), lambda n, hit: n + hit["last"] - hit["first"] + 1)
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name every document's group of near duplicates by its smallest doc_id."""
    found = near_duplicates(read_table(spark, data_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model of four fifths of them."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    return score_texts(docs, fold(5) != 1).select(
        "doc_id", (fold(5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a model of three quarters of them."""
    docs = read_table(spark, data_dir).select("doc_id", "text", "lang")
    model = train_languages(docs.where(fold(4) != 2))
    found = identify_languages(docs.select("doc_id", "text"), model, keep_text=False)
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every document's tokens, and tell which exceed a context of 512.

    The tokenizer file is ``byte_bpe_50k.json`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    found = count_tokens(read_table(spark, data_dir).select("doc_id", "text"), tokenizer, keep_text=False)
    return found.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every hundredth vector among all others."""
    index = build_index(read_table(spark, data_dir, "embeddings"))
    return search(index, F.col("vec_id") % 100 == 0)


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress every vector to four bytes, and show what that loses by vector and by label."""
    return compress_vectors(read_table(spark, data_dir, "embeddings"))
