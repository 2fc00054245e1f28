"""The corpus pipeline: from raw documents to a clean training mix.

``STAGES`` lists the steps in order.  Each takes the documents that the step
before has kept, as written to disk, and returns its own; ``run`` applies them
all.  Every stage but the last returns the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from fleetlake.llm.decontamination import find_leaks
from fleetlake.llm.jobs import read_table, word_count
from fleetlake.llm.languages import UNDETERMINED, identify_languages, train_languages
from fleetlake.llm.mixing import mix_sources
from fleetlake.llm.near_duplicates import near_duplicates
from fleetlake.llm.secrets import find_secrets, redact_secrets
from fleetlake.sources.stage import stage


def pack(docs: DataFrame, *more: Column) -> DataFrame:
    """Leave the text and put all other columns into ``document``, where no operator's columns clash with them."""
    return docs.select("text", F.struct(*(F.col(f"`{name}`") for name in docs.columns if name.lower() != "text")).alias("document"), *more)


def unpack(packed: DataFrame, columns: list[str], *more: str) -> DataFrame:
    """The columns of documents that ``pack`` has put away, and ``more`` of the packed table."""
    own = (F.col("text") if name.lower() == "text" else F.col("document").getField(name) for name in columns)
    return packed.select(*(column.alias(name) for column, name in zip(own, columns)), *more)


def number_rows(docs: DataFrame) -> DataFrame:
    """Packed documents with ``row``, which names a row by its place in the files, whatever its doc_id.

    The number is the same each time the files are read, so no copy of the
    texts is needed to join a decision to its row.  It is a 64-bit hash: among
    a billion documents, two share a number with a chance of a few percent.
    """
    if not docs.inputFiles():
        docs = stage(docs, "documents")
    place = docs.metadataColumn("_metadata")
    return pack(docs, F.xxhash64(place["file_path"], place["row_index"]).alias("row"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters, null ones included, and those whose language is ambiguous."""
    found = identify_languages(pack(docs), train_languages(docs))
    return unpack(found.where((F.col("lang_pred") != UNDETERMINED) & ~F.col("ambiguous")), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group, the one with the smallest doc_id; null ones come last."""
    rows = number_rows(docs)
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), "text")).select(F.col("doc_id").alias("row"), "component_id")
    ids = rows.select("row", F.col("document.doc_id").alias("doc_id"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"]
    kept = groups.join(ids, "row").groupBy("component_id").agg(first.alias("row"))
    return unpack(rows.join(kept.select("row").hint("merge"), "row", "left_semi"), docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return unpack(find_leaks(pack(docs), read_table(spark, data_dir, "benchmark")).where(F.size("hits") == 0), docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep every document, with a mask in place of each secret."""
    masked = redact_secrets(find_secrets(pack(docs)))
    if "n_chars" in docs.columns:
        changed = F.when(F.size("secrets") > 0, F.char_length("text").cast("bigint")).otherwise(F.col("document.n_chars"))
        masked = masked.withColumn("document", F.col("document").withField("n_chars", changed))
    return unpack(masked, docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write each document as often as the mix takes it, with ``copy``, the number of the copy, from 1."""
    rows = number_rows(docs)
    sized = rows.select("row", "text", "document.doc_id", "document.source")
    copies = mix_sources(sized, word_count(), keep=("row",)).where("copies > 0").select("row", "copies")
    copy = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    return unpack(rows.join(copies.hint("merge"), "row").withColumn("copy", copy), [name for name in docs.columns if name.lower() != "copy"], "copy")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("mixing", mix_by_source),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written and read again."""
    docs = read_table(spark, data_dir)
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, data_dir), name)
    return docs
