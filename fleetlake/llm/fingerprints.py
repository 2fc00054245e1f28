"""Document fingerprints as Merkle trees over sections, paragraphs and pieces.

Hashes are built upwards: a paragraph's from its pieces, a section's from its
paragraphs, and the root's from the sections.  The fingerprint is text: the
root, a colon, and the sections, separated by ``;``.  A section is its own
hash followed by its paragraphs, each after a ``,``; a paragraph is its own
hash followed by ``PIECE_DIGITS`` digits for every piece.  Equal roots mean
equal texts.  Below roots that differ, branches are compared by their own
hashes, and only those without an equal are opened, which locates edits.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from fleetlake.llm.texts import annotate

ROOT_DIGITS, BRANCH_DIGITS, PIECE_DIGITS = 32, 12, 6
# A piece ends with a sentence, at the latest after 32 characters.
_PIECE = re.compile(r"[^.!?]{0,31}[.!?]+\s*|[^.!?]{1,32}")
# Besides empty lines, one paragraph in this many ends a section, chosen by its content.
SECTION_PARAGRAPHS = 16


def fingerprint(text: str, known: dict[str, tuple[str, str]] | None = None) -> str:
    """The fingerprint of a text.  ``known`` keeps the hashes and branches of paragraphs met before."""
    known = {} if known is None else known
    piece_hash, branch_hash = xxhash.xxh3_64_hexdigest, xxhash.xxh3_128_hexdigest
    hashes, sections, own_hashes, own = [], [], [], []

    def end_section():
        hashes.append(branch_hash("".join(own_hashes)))
        sections.append(",".join([hashes[-1][:BRANCH_DIGITS], *own]))
        own_hashes.clear()
        own.clear()

    for line in text.split("\n"):
        if line not in known:
            pieces = [piece_hash(piece) for piece in _PIECE.findall(line)]
            digest = branch_hash("".join(pieces))
            known[line] = digest, digest[:BRANCH_DIGITS] + "".join([piece[:PIECE_DIGITS] for piece in pieces])
        digest, branch = known[line]
        own_hashes.append(digest)
        own.append(branch)
        if not line or int(digest[:4], 16) % SECTION_PARAGRAPHS == 0:
            end_section()
    if own:
        end_section()
    return f"{branch_hash(''.join(hashes))}:{';'.join(sections)}"


def _sections(tree: str) -> list[str]:
    return tree[ROOT_DIGITS + 1 :].split(";")


def _paragraphs(sections: Iterable[str]) -> list[str]:
    return [paragraph for section in sections for paragraph in section.split(",")[1:]]


def _pieces(branches: Iterable[str]) -> int:
    """The number of pieces in some sections or paragraphs."""
    return sum(len(b) - BRANCH_DIGITS - (BRANCH_DIGITS + 1) * b.count(",") for b in branches) // PIECE_DIGITS


def _unmatched(branches: list[str], others: list[str]) -> list[int]:
    """The places of the branches that have no equal among the others, each of which is an equal once."""
    there = Counter([other[:BRANCH_DIGITS] for other in others])
    alone = []
    for i, branch in enumerate(branches):
        if there[branch[:BRANCH_DIGITS]] > 0:
            there[branch[:BRANCH_DIGITS]] -= 1
        else:
            alone.append(i)
    return alone


def likeness(a: str, b: str) -> float:
    """The share of two documents' pieces that they have in common, from 0 to 1."""
    if a[:ROOT_DIGITS] == b[:ROOT_DIGITS]:
        return 1.0
    left, right = _sections(a), _sections(b)
    size = _pieces(left) + _pieces(right)
    for opened in (_paragraphs, list):
        one, two = _unmatched(left, right), _unmatched(right, left)
        left, right = opened(left[i] for i in one), opened(right[i] for i in two)
    # Whatever was matched on the way down is common; of the paragraphs left, only equal pieces are.
    apart = _pieces(left) + _pieces(right)
    one, two = (
        Counter([p[i : i + PIECE_DIGITS] for p in side for i in range(BRANCH_DIGITS, len(p), PIECE_DIGITS)]) for side in (left, right)
    )
    return (size - apart + 2 * (one & two).total()) / size if size else 0.0


def changed_paragraphs(a: str, b: str) -> list[int]:
    """The lines of the first text, from 0, whose branch the second text lacks."""
    if a[:ROOT_DIGITS] == b[:ROOT_DIGITS]:
        return []
    left, right = _sections(a), _sections(b)
    first_line = [0]
    for section in left:
        first_line.append(first_line[-1] + section.count(","))
    alone = _unmatched(left, right)
    lines = [line for i in alone for line in range(first_line[i], first_line[i + 1])]
    there = _paragraphs(right[i] for i in _unmatched(right, left))
    return [lines[i] for i in _unmatched(_paragraphs(left[i] for i in alone), there)]


def fingerprint_documents(docs: DataFrame, column: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``fingerprint`` of each whole text; a null text counts as empty."""
    return annotate(docs, column, "fingerprint string", lambda: lambda texts: [list(map(fingerprint, texts.to_pylist()))], keep_text)


def compare_with_next(docs: DataFrame, schema: str, compare, blocks: int | None = None) -> DataFrame:
    """Run ``compare`` over every document and the one after it, by descending ``doc_id``.

    ``compare`` takes a stream of ``(doc_id, text, next_text)`` with nulls read
    as empty and yields rows of ``schema``.  The last document is followed by
    the first.  Rows that repeat a doc_id follow one another by text.  Each
    text is sent to one task, in order; only the first document of a block goes
    to the block before it as well.
    """
    spark = docs.sparkSession
    blocks = blocks or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("doc_id", [i / blocks for i in range(1, blocks)] or [1.0], 100 * blocks)).first()[0] or []
    block = F.size(F.filter(F.array(*map(F.lit, sorted({*cuts}))), lambda cut: cut >= F.col("doc_id"))) if cuts else F.lit(0)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), block.alias("block"))
    heads = sorted((b, first) for b, first in rows.groupBy("block").agg(F.max("doc_id")).collect())
    # The first document of each block also ends the block before; that of the first block ends the last.
    before = {first: heads[i - 1][0] for i, (_, first) in enumerate(heads)}
    if before:
        also = F.create_map(*(F.lit(x) for pair in before.items() for x in pair))[F.col("doc_id")]
        own = F.struct(F.col("block").alias("to"), F.lit(False).alias("end"))
        sent = F.when(also.isNull(), F.array(own)).otherwise(F.array(own, F.struct(also.alias("to"), F.lit(True).alias("end"))))
        rows = rows.select("doc_id", "text", F.explode(sent).alias("sent")).select("sent.*", "doc_id", "text")
    else:
        rows = rows.select(F.col("block").alias("to"), F.lit(False).alias("end"), "doc_id", "text")
    rows = rows.repartition("to").sortWithinPartitions("to", "end", F.desc("doc_id"), "text")

    def pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, str, str]]:
        held = None
        for batch in batches:
            for to, end, doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                if held and held[0] == to:
                    yield held[1], held[2], text
                held = None if end else (to, doc_id, text)

    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches):
        out = []
        for row in compare(pairs(batches)):
            out.append(row)
            if len(out) == 500:
                yield pa.RecordBatch.from_pydict(dict(zip(names, zip(*out))))
                out = []
        if out:
            yield pa.RecordBatch.from_pydict(dict(zip(names, zip(*out))))

    return rows.mapInArrow(run, schema)
