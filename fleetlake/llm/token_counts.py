"""Token counts of documents, huge ones included, under a byte-level BPE tokenizer.

Huge documents are encoded as overlapping chunks.  Two neighbouring chunks are
spliced at a place in their overlap where both start a token and no token can
reach across; if the overlap holds no such place, it is widened.  Between two
splices the text is a run of pieces that are encoded alone, and a task encodes
each distinct piece once.
"""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from fleetlake.llm.texts import annotate

# Characters of a chunk, and of the first overlap tried between two chunks.
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 128
# Distinct pieces that a task remembers before it starts again.
MEMORY_PIECES = 1_500_000

# The space of a word belongs to the token that follows it, so a space before a
# visible character starts a token, whatever precedes it.
STABLE = re.compile(r" (?=\S)")
# White space after which a space need not start a token.
RUN_OF_SPACE = re.compile(r"\s\s")


def count_tokens(docs: DataFrame, tokenizer_json: str, column: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``n_bytes``, the UTF-8 length, and ``n_tokens`` of each whole text.

    ``tokenizer_json`` is the content of a ``tokenizers`` file with a
    byte-level pre-tokenizer and no normalizer.  No tokens are added at either
    end; strings of special tokens inside a text count as the tokenizer's
    default has it.  Null and empty texts have 0 bytes and 0 tokens.
    """
    check = Tokenizer.from_str(tokenizer_json)
    if type(check.pre_tokenizer).__name__ != "ByteLevel" or check.normalizer is not None:
        raise ValueError("the tokenizer needs a byte-level pre-tokenizer and no normalizer")
    content = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def make():
        counter = PieceCounter(Tokenizer.from_str(content.value))

        def run(texts: pa.Array):
            return pc.binary_length(texts).cast(pa.int64()), counter.count(texts.to_pylist())

        return run

    return annotate(docs, column, "n_bytes bigint, n_tokens bigint", make, keep_text)


class PieceCounter:
    """Counts tokens of texts, remembering the counts of pieces it has met."""

    def __init__(self, tokenizer: Tokenizer, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer, self.chunk, self.overlap = tokenizer, chunk, overlap
        self.known: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        parts = [self.split(text) for text in texts]
        runs = [pieces(run) for part in parts for run in part]
        missing = list(set().union(*runs) - self.known.keys())
        if len(self.known) + len(missing) > MEMORY_PIECES:
            self.known.clear()
            missing = list(set().union(*runs))
        encoded = self.tokenizer.encode_batch_fast(missing, add_special_tokens=False)
        self.known.update(zip(missing, map(len, encoded)))
        totals = iter([sum(map(self.known.__getitem__, run)) for run in runs])
        return [sum(next(totals) for _ in part) for part in parts]

    def split(self, text: str) -> list[str]:
        """Cut a huge text where overlapping chunks agree; others stay whole."""
        done, runs = 0, []
        while len(text) - done > self.chunk:
            cut = self.splice(text, done + self.chunk)
            runs.append(text[done:cut])
            done = cut
        return [*runs, text[done:]]

    def splice(self, text: str, at: int) -> int:
        """The first place from ``at`` on where two chunks that overlap there can be joined."""
        width = self.overlap
        while at + width < len(text):
            low, end = max(at - width, 0), at + width
            left = self.starts(text, low, end)
            right = self.starts(text, at, end)
            for place in sorted(left & right):
                if place > at and STABLE.match(text, place):
                    return place
            width *= 4
        return len(text)

    def starts(self, text: str, low: int, high: int) -> set[int]:
        """Where the tokens of a chunk start in the whole text."""
        found = self.tokenizer.encode(text[low:high], add_special_tokens=False).offsets
        return {low + start for start, _ in found}


def pieces(text: str) -> list[str]:
    """Cut a text into pieces that are tokenized alike alone and in the text."""
    if not text:
        return []
    if RUN_OF_SPACE.search(text):
        cuts = [0, *(m.start() for m in STABLE.finditer(text) if m.start()), len(text)]
        return [text[a:b] for a, b in zip(cuts, cuts[1:])]
    first, *rest = text.split(" ")
    return [first, *map(" ".__add__, rest)] if first else [*map(" ".__add__, rest)]
