"""Scanning texts for secrets, linking the parts of credentials.

Assignments of long values, access-key ids and long hex runs are secrets on
their own.  User names, short passwords, bare keys and service addresses are
weak signs: they are reported only where the other parts of a credential stand
nearby.  Everything is built-in column functions on one row, so a scan needs
no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, functions as F

# Parts within the same or a neighbouring scope of this many characters belong together.
SCOPE_CHARS = 200
PARTS = ("identity", "secret", "endpoint")
SPAN = "struct<start: int, rank: int, end: int, kind: string>"
# Items of an array that are walked at a time, and characters that are read to cut out a span.
BLOCK_ITEMS = 100
CHUNK_CHARS = 500

_ASSIGNED = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


@dataclass(frozen=True)
class Kind:
    """A pattern, the part of a credential that it shows, and the rule for a match to count."""

    name: str
    pattern: str
    part: str
    keep: Callable[[Column], Column] = lambda match: F.lit(True)
    # The parts of which one each must stand nearby; none for a secret on its own.
    needs: tuple[tuple[str, ...], ...] = ()
    # A text without any of these strings has no such span to report; they are
    # much quicker to look for than the pattern.
    signs: tuple[str, ...] = ()


def _value_length(pattern: str) -> Callable[[Column], Column]:
    return lambda match: F.char_length(F.regexp_extract(match, pattern, 2))


_ASSIGN = "((?i:password|passwd|secret|token|api_?key))" + _ASSIGNED

# In the order in which spans with the same start are listed.
KINDS = (
    Kind("assign", _ASSIGN, "secret", lambda match: _value_length(_ASSIGN)(match) >= 12, signs=(":", "=")),
    Kind("access", "AKIA[A-Z0-9]{14,}", "identity", signs=("AKIA",)),
    Kind("hex", "[0-9a-f]{16,}", "secret"),
    Kind("short", _ASSIGN, "secret", lambda match: _value_length(_ASSIGN)(match) < 12, needs=(("identity", "endpoint"),), signs=(":", "=")),
    Kind("key", "(?<![A-Za-z0-9+/=])(?=[a-z0-9+/]{0,39}[A-Z])(?=[A-Za-z+/]{0,39}[0-9])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", "secret", needs=(("identity", "endpoint"),), signs=("AKIA", ":", "=")),
    Kind("user", r"""(?i:user_?name|user|login|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@_.-]{3,}""", "identity", needs=(("secret",),), signs=(":", "=")),
    Kind("endpoint", r"""(?:https?|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s"'<>]+""", "endpoint", needs=(("secret",), ("identity",)), signs=("://",)),
)
# Secrets that are reported wherever they stand.
STRONG = tuple(kind.name for kind in KINDS if not kind.needs)


def find_secrets(docs: DataFrame, column: str = "text", scope_chars: int = SCOPE_CHARS) -> DataFrame:
    """Add ``secrets``, the spans found in each whole text.

    A span has ``start`` and ``end`` in characters, end exclusive, the ``kind``
    and its number ``rank`` in ``KINDS``; spans are sorted by start and rank and
    may overlap between kinds.  Matches of one kind do not overlap.  Null and
    empty texts have none.  A very long text with very many matches is scanned
    whole, in one task.  The new column replaces one of the same name.
    """
    text = F.coalesce(F.col(column), F.lit(""))
    # One column for each kind, so that Spark runs every pattern once.
    spans = {kind: F.col(f"_spans_{kind.name}") for kind in KINDS}
    scanned = docs.withColumns({f"_spans_{kind.name}": _spans(text, kind, rank) for rank, kind in enumerate(KINDS)})
    weak = reduce(or_, (F.size(own) > 0 for kind, own in spans.items() if kind.needs))
    alone = F.sort_array(F.concat(*(own for kind, own in spans.items() if not kind.needs)))
    scanned = scanned.withColumn("secrets", F.when(weak, _linked(F.concat(*spans.values()), scope_chars)).otherwise(alone))
    return scanned.select([name for name in scanned.columns if not name.startswith("_spans_")])


def redact_secrets(found: DataFrame, column: str = "text", mask: str = "[secret]") -> DataFrame:
    """Replace every span that ``find_secrets`` reported, overlapping ones by one ``mask``.

    The text is cut into chunks, and chunks and spans are walked in order, so
    that each cut looks at one chunk and not at the whole text.
    """
    chunks = F.regexp_extract_all(column, F.lit(f"(?s).{{1,{CHUNK_CHARS}}}"), F.lit(0))
    none = F.lit(None).cast("string")
    # An empty chunk at the end brings out what is left of the last one.
    chunks = F.transform(F.concat(chunks, F.array(F.lit(""))), lambda chunk, i: F.struct(
        (i * CHUNK_CHARS).alias("at"), F.lit(0).alias("end"), chunk.alias("chunk"),
    ))
    cuts = F.transform("secrets", lambda span: F.struct(span["start"].alias("at"), span["end"].alias("end"), none.alias("chunk")))

    def cut(state: Column, item: Column) -> tuple[Column, Column]:
        is_chunk = item["chunk"].isNotNull()
        done = F.greatest(state["masked"], state["at"])
        kept = F.substring(state["chunk"], done - state["at"] + 1, F.greatest(item["at"] - done, F.lit(0)))
        piece = F.when(is_chunk, kept).when(item["at"] >= state["masked"], F.concat(kept, F.lit(mask)))
        return F.struct(
            F.when(is_chunk, item["at"]).otherwise(state["at"]).alias("at"), F.coalesce(item["chunk"], state["chunk"]).alias("chunk"),
            F.greatest(state["masked"], item["end"]).alias("masked"),
        ), piece

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("chunk"), F.lit(0).alias("masked"))
    masked = F.array_join(_walk(F.sort_array(F.concat(chunks, cuts)), start, cut, "string"), "")
    return found.withColumn(column, F.when(F.size("secrets") > 0, masked).otherwise(F.col(column)))


def _walk(items: Column, state: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """Go through an array with a state, and list the values of type ``kind`` that ``step`` returns, but for nulls.

    A list that grows within ``aggregate`` is copied at each step.  The array is
    therefore cut into blocks: one pass finds the state at the start of each
    block, and another lists the values of each block.
    """

    def bind(value: Column, use: Callable[[Column], Column]) -> Column:
        """Evaluate a value once and use it several times."""
        return F.get(F.transform(F.array(value), use), F.lit(0))

    def cut(items: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor(F.size(items) / BLOCK_ITEMS).cast("int"))
        return F.transform(numbers, lambda number: F.slice(items, number * BLOCK_ITEMS + 1, F.lit(BLOCK_ITEMS)))

    def pass_block(acc: Column, block: Column) -> Column:
        after = F.aggregate(block, acc["state"], lambda before, item: step(before, item)[0])
        return F.struct(after.alias("state"), F.concat(acc["starts"], F.array(acc["state"])).alias("starts"))

    def add(acc: Column, item: Column) -> Column:
        after, value = step(acc["state"], item)
        return F.struct(after.alias("state"), F.concat(acc["values"], F.array(value)).alias("values"))

    def list_block(block: Column, start: Column) -> Column:
        none = F.array().cast(f"array<{kind}>")
        return F.aggregate(block, F.struct(start.alias("state"), none.alias("values")), add, lambda acc: acc["values"])

    def run(blocks: Column) -> Column:
        first = F.struct(state.alias("state"), F.slice(F.array(state), 1, 0).alias("starts"))
        return F.flatten(F.zip_with(blocks, F.aggregate(blocks, first, pass_block, lambda acc: acc["starts"]), list_block))

    return F.filter(bind(bind(items, cut), run), lambda value: value.isNotNull())


def _linked(spans: Column, scope_chars: int) -> Column:
    """The spans, sorted, without weak ones that lack their complement in the same or a neighbouring scope.

    Every span marks its scope and both neighbours with its part.  Marks and
    spans are walked by scope, marks first, so the last mark of each part tells
    whether that part stands near.
    """
    part = F.array(*(F.lit(kind.part) for kind in KINDS))

    def entries(span: Column) -> Column:
        scope = F.floor(span["start"] / scope_chars)
        marks = (F.struct((scope + by).alias("scope"), F.lit(turn).alias("turn"), span.alias("span")) for by, turn in ((-1, 0), (0, 0), (1, 0), (0, 1)))
        return F.array(*marks)

    def link(last: Column, entry: Column) -> tuple[Column, Column]:
        span, scope, is_mark = entry["span"], entry["scope"], entry["turn"] == 0
        after = F.struct(*(F.when(is_mark & (part[span["rank"]] == name), scope).otherwise(last[name]).alias(name) for name in PARTS))
        kept = span["rank"].isin([rank for rank, kind in enumerate(KINDS) if not kind.needs])
        for rank, kind in enumerate(KINDS):
            if kind.needs:
                near = reduce(and_, (reduce(or_, (last[name] == scope for name in choice)) for choice in kind.needs))
                kept = kept | ((span["rank"] == rank) & near)
        return after, F.when(~is_mark & kept, span)

    never = F.struct(*(F.lit(-2).cast("bigint").alias(name) for name in PARTS))
    return _walk(F.sort_array(F.flatten(F.transform(spans, entries))), never, link, SPAN)


def _spans(text: Column, kind: Kind, rank: int) -> Column:
    """The matches of a kind, placed by adding up the lengths of matches and of the text between them."""
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    steps = F.zip_with(F.split(text, kind.pattern), matches, lambda gap, match: F.struct(F.char_length(gap).alias("gap"), match.alias("match")))

    def place(at: Column, step: Column) -> tuple[Column, Column]:
        start = at + step["gap"]
        end = start + F.char_length(step["match"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind.name).alias("kind"))
        return end, F.when(step["match"].isNotNull() & kind.keep(step["match"]), span)

    possible = reduce(or_, map(text.contains, kind.signs), F.lit(not kind.signs))
    found = _walk(steps, F.lit(0), place, SPAN)
    return F.when(possible & text.rlike(kind.pattern), found).otherwise(F.array().cast(f"array<{SPAN}>"))
