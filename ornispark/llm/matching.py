"""Pattern matches with their places in a text, in DataFrame functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters kept before a match.
CONTEXT = 40
#: Matches that are gathered in one fold.
CHUNK = 64
MATCHES = "array<struct<start:int,end:int,value:string,before:string>>"


def named(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def chunks(items: Column, body: Callable[[Column, Column], Column]) -> Column:
    """`body(chunk, number of items before it)` for every CHUNK neighbouring items of an array without nulls."""
    starts = F.when(F.size(items) > 0, F.sequence(F.lit(0), F.size(items) - 1, F.lit(CHUNK))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda start: body(F.slice(items, start + 1, F.lit(CHUNK)), start))


def matches(text: Column, pattern: str, context: int = CONTEXT) -> Column:
    """All leftmost, non-overlapping matches, each with start, exclusive end (in characters), value and the text before it.

    Every match must take at least one character. Null texts have none. A fold copies what it
    has gathered at each step, so places are first summed by chunks, then within each chunk.
    """
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(values.alias("value"), F.split(text, pattern, -1).alias("gap"))
    none = F.array().cast(MATCHES)
    size = lambda pair: F.char_length(pair["gap"]) + F.coalesce(F.char_length(pair["value"]), F.lit(0))

    def step(state: Column, pair: Column) -> Column:
        start, end = state["at"] + F.char_length(pair["gap"]), state["at"] + size(pair)
        match = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"), F.right(pair["gap"], F.lit(context)).alias("before"))
        return F.struct(end.alias("at"), F.when(pair["value"].isNull(), state["found"]).otherwise(F.array_append(state["found"], match)).alias("found"))

    def located(pairs: Column) -> Column:
        sizes = chunks(pairs, lambda chunk, _: F.aggregate(chunk, F.lit(0), lambda total, pair: total + size(pair)))
        begins = F.aggregate(sizes, F.array(F.lit(0)), lambda sums, size: F.array_append(sums, F.element_at(sums, -1) + size))
        return named(begins, lambda begins: F.flatten(chunks(pairs, lambda chunk, before: F.aggregate(
            chunk, F.struct(begins[F.floor(before / CHUNK).cast("int")].alias("at"), none.alias("found")), step, lambda state: state["found"]))))

    return F.when(text.rlike(pattern), named(pairs, located)).otherwise(none)


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """The text with each span (start, exclusive end, in characters) replaced; spans are sorted and don't overlap."""

    def cut(chunk: Column, before: Column) -> Column:
        begin = F.when(before == 0, 0).otherwise(spans[before - 1]["end"])
        part = F.substring(text, begin + 1, F.element_at(chunk, -1)["end"] - begin)  # the pieces are looked up in this part only

        def piece(part: Column, span: Column, i: Column) -> Column:
            start = F.when(i == 0, begin).otherwise(chunk[i - 1]["end"])
            return F.substring(part, start - begin + 1, span["start"] - start)

        return named(part, lambda part: F.concat(F.array_join(F.transform(chunk, lambda span, i: piece(part, span, i)), replacement), F.lit(replacement)))

    rest = F.substring(text, F.element_at(spans, -1)["end"] + 1, F.char_length(text))
    return F.when(F.size(spans) > 0, F.concat(F.array_join(chunks(spans, cut), ""), rest)).otherwise(text)
