"""Column expressions for arrays of spans: structs with ``start`` and an exclusive ``end``."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row instead of per array element."""
    return F.transform(F.array(value), func)[0]


def span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans and return them in sorted order."""

    def merge_sorted_bounds(bounds: Column) -> Column:
        # With starts and ends sorted independently, a gap is a start greater than the previous end.
        starts, ends = bounds["start"], bounds["end"]
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(merged_starts, merged_ends, span)

    return bind_once(
        span(F.sort_array(spans["start"]), F.sort_array(spans["end"])),
        merge_sorted_bounds,
    )


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each span in a single pass over the text.

    Spans are in code points and must already be merged with :func:`merge_spans`.
    """

    def split_around_spans(characters: Column) -> Column:
        return F.zip_with(
            F.concat(F.array(F.lit(0)), spans["end"]).cast("array<int>"),
            F.concat(spans["start"], F.array(F.size(characters))).cast("array<int>"),
            lambda start, end: F.array_join(
                F.slice(characters, start + 1, end - start), ""
            ),
        )

    replaced = F.array_join(
        bind_once(F.split(text, ""), split_around_spans), replacement
    )
    return F.when(F.size(spans) > 0, replaced).otherwise(text)


def with_text(df: DataFrame, text: Column) -> DataFrame:
    """Flatten the ``row`` struct and replace its ``text`` field.

    If ``n_chars`` is present, it is recomputed for rows whose text changed.
    """
    row = F.col("row")
    row_schema = df.schema["row"].dataType
    if "n_chars" in row_schema.names:
        length = F.length("text").cast(row_schema["n_chars"].dataType)
        is_unchanged = F.col("text").eqNullSafe(row["text"])
        row = row.withField(
            "n_chars", F.when(is_unchanged, row["n_chars"]).otherwise(length)
        )
    updated_row = row.withField("text", F.col("text")).alias("row")
    return df.select("row", text.alias("text")).select(updated_row).select("row.*")
