"""Helpers for small arrays of structs. They operate within a row, so no shuffle is needed."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def deduplicate_by_field(entries: Column, field: str) -> Column:
    """Keep the first entry for each non-null value of ``field``."""
    return F.filter(
        entries,
        lambda entry, index: F.array_position(entries[field], entry[field])
        == index + 1,
    )


def sort_by_field(entries: Column, field: str) -> Column:
    """Stable-sort entries by ``field``, dropping those where it is null."""
    keyed = F.transform(
        F.filter(entries, lambda entry: entry[field].isNotNull()),
        lambda entry, index: F.struct(
            entry[field], index.alias("place"), entry.alias("entry")
        ),
    )
    return F.sort_array(keyed)["entry"]


def adjacent_pairs(entries: Column) -> Column:
    """Return each pair of consecutive entries as a struct of ``earlier`` and ``later``."""
    num_pairs = F.greatest(F.size(entries) - 1, F.lit(0))
    return F.zip_with(
        F.slice(entries, 1, num_pairs),
        F.slice(entries, 2, num_pairs),
        lambda earlier, later: F.struct(earlier.alias("earlier"), later.alias("later")),
    )
