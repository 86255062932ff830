"""Validate rows against their table's constraints."""

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railmill.database import catalog
from railmill.database.rules import ForeignKey, Relation
from railmill.entities.runs import REPORT_ORDER
from railmill.functions.labels import first_matching_label
from railmill.operators.combining import union_all
from railmill.operators.joins import flag_among, flag_outranked
from railmill.operators.ranking import last_per_key
from railmill.operators.sieve import BloomFilter, find_duplicate_hashes, key_hash
from railmill.sources.scratch import materialise
from railmill.sources.store import TableStore

LOADED = "loaded"
DUPLICATE_KEY = "duplicate_key"


def validate_rows(
    rows: DataFrame,
    relation: Relation,
    read_parent: Callable[[Relation], DataFrame],
    stored: DataFrame | None = None,
    optional_columns: Collection[str] = (),
) -> DataFrame:
    """Add an ``outcome`` column: 'loaded', or the first constraint that the row violates.

    Column values are checked first, then foreign keys against the rows from ``read_parent``, then
    the primary key and unique columns. Uniqueness checks only consider rows that are still valid,
    so a rejected row never displaces a valid one, and no row displaces a ``stored`` one. Duplicates
    are ranked by ``precedence`` if present; otherwise primary keys must be distinct and the
    smallest wins. Existing outcomes are preserved. ``optional_columns`` skip the not-null check.

    The input is scanned several times, so it should be file-backed. Keys are checked first, and
    only potential orphans and duplicates are shuffled as full rows.
    """
    unique_keys = [(name,) for name, spec in relation.fields.items() if spec.unique]
    if "outcome" not in rows.columns:
        rows = rows.withColumn("outcome", F.lit(None).cast("string"))
    if has_precedence := "precedence" in rows.columns:
        unique_keys.insert(0, relation.key)
    elif unique_keys:
        rows = rows.withColumn("precedence", F.struct(*relation.key))

    orphan_keys = _find_orphan_keys(
        rows.filter(F.col("outcome").isNull()), relation, read_parent
    )
    violations = _build_violation_conditions(relation, optional_columns)
    output_columns = [*relation.columns, "outcome"]
    is_status_table = relation is catalog.LIVE_TRAIN_STATUS
    validated_parts = []

    if (
        unique_keys
        and not (
            duplicate_filter := _build_duplicate_filter(rows, unique_keys, stored)
        ).is_empty
    ):
        flagged = duplicate_filter.flag(
            rows, "_rival", *(key_hash(*columns) for columns in unique_keys)
        )
        candidates = flagged.filter("_rival").drop("_rival")
        rows = flagged.filter("NOT _rival").drop("_rival")
        if has_precedence:
            data_columns = candidates.drop("precedence").columns
            candidates = candidates.groupBy(data_columns).agg(
                F.min("precedence").alias("precedence")
            )
        candidates = _enforce_uniqueness(
            _with_outcome(candidates, violations, orphan_keys),
            relation,
            unique_keys,
            stored,
        )
        validated_parts.append(
            drop_superseded(candidates) if is_status_table else candidates
        )

    if orphan_keys:
        fk_hashes = {fk: key_hash(*fk.columns) for fk in orphan_keys}
        orphan_filter = BloomFilter(
            union_all(keys.select(fk_hashes[fk]) for fk, keys in orphan_keys.items())
        )
        flagged = orphan_filter.flag(rows, "_orphan", *fk_hashes.values()).select(
            *output_columns, "_orphan"
        )
        orphans = flagged.filter("_orphan").select(output_columns)
        rows = flagged.filter("NOT _orphan")
        # Raw status reports contain duplicates; drop them to keep the joins small.
        orphans = (
            orphans.distinct() if is_status_table and not has_precedence else orphans
        )
        validated_parts.append(_with_outcome(orphans, violations, orphan_keys))

    validated_parts.append(_with_outcome(rows, violations, {}))
    rows = union_all(part.select(output_columns) for part in validated_parts)
    return drop_superseded(rows) if is_status_table and not has_precedence else rows


def compare_with_stored(
    rows: DataFrame, relation: Relation, store: TableStore
) -> DataFrame:
    """Flag whether each key already exists (``stored``) and its row differs (``conflicting``).

    Nulls in columns with a default take the stored value, so redelivering a row on another day
    is not a conflict.
    """
    if relation not in store:
        return rows.withColumns(dict.fromkeys(["stored", "conflicting"], F.lit(False)))
    key = list(relation.key)
    incoming_row = F.struct(*relation.columns)
    stored_row = F.col("_held")
    stored = store.counterparts(relation, rows)
    if relation is catalog.SEAT:
        joined = _with_stored_seat(rows, stored)
    else:
        joined = rows.join(
            stored.select(*key, incoming_row.alias("_held")), key, "left"
        )
    defaulted_columns = [
        name for name, spec in relation.fields.items() if spec.defaulted
    ]
    return (
        joined.withColumns(
            {name: F.coalesce(name, stored_row[name]) for name in defaulted_columns}
        )
        .withColumn("stored", stored_row.isNotNull())
        .withColumn("conflicting", F.col("stored") & (stored_row != incoming_row))
        .drop("_held")
    )


def drop_superseded(reports: DataFrame) -> DataFrame:
    """Keep the latest loaded status report per key and one copy of each rejected report."""
    rejected_id = F.when(F.col("outcome") != LOADED, F.col("report_id"))
    key = [*catalog.LIVE_TRAIN_STATUS.key, "_apart"]
    return last_per_key(
        reports.withColumn("_apart", rejected_id), key, *REPORT_ORDER
    ).drop("_apart")


def append_or_quarantine(
    store: TableStore, validated: Mapping[Relation, DataFrame], valid_outcome: str
) -> None:
    """Append rows with ``valid_outcome`` to their tables and quarantine the rest in one commit.

    Rows already written by an earlier run are skipped.
    """
    is_valid = F.col("outcome") == valid_outcome
    appends = {}
    for relation, rows in validated.items():
        appends[relation] = store.unseen(relation, rows.filter(is_valid))
        appends[relation.quarantine] = store.unseen(
            relation.quarantine, rows.filter(~is_valid)
        )
    store.commit(append=appends)


def _find_orphan_keys(
    rows: DataFrame, relation: Relation, read_parent: Callable[[Relation], DataFrame]
) -> dict[ForeignKey, DataFrame]:
    """Map each violated foreign key to its distinct values that have no parent row."""
    foreign_keys = {_foreign_key_name(fk): fk for fk in relation.foreign_keys}
    if not foreign_keys:
        return {}
    fk_columns = dict.fromkeys(
        column for fk in foreign_keys.values() for column in fk.columns
    )

    def find_unmatched_keys(name: str, fk: ForeignKey) -> DataFrame:
        child_keys = rows.select(*fk.columns).dropna()
        parents = read_parent(fk.parent)
        if fk.parent is catalog.SEAT:
            keys = _find_unknown_seats(child_keys, parents)
        else:
            # Force a sort-merge join: keys compress so well that file size estimates would
            # trigger huge broadcasts. Avoid an anti join, which Spark would push below the
            # distinct, shuffling one value per row.
            parent_keys = parents.select(*fk.parent.key, F.lit(True)).toDF(
                *fk.columns, "_known"
            )
            keys = child_keys.distinct().join(
                parent_keys.hint("merge"), list(fk.columns), "left"
            )
            keys = keys.filter("_known IS NULL").drop("_known")
        null_columns = {
            column: F.lit(None) for column in fk_columns if column not in fk.columns
        }
        return keys.withColumns({**null_columns, "_link": F.lit(name)})

    orphan_keys = materialise(
        union_all(find_unmatched_keys(name, fk) for name, fk in foreign_keys.items())
    )
    violated_fk_names = {
        row["_link"] for row in orphan_keys.select("_link").distinct().collect()
    }
    return {
        fk: orphan_keys.filter(F.col("_link") == name).select(*fk.columns)
        for name, fk in foreign_keys.items()
        if name in violated_fk_names
    }


def _find_unknown_seats(seat_keys: DataFrame, seats: DataFrame) -> DataFrame:
    """Return distinct ``seat_keys`` missing from ``seats``, which is shuffled as a row per coach."""
    coach_key = list(catalog.COACH.key)
    seats_by_coach = seats.groupBy(coach_key).agg(
        F.collect_list("seat_number").alias("_numbers")
    )
    exists = F.array_contains("_numbers", F.col("seat_number")).eqNullSafe(True)
    joined = seat_keys.join(seats_by_coach.hint("merge"), coach_key, "left")
    return joined.filter(~exists).drop("_numbers").distinct()


def _build_duplicate_filter(
    rows: DataFrame, unique_keys: Sequence[tuple[str, ...]], stored: DataFrame | None
) -> BloomFilter:
    """Build a Bloom filter of the unique key values that repeat among new and stored rows."""
    all_rows = (
        rows if stored is None else rows.unionByName(stored, allowMissingColumns=True)
    )
    return BloomFilter(
        materialise(
            union_all(
                find_duplicate_hashes(all_rows, *columns) for columns in unique_keys
            )
        )
    )


def _with_outcome(
    rows: DataFrame,
    violations: Mapping[str, Column],
    orphan_keys: Mapping[ForeignKey, DataFrame],
) -> DataFrame:
    """Fill null outcomes with the first violation (column, then foreign key), or 'loaded'."""
    data_columns = rows.drop("outcome").columns
    violations = dict(violations)
    for fk, keys in orphan_keys.items():
        flag = f"unknown_{_foreign_key_name(fk)}"
        rows = flag_among(rows, flag, fk.columns, keys.hint("merge"))
        violations[flag] = F.col(flag)
    return rows.select(
        *data_columns,
        F.coalesce("outcome", first_matching_label(violations, LOADED)).alias(
            "outcome"
        ),
    )


def _enforce_uniqueness(
    rows: DataFrame,
    relation: Relation,
    unique_keys: Sequence[tuple[str, ...]],
    stored: DataFrame | None,
) -> DataFrame:
    """Reject valid rows that share a primary or unique key with a stored or higher-ranked row."""
    data_columns = rows.drop("outcome").columns
    is_valid = F.col("outcome") == LOADED

    def reject_duplicates(flagged: DataFrame, columns: tuple[str, ...]) -> DataFrame:
        label = DUPLICATE_KEY if columns == relation.key else f"duplicate_{columns[0]}"
        outcome = F.when(is_valid & F.col("taken"), label).otherwise(F.col("outcome"))
        return flagged.select(*data_columns, outcome.alias("outcome"))

    for columns in unique_keys if stored is not None else ():
        stored_keys = stored.select(*columns).distinct().hint("merge")
        rows = reject_duplicates(
            flag_among(rows, "taken", columns, stored_keys), columns
        )
    for columns in unique_keys:
        # Each check reads its input twice, so materialise it to avoid recomputing earlier steps.
        rows = materialise(rows)
        flagged = flag_outranked(
            rows, "taken", columns, "precedence", rows.filter(is_valid)
        )
        rows = reject_duplicates(flagged, columns)
    return rows


def _with_stored_seat(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Add each row's stored seat as ``_held``. Stored seats are shuffled as a row per coach."""
    coach_key = list(catalog.COACH.key)
    position = F.col("_place")
    seats_by_coach = (
        stored.groupBy(coach_key)
        .agg(F.collect_list(F.struct("seat_number", "berth_type")).alias("seats"))
        .select(*coach_key, "seats.seat_number", "seats.berth_type")
        .toDF(*coach_key, "_numbers", "_berths")
    )
    seat = F.struct(
        *catalog.SEAT.key, F.get("_berths", position - 1).alias("berth_type")
    )
    return (
        rows.join(seats_by_coach.hint("merge"), coach_key, "left")
        .withColumn(
            "_place", F.array_position("_numbers", F.col("seat_number")).cast("int")
        )
        .select(*rows.columns, F.when(position > 0, seat).alias("_held"))
    )


def _build_violation_conditions(
    relation: Relation, optional_columns: Collection[str]
) -> dict[str, Column]:
    violations = {}
    for name, spec in relation.fields.items():
        if spec.required and name not in optional_columns:
            violations[f"missing_{name}"] = F.col(name).isNull()
        if (out_of_bounds := spec.out_of_bounds(F.col(name))) is not None:
            violations[
                f"{'too_long' if spec.max_length else 'out_of_range'}_{name}"
            ] = out_of_bounds
    return violations


def _foreign_key_name(fk: ForeignKey) -> str:
    return fk.columns[0] if len(fk.columns) == 1 else fk.parent.name
