"""Delete rows from any table in the normalised database, applying foreign key ON DELETE rules.

Deletes cascade recursively to child rows, and locomotives of a deleted shed have their reference
set to null. If any other foreign key references a row or one of its descendants, that row and all
its descendants are retained; the other rows are still deleted. All modified tables are rewritten
in a single commit.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from itertools import compress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railmill.database.catalog import RELATIONS
from railmill.database.folding import open_database
from railmill.database.rules import OnDelete, Relation
from railmill.functions.labels import first_matching_label
from railmill.operators.combining import count_rows, union_all
from railmill.operators.concurrency import run_concurrently
from railmill.operators.joins import flag_among, join_skewed
from railmill.operators.narrowing import narrow
from railmill.sources.schemas import DELETE_REQUESTS
from railmill.sources.scratch import materialise, workspace
from railmill.sources.store import TableStore

DeleteEffects = dict[tuple[Relation, str], DataFrame]

_REQUEST_KEY_FIELDS = ("key_1", "key_2", "key_3", "key_ts")
_REQUEST_KEY_TYPE = "struct<name string, key_1 string, key_2 string, key_3 string, key_ts timestamp_ntz>"


def database_delete(
    spark: SparkSession, source: str, *, table: str, keys: DataFrame | Iterable
) -> DataFrame:
    """Delete the rows with the given ``keys`` from a table in the database at ``source``.

    Returns row counts by table and effect: 'deleted', 'detached', 'kept' or 'blocking'.
    """
    if keys is None:
        raise ValueError("name the keys to delete")
    transaction = _DeleteTransaction(open_database(spark, source))
    root = RELATIONS[table]
    with workspace(spark) as persist:
        effects = transaction.add(root, keys)
        dfs_by_label = {
            f"{relation.name} {effect}": df
            for (relation, effect), df in effects.items()
        }
        label_parts = F.split("label", " ")
        counts_df = persist(
            count_rows(dfs_by_label, "label").select(
                label_parts[0].alias("table_name"),
                label_parts[1].alias("effect"),
                "row_count",
            )
        )
        transaction.commit()
    return counts_df


def delete_request_run(
    spark: SparkSession, source: str, *, requests: DataFrame
) -> DataFrame:
    """Process a batch of delete requests against any tables in the database at ``source``.

    Each request specifies a table and a primary key in ``key_1`` to ``key_3``, with a run's start
    time in ``key_ts``. Child tables are processed before their parents, so a deleted row never
    blocks another delete and request order does not matter. Returns each request as 'deleted',
    'blocked', 'not_found', or 'invalid' if the table is unknown or the key has missing or extra
    fields. Tables whose deletes are independent are processed concurrently.
    """
    DELETE_REQUESTS.verify(requests)
    store = open_database(spark, source)
    with workspace(spark) as persist:
        requests, transaction = materialise(requests.distinct()), _DeleteTransaction(
            store
        )
        known_table_requests_df = requests.filter(F.col("table_name").isin(*RELATIONS))
        table_names = {
            name
            for (name,) in known_table_requests_df.select("table_name")
            .distinct()
            .collect()
        }
        tables = [
            table for table in reversed(RELATIONS.values()) if table.name in table_names
        ]

        def process_table(table: Relation) -> DataFrame:
            fields = _map_key_fields(table)
            effects = transaction.add(
                table, requests.filter(_targets_table(table)).select(*fields)
            )
            key = _build_request_key(
                {field: F.col(name) for field, name in fields.items()}, table.name
            )
            keys_by_outcome = {
                "deleted": effects[table, "deleted"],
                "blocked": effects[table, "kept"],
            }
            outcome_dfs = (
                df.select(key, F.lit(label).alias("outcome"))
                for label, df in keys_by_outcome.items()
            )
            return materialise(union_all(outcome_dfs))

        def get_dependencies(table: Relation) -> list[Relation]:
            preceding_tables = tables[: tables.index(table)]
            return [
                other
                for other in preceding_tables
                if _affects(other, table) or _affects(table, other)
            ]

        request_key = _build_request_key(
            {field: F.col(field) for field in _REQUEST_KEY_FIELDS}, F.col("table_name")
        )
        empty_df = requests.limit(0).select(request_key, F.lit("").alias("outcome"))
        outcomes_df = union_all(
            [
                empty_df,
                *run_concurrently(spark, process_table, tables, after=get_dependencies),
            ]
        ).distinct()
        is_valid = F.array_contains(
            F.array(*map(_targets_table, RELATIONS.values())), True
        )
        outcome = F.coalesce(
            "outcome", first_matching_label({"not_found": is_valid}, "invalid")
        )
        joined_df = join_skewed(
            requests.select("*", request_key), outcomes_df, ["_key"], "left"
        )
        result_df = persist(joined_df.withColumn("outcome", outcome).drop("_key"))
        transaction.commit()
    return result_df


def _map_key_fields(table: Relation) -> dict[str, str]:
    """Map request key fields to the table's primary key columns."""
    string_fields = iter(_REQUEST_KEY_FIELDS)
    return {
        next(string_fields) if table.types[name] == "string" else "key_ts": name
        for name in table.key
    }


def _targets_table(table: Relation) -> Column:
    """Check whether a request targets the table and populates exactly its key fields."""
    populated_mask = F.array(*map(F.isnotnull, _REQUEST_KEY_FIELDS))
    required_mask = F.lit(
        [field in _map_key_fields(table) for field in _REQUEST_KEY_FIELDS]
    )
    return (F.col("table_name") == table.name) & (populated_mask == required_mask)


def _build_request_key(
    fields: Mapping[str, Column], table_name: Column | str
) -> Column:
    """Build a struct join key that identifies a row in any table. Unused fields are null."""
    values = (fields.get(field, F.lit(None)) for field in _REQUEST_KEY_FIELDS)
    return F.struct(F.lit(table_name), *values).cast(_REQUEST_KEY_TYPE).alias("_key")


def _affects(root: Relation, other: Relation) -> bool:
    """Check whether a delete on ``root`` can modify a table read by a delete on ``other``."""
    write_set = {
        table for table, may_modify in _walk_dependent_tables(root) if may_modify
    }
    return any(table in write_set for table, _ in _walk_dependent_tables(other))


def _walk_dependent_tables(parent: Relation) -> Iterator[tuple[Relation, bool]]:
    """Yield each table read by a delete on ``parent``, and whether it may be modified."""
    yield parent, True
    for child in RELATIONS.values():
        for fk in (fk for fk in child.foreign_keys if fk.parent is parent):
            if fk.on_delete is OnDelete.CASCADE:
                yield from _walk_dependent_tables(child)
            else:
                yield child, fk.on_delete is OnDelete.SET_NULL


class _DeleteTransaction:
    """Staged deletes that read each other's uncommitted changes and are committed together."""

    def __init__(self, store: TableStore):
        self._store = store
        self._changes: dict[Relation, list[tuple[str, DataFrame]]] = defaultdict(list)

    def add(self, root: Relation, keys: DataFrame | Iterable) -> DeleteEffects:
        """Stage a delete and return affected keys by table and effect (full rows if detached)."""
        requested_df = narrow(self._remaining(root), keys, *root.key)
        requested_df = materialise(
            requested_df.select(*root.key, F.struct(*root.key).alias("_root"))
        )
        affected_dfs = defaultdict(list, {(root, "deleted"): [requested_df]})
        for child, effect, df in self._dependants(root, requested_df):
            affected_dfs[child, effect].append(df)
        effects = {
            table_effect: union_all(dfs) for table_effect, dfs in affected_dfs.items()
        }

        blocked_root_dfs = [
            df.select("_root")
            for (_, effect_type), df in effects.items()
            if effect_type == "blocking"
        ]
        blocked_df = requested_df.select("_root").limit(0)
        if blocked_root_dfs:
            blocked_df = materialise(union_all(blocked_root_dfs).distinct())
        for (table, effect), df in effects.items():
            if effect == "blocking":
                effects[table, effect] = df.select(*table.key).distinct()
            else:
                effects[table, effect] = df.join(blocked_df, "_root", "left_anti").drop(
                    "_root"
                )
                self._changes[table].append((effect, effects[table, effect]))
        return effects | {(root, "kept"): blocked_df.select("_root.*")}

    def commit(self) -> None:
        def has_changes(table: Relation) -> bool:
            return not all(df.isEmpty() for _, df in self._changes[table])

        changed_tables = compress(
            self._changes,
            run_concurrently(self._store.spark, has_changes, self._changes),
        )
        self._store.commit(
            replace={table: self._remaining(table) for table in changed_tables}
        )

    def _remaining(self, table: Relation) -> DataFrame:
        remaining_df = self._store.read(table)
        for effect, df in self._changes.get(table, ()):
            remaining_df = remaining_df.join(df, list(table.key), "left_anti")
            if effect == "detached":
                remaining_df = remaining_df.unionByName(df)
        return remaining_df

    def _dependants(
        self, parent: Relation, parent_keys_df: DataFrame
    ) -> Iterator[tuple[Relation, str, DataFrame]]:
        """Yield rows affected by deleting ``parent_keys_df``, tagged with their ``_root`` key."""
        for child in RELATIONS.values():
            for fk in (fk for fk in child.foreign_keys if fk.parent is parent):
                referenced_keys_df = parent_keys_df.toDF(*fk.columns, "_root")
                child_df = join_skewed(
                    self._remaining(child), referenced_keys_df, fk.columns
                )
                if fk.on_delete is OnDelete.CASCADE:
                    child_keys_df = materialise(child_df.select(*child.key, "_root"))
                    yield child, "deleted", child_keys_df
                    yield from self._dependants(child, child_keys_df)
                elif fk.on_delete is OnDelete.SET_NULL:
                    null_columns = dict.fromkeys(fk.columns, F.lit(None))
                    yield child, "detached", child_df.withColumns(null_columns)
                else:
                    yield child, "blocking", child_df.select(*child.key, "_root")
