"""Update primary keys in the database and propagate them to ON UPDATE CASCADE foreign keys."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railmill.database.catalog import RELATIONS
from railmill.database.folding import open_database
from railmill.database.rules import Relation
from railmill.functions.amounts import or_zero
from railmill.functions.labels import first_matching_label
from railmill.operators.combining import union_all
from railmill.operators.joins import flag_among, join_skewed
from railmill.sources.schemas import Table
from railmill.sources.scratch import materialise, workspace
from railmill.sources.store import TableStore

RENAMED = "renamed"

RENAMES = Table(
    "renames", dict.fromkeys(["table_name", "old_id", "new_id"], "string"), key=()
)
RENAME_QUARANTINE = Table(
    "rename_quarantine",
    {**RENAMES.types, "outcome": "string"},
    key=(*RENAMES.columns, "outcome"),
)

_FOREIGN_KEYS = [
    (child, fk) for child in RELATIONS.values() for fk in child.foreign_keys
]
RENUMBERABLE_TABLES = {
    fk.parent.name: fk.parent for _, fk in _FOREIGN_KEYS if fk.follows_key
}
_RENUMBERABLE_REFERENCES = [
    (child, fk) for child, fk in _FOREIGN_KEYS if fk.parent.name in RENUMBERABLE_TABLES
]
REQUIRED_TABLES = {
    *RENUMBERABLE_TABLES.values(),
    *(child for child, _ in _RENUMBERABLE_REFERENCES),
}


def key_update_cascade(
    spark: SparkSession, source: str, *, renames: DataFrame | Iterable[tuple]
) -> DataFrame:
    """Update the primary keys of zones, divisions, sheds, locomotives, classes, routes and trains.

    ``renames`` is a DataFrame or list of ``table_name``, ``old_id`` and ``new_id``. Requests are
    validated against the pre-update database, so their order does not matter. A request is rejected
    if the row is unknown, the new ID is null, 'too_long' or already in use ('key_taken'), or the
    row is 'referenced' by a non-cascading foreign key. Requests that map one row to several IDs, or
    several rows to one ID, are 'contested'. All tables are updated in a single commit. Returns each
    request's outcome and the number of references updated.
    """
    if not isinstance(renames, DataFrame):
        renames = spark.createDataFrame(renames, RENAMES.ddl)
    store = open_database(spark, source, REQUIRED_TABLES)

    with workspace(spark) as persist:
        outcomes_df = persist(
            _validate_renames(renames.select(RENAMES.casts()).distinct(), store)
        )
        accepted_df = outcomes_df.filter(F.col("outcome") == RENAMED)
        updated_by_table = {}
        for name, reference_count in (
            accepted_df.groupBy("table_name").sum("references_updated").collect()
        ):
            parent, id_mapping_df = RENUMBERABLE_TABLES[name], accepted_df.filter(
                F.col("table_name") == name
            )
            target_columns = [(parent, *parent.key)] + [
                (child, *fk.columns)
                for child, fk in _RENUMBERABLE_REFERENCES
                if reference_count and fk.parent is parent and fk.follows_key
            ]
            for table, column in target_columns:
                updated_by_table[table] = _apply_id_mapping(
                    updated_by_table.get(table, store.read(table)),
                    column,
                    id_mapping_df,
                )
        rejected_df = store.unseen(
            RENAME_QUARANTINE, outcomes_df.filter(F.col("outcome") != RENAMED)
        )
        store.commit(replace=updated_by_table, append={RENAME_QUARANTINE: rejected_df})
    return outcomes_df


def _validate_renames(requests_df: DataFrame, store: TableStore) -> DataFrame:
    id_usage_df = materialise(_count_id_usage(store))
    existing_ids_df = id_usage_df.filter(F.col("held") > 0).select(
        "table_name", "old_id"
    )
    max_lengths = (
        F.when(F.col("table_name") == name, table.fields[table.key[0]].max_length)
        for name, table in RENUMBERABLE_TABLES.items()
    )
    outcome = first_matching_label(
        {
            "unknown_row": or_zero("held") == 0,
            "missing_value": F.col("new_id").isNull(),
            "too_long": F.length("new_id") > F.coalesce(*max_lengths),
            "key_taken": F.col("taken"),
            "referenced": F.col("blocking") > 0,
        }
    )
    validated_df = materialise(
        join_skewed(requests_df, id_usage_df, ["table_name", "old_id"], "left")
        .transform(flag_among, "taken", ["table_name", "new_id"], existing_ids_df)
        .select(*RENAMES.columns, outcome.alias("outcome"), "following")
    )

    candidates_df = validated_df.filter(F.col("outcome").isNull())
    for id_column in ("old_id", "new_id"):
        duplicate_ids_df = (
            candidates_df.groupBy("table_name", id_column)
            .count()
            .filter(F.col("count") > 1)
            .drop("count")
        )
        validated_df = flag_among(
            validated_df,
            f"shares_{id_column}",
            ["table_name", id_column],
            duplicate_ids_df,
        )
    conflict_outcome = F.when(
        F.col("shares_old_id") | F.col("shares_new_id"), "contested"
    )
    references_updated = F.when(
        F.col("outcome") == RENAMED, F.col("following")
    ).otherwise(0)
    return validated_df.withColumn(
        "outcome", F.coalesce("outcome", conflict_outcome, F.lit(RENAMED))
    ).select(
        *RENAMES.columns, "outcome", references_updated.alias("references_updated")
    )


def _count_id_usage(store: TableStore) -> DataFrame:
    """Count the occurrences of each ID by role.

    The roles are primary key (``held``), cascading foreign key (``following``) and non-cascading
    foreign key (``blocking``).
    """

    def select_ids(
        table: Relation, column: str, parent: Relation, role: str
    ) -> DataFrame:
        return store.read(table).select(
            F.lit(parent.name).alias("table_name"),
            F.col(column).alias("old_id"),
            F.lit(role).alias("role"),
        )

    usage_dfs = [
        select_ids(table, *table.key, table, "held")
        for table in RENUMBERABLE_TABLES.values()
    ]
    for child, fk in _RENUMBERABLE_REFERENCES:
        role = "following" if fk.follows_key else "blocking"
        usage_dfs.append(select_ids(child, *fk.columns, fk.parent, role))
    roles = ("held", "following", "blocking")
    counts = (F.count_if(F.col("role") == role).alias(role) for role in roles)
    return union_all(usage_dfs).groupBy("table_name", "old_id").agg(*counts)


def _apply_id_mapping(
    df: DataFrame, column: str, id_mapping_df: DataFrame
) -> DataFrame:
    lookup_df = id_mapping_df.select(F.col("old_id").alias(column), "new_id")
    joined_df = join_skewed(df, lookup_df, [column], "left")
    return joined_df.withColumn(column, F.coalesce("new_id", column)).drop("new_id")
