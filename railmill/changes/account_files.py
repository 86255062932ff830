"""Load user accounts from CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railmill.database.catalog import REGISTERED_USER
from railmill.database.enforcing import LOADED, append_or_quarantine
from railmill.functions.labels import first_matching_label
from railmill.functions.rows import any_null, fingerprint
from railmill.operators.joins import flag_among, flag_outranked
from railmill.sources.scratch import materialise, workspace
from railmill.sources.store import Folder, TableStore
from railmill.sources.text import read_csv

_UNIQUE_CONSTRAINTS = {
    "duplicate_id": "user_id",
    "duplicate_email": "email",
    "duplicate_phone": "phone",
}


def user_account_load(
    spark: SparkSession, source: str, *, output_dir: Folder = None
) -> DataFrame:
    """Append accounts from the CSV files at ``source`` to the user table; quarantine invalid ones.

    Returns each account with its outcome. For a duplicate id, email or phone, an existing account
    takes precedence, then the lowest user id in the files, even if that account is rejected.
    Password hashes are written only to the user table.
    """
    store = TableStore(spark, output_dir)
    with workspace(spark) as keep_result:
        accounts = materialise(_read_accounts(spark, source))
        validated = materialise(
            _validate_accounts(accounts, store.read(REGISTERED_USER))
        )
        append_or_quarantine(store, {REGISTERED_USER: validated}, LOADED)
        return keep_result(validated.select(REGISTERED_USER.quarantine.columns))


def _read_accounts(spark: SparkSession, path: str) -> DataFrame:
    # Fields in a malformed row may have shifted, which could leak the password hash into any column.
    is_malformed = F.col("unparsed").isNotNull()
    masked_columns = {
        name: F.when(~is_malformed, F.col(name)) for name in REGISTERED_USER.columns[1:]
    }
    accounts = read_csv(spark, path, REGISTERED_USER).withColumns(masked_columns)
    return accounts.withColumn("malformed", is_malformed).drop("unparsed").distinct()


def _validate_accounts(accounts: DataFrame, existing: DataFrame) -> DataFrame:
    match_keys = ["user_id", "fingerprint"]
    existing = existing.withColumn("fingerprint", fingerprint(REGISTERED_USER))
    accounts = (
        accounts.withColumn("fingerprint", fingerprint(REGISTERED_USER))
        .transform(flag_among, "stored", match_keys, existing.select(match_keys))
        .withColumn("rank", F.struct((~F.col("stored")).alias("new"), *match_keys))
    )
    existing_rank = F.struct(F.lit(False).alias("new"), *match_keys).alias("rank")
    candidates = (
        accounts.filter(~F.col("malformed"))
        .select(*_UNIQUE_CONSTRAINTS.values(), "rank")
        .unionByName(existing.select(*_UNIQUE_CONSTRAINTS.values(), existing_rank))
    )
    for label, column in _UNIQUE_CONSTRAINTS.items():
        accounts = flag_outranked(accounts, label, [column], "rank", candidates)
    outcome = first_matching_label(
        {
            "malformed": F.col("malformed"),
            "missing_value": any_null(*REGISTERED_USER.columns),
            "too_long": REGISTERED_USER.out_of_bounds(*REGISTERED_USER.columns),
            **{label: F.col(label) for label in _UNIQUE_CONSTRAINTS},
        },
        otherwise=LOADED,
    )
    return accounts.select(*REGISTERED_USER.columns, outcome.alias("outcome"))
