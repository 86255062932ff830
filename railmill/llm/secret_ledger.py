"""Incrementally scan all file versions for credentials, once per distinct content and rule.

Each text is identified by its SHA-256 hash, stored as ``blob``. The ledger is a directory with one
Parquet table per scan, recording the rule versions applied to each blob and the match offsets. It
stores no text or credentials. A run scans only the (blob, rule version) pairs missing from the
ledger and joins all findings back to every row with that content. All steps are Spark SQL
expressions.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railmill.llm.secret_rules import DEFAULT_RULES, SecretRule
from railmill.llm.spans import bind_once, merge_spans, replace_spans, span, with_text
from railmill.operators.joins import join_skewed
from railmill.sources import files
from railmill.sources.scratch import materialise, new_scratch_path, workspace

LEDGER_SCHEMA = (
    "blob binary, rules array<string>, "
    "findings array<struct<rule: string, start: bigint, secret_start: bigint, end: bigint>>"
)


def find_secrets(
    versions: DataFrame,
    ledger_path: str | None = None,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``keys`` (e.g. path and revision) and the ``findings`` in its ``text``.

    A finding has a ``kind``, the ``start`` and exclusive ``end`` of the match in code points, and
    the ``secret_start`` where the credential begins. Findings are sorted by start, then by rule
    order. Findings from different rules may overlap. The ledger at ``ledger_path`` is updated
    first; if no path is given, a new ledger is created in the shared scratch directory.

    Null and empty texts have no findings. Rows with null or duplicate keys each get a result.
    """
    findings_df = _with_findings(versions.select(*keys, "text"), ledger_path, rules)
    return findings_df.select(
        *(F.col("row")[key].alias(key) for key in keys), "findings"
    )


def redact_secrets(
    versions: DataFrame,
    ledger_path: str | None = None,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    marker: str = "[SECRET]",
) -> DataFrame:
    """Return all rows with each credential replaced by ``marker``, merging overlapping matches."""
    secret_spans = F.transform(
        "findings", lambda finding: span(finding["secret_start"], finding["end"])
    )
    spans_df = _with_findings(versions, ledger_path, rules).select(
        "row", merge_spans(secret_spans).alias("spans")
    )
    return with_text(spans_df, replace_spans(F.col("row.text"), F.col("spans"), marker))


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Return one row per blob and scan, with the ``rules`` applied and their ``findings``."""
    scan_paths = [
        f"{ledger_path}/{name}" for name in files.list_names(spark, ledger_path)
    ]
    return spark.read.schema(LEDGER_SCHEMA).parquet(*scan_paths)


def update_ledger(
    versions: DataFrame, ledger_path: str, rules: Sequence[SecretRule]
) -> int:
    """Scan the (blob, rule version) pairs missing from the ledger and return their count.

    Each scan is committed atomically, so an interrupted run is safe to retry.
    """
    spark = versions.sparkSession
    rule_versions = F.lit([rule.version for rule in rules])
    contents = versions.select(_blob_hash().alias("blob"), "text")
    blobs = contents.select("blob").distinct()
    scanned = (
        read_ledger(spark, ledger_path)
        .join(blobs, "blob", "left_semi")
        .groupBy("blob")
        .agg(F.flatten(F.collect_set("rules")).alias("seen"))
    )
    missing_rules = F.coalesce(
        F.array_except(rule_versions, "seen"), rule_versions
    ).alias("rules")
    pending = (
        blobs.join(scanned, "blob", "left")
        .select("blob", missing_rules)
        .filter(F.size("rules") > 0)
    )

    with workspace(spark):
        pending = materialise(pending)
        n_pairs = pending.agg(F.sum(F.size("rules"))).first()[0] or 0
        if n_pairs:
            # If few blobs are pending, Spark pushes the semi join below the shuffle of the texts.
            texts = contents.groupBy("blob").agg(F.first("text").alias("text"))
            texts = texts.join(pending, "blob", "left_semi").join(pending, "blob")
            with files.publishing(
                spark, ledger_path, f"scan-{uuid.uuid4().hex}"
            ) as staging_path:
                _scan_blobs(texts, rules).write.parquet(staging_path)
    return n_pairs


def _blob_hash() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))


def _scan_blobs(texts: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Apply each blob's pending ``rules`` to its ``text`` and return the ledger rows."""
    matches_by_rule = (
        F.when(F.array_contains("rules", rule.version), _match_lengths(rule))
        for rule in rules
    )
    matches = F.flatten(F.filter(F.array(*matches_by_rule), lambda x: x.isNotNull()))
    running_window = Window.partitionBy("blob", "rule").orderBy("number")
    end = F.col("end")
    finding = F.struct(
        "rule",
        (end - F.col("length")).alias("start"),
        (end - F.col("secret_length")).alias("secret_start"),
        end,
    )
    return (
        texts.select("blob", "rules", F.inline_outer(matches))
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(running_window))
        .groupBy("blob", "rules")
        .agg(F.collect_list(F.when(F.col("accepted"), finding)).alias("findings"))
    )


def _match_lengths(rule: SecretRule) -> Column:
    """Return the lengths of each match and its preceding gap, or null if the rule has no matches.

    Spark does not return the offsets of all matches, but a running sum of these lengths gives them.
    """
    pattern = F.lit(rule.pattern)

    def measure_match(parts: Column, index: Column) -> Column:
        return F.struct(
            F.lit(rule.version).alias("rule"),
            index.alias("number"),
            F.length(parts["gap"]).alias("gap"),
            F.length(parts["match"]).alias("length"),
            F.length(parts["secret"]).alias("secret_length"),
            (F.length(parts["secret"]) >= rule.min_length).alias("accepted"),
        )

    def build_match_structs(matches: Column) -> Column:
        gaps = F.slice(F.split("text", rule.pattern), 1, F.size(matches))
        parts = F.arrays_zip(
            gaps, matches, F.regexp_extract_all("text", pattern, rule.group)
        )
        named_parts = parts.cast(
            "array<struct<gap: string, match: string, secret: string>>"
        )
        return F.when(F.size(matches) > 0, F.transform(named_parts, measure_match))

    return bind_once(F.regexp_extract_all("text", pattern, 0), build_match_structs)


def _with_findings(
    versions: DataFrame, ledger_path: str | None, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return each input row as the struct ``row``, with its ``findings`` for the given rules."""
    spark, rules = versions.sparkSession, list(dict.fromkeys(rules))
    if not rules:
        raise ValueError("at least one rule is needed")
    ledger_path = ledger_path or new_scratch_path(spark, "secret-ledger")
    update_ledger(versions, ledger_path, rules)

    rule_rank = F.array_position(
        F.lit([rule.version for rule in rules]), F.col("rule")
    ).cast("int")
    kind = F.element_at(F.lit([rule.kind for rule in rules]), rule_rank)
    finding = F.struct(kind.alias("kind"), "start", "secret_start", "end").alias(
        "finding"
    )
    sorted_findings = F.sort_array(
        F.collect_set(F.struct("start", rule_rank, finding))
    )["finding"]
    blob_findings = (
        read_ledger(spark, ledger_path)
        .select("blob", F.inline("findings"))
        .filter(rule_rank > 0)
        .groupBy("blob")
        .agg(sorted_findings.alias("findings"))
    )
    rows = versions.select(F.struct("*").alias("row"), _blob_hash().alias("blob"))
    # Findings grow with the ledger, so they are not broadcast. A shuffle hash join avoids sorting
    # the texts.
    joined = join_skewed(rows, blob_findings.hint("shuffle_hash"), ["blob"], "left")
    return joined.select("row", F.coalesce("findings", F.array()).alias("findings"))
