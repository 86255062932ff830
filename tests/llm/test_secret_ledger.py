"""All credentials here are fake and are built from fragments to avoid being flagged as real."""

import random
import re

from railmill.llm.secret_ledger import (
    find_secrets,
    read_ledger,
    redact_secrets,
    update_ledger,
)
from railmill.llm.secret_rules import BASE_RULES, DEFAULT_RULES, SecretRule
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    prose,
    make_invalid_id_df,
)
from tests.support import executed_plan

ACCESS, HEX = "AKIA" + "X" * 16, "0f" * 12
PEM_BOUNDARY = "-----{} RSA PRIVATE KEY-----"
EXAMPLES = {
    "private_key": f"{PEM_BOUNDARY.format('BEGIN')}\nXXXX\nXX==\n{PEM_BOUNDARY.format('END')}",
    "github_token": "ghp_" + "X" * 36,
    "slack_token": "xoxb-" + "X" * 12,
    "google_api_key": "AIza" + "X" * 35,
    "stripe_key": "sk_live_" + "X" * 24,
    "json_web_token": ".".join(["eyJ" + "X" * 9] * 3),
    "bearer_token": "Bearer " + "X" * 32,
    "url_password": "ftp://user:XXXX@example.org",
}


def plain_scan(text):
    assignment_pattern = "(password|passwd|secret|token|api_?key)"
    assignment_pattern += r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        (f"(?ia){assignment_pattern}", 2, 6),
        ("AKIA[A-Z0-9]+", 0, 20),
        ("[0-9a-f]+", 0, 24),
    ]
    findings = sorted(
        (match.start(), rule_index, match.start(group), match.end())
        for rule_index, (pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [
        (BASE_RULES[rule_index].kind, start, secret_start, end)
        for start, rule_index, secret_start, end in findings
    ]


def test_findings_match_reference_scan(spark):
    fragments = [
        ACCESS,
        ACCESS[:-1],
        HEX,
        HEX[:-1],
        "Token",
        "API_KEY",
        "ſecret",
        "token=",
    ]
    fragments += "=: \"'\n🚂é"
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=token: XXXXXXXX",
        f"{prose(1, 30)} {HEX} " * 2000,
        *texts[:5],
    ]
    rows_by_id = index_by_id(find_secrets(documents(spark, texts)))
    assert [rows_by_id[n].findings for n in range(len(texts))] == list(
        map(plain_scan, texts)
    )


def test_detects_known_secret_formats_without_python_udfs(spark):
    result_df = find_secrets(
        documents(spark, [f"see {text} here" for text in EXAMPLES.values()])
    )
    kinds = {
        doc_id: [finding.kind for finding in row.findings]
        for doc_id, row in index_by_id(result_df).items()
    }
    assert kinds == {n: [kind] for n, kind in enumerate(EXAMPLES)}
    assert not re.search("EvalPython|InPandas|InArrow", executed_plan(result_df))


def test_scans_only_new_text_rule_pairs_and_reports_findings_for_every_path(
    spark, output
):
    def make_revisions_df(*rows):
        return spark.createDataFrame(
            rows, "path string, revision int, text string"
        ).coalesce(1)

    history = [("a", 1, ACCESS), ("a", 2, "clean"), ("b", 1, ACCESS)]
    updated_df = make_revisions_df(
        *history, ("c", 3, ACCESS), ("a", 3, f"pin 1234 {HEX}")
    )
    assert update_ledger(make_revisions_df(*history), output, BASE_RULES) == 2 * 3
    assert update_ledger(make_revisions_df(*history), output, BASE_RULES) == 0
    assert update_ledger(updated_df, output, BASE_RULES) == 3
    assert (
        update_ledger(updated_df, output, [*BASE_RULES, SecretRule("pin", r"pin \d")])
        == 3
    )

    rules = [*BASE_RULES, SecretRule("pin", r"pin \d+")]
    result_df = find_secrets(updated_df, output, rules, keys=["path", "revision"])
    access_findings = [("access", 0, 0, 20)]
    assert sorted(result_df.collect()) == [
        ("a", 1, access_findings),
        ("a", 2, []),
        ("a", 3, [("pin", 0, 0, 8), ("hex", 9, 9, 33)]),
        ("b", 1, access_findings),
        ("c", 3, access_findings),
    ]
    assert sum(len(row.rules) for row in read_ledger(spark, output).collect()) == 3 * 5


def test_redacts_only_credentials(spark):
    texts = [
        f'🚂 token = "{HEX}" and {ACCESS}',
        "clean",
        None,
        "\n".join(EXAMPLES.values()),
    ]
    docs = documents(spark, texts)
    redacted_df = redact_secrets(docs)
    rows_by_id = index_by_id(redacted_df)
    assert redacted_df.dtypes == docs.dtypes
    assert (rows_by_id[0].text, rows_by_id[0].n_chars) == (
        '🚂 token = "[SECRET]" and [SECRET]',
        33,
    )
    assert [rows_by_id[1], rows_by_id[2]] == docs.where("doc_id in (1, 2)").collect()
    assert "XX" not in rows_by_id[3].text
    assert not any(
        re.search(rule.pattern, rows_by_id[3].text) for rule in DEFAULT_RULES
    )


def test_scans_rows_with_null_or_duplicate_ids(spark):
    rows = find_secrets(make_invalid_id_df(spark, HEX)).collect()
    assert sorted(len(row.findings) for row in rows) == [0, 1, 1, 1, 1, 1]


def test_handles_empty_input(spark):
    assert find_secrets(documents(spark, [])).collect() == []
