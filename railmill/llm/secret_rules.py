"""Regex rules for detecting credentials."""

import hashlib
from typing import NamedTuple


class SecretRule(NamedTuple):
    """A detection rule that finds the leftmost non-overlapping matches of a Java regex.

    ``pattern`` must never match the empty string. ``group`` is the capture group containing the
    credential and must end where the match ends. Matches whose credential is shorter than
    ``min_length`` are dropped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        return (
            f"{self.kind}@{hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:12]}"
        )


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Documented key and token formats, and credentials in URLs and HTTP headers.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s\\]*+-----END [A-Z ]{0,20}PRIVATE KEY-----|[A-Za-z0-9+/=\r\n]*+)",
    ),
    SecretRule("github_token", r"gh[pousr]_[A-Za-z0-9]{30,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google_api_key", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe_key", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule(
        "json_web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+"
    ),
    SecretRule("bearer_token", r"Bearer ([A-Za-z0-9._~+/=-]{32,})", group=1),
    SecretRule(
        "url_password", r"://[^\s:/@]++:([^\s/@\[]++)(?=@)", group=1, min_length=3
    ),
)

DEFAULT_RULES = (*BASE_RULES, *FORMAT_RULES)
