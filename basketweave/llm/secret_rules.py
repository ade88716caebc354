"""Regex rules for secret detection."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass


@dataclass(frozen=True)
class Rule:
    """A rule that reports each leftmost, non-overlapping match of ``pattern`` (ASCII mode) as a ``kind`` finding.

    Matches whose ``group`` has fewer than ``min_length`` characters are dropped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A digest of the rule definition. Editing a rule changes its version, which invalidates its cached scans."""
        return hashlib.sha256(
            repr((self.kind, self.pattern, self.group, self.min_length)).encode()
        ).hexdigest()[:16]


# Credential assignments, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)

# Credentials identifiable by their documented formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]{1,40}-----)?",
    ),
    Rule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("bearer", r"Bearer [A-Za-z0-9+/_.~-]{20,}=*"),
    Rule("url_password", r"://[^\s/:@]+:[^\s/@]+@"),
    Rule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google_key", r"AIza[\w-]{35}"),
    Rule("stripe_key", r"sk_live_[A-Za-z0-9]{16,}"),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES
