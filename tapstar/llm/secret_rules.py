"""Regex rules for detecting secrets."""

import hashlib
import re
from dataclasses import astuple, dataclass


@dataclass(frozen=True)
class SecretRule:
    """A rule that reports capture group ``group`` of each leftmost, non-overlapping match of ``pattern``.

    The group must be at least ``min_chars`` long. If ``measured_group`` is set, the minimum applies to it instead.

    The pattern must be valid in both Python and RE2, so lookarounds are not supported. Character classes and
    case-insensitive matching are ASCII-only.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1
    measured_group: int | None = None

    @property
    def version(self) -> str:
        """A version id hashed from the rule's fields, so it never needs to be bumped manually."""
        return f"{self.kind}-{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Return the start and exclusive end of each finding, as code point offsets."""
        measured_group = (
            self.group if self.measured_group is None else self.measured_group
        )
        matches = re.finditer(self.pattern, text, re.ASCII)
        return [
            match.span(self.group)
            for match in matches
            if len(match[measured_group] or "") >= self.min_chars
        ]


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_chars=8,
        measured_group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_chars=16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# Publicly documented key and token formats.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]+-----)?",
    ),
    SecretRule("jwt", r"\beyJ[\w-]{8,1000}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("github", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{22,})"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"\bAIza[\w-]{35}"),
    SecretRule("stripe", r"\b[sr]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("bearer", r"\bBearer ([\w.~+/-]{20,}=*)", group=1),
    SecretRule("url_password", r"://[^\s/:@]{1,100}:([^\s/@]{3,100})@", group=1),
)
