"""Access-log line formats.

A format is a Java regular expression (the dialect Spark's ``rlike`` and
``regexp_extract`` use) plus a map from the seven log fields to the numbers of
the capturing groups that hold them.  The pattern is anchored at both ends of
the whitespace-stripped line when it is applied, so it must not carry its own
anchors.  Character classes are Unicode-aware (``(?U)``): ``\\s`` is any
Unicode white space, ``\\w`` any Unicode letter, digit or connector.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The seven fields every format must capture, in output order.
FIELDS = ("ip", "time", "method", "target", "status", "bytes", "seconds")


@dataclass(frozen=True)
class LogFormat:
    """A named line format: Java regex body plus field -> group number."""

    name: str
    regex: str
    groups: dict = field(default_factory=dict)

    def __post_init__(self):
        missing = [f for f in FIELDS if f not in self.groups]
        if missing:
            raise ValueError(f"log format {self.name!r} does not map fields {missing}")
        if self.regex.startswith("^") or self.regex.endswith("$"):
            raise ValueError("give the format without ^ and $ anchors; they are added when it is applied")

    @property
    def anchored(self) -> str:
        """The full-line pattern used for matching."""
        return "(?U)^" + self.regex + "$"


_DEFAULT_GROUPS = {f: i + 1 for i, f in enumerate(FIELDS)}

# Common Log Format plus a response time in seconds:
#   <ip> - - [<time>] "<METHOD> <target> HTTP/<version>" <status> <bytes> <seconds>
COMMON_FORMAT = LogFormat(
    name="common_time",
    regex=(
        r"(\S+)\s+-\s+-\s+"
        r"\[([^\]]+)\]\s+"
        r'"(\w+)\s+(\S+)\s+HTTP/[\d.]+"\s+'
        r"(\d{3})\s+"
        r"(\d+)\s+"
        r"([\d.]+)"
    ),
    groups=_DEFAULT_GROUPS,
)

# The same with a quoted referrer and user agent between bytes and seconds.
COMBINED_FORMAT = LogFormat(
    name="combined_time",
    regex=(
        r"(\S+)\s+-\s+-\s+"
        r"\[([^\]]+)\]\s+"
        r'"(\w+)\s+(\S+)\s+HTTP/[\d.]+"\s+'
        r"(\d{3})\s+"
        r"(\d+)\s+"
        r'"[^"]*"\s+"[^"]*"\s+'
        r"([\d.]+)"
    ),
    groups=_DEFAULT_GROUPS,
)

# Either of the two: the quoted items may be there or not.
EXTENDED_FORMAT = LogFormat(
    name="extended_time",
    regex=COMBINED_FORMAT.regex.replace(r'"[^"]*"\s+"[^"]*"\s+', r'(?:"[^"]*"\s+"[^"]*"\s+)?'),
    groups=_DEFAULT_GROUPS,
)
