"""URL host and path extraction, and matching against manually defined allow/block rules."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    struct,
    translate,
    when,
)

from stayflow.llm.columns import sanitize_text

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """An allow/block rule for a lowercase host and all its subdomains, limited to paths with the prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """Host and path, such as ``example.com/en/``."""
        return self.host + self.path


def url_host() -> Column:
    """Extract the ASCII-lowercased host of ``url``, from the first ``://`` to ``/``, ``?`` or ``#``; empty if none."""
    return translate(
        regexp_extract(sanitize_text("url"), _HOST_AND_PATH, 1),
        ascii_uppercase,
        ascii_lowercase,
    )


def url_path() -> Column:
    """Extract the path of ``url``, from the end of the host to ``?`` or ``#``; empty if there is no host."""
    return regexp_extract(sanitize_text("url"), _HOST_AND_PATH, 2)


def match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest rule matching ``host`` and ``path``, or null.

    Ties go to the rule listed first.
    """
    host, path = col("host"), col("path")
    match_exprs = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return coalesce(
        *match_exprs, lit(None).cast("struct<name: string, verdict: string>")
    )
