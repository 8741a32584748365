"""Match URLs against allow and block rules, given as a short list or a table of any size.

The longest matching rule wins, and allow beats block on a tie.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    expr,
    left,
    length,
    lit,
    split,
    struct,
    translate,
    when,
)

from tallyfolio.functions.frames import with_columns_evaluated_once
from tallyfolio.operators.lookup import Lookup
from tallyfolio.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_INVALID_RULE_MESSAGE = (
    f"every rule needs a host, a path and a verdict of {ALLOW} or {BLOCK}"
)
_TO_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
_RULE_KEYS = ["ruled_host", "ruled_path"]


class Rule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def lower_host(host: Column) -> Column:
    """Lowercase the ASCII letters in a host, leaving other characters unchanged."""
    return translate(host, ascii_uppercase, ascii_lowercase)


class RuleList:
    """Compiles up to a few hundred rules into a single expression, avoiding a join."""

    def __init__(self, rules: Sequence[Rule]):
        if any(
            rule.verdict not in (ALLOW, BLOCK) or not rule.host or rule.path is None
            for rule in rules
        ):
            raise ValueError(_INVALID_RULE_MESSAGE)
        normalized = (
            rule._replace(host=rule.host.translate(_TO_LOWER)) for rule in rules
        )
        self._by_precedence = sorted(
            normalized, key=lambda rule: (-len(rule.host + rule.path), *rule)
        )

    def apply(self, df: DataFrame, host: Column, path: Column) -> DataFrame:
        """Add a ``ruling`` struct with the best matching ``rule`` and its ``verdict``, or null if none matches."""
        cases = [
            when(
                concat(lit("."), host).endswith(f".{rule.host}")
                & path.startswith(rule.path),
                struct(
                    lit(rule.host + rule.path).alias("rule"),
                    lit(rule.verdict).alias("verdict"),
                ),
            )
            for rule in self._by_precedence
        ]
        no_match = lit(None).cast("struct<rule: string, verdict: string>")
        return with_columns_evaluated_once(df, ruling=coalesce(*cases, no_match))


class RuleTable:
    """Matches any number of rules, given as a DataFrame with the fields of ``Rule``. Rules are deduplicated.

    Each URL is joined on its parent domains, then on its path prefix at each length used by that domain's rules.
    Both are equi-joins, so the cost per URL is bounded by its path length, even for a host with a million rules.
    """

    def __init__(self, rules: DataFrame):
        is_valid = (
            col("verdict").isin(ALLOW, BLOCK)
            & (col("host") != "")
            & col("path").isNotNull()
        )
        label_count = array_size(split("host", r"\."))
        invalid_count, self._most_labels = rules.agg(
            count_if(~is_valid.eqNullSafe(True)), F.max(label_count)
        ).first()
        if invalid_count:
            raise ValueError(_INVALID_RULE_MESSAGE)
        grouped = rules.groupBy(lower_host(col("host")).alias("host"), "path")
        self._rules = Lookup(
            grouped.agg(F.min("verdict").alias("verdict")), ["host", "path"]
        )
        path_lengths = collect_set(length("path")).alias("lengths")
        self._lengths = Lookup(
            self._rules.table.groupBy("host").agg(path_lengths), ["host"]
        )

    def apply(self, df: DataFrame, host: Column, path: Column) -> DataFrame:
        """Add a ``ruling`` struct with the best matching ``rule`` and its ``verdict``, or null if none matches."""
        df = df.withColumns(dict(zip(_RULE_KEYS, (host, path))))
        parent_domains = f"transform(sequence(1, {self._most_labels or 1}), n -> substring_index(ruled_host, '.', -n))"
        urls = materialize(df.select(*_RULE_KEYS).distinct())
        urls = urls.withColumn("host", explode(array_distinct(expr(parent_domains))))
        prefix_lengths = explode(
            expr("filter(lengths, n -> n <= length(ruled_path))")
        ).alias("cut")
        candidates = self._lengths.join(urls, "inner").select(
            *_RULE_KEYS, "host", prefix_lengths
        )
        matches = self._rules.join(
            candidates.withColumn("path", left("ruled_path", "cut")), "inner"
        )

        rule = concat("host", "path")
        precedence = struct(
            (-length(rule)).alias("shortness"), "verdict", "host", rule.alias("rule")
        )
        best_matches = matches.groupBy(*_RULE_KEYS).agg(F.min(precedence).alias("best"))
        rulings = best_matches.select(
            *_RULE_KEYS, struct("best.rule", "best.verdict").alias("ruling")
        )
        return Lookup(rulings, _RULE_KEYS).join(df).drop(*_RULE_KEYS)


Rules = RuleList | RuleTable
