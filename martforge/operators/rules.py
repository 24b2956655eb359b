"""Data quality rules: define table constraints, count violations and optionally enforce them."""

import logging
from collections import ChainMap
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.operators.combine import aggregate_rows, union_all
from martforge.runtime import map_concurrently, materialize

log = logging.getLogger(__name__)


class DataQualityError(Exception):
    """Raised in strict mode; ``violations`` maps each failed rule to its violation count."""

    def __init__(self, subject: str, violations: Mapping[str, int]):
        self.violations = dict(violations)
        failed_rules = ", ".join(
            f"{rule} ({count})" for rule, count in violations.items()
        )
        super().__init__(f"{subject} breaks {failed_rules}")


@dataclass(frozen=True)
class Rule:
    """A column constraint, defined by SQL aggregates that count the violating rows and the rows checked.

    If ``counted`` is set, ``violations`` is only a cheap check for whether any exist. ``counted`` then takes
    the table's row count and returns a rule that computes the exact count. ``upper_bound`` is a cheaper aggregate
    that is never less than ``violations``, so the exact count can be skipped when it is 0.
    """

    column: str
    name: str
    violations: str
    rows_checked: str = "count(*)"
    needs_shuffle: bool = False
    counted: Callable[[int], "Rule"] | None = None
    upper_bound: str | None = None

    @property
    def label(self) -> str:
        """The name under which violations are reported."""
        return f"{self.column}:{self.name}"


def never(column: str, name: str, condition: str, row_filter: str = "true") -> Rule:
    """Require that no row matching ``row_filter`` satisfies the SQL condition. Rows where it is null pass."""
    return Rule(
        column,
        name,
        f"count_if(({row_filter}) AND ({condition}))",
        f"count_if({row_filter})",
    )


def filled(*columns: str) -> list[Rule]:
    """Build a not-null rule for each column."""
    return [never(column, "null", f"{column} IS NULL") for column in columns]


def in_range(comparison: str, *columns: str) -> list[Rule]:
    """Require each column to be null or satisfy a SQL comparison such as ``> 0``."""
    return [
        never(column, "range", f"NOT ({column} {comparison})") for column in columns
    ]


def unique(*key_columns: str) -> Rule:
    """Build a uniqueness rule. Each occurrence of a key after the first is a violation.

    Distinct hashes imply distinct keys, so the full keys are shuffled only if there are duplicate hashes.
    """
    key_sql = ",".join(key_columns)
    duplicates_sql, hash_duplicates_sql = (
        f"count(*) - count(DISTINCT {func}({key_sql}))"
        for func in ("struct", "xxhash64")
    )
    return Rule(
        key_sql,
        "unique",
        duplicates_sql,
        needs_shuffle=True,
        upper_bound=hash_duplicates_sql,
    )


def numbered(column: str) -> Rule:
    """Require the column to hold the sequence 1..n for n rows. Out-of-range and repeated values are violations.

    A passing check needs no shuffle. Each value k contributes hash(k - 1) XOR hash(k), and all terms except
    hash(0) and hash(n) cancel only if every value in 1..n occurs, which for n rows means exactly once.
    """

    def build_exact_rule(row_count: int) -> Rule:
        valid_count_sql = (
            f"count(DISTINCT if({column} BETWEEN 1 AND {row_count}, {column}, NULL))"
        )
        return Rule(
            column, "numbered", f"count(*) - {valid_count_sql}", needs_shuffle=True
        )

    checksum = f"zeroifnull(bit_xor(xxhash64(bigint({column}) - 1) ^ xxhash64(bigint({column}))))"
    return Rule(
        column,
        "numbered",
        f"bigint({checksum} <> (xxhash64(0L) ^ xxhash64(count(*))))",
        counted=build_exact_rule,
    )


def evaluate_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule with ``column_name``, ``rule``, ``rows_checked`` and ``violations``."""

    def build_finding_sql(rule: Rule) -> str:
        labels_sql = f"'{rule.column}' AS column_name, '{rule.name}' AS rule"
        return f"{labels_sql}, {rule.rows_checked} AS rows_checked, {rule.violations} AS violations"

    def resolve_exact_rule(rule: Rule) -> Rule:
        row_count, has_violations = df.selectExpr("count(*)", rule.violations).first()
        return rule.counted(row_count) if has_violations else rule

    rules = [resolve_exact_rule(rule) if rule.counted else rule for rule in rules]
    return union_all(
        aggregate_rows(df, map(build_finding_sql, rule_group))
        for rule_group in _group_rules_by_pass(rules)
    )


@dataclass(frozen=True)
class ValidationResult:
    """The row count of a validated table and the violation count of each failed rule."""

    rows: int
    violations: dict[str, int]


def validate(
    subject: str, df: DataFrame, rules: Sequence[Rule], strict: bool = False
) -> ValidationResult:
    """Evaluate the rules eagerly. Log any violations, or raise ``DataQualityError`` in strict mode."""

    def count_violations(rule_group: list[Rule]) -> dict[str, int]:
        agg_exprs = (
            f"{rule.upper_bound or rule.violations} AS `{rule.label}`"
            for rule in rule_group
        )
        return df.selectExpr("count(*) AS rows", *agg_exprs).first().asDict()

    counts = ChainMap(
        *map_concurrently(
            df.sparkSession, count_violations, _group_rules_by_pass(rules)
        )
    )
    for rule in rules:
        if rule.counted and counts[rule.label]:
            counts |= count_violations([rule.counted(counts["rows"])])
        elif rule.upper_bound and counts[rule.label]:
            counts |= count_violations([replace(rule, upper_bound=None)])
    violations = {
        rule.label: counts[rule.label] for rule in rules if counts[rule.label]
    }
    report_violations(subject, violations, strict)
    return ValidationResult(counts["rows"], violations)


def enforce_rules(subject: str, findings_df: DataFrame) -> DataFrame:
    """Materialize and return ``evaluate_rules`` findings, raising ``DataQualityError`` on any violation."""
    findings_df = materialize(findings_df)
    report_violations(subject, collect_violations(findings_df), strict=True)
    return findings_df


def collect_violations(findings_df: DataFrame) -> dict[str, int]:
    """Collect nonzero violation counts from ``evaluate_rules`` findings, keyed by the concatenated label columns."""
    label_columns = [
        name
        for name in findings_df.columns
        if name not in ("rows_checked", "violations")
    ]
    return dict(
        findings_df.where("violations > 0")
        .select(F.concat_ws(":", *label_columns), "violations")
        .collect()
    )


def report_violations(
    subject: str, violations: Mapping[str, int], strict: bool
) -> None:
    """Log any violations, or raise ``DataQualityError`` for them in strict mode."""
    if not violations:
        return
    error = DataQualityError(subject, violations)
    if strict:
        raise error
    log.warning("%s", error)


def _group_rules_by_pass(rules: Sequence[Rule]) -> list[list[Rule]]:
    """Group shuffle-free rules into one pass. The rest run separately to avoid shuffling unrelated aggregates."""
    shuffle_free_rules = [rule for rule in rules if not rule.needs_shuffle]
    return ([shuffle_free_rules] if shuffle_free_rules else []) + [
        [rule] for rule in rules if rule.needs_shuffle
    ]
