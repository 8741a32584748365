"""Data quality rules for the raw, staging and mart layers, and functions to run them and report failures.

Throughout this module, ``relations`` is a mapping from relation name to DataFrame.
"""

from collections import ChainMap
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, struct, when

from tallyfolio.concurrency import run_for_each, run_concurrently
from tallyfolio.functions.frames import create_small_frame, union_all
from tallyfolio.operators.valuation import MEASURES
from tallyfolio.quality import checks
from tallyfolio.sources.schemas import (
    RAW_METADATA,
    RAW_PRICES,
    RAW_RATES,
    RAW_TRADES,
    SCHEMAS,
)

Relations = Mapping[str, DataFrame]


@dataclass(frozen=True)
class QualityRules:
    """Constraints on one relation. ``foreign_keys`` maps each column to the dimension table it references."""

    required: Sequence[str]
    unique: Sequence[str] = ()
    unique_together: Sequence[str] = ()
    foreign_keys: Mapping[str, str] = field(default_factory=dict)
    not_negative: Sequence[str] = ()
    not_future: Sequence[str] = ()
    not_oversold: bool = False

    @property
    def is_fact_table(self) -> bool:
        return bool(self.foreign_keys)


RULES = {
    RAW_TRADES: QualityRules(SCHEMAS[RAW_TRADES].names),
    RAW_PRICES: QualityRules(SCHEMAS[RAW_PRICES].names),
    RAW_RATES: QualityRules(SCHEMAS[RAW_RATES].names),
    RAW_METADATA: QualityRules(
        SCHEMAS[RAW_METADATA].names, unique=["tickers", "asset_name"]
    ),
    "stage_trades": QualityRules(
        ["date", "ticker", "trade_price", "currency_code", "amount"],
        not_negative=["trade_price"],
        not_oversold=True,
    ),
    "stage_prices": QualityRules(["date", "ticker", "price"], not_negative=["price"]),
    "stage_fx_rates": QualityRules(
        ["date", "currency_code", "rate"], not_negative=["rate"]
    ),
    "stage_metadata": QualityRules(
        ["ticker", "asset_name", "exchange_code"], unique=["ticker", "asset_name"]
    ),
    "dim_assets": QualityRules(
        ["ticker_id", "ticker", "asset_name", "exchange_code", "currency_code"],
        unique=["ticker_id"],
        unique_together=["ticker", "asset_name", "exchange_code", "currency_code"],
    ),
    "dim_date": QualityRules(
        [
            "date_id",
            "date",
            "date_year",
            "date_month",
            "date_month_name",
            "date_day",
            "date_weekday",
        ],
        unique=["date_id", "date"],
    ),
    "fact_transactions": QualityRules(
        ["transaction_id", "date_id", "ticker_id", "trade_price", "amount"],
        unique=["transaction_id"],
        foreign_keys={"date_id": "dim_date", "ticker_id": "dim_assets"},
        not_future=["date_id"],
    ),
    "fact_asset_prices": QualityRules(
        ["asset_price_id", "date_id", "ticker_id"],
        unique=["asset_price_id"],
        foreign_keys={"date_id": "dim_date", "ticker_id": "dim_assets"},
    ),
    "fact_fx_rates": QualityRules(
        ["currency_rate_id", "date_id", "currency_code"],
        unique=["currency_rate_id"],
        foreign_keys={"date_id": "dim_date", "currency_code": "dim_assets"},
    ),
    "daily_snapshot": QualityRules(["date_id", "ticker_id", *MEASURES]),
}

# Columns that a report shows in place of a surrogate key.
_LABEL_COLUMNS = {"ticker_id": "ticker"}


class CheckResult(NamedTuple):
    """The result of one check, with the number of failing rows or values."""

    relation: str
    check_name: str
    column_name: str
    failures: int


def get_raw_relations(raw: Relations, rejects: Relations) -> Relations:
    """Return the raw relations for ``run_checks``. Staging rejects every row with a null, so a table that has only
    not-null checks is replaced by its much smaller set of rejected rows.
    """
    return ChainMap(
        {
            name: raw[name]
            for name in raw
            if RULES[name] != QualityRules(RULES[name].required)
        },
        rejects,
    )


def run_checks(
    relations: Relations, as_of: date, names: Iterable[str] | None = None
) -> list[CheckResult]:
    """Run every check declared on the named relations, or on all ``relations`` by default.

    A relation's row-level and foreign key checks share one scan, and its uniqueness checks share another.
    All scans run concurrently.
    """
    spark = SparkSession.active()

    def check_relation(name: str) -> list[list[CheckResult]]:
        return run_concurrently(spark, *_plan_check_scans(name, relations, as_of))

    results_by_relation = run_for_each(
        spark, check_relation, relations if names is None else names
    )
    return [
        result
        for scans in results_by_relation.values()
        for results in scans
        for result in results
    ]


def all_passed(results: Iterable[CheckResult]) -> bool:
    return not any(result.failures for result in results)


def results_to_dataframe(
    spark: SparkSession, results: Iterable[CheckResult]
) -> DataFrame:
    """Convert check results to a DataFrame with one row per check."""
    schema = "relation string, check_name string, column_name string, failures long, passed boolean"
    return create_small_frame(
        spark, [(*result, not result.failures) for result in results], schema
    )


def count_nulls(relations: Relations) -> list[tuple[str, str, int, int]]:
    """Return ``(relation, column, total_rows, null_rows)`` for every required column."""

    def count_relation_nulls(name: str) -> list[tuple[str, str, int, int]]:
        required = RULES[name].required
        total, *null_counts = (
            relations[name]
            .agg(F.count("*"), *(count_if(isnull(c)) for c in required))
            .first()
        )
        return [
            (name, column, total, null_rows)
            for column, null_rows in zip(required, null_counts)
        ]

    spark = next(iter(relations.values())).sparkSession
    return [
        record
        for records in run_for_each(spark, count_relation_nulls, relations).values()
        for record in records
    ]


def build_duplicate_report(relations: Relations) -> DataFrame:
    """Report duplicate values in columns declared unique."""
    return union_all(
        _with_labels(
            _find_duplicate_values(name, rows, column),
            relation=name,
            column_name=column,
        )
        for name, rows in relations.items()
        for column in RULES[name].unique
    )


def build_orphan_report(relations: Relations) -> DataFrame:
    """Report foreign key values that are missing from the referenced dimension table."""
    return union_all(
        _with_labels(
            checks.find_orphan_keys(
                relations[name], _get_parent_relations(name, relations)
            ),
            relation=name,
        )
        for name in relations
        if RULES[name].foreign_keys
    )


def build_negative_report(relations: Relations) -> DataFrame:
    """Report every negative price or rate, with its date and its ticker or currency."""
    return union_all(
        _with_labels(
            _find_negative_values(rows, column), relation=name, column_name=column
        )
        for name, rows in relations.items()
        for column in RULES[name].not_negative
    )


def _plan_check_scans(
    name: str, relations: Relations, as_of: date
) -> list[Callable[[], list[CheckResult]]]:
    rules, rows = RULES[name], relations[name]
    conditions = {
        **{("not_null", column): isnull(column) for column in rules.required},
        **{
            ("not_negative", column): checks.is_negative(column)
            for column in rules.not_negative
        },
        **{
            ("not_future", column): checks.is_future(column, as_of)
            for column in rules.not_future
        },
    }
    keys = {("unique", column): col(column) for column in rules.unique}
    if rules.unique_together:
        keys["unique_combination", "*"] = struct(*rules.unique_together)

    if rules.foreign_keys:
        row_scan = partial(_run_row_and_orphan_checks, name, relations, conditions)
    else:
        row_scan = partial(
            _run_row_and_oversold_checks if rules.not_oversold else _run_row_checks,
            name,
            rows,
            conditions,
        )
    return (
        [row_scan, partial(_run_uniqueness_checks, name, rows, keys)]
        if keys
        else [row_scan]
    )


def _run_row_checks(
    name: str, rows: DataFrame, conditions: Mapping[tuple[str, str], Column]
) -> list[CheckResult]:
    # Filter first so Parquet predicate pushdown can skip valid data and valid rows stay out of any upstream shuffle.
    failing_rows = rows.filter(reduce(or_, conditions.values()))
    counts = failing_rows.agg(*map(count_if, conditions.values())).first()
    return [
        CheckResult(name, *check, count) for check, count in zip(conditions, counts)
    ]


def _run_row_and_oversold_checks(
    name: str, trades: DataFrame, conditions: Mapping[tuple[str, str], Column]
) -> list[CheckResult]:
    """Run the row-level and oversold checks in one pass, since netting positions already requires a full scan."""
    failure_counts = _failure_count_columns(conditions)
    ticker_stats = trades.groupBy("ticker").agg(
        F.sum("amount").alias("net_amount"),
        *(count.alias(alias) for alias, count in failure_counts.items()),
    )
    counts = ticker_stats.agg(
        *map(F.sum, failure_counts), count_if(checks.is_oversold("net_amount"))
    ).first()
    declared_checks = [*conditions, ("not_oversold", "amount")]
    return [
        CheckResult(name, *check, count or 0)
        for check, count in zip(declared_checks, counts)
    ]


def _run_row_and_orphan_checks(
    name: str, relations: Relations, conditions: Mapping[tuple[str, str], Column]
) -> list[CheckResult]:
    """Run the row-level and foreign key checks in one pass, since counting keys already requires a full scan.

    Row-level failures are summed over the first foreign key's groups only.
    """
    failure_counts = _failure_count_columns(conditions)
    fk_columns = list(RULES[name].foreign_keys)
    key_stats = checks.aggregate_foreign_keys(
        relations[name], _get_parent_relations(name, relations), failure_counts
    )

    def sum_for_key(
        count_column: str, fk_column: str, condition: Column | bool = True
    ) -> Column:
        return F.sum(
            when((col("column_name") == fk_column) & condition, col(count_column))
        )

    orphan_counts = (
        sum_for_key("key_rows", column, col("is_orphan")) for column in fk_columns
    )
    counts = key_stats.agg(
        *(sum_for_key(alias, fk_columns[0]) for alias in failure_counts), *orphan_counts
    ).first()
    declared_checks = [
        *conditions,
        *(("relationships", column) for column in fk_columns),
    ]
    return [
        CheckResult(name, *check, count or 0)
        for check, count in zip(declared_checks, counts)
    ]


def _run_uniqueness_checks(
    name: str, rows: DataFrame, keys: Mapping[tuple[str, str], Column]
) -> list[CheckResult]:
    if RULES[name].is_fact_table:
        counts = [checks.count_duplicate_ids(rows, key) for key in keys.values()]
    else:
        counts = checks.count_duplicate_keys(rows, list(keys.values()))
    return [CheckResult(name, *check, count) for check, count in zip(keys, counts)]


def _find_duplicate_values(name: str, rows: DataFrame, column: str) -> DataFrame:
    if RULES[name].is_fact_table:
        return checks.find_duplicate_values(
            checks.find_candidate_duplicate_ids(rows, col(column)), "id"
        )
    return checks.find_duplicate_values(rows, column, _LABEL_COLUMNS.get(column))


def _failure_count_columns(
    conditions: Mapping[tuple[str, str], Column],
) -> dict[str, Column]:
    return {
        f"found_{index}": count_if(condition)
        for index, condition in enumerate(conditions.values())
    }


def _get_parent_relations(name: str, relations: Relations) -> Relations:
    return {
        column: relations[parent] for column, parent in RULES[name].foreign_keys.items()
    }


def _find_negative_values(rows: DataFrame, column: str) -> DataFrame:
    code_column = "ticker" if "ticker" in rows.columns else "currency_code"
    return rows.filter(checks.is_negative(column)).selectExpr(
        "date", f"{code_column} AS code", f"{column} AS value"
    )


def _with_labels(rows: DataFrame, **labels: str) -> DataFrame:
    return rows.select(
        *(lit(value).alias(label) for label, value in labels.items()), "*"
    )
