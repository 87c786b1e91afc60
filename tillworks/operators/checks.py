"""Generic data quality checks: queries that list violations, and a report that evaluates many checks at once."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.operators.joins import lookup_join
from tillworks.operators.profiles import widen_type
from tillworks.operators.rows import union_with_label, union_all


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return a column's duplicate non-null values, with their ``occurrences``."""
    value_counts = (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("occurrences"))
    )
    return value_counts.filter(F.col("occurrences") > 1)


def find_unaccepted_values(
    df: DataFrame, column: str, accepted: Sequence[Any]
) -> DataFrame:
    """Return a column's non-null values that are not in ``accepted``, with their ``occurrences``."""
    return (
        df.filter(~F.col(column).isin(list(accepted)))
        .groupBy(column)
        .agg(F.count("*").alias("occurrences"))
    )


def find_null_violations(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Return each row once per required column that is null, identified by ``column_name``."""
    null_columns = [
        F.when(F.col(column).isNull(), F.lit(column)) for column in required_columns
    ]
    invalid_df = df.filter(F.coalesce(*null_columns).isNotNull())
    return invalid_df.select(
        F.explode(F.array_compact(F.array(*null_columns))).alias("column_name"), "*"
    )


def find_orphans(
    children: DataFrame, parent_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each row once per non-null foreign key with no parent, adding ``column_name`` and ``missing_value``.

    ``parent_keys`` maps each foreign key column to a single-column DataFrame of its valid values.
    All keys must have the same type. ``children`` is scanned once regardless of the number of keys.
    """
    join_keys = ["column_name", "missing_value"]
    foreign_keys = [
        F.struct(F.lit(column).alias("name"), F.col(column).alias("value"))
        for column in parent_keys
    ]
    unpivoted = children.select(
        "*", F.inline(F.array(*foreign_keys)).alias(*join_keys)
    ).dropna(subset="missing_value")
    valid_keys = union_with_label(
        "column_name",
        {column: keys.toDF("missing_value") for column, keys in parent_keys.items()},
    )
    return lookup_join(unpivoted, valid_keys.distinct(), join_keys, "left_anti")


@dataclass(frozen=True)
class Check(ABC):
    """A data quality rule for one column of a named model, evaluated from value counts."""

    model: str
    column: str
    name: ClassVar[str]

    def __str__(self) -> str:
        return f"{self.name}({self.model}.{self.column})"

    @property
    def anchor(self) -> Check:
        """The reference check of the group in which this check's values are counted."""
        return self

    @property
    def models(self) -> set[str]:
        return {self.model, self.anchor.model}

    def counted(self) -> Column:
        """Return the expression to count for each row. Rows where it is null are ignored."""
        return F.col(self.column)

    @abstractmethod
    def failures(self, occurrences: Column, anchor_occurrences: Column) -> Column:
        """Return the number of failures contributed by one distinct value."""


@dataclass(frozen=True)
class Unique(Check):
    """Counts one failure per duplicated non-null value."""

    name = "unique"

    def failures(self, occurrences: Column, anchor_occurrences: Column) -> Column:
        return F.when(occurrences > 1, 1)


@dataclass(frozen=True)
class NotNull(Check):
    """Counts one failure per row where the column is null."""

    name = "not_null"

    def counted(self) -> Column:
        return F.when(F.col(self.column).isNull(), 0)

    def failures(self, occurrences: Column, anchor_occurrences: Column) -> Column:
        return occurrences


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Counts one failure per distinct non-null value that is not in ``accepted``."""

    accepted: tuple[Any, ...]
    name = "accepted_values"

    def counted(self) -> Column:
        return F.when(~F.col(self.column).isin(list(self.accepted)), F.col(self.column))

    def failures(self, occurrences: Column, anchor_occurrences: Column) -> Column:
        return F.lit(1)


@dataclass(frozen=True)
class Relationship(Check):
    """Counts one failure per row whose non-null foreign key has no parent. Both columns must have the same type."""

    parent: str
    parent_column: str
    name = "relationships"

    @property
    def anchor(self) -> Check:
        return Unique(self.parent, self.parent_column)

    def failures(self, occurrences: Column, anchor_occurrences: Column) -> Column:
        return F.when(anchor_occurrences == 0, occurrences)


def build_check_report(
    checks: Sequence[Check], get_model: Callable[[str], DataFrame]
) -> DataFrame:
    """Return one row per check, in input order, with its ``failures``. ``get_model`` looks up a model by name.

    Each model is scanned once, and its values are shuffled once. A key and the foreign keys that
    reference it are counted together as one group, so relationship checks need no join, and partial
    aggregation reduces hot keys to counts before the shuffle.
    """
    positions = _assign_check_groups(checks)
    member_ids = {member_id for _, member_id in positions.values()}

    def unpivot_model(name: str) -> DataFrame:
        value_exprs = {
            position: check.counted()
            for check, position in positions.items()
            if check.model == name
        }
        return _unpivot_values(get_model(name), value_exprs)

    def count_values(names: set[str]) -> DataFrame:
        unpivoted = union_all(map(unpivot_model, sorted(names))).fillna("")
        member_counts = (
            F.count_if(F.col("side") == member_id).alias(f"side_{member_id}")
            for member_id in member_ids
        )
        return unpivoted.groupBy(unpivoted.drop("side").columns).agg(*member_counts)

    def build_result_struct(check: Check) -> Column:
        group_id, member_id = positions[check]
        failures_per_value = check.failures(F.col(f"side_{member_id}"), F.col("side_0"))
        failures = F.zeroifnull(
            F.sum(F.when(F.col("pool") == group_id, failures_per_value))
        )
        return F.struct(
            F.lit(check.model), F.lit(check.column), F.lit(check.name), failures
        )

    # Aggregate models with no relationships separately, so their string values do not slow grouping on numeric keys.
    related_models = {
        name for check in checks if len(check.models) > 1 for name in check.models
    }
    counts = union_all(
        count_values(names)
        for names in (
            related_models,
            {check.model for check in checks} - related_models,
        )
        if names
    )
    return (
        counts.agg(F.array(*map(build_result_struct, checks)).alias("outcomes"))
        .select(
            F.inline("outcomes").alias("model", "column_name", "check_name", "failures")
        )
        .withColumn("passed", F.col("failures") == 0)
    )


def _assign_check_groups(checks: Sequence[Check]) -> dict[Check, tuple[int, int]]:
    """Group checks by anchor and map each to ``(group_id, member_id)``. The anchor is member 0."""
    groups: dict[Check, list[Check]] = {}
    for check in checks:
        members = groups.setdefault(check.anchor, [check.anchor])
        if check not in members:
            members.append(check)
    return {
        check: (group_id, member_id)
        for group_id, members in enumerate(groups.values())
        for member_id, check in enumerate(members)
    }


def _unpivot_values(
    df: DataFrame, value_exprs: Mapping[tuple[int, int], Column]
) -> DataFrame:
    """Unpivot to one row per non-null value, tagged with its group id (``pool``) and member id (``side``).

    Integers go in ``number``. All other types go in ``text``, which is omitted when not needed.
    """
    projected = df.select(
        *(
            value.alias(f"value_{group_id}_{member_id}")
            for (group_id, member_id), value in value_exprs.items()
        )
    )
    widened = [
        widen_type(F.col(field.name), field.dataType) for field in projected.schema
    ]
    stack_args = []
    for (group_id, member_id), (type_family, value) in zip(
        value_exprs, widened, strict=True
    ):
        number, text = (
            (value, F.lit(""))
            if type_family == "long"
            else (F.lit(0).cast("long"), value.cast("string"))
        )
        stack_args += [F.lit(group_id), F.lit(member_id), number, text]
    stacked = projected.select(
        F.stack(F.lit(len(value_exprs)), *stack_args).alias(
            "pool", "side", "number", "text"
        )
    ).dropna()
    return (
        stacked.drop("text")
        if all(type_family == "long" for type_family, _ in widened)
        else stacked
    )
