"""Skew-resistant equi-joins and config-driven join chains."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    equal_null,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from stayflow.scratch import materialize
from stayflow.session import shuffle_partitions

# Maximum number of hot keys that a lookup salts. Any other key holds under 0.4% of the rows.
HOT_KEYS = 256
_MIN_ROWS_PER_SALT = 16

# Target number of rows per key, from each side, in one tile of a many-to-many join.
TILE_ROWS = 512

_COMPARISONS = {
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "!=": operator.ne,
    "<=>": equal_null,
}


def quoted(name: str) -> str:
    """Backtick-quote a column name that may contain spaces, dots or backticks."""
    return f"`{name.replace('`', '``')}`"


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows`` without running a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's size estimate of ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimate_size_bytes(rows) <= _get_broadcast_threshold(rows)


def get_max_input_bytes(rows: DataFrame) -> int:
    """Return the size of the largest input in the query plan. Unlike the output estimate, joins do not inflate it."""
    inputs = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return max(
        int(inputs.apply(index).stats().sizeInBytes()) for index in range(inputs.size())
    )


def has_large_input(rows: DataFrame) -> bool:
    """Return whether any input of ``rows`` exceeds the broadcast threshold."""
    return get_max_input_bytes(rows) > _get_broadcast_threshold(rows)


def _get_broadcast_threshold(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def deterministic_salt(n_salts: Column, columns: Sequence[str]) -> Column:
    """Compute a salt from the row's values alone, so a retried task sends each row to the same partition."""
    return pmod(xxhash64(*map(quoted, columns)), n_salts).cast("int")


def explode_salts(n_salts: Column) -> Column:
    """Replicate the row for every salt value that ``deterministic_salt`` can return."""
    return explode(sequence(lit(0), (n_salts - 1).cast("int")))


def repartition_before_explode(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition ahead of a row explosion. Spark sizes tasks by their input, so it would use far too few."""
    return rows.repartition(shuffle_partitions(rows.sparkSession), *map(quoted, key))


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    how: str = "left",
    spread_by: Sequence[str] | None = None,
    frequency: str | None = None,
    also: Column | None = None,
) -> DataFrame:
    """Join ``rows``, which may be heavily skewed, to a lookup ``table`` that has few rows per key.

    A table within the broadcast threshold is left for Spark to broadcast. Otherwise the hot keys, including null, are
    salted across all shuffle partitions, and only those keys' table rows are replicated. The salt is a hash of
    ``spread_by``, the columns that identify a row. It defaults to all columns, but passing a row id allows column
    pruning. A join key that is itself the row id cannot be skewed, and is not salted.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. If the table already has a column with each key's
    row count, pass it as ``frequency`` to skip counting. ``also`` is an extra join condition on non-key columns.
    """
    spread_by = [name for name in spread_by or rows.columns if name not in key]
    if not spread_by or fits_broadcast(table):
        return _join_with_condition(rows, table, key, how, also)

    key_cols = list(map(quoted, key))
    if frequency:
        counts = table.select(*key_cols, col(frequency).alias("_rows"))
    else:
        counts = rows.groupBy(*key_cols).agg(count("*").alias("_rows"))
    top_counts = (
        counts.where(f"_rows > {_MIN_ROWS_PER_SALT}")
        .orderBy(desc("_rows"), *key_cols)
        .limit(HOT_KEYS)
    )
    salts_per_key = expr(f"ceil(_rows / {_MIN_ROWS_PER_SALT}) AS _parts")
    hot_keys = broadcast(
        top_counts.select(struct(*key_cols).alias("_hot"), salts_per_key)
    )
    is_hot = struct(*key_cols) == col("_hot")
    # Allow several salts per partition, because salts are hashed to partitions and some of them collide.
    n_salts = expr(
        f"least(coalesce(_parts, 1), {4 * shuffle_partitions(rows.sparkSession)})"
    )
    salted = (
        rows.join(hot_keys, is_hot, "left")
        .withColumn("_salt", deterministic_salt(n_salts, spread_by))
        .drop("_hot", "_parts")
    )
    replicated = (
        table.join(hot_keys, is_hot, "left")
        .withColumn("_salt", explode_salts(n_salts))
        .drop("_hot", "_parts")
    )
    return _join_with_condition(salted, replicated, [*key, "_salt"], how, also).drop(
        "_salt"
    )


def _join_with_condition(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str, also: Column | None
) -> DataFrame:
    if also is None:
        return left.join(right, list(key), how)
    aliases = _right_key_aliases(key)
    key_conditions = [
        col(quoted(name)) == col(alias) for name, alias in aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(aliases), [*key_conditions, also], how
    ).drop(*aliases.values())


def _right_key_aliases(key: Sequence[str]) -> dict[str, str]:
    return {name: f"_right_{index}" for index, name in enumerate(key)}


def tiled_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner-join on keys that may have many distinct rows on both sides.

    The cross product of a hot key is split into a grid of tiles of about ``tile_rows`` by ``tile_rows``, which are
    distributed across all tasks. Keys that fit in one tile are joined as usual.
    """
    key, key_cols = list(key), list(map(quoted, key))
    tagged_keys = left.selectExpr(*key_cols, "true AS _left").union(
        right.selectExpr(*key_cols, "false")
    )
    grid_sizes = tagged_keys.groupBy(*key_cols).agg(
        expr(f"ceil(count_if(_left) / {tile_rows}) AS _height"),
        expr(f"ceil(count_if(NOT _left) / {tile_rows}) AS _width"),
    )
    hot_key_grids = materialize(grid_sizes.where("_height > 1 OR _width > 1"))
    if not hot_key_grids.isEmpty():
        height = expr("greatest(_height, 1)")
        width = expr("greatest(_width, 1)")
        left_salts = deterministic_salt(height, left.columns).alias(
            "_row"
        ), explode_salts(width).alias("_column")
        right_salts = explode_salts(height).alias("_row"), deterministic_salt(
            width, right.columns
        ).alias("_column")
        left = lookup(left, hot_key_grids, key).select(
            *map(quoted, left.columns), *left_salts
        )
        right = lookup(right, hot_key_grids, key).select(
            *map(quoted, right.columns), *right_salts
        )
        key += ["_row", "_column"]
    return (
        repartition_before_explode(left, key)
        .join(repartition_before_explode(right, key).hint("merge"), key)
        .drop("_row", "_column")
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str, also: str = "true"
) -> DataFrame:
    """Join on null-safe equality of the key columns, plus the extra SQL condition ``also``."""
    aliases = _right_key_aliases(key)
    condition = " AND ".join(
        [*(f"{quoted(name)} <=> {alias}" for name, alias in aliases.items()), also]
    )
    joined = left.join(right.withColumnsRenamed(aliases), expr(condition), how)
    if how == "full":
        joined = joined.withColumns(
            {name: coalesce(quoted(name), alias) for name, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


class JoinCondition(NamedTuple):
    """A ``JoinStep`` condition that compares its table's ``column`` with a column of an earlier step."""

    column: str
    comparison: Literal["=", "<", "<=", ">", ">=", "!=", "<=>"]
    step: str
    step_column: str


@dataclass(frozen=True)
class JoinStep:
    """One table in a join chain. Every step after the first (the base table) needs at least one equality condition.

    Attributes:
        table: Name of the table.
        columns: Columns to include in the result; all columns if empty.
        to: The earlier step that ``on`` refers to.
        on: Equi-join keys that have the same name in both tables.
        renamed: Mapping from source column names to output names.
        where: Additional join conditions, on any columns of any earlier steps.
        alias: Step name, which defaults to the table name. Required when a table is joined twice.
    """

    table: str
    columns: Sequence[str] = ()
    to: str | None = None
    on: Sequence[str] = ()
    renamed: Mapping[str, str] = field(default_factory=dict)
    where: Sequence[JoinCondition] = ()
    alias: str | None = None

    @property
    def name(self) -> str:
        return self.alias or self.table

    @property
    def matches(self) -> list[JoinCondition]:
        """All join conditions from ``on`` and ``where``."""
        return [
            *(JoinCondition(name, "=", self.to, name) for name in self.on),
            *self.where,
        ]


def left_join_chain(
    tables: Mapping[str, DataFrame],
    steps: Sequence[JoinStep],
    gathering: Sequence[str] = (),
) -> DataFrame:
    """Left-join every later step to the first, and return the steps' columns in order.

    Hot keys are salted by the first column of each table, which should be its row id. A table too large to broadcast
    is pre-joined with the tables that depend only on it, so the base table is shuffled once for all of them. Steps
    listed in ``gathering`` are pre-joined this way regardless of size.
    """
    dependencies = {step.name: {cond.step for cond in step.matches} for step in steps}
    for position, step in enumerate(steps[1:], start=1):
        earlier = {prior_step.name for prior_step in steps[:position]}
        if (
            step.name in earlier
            or dependencies[step.name] - earlier
            or all(cond.comparison != "=" for cond in step.matches)
        ):
            raise ValueError(
                f"{step.name} needs a name of its own, and must equal an earlier table in some column"
            )

    def build_chain(
        base: JoinStep, remaining: list[JoinStep]
    ) -> tuple[DataFrame, set[str]]:
        """Join ``base`` to the ``remaining`` steps whose dependencies are met; return the result and its step names."""
        table = tables[base.table]
        df = table.toDF(*(_qualified(base.name, name) for name in table.columns))
        joined_names = {base.name}
        for position, step in enumerate(remaining, start=1):
            if (
                step.name not in joined_names
                and dependencies[step.name] <= joined_names
            ):
                should_prejoin = step.name in gathering or not fits_broadcast(
                    tables[step.table]
                )
                right, right_names = build_chain(
                    step, remaining[position:] if should_prejoin else []
                )
                df = _join_step(df, right, step)
                joined_names = joined_names | right_names
        return df, joined_names

    select_exprs = [
        f"{quoted(_qualified(step.name, name))} AS {quoted(step.renamed.get(name, name))}"
        for step in steps
        for name in step.columns or tables[step.table].columns
    ]
    return build_chain(steps[0], list(steps[1:]))[0].selectExpr(*select_exprs)


def _qualified(step_name: str, column: str) -> str:
    return f"{step_name}__{column}"


def _join_step(rows: DataFrame, table: DataFrame, step: JoinStep) -> DataFrame:
    left_key, right_key, extra_conditions = {}, {}, []
    for index, cond in enumerate(step.matches):
        right_col, left_col = (
            col(quoted(_qualified(*ref)))
            for ref in ((step.name, cond.column), cond[2:])
        )
        if cond.comparison == "=":
            left_key[f"_key_{index}"], right_key[f"_key_{index}"] = left_col, right_col
        else:
            extra_conditions.append(_COMPARISONS[cond.comparison](right_col, left_col))
    extra_predicate = (
        reduce(operator.and_, extra_conditions) if extra_conditions else None
    )
    sides = rows.withColumns(left_key), table.withColumns(right_key)
    row_id = rows.columns[0]
    joins_on_row_id = any(
        cond.comparison == "=" and _qualified(*cond[2:]) == row_id
        for cond in step.matches
    )
    salt_cols = list(left_key) if joins_on_row_id else [row_id]
    return lookup(
        *sides, list(left_key), spread_by=salt_cols, also=extra_predicate
    ).drop(*left_key)
