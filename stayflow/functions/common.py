"""Column expressions shared across entities."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, contains, lower, trim, try_divide, upper, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def multiply(x: ColumnOrName, y: ColumnOrName, scale: int) -> Column:
    """Multiply two columns and round to ``scale`` decimal places, with ties rounded away from zero."""
    return F.round(as_column(x) * as_column(y), scale)


def safe_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide as doubles, returning null if ``divisor`` is 0. Decimal division would keep only six decimal places."""
    return try_divide(
        as_column(dividend).cast("double"), as_column(divisor).cast("double")
    )


def tag(amount: ColumnOrName) -> Column:
    """Bucket an amount into a price band. Null maps to ``high``."""
    amount = as_column(amount)
    # Upper bounds are exclusive.
    return when(amount < 100, "low").when(amount < 200, "medium").otherwise("high")


def normalize_label(text: ColumnOrName) -> Column:
    """Trim and uppercase a label so that case and padding variants compare equal."""
    return upper(trim(text))


def contains_ci(text: ColumnOrName, substring: ColumnOrName) -> Column:
    """Check whether ``text`` contains ``substring``, ignoring case. The match is literal, with no wildcards."""
    return contains(lower(text), lower(substring))


def to_graph_string(value: ColumnOrName) -> Column:
    """Cast an ID or date to string for graph query results. Tables keep native types to allow predicate pushdown."""
    return as_column(value).cast("string")
