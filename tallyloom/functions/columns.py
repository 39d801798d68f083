"""The argument type shared by all column functions."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

Expression = Column | str


def as_column(value: Expression) -> Column:
    """Convert a column name or SQL expression to a Column. A Column is returned unchanged."""
    return expr(value) if isinstance(value, str) else value
