"""Build DataFrames from bounded-size model state, such as IDF weights or a vocabulary."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_dataframe(spark: SparkSession, schema: str, *columns: Sequence) -> DataFrame:
    """Create a DataFrame from one sequence per column, or an empty DataFrame if none are given.

    Uses Arrow to avoid launching Python tasks.
    """
    struct = StructType.fromDDL(schema)
    columns = columns or [[]] * len(struct)
    return spark.createDataFrame(
        pa.table(dict(zip(struct.names, columns)), schema=to_arrow_schema(struct)),
        struct,
    )
