"""Small in-memory parameter tables, such as the candidate values of a search."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from ``rows``, using Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(struct.names)
    }
    return spark.createDataFrame(pa.table(columns), struct)
