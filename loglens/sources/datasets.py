"""Record sets saved as JSON records and read back with a declared schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_dataset(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write rows as JSON lines; null fields are written as JSON null."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


def read_dataset(
    spark: SparkSession, path: str, schema: StructType, multi_line: bool = False
) -> DataFrame:
    """Read JSON records with ``schema``; ``multi_line`` reads one JSON array per file."""
    return spark.read.schema(schema).option("multiLine", multi_line).json(path)
