"""Read and write Parquet tables: inputs in the data directory and job outputs."""

from pyspark.sql import DataFrame, SparkSession

from casetide.schemas import MESSAGE_SCHEMA, RAW_SCHEMA
from casetide.sources import folders

INPUT_SCHEMAS = {
    "raw_cases": RAW_SCHEMA,
    "case_file_lines": (
        "file_id bigint, line_no bigint, exported_at timestamp_ntz, line_text string"
    ),
    "case_messages": MESSAGE_SCHEMA,
    "municipalities": (
        "cod_municipio string, nom_municipio string, cod_departamento string, "
        "nom_departamento string, x_km double, y_km double"
    ),
    "census_counts": "cod_municipio string, sexo string, age_band int, residents bigint",
    "municipality_borders": "cod_municipio string, cod_vecino string",
}


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table, which may be a Parquet file or a directory of them."""
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from ``data_dir`` using its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        input_path(data_dir, table_name)
    )


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return the data read back."""
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def append_batch(rows: DataFrame, batch_id: int, path: str) -> None:
    """Write a micro-batch to its own partition, overwriting it so that retries are idempotent."""
    rows.write.parquet(f"{path}/batch_id={batch_id}", mode="overwrite")


def read_table_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read an append-only table, or return an empty DataFrame if it does not exist yet."""
    empty_df = spark.read.schema(schema).parquet()
    if not folders.exists(spark, path):
        return empty_df
    return spark.read.schema(schema).parquet(path).select(*empty_df.columns)
