"""Parquet tables registered in the session catalog so that they can be queried with SQL.

Each version is written to a new directory before the table location is updated. An interrupted run
therefore leaves the table unchanged, and a table can be overwritten by a query that reads from it.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from advertmill import schemas
from advertmill.operators.merge import keep_last, upsert, align_to_stored_schema
from advertmill.sources.files import create_empty_df


def read_named_table(spark: SparkSession, name: str, schema: StructType) -> DataFrame:
    """Read a catalog table, or return an empty DataFrame with `schema` if it does not exist."""
    return (
        spark.table(name)
        if spark.catalog.tableExists(name)
        else create_empty_df(spark, schema)
    )


def replace_named_table(df: DataFrame, name: str, location: str) -> DataFrame:
    """Create or overwrite a catalog table with files under `location`, and return the table.

    New columns are added to an existing table, and columns missing from `df` are set to null.
    """
    spark = df.sparkSession
    stored_schema = read_named_table(spark, name, df.schema).schema
    df = align_to_stored_schema(df, stored_schema)
    version_path = f"{location.rstrip('/')}/{uuid.uuid4().hex}"
    df.write.parquet(version_path)
    schema = df.schema.toNullable()
    if not spark.catalog.tableExists(name):
        return spark.catalog.createTable(
            name, path=version_path, source="parquet", schema=schema
        )
    new_columns = schemas.drop_fields(schema, *stored_schema.names)
    if new_columns:
        spark.sql(
            f"ALTER TABLE IDENTIFIER(?) ADD COLUMNS ({new_columns.toDDL()})", [name]
        )
    spark.sql("ALTER TABLE IDENTIFIER(?) SET LOCATION ?", [name, version_path])
    return spark.table(name)


def upsert_named_table(
    batch_df: DataFrame,
    name: str,
    keys: Sequence[str],
    location: str,
    latest_by: Sequence[str] = (),
) -> DataFrame:
    """Upsert a batch, creating the table or evolving its schema as needed, and return the table.

    Matched rows are replaced in full. If the batch has duplicate keys, pass ordering columns as
    `latest_by` to keep the latest row per key; those columns are dropped before writing.
    """
    if latest_by:
        batch_df = keep_last(batch_df, keys, latest_by).drop(*latest_by)
    stored_df = read_named_table(batch_df.sparkSession, name, batch_df.schema)
    return replace_named_table(upsert(stored_df, batch_df, keys), name, location)
