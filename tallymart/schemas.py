"""Schema definitions for the boundaries between warehouse layers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

Schema = Mapping[str, str]
"""Mapping of column names to Spark SQL types, in table order."""

AMOUNT_TYPE = "decimal(18,2)"
AMOUNT_SUM_TYPE = "decimal(28,2)"

SALES_SCHEMA: Schema = {
    "customer_id": "bigint",
    "zip_raw": "string",
    "date_raw": "string",
    "material_id": "bigint",
    "material_type": "string",
    "material_packaging": "string",
    "b2b_status": "boolean",
    "brand_id": "bigint",
    "brand_desc": "string",
    "amount": AMOUNT_TYPE,
}
GOALS_SCHEMA: Schema = {
    "brand_desc": "string",
    "goal_raw": "string",
    "year_raw": "string",
}

UPLOADS_SCHEMA: Schema = {
    "upload_id": "bigint",
    "file_name": "string",
    "uploaded_at": "timestamp_ntz",
    "file_bytes": "binary",
}
POSTAL_RESPONSES_SCHEMA: Schema = {
    "zip_code": "string",
    "http_status": "int",
    "elapsed_ms": "int",
    "body": "string",
}
STAGED_SALES_SCHEMA: Schema = {**SALES_SCHEMA, "loaded_at": "timestamp_ntz"}
RAW_SALES_SCHEMA: Schema = {"file_name": "string", "sheet_row": "int", **SALES_SCHEMA}
EXTRAS_SCHEMA: Schema = {
    "extras": "array<struct<position:int,column_name:string,number_value:double,text_value:string>>"
}
RAW_GOALS_SCHEMA: Schema = {"file_name": "string", **GOALS_SCHEMA}

POSTAL_LOOKUPS_SCHEMA: Schema = {
    "zip_code": "string",
    "city": "string",
    "state": "string",
    "status": "string",
}
SALES_FLAT_SCHEMA: Schema = {
    **SALES_SCHEMA,
    "sale_date": "date",
    "packaging": "int",
    "year": "int",
    "goal": "double",
    "zip_code": "string",
    "city": "string",
    "state": "string",
}

# The sales fact keeps exact decimals because allocations and merges aggregate the amounts further.
FACT_SALES_SCHEMA: Schema = {
    "sk_customer": "bigint",
    "sk_brand": "bigint",
    "date": "date",
    "sk_material": "bigint",
    "sk_goal": "bigint",
    "amount": AMOUNT_SUM_TYPE,
}
FACT_CUSTOMER_TRAILING_SCHEMA: Schema = {
    "customer_id": "bigint",
    "last_purchase": "date",
    "avg_amount_3m": "double",
    "avg_amount_6m": "double",
    "b2b_share_3m": "double",
    "b2b_share_6m": "double",
}
FACT_GOAL_ALLOCATION_SCHEMA: Schema = {
    "sk_customer": "bigint",
    "sk_brand": "bigint",
    "year": "int",
    "customer_volume": "double",
    "brand_volume": "double",
    "share": "double",
    "goal": "double",
    "customer_goal": "double",
}


def quoted(name: str) -> str:
    """Quote a column name for use in SQL, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for readers and ``CREATE TABLE``."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in schema.items())


def get_schema(df: DataFrame) -> Schema:
    """Return the column names and types of ``df``."""
    return dict(df.dtypes)


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_cols = ", ".join(
        f"CAST(NULL AS {dtype}) AS {quoted(name)}" for name, dtype in schema.items()
    )
    return spark.sql(f"SELECT {null_cols} FROM VALUES (0) WHERE false")


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the schema's columns by name, in schema order, and cast them to the declared types."""
    return df.selectExpr(
        *(
            f"CAST({quoted(name)} AS {dtype}) AS {quoted(name)}"
            for name, dtype in schema.items()
        )
    )


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double for reporting. Apply only after all exact arithmetic is done."""
    return conform_to_schema(
        df,
        {
            name: "double" if dtype.startswith("decimal") else dtype
            for name, dtype in df.dtypes
        },
    )
