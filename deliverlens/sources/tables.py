"""Declared schemas of the eight source tables and the reader that binds them by name."""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deliverlens.functions.frames import stack_rows

TIMESTAMP = T.TimestampNTZType()

# Columns every source table must carry, with the types the library computes on.
# Other columns of a table pass through unchanged.
SCHEMAS: dict[str, T.StructType] = {
    "market_orders": T.StructType([
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("order_purchase_timestamp", TIMESTAMP),
        T.StructField("order_approved_at", TIMESTAMP),
        T.StructField("order_delivered_carrier_date", TIMESTAMP),
        T.StructField("order_delivered_customer_date", TIMESTAMP),
        T.StructField("order_estimated_delivery_date", TIMESTAMP),
    ]),
    "order_items": T.StructType([
        T.StructField("order_id", T.StringType()),
        T.StructField("order_item_id", T.IntegerType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("seller_id", T.StringType()),
        T.StructField("shipping_limit_date", TIMESTAMP),
        T.StructField("price", T.DoubleType()),
        T.StructField("freight_value", T.DoubleType()),
    ]),
    "order_payments": T.StructType([
        T.StructField("order_id", T.StringType()),
        T.StructField("payment_sequential", T.IntegerType()),
        T.StructField("payment_type", T.StringType()),
        T.StructField("payment_installments", T.IntegerType()),
        T.StructField("payment_value", T.DoubleType()),
    ]),
    "order_reviews": T.StructType([
        T.StructField("review_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("review_score", T.IntegerType()),
        T.StructField("review_comment_title", T.StringType()),
        T.StructField("review_comment_message", T.StringType()),
        T.StructField("review_creation_date", TIMESTAMP),
        T.StructField("review_answer_timestamp", TIMESTAMP),
    ]),
    "customers": T.StructType([
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_unique_id", T.StringType()),
        T.StructField("customer_zip_code_prefix", T.IntegerType()),
        T.StructField("customer_city", T.StringType()),
        T.StructField("customer_state", T.StringType()),
    ]),
    "sellers": T.StructType([
        T.StructField("seller_id", T.StringType()),
        T.StructField("seller_zip_code_prefix", T.IntegerType()),
        T.StructField("seller_city", T.StringType()),
        T.StructField("seller_state", T.StringType()),
    ]),
    "products": T.StructType([
        T.StructField("product_id", T.StringType()),
        T.StructField("product_category_name", T.StringType()),
        T.StructField("product_name_length", T.IntegerType()),
        T.StructField("product_description_length", T.IntegerType()),
        T.StructField("product_photos_qty", T.IntegerType()),
        T.StructField("product_weight_g", T.IntegerType()),
        T.StructField("product_length_cm", T.IntegerType()),
        T.StructField("product_height_cm", T.IntegerType()),
        T.StructField("product_width_cm", T.IntegerType()),
    ]),
    "category_translation": T.StructType([
        T.StructField("product_category_name", T.StringType()),
        T.StructField("product_category_name_english", T.StringType()),
    ]),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# CSV fields that stand for a missing value, in exactly this form.
CSV_NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A",
    "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Tables with text that people typed, which can hold line breaks.  A CSV file of these is read in one task, so large
# ones should come as folders of several files; the others hold only ids, codes, numbers and times.
FREE_TEXT_TABLES = ("order_reviews", "customers", "sellers", "products", "category_translation")


@dataclass(frozen=True)
class SourceTables:
    """The eight source tables as lazy DataFrames, typed by ``SCHEMAS``."""

    market_orders: DataFrame
    order_items: DataFrame
    order_payments: DataFrame
    order_reviews: DataFrame
    customers: DataFrame
    sellers: DataFrame
    products: DataFrame
    category_translation: DataFrame

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(f.name, getattr(self, f.name)) for f in fields(self)]

    def with_tables(self, **tables: DataFrame) -> "SourceTables":
        return replace(self, **tables)

    def map(self, fn) -> "SourceTables":
        return SourceTables(**{name: fn(name, df) for name, df in self.items()})


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind the declared columns by name, cast them to their declared types, keep extras.

    A declared column that the input lacks is a schema error, not a silent null column.
    """
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise ValueError(f"missing columns {missing}; found {df.columns}")
    declared = [F.col(present[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema.fields]
    names = {f.name.lower() for f in schema.fields}
    extras = [F.col(c) for c in df.columns if c.lower() not in names]
    return df.select(*declared, *extras)


def _null_csv_tokens(df: DataFrame) -> DataFrame:
    tokens = list(CSV_NULL_TOKENS)
    return df.select(*[
        F.when(~F.col(c).isin(tokens), F.col(c)).alias(c)
        for c in df.columns
    ])


def _line_end(spark: SparkSession, path: str) -> str:
    """What ends the header line.  Told this, Spark leaves the line breaks inside quoted text as they are."""
    header = spark.read.option("lineSep", "\n").text(path).first()
    return "\r\n" if header and header["value"].endswith("\r") else "\n"


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet",
               multiline_csv: bool = False) -> DataFrame:
    """Read one source table and conform it to its declared schema.

    Raises FileNotFoundError naming ``path`` when it does not exist.
    """
    try:
        if fmt == "parquet":
            df = spark.read.parquet(path)
        elif fmt == "csv":
            # Everything is read as text and cast by name afterwards, so a file whose columns
            # come in another order still binds correctly.  multiLine keeps quoted line breaks
            # inside one record, at the price of reading the file in one task, so it is opt-in.
            df = _null_csv_tokens(
                spark.read.option("header", True).option("multiLine", multiline_csv)
                .option("quote", '"').option("escape", '"').option("inferSchema", False)
                .options(**({"lineSep": _line_end(spark, path)} if multiline_csv else {}))
                .csv(path)
            )
        else:
            raise ValueError(f"unsupported format {fmt!r}")
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise FileNotFoundError(f"missing source table {name!r}: {path}") from exc
        raise
    return conform(df, SCHEMAS[name])


def table_path(source_dir: str, name: str, fmt: str = "parquet",
               files: dict[str, str] | None = None) -> str:
    return f"{source_dir.rstrip('/')}/{(files or {}).get(name, f'{name}.{fmt}')}"


def read_tables(spark: SparkSession, source_dir: str, fmt: str = "parquet",
                multiline_csv: tuple[str, ...] = FREE_TEXT_TABLES,
                files: dict[str, str] | None = None) -> SourceTables:
    """Read all eight source tables from ``source_dir`` (``<name>.parquet`` or ``<name>.csv``, or the file
    that ``files`` gives for a table).

    Every path is resolved before any table is returned, so a missing source stops the job
    before anything downstream runs or writes.
    """
    tables = {
        name: read_table(spark, table_path(source_dir, name, fmt, files), name, fmt,
                         multiline_csv=name in multiline_csv)
        for name in TABLE_NAMES
    }
    return SourceTables(**tables)


def profile_columns(tables: SourceTables) -> DataFrame:
    """An account of every column of every table: rows, nulls, distinct values, and for text columns the total number
    of characters.

    Each table is read once: its values are counted per column, so equal ones are merged before they are shuffled, and
    no column's values are held together.
    """
    profiles = []
    for name, table in tables.items():
        values = []
        for field in table.schema.fields:
            text = isinstance(field.dataType, T.StringType)
            # Adding zero makes a negative zero an ordinary one.
            value = F.col(field.name) + F.lit(0.0) if isinstance(field.dataType, T.DoubleType) else F.col(field.name)
            values.append(F.struct(F.lit(field.name).alias("column_name"), value.cast("string").alias("value"),
                                   F.lit(text).alias("is_text")))
        counts = table.select(F.explode(F.array(*values)).alias("_v")).select("_v.*") \
            .groupBy("column_name", "is_text", "value").agg(F.count(F.lit(1)).alias("n"))
        # A column of an empty table has a row as well.
        empty = table.sparkSession.range(1).select(F.explode(F.array(*[F.struct(
            F.lit(f.name).alias("column_name"), F.lit(isinstance(f.dataType, T.StringType)).alias("is_text"),
            F.lit(None).cast("string").alias("value"), F.lit(0).cast("long").alias("n"))
            for f in table.schema.fields])).alias("_v")).select("_v.*")
        profiles.append(counts.unionByName(empty).groupBy("column_name", "is_text").agg(
            F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
            F.count("value").alias("distinct_values"),
            F.coalesce(F.sum(F.length("value") * F.col("n")), F.lit(0)).alias("_characters"),
        ).select(F.lit(name).alias("table_name"), "column_name", "rows", "nulls", "distinct_values",
                 F.when(F.col("is_text"), F.col("_characters")).alias("characters")))
    return stack_rows(profiles)
