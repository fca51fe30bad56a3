"""Source scans: CSV, JSON (arrays or JSON Lines) and Parquet.

Every scan can capture the row's place in its source, ``_record_order`` =
(load, file, position), which later decides which of several rows with one
key counts as the first.  Parquet gives the exact row index in its file; text
formats use the split start and the row's position within the split, which
orders rows of one file the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from ..contracts import ContractError, DatasetContract

ORDER_COL = "_record_order"

ORDER_COLUMNS = ("order_id", "customer_id", "order_timestamp", "status", "order_total",
                 "updated_at")


def text_schema(columns: tuple[str, ...]) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


PRODUCT_SCHEMA = StructType([
    StructField("product_id", StringType()),
    StructField("product_name", StringType()),
    StructField("category", StringType()),
    StructField("price", StringType()),
    StructField("created_at", StringType()),
    StructField("updated_at", StringType()),
    StructField("attributes", StructType([
        StructField("color", StringType()),
        StructField("weight_kg", DoubleType()),
    ])),
    StructField("tags", ArrayType(StringType())),
])


def record_order(load: int | Column, fmt: str) -> Column:
    """Struct (load, file, position) giving each row's place in its source."""
    load_col = load if isinstance(load, Column) else F.lit(load)
    if fmt == "parquet":
        position = F.col("_metadata.row_index")
        file_key = F.col("_metadata.file_path")
    else:
        # Splits of one file are read in order; the split start and the
        # row's number within the task order the rows of each file.  The id holds
        # the task's number above its lowest 33 bits.
        position = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
        file_key = F.format_string("%s#%020d", F.col("_metadata.file_path"),
                                   F.col("_metadata.file_block_start"))
    return F.struct(load_col.cast("bigint").alias("load"), file_key.alias("file"),
                    position.cast("bigint").alias("row"))


def read_source(spark: SparkSession, path: str, fmt: str,
                schema: StructType | str | None = None,
                options: dict[str, str] | None = None) -> DataFrame:
    """Scan one source by format.  JSON takes ``multiLine=true`` for files that
    hold one indented array; CSV always reads a header line."""
    fmt = fmt.lower()
    reader = spark.read
    opts = dict(options or {})
    if fmt == "csv":
        opts.setdefault("header", "true")
        opts.setdefault("multiLine", "true")
        opts.setdefault("escape", '"')
        opts.setdefault("ignoreLeadingWhiteSpace", "false")
        opts.setdefault("ignoreTrailingWhiteSpace", "false")
        opts.setdefault("enforceSchema", "false")
        opts.setdefault("mode", "FAILFAST")
        if schema is None:
            opts.setdefault("inferSchema", "true")
    elif fmt == "json":
        opts.setdefault("mode", "FAILFAST")
    elif fmt != "parquet":
        raise ContractError(f"unsupported source format '{fmt}'")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.options(**opts).format(fmt).load(path)


def scan_with_lineage_columns(df: DataFrame, load: int | Column, fmt: str) -> DataFrame:
    """Attach the source file and the record order captured at the scan."""
    return df.select("*", F.col("_metadata.file_path").alias("_source_file"),
                     record_order(load, fmt).alias(ORDER_COL))


def read_contract_source(spark: SparkSession, contract: DatasetContract, load: int = 0,
                         schema: StructType | str | None = None) -> DataFrame:
    """Scan a contract's source.  Text formats are read with the schema that the
    contract declares, or an inferred one; Parquet files bring their own."""
    if not contract.source_path:
        raise ContractError(f"dataset '{contract.name}' has no source path")
    fmt = contract.source_format.lower()
    if schema is None and fmt != "parquet":
        schema = contract.schema
    df = read_source(spark, contract.source_path, fmt, schema, contract.options)
    return scan_with_lineage_columns(df, load, fmt)


def row_as_json(df: DataFrame, columns: list[str]) -> Column:
    """Render a row as one JSON object text, NULL values included."""
    fields = F.struct(*[F.col(c) for c in columns])
    return F.to_json(fields, {"ignoreNullFields": "false"})


def source_preview(spark: SparkSession, path: str, fmt: str = "parquet",
                   schema: StructType | None = None, options: dict[str, str] | None = None,
                   rows: int = 20) -> DataFrame:
    """Column names, column count, the full row count and the first rows in
    source order, as one row.  The first rows are taken with a top-k over the
    record order, never by collecting the source."""
    src = read_source(spark, path, fmt, schema, options)
    columns = list(src.columns)
    ordered = scan_with_lineage_columns(src, 0, fmt.lower())
    entry = "struct<o:struct<load:bigint,file:string,row:bigint>,j:string>"
    first = (ordered.orderBy(ORDER_COL).limit(rows)
             .select(F.struct(F.col(ORDER_COL).alias("o"),
                              row_as_json(ordered, columns).alias("j")).alias("p"),
                     F.lit(0).alias("n")))
    every = ordered.select(F.lit(None).cast(entry).alias("p"), F.lit(1).alias("n"))
    names = F.array(*[F.lit(c) for c in columns]) if columns else F.array().cast("array<string>")
    return (first.unionByName(every)
            .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
                 F.sort_array(F.collect_list("p")).alias("p"))
            .select(names.alias("column_names"), F.lit(len(columns)).alias("column_count"),
                    F.col("row_count"),
                    F.transform("p", lambda x: x["j"]).alias("preview_rows")))


def read_csv_source(spark: SparkSession, path: str, schema: StructType,
                    options: dict[str, str] | None = None) -> DataFrame:
    """CSV files with a header, read with a declared schema and no inference;
    values keep their spaces.  A header that does not name the declared
    columns fails the read.  ``source_file`` keeps each row's file."""
    df = read_source(spark, path, "csv", schema, options)
    return df.select(*schema.fieldNames(), F.col("_metadata.file_path").alias("source_file"))


def read_json_source(spark: SparkSession, path: str, schema: StructType,
                     layout: str = "array", options: dict[str, str] | None = None
                     ) -> DataFrame:
    """JSON objects read with a declared schema, from files that each hold one
    (possibly indented) array of objects (``layout="array"``) or from JSON
    Lines (``layout="lines"``).  Both give one row per object."""
    if layout not in ("array", "lines"):
        raise ContractError(f"unknown JSON layout '{layout}'")
    opts = {"multiLine": "true" if layout == "array" else "false", **(options or {})}
    df = read_source(spark, path, "json", schema, opts)
    return df.select(*schema.fieldNames(), F.col("_metadata.file_path").alias("source_file"))
