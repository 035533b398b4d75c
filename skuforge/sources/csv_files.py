"""Catalogue exports as CSV files on shared storage.

Each file has a header line of its own: exports may order their columns differently or lack some,
so every header is checked and every cell is placed by the header of its own file. Source order is
(file, record): ``delivery_id`` numbers the files by path, ``line_no`` the records of each file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skuforge.config import KEY
from skuforge.sources.feed import catalogue_shaped, parse_records, split_headers, validate_files


def read_catalogue_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headed CSV files under ``path`` into text columns plus ``delivery_id, line_no``.

    Columns are those of all files together; a file without one leaves it null, as do empty cells.
    Fails when a header lacks the product key, is blank, repeated or reserved, or when a record is
    longer than its header.
    """
    from skuforge.plans.catalog import LoadError

    texts = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("body")
    )
    # One short row per file.
    numbers = texts.select("file_name").withColumn("file_id", F.row_number().over(Window.orderBy("file_name")).cast("bigint"))
    files = texts.join(numbers, "file_name").select("file_id", "body")
    records = parse_records(files).checkpoint()
    rejected = validate_files(records, files, required=(KEY,)).where("not accepted")
    reasons = rejected.groupBy("reason").agg(F.count("*").alias("files"), F.min("file_id").alias("first")).collect()
    if reasons:
        raise LoadError(f"files rejected: {[(r['reason'], r['files'], r['first']) for r in reasons]}")
    headers, _ = split_headers(records)
    named = headers.select("file_id", F.posexplode("names")).groupBy("col").agg(F.min(F.struct("file_id", "pos")).alias("seen"))
    columns = [r["col"] for r in named.orderBy("seen").collect()]
    if not columns:
        raise LoadError(f"no CSV records under {path}")
    return catalogue_shaped(records, columns, tokens=("",)).select(
        F.col("file_id").alias("delivery_id"), F.col("record_no").cast("int").alias("line_no"), *columns
    )
