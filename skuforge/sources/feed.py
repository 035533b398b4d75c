"""Raw feed files: CSV bodies as delivered, parsed into records, validated and reshaped.

A feed file is one unit: quoted fields may span lines, so a file cannot be split between tasks
(as with Spark's own multi-line CSV reading). Each file is tokenised inside an Arrow batch by
Python's standard CSV reader; everything after that (headers, validation, reshaping) is
DataFrame work. Records are kept as arrays of cells with the file's header array beside them,
so reshaping to catalogue columns needs no per-cell explode or shuffle.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skuforge.config import CATALOGUE_COLUMNS, NULL_TOKENS, REQUIRED_COLUMNS
from skuforge.functions.text import sanitize_identifier, strip_ws

RECORD_SCHEMA = "file_id bigint, record_no bigint, cells array<string>"
_LONE_CR = re.compile(r"\r(?!\n)")
CHUNK_RECORDS = 10_000
BOM = "﻿"


def _records(body: str) -> Iterator[list[str]]:
    """Records of one CSV text: ',' delimits, '"' quotes (doubled inside), LF or CRLF ends a
    record, a leading byte-order mark is dropped and empty lines are skipped. A lone CR is text,
    and cells may have any length."""
    csv.field_size_limit(sys.maxsize)
    body = body.removeprefix(BOM)
    # The reader would end a record at a lone CR: a character that the text lacks stands for it.
    mark = next(c for c in map(chr, range(0xE000, 0x110000)) if c not in body) if _LONE_CR.search(body) else ""
    if mark:
        body = _LONE_CR.sub(mark, body)
    for rec in csv.reader(io.StringIO(body, newline=""), delimiter=",", quotechar='"', doublequote=True):
        if rec:
            yield [cell.replace(mark, "\r") for cell in rec] if mark else rec


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        ids, nos, cells = [], [], []
        for fid, body in zip(pdf["file_id"], pdf["body"]):
            if body is None:
                continue
            for no, rec in enumerate(_records(body)):
                ids.append(fid)
                nos.append(no)
                cells.append(rec)
                if len(ids) == CHUNK_RECORDS:
                    yield pd.DataFrame({"file_id": ids, "record_no": nos, "cells": cells})
                    ids, nos, cells = [], [], []
        yield pd.DataFrame({"file_id": ids, "record_no": nos, "cells": cells})


def parse_records(files: DataFrame) -> DataFrame:
    """``file_id, record_no, cells``: record 0 is the header, data records count from 1."""
    return files.select("file_id", "body").mapInPandas(_parse_batches, RECORD_SCHEMA)


def split_headers(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(headers, data): ``file_id, headers, names`` with raw and normalised header texts, and
    the data records."""
    headers = records.where(F.col("record_no") == 0).select(
        "file_id",
        F.col("cells").alias("headers"),
        F.transform("cells", lambda h: sanitize_identifier(h)).alias("names"),
    )
    data = records.where(F.col("record_no") > 0)
    return headers, data


def raw_cells(records: DataFrame) -> DataFrame:
    """One row per (data record, header position): the header text and the cell as written,
    null when the record is shorter; cells beyond the header are dropped."""
    headers, data = split_headers(records)
    j = data.join(headers.select("file_id", "headers"), "file_id")
    return j.select(
        "file_id", "record_no", "cells", F.posexplode("headers").alias("_pos", "header")
    ).select(
        "file_id",
        "record_no",
        (F.col("_pos") + 1).cast("int").alias("column_no"),
        "header",
        F.when(F.col("_pos") < F.size("cells"), F.element_at("cells", F.col("_pos") + 1)).alias("value"),
    )


def header_names(records: DataFrame) -> DataFrame:
    """Each distinct raw header text with its normalised column name."""
    headers = records.where(F.col("record_no") == 0).select(F.explode("cells").alias("raw_header")).distinct()
    return headers.select("raw_header", sanitize_identifier("raw_header").alias("normalized"))


def validate_files(records: DataFrame, files: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """``file_id, accepted, reason``: the first failing rule of missing_column,
    duplicate_header, blank_header, reserved_header, ragged_record."""
    headers, data = split_headers(records)
    widest = data.groupBy("file_id").agg(F.max(F.size("cells")).alias("_widest"))
    names = F.col("names")
    req = F.array(*[F.lit(c) for c in required])
    reason = (
        F.when(F.size(F.array_except(req, names)) > 0, F.lit("missing_column"))
        .when(F.size(F.array_distinct(names)) < F.size(names), F.lit("duplicate_header"))
        .when(F.exists("headers", lambda h: strip_ws(h) == ""), F.lit("blank_header"))
        .when(F.array_contains(names, "id"), F.lit("reserved_header"))
        .when(F.coalesce(F.col("_widest"), F.lit(0)) > F.size(names), F.lit("ragged_record"))
    )
    checked = headers.join(widest, "file_id", "left").select(
        "file_id", reason.alias("reason"), F.lit(True).alias("_has_header")
    )
    # A file without any record has no header, so every required column is missing.
    out = files.select("file_id").join(checked, "file_id", "left")
    final = F.when(F.col("_has_header").isNull(), F.lit("missing_column")).otherwise(F.col("reason"))
    return out.select("file_id", final.isNull().alias("accepted"), final.alias("reason"))


def ingest_files(files: DataFrame, out: str) -> DataFrame:
    """Parse and check feed files once; returns the records of the accepted ones.

    All parsed records are written to ``out/records`` and read from there, so no file is parsed
    again. Rejected files are written to ``out/quarantine`` with their text and the reason.
    """
    spark = files.sparkSession
    parse_records(files).write.parquet(f"{out}/records")
    records = spark.read.schema(RECORD_SCHEMA).parquet(f"{out}/records")
    validate_files(records, files).write.parquet(f"{out}/verdicts")
    verdicts = spark.read.parquet(f"{out}/verdicts")
    files.join(verdicts.where("not accepted").select("file_id", "reason"), "file_id").write.parquet(f"{out}/quarantine")
    return accepted_records(records, verdicts)


def accepted_records(records: DataFrame, verdicts: DataFrame) -> DataFrame:
    return records.join(verdicts.where("accepted").select("file_id"), "file_id", "left_semi")


def ingest_cells(records: DataFrame, tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """``file_id, record_no, column_name, value`` of accepted records: names normalised, cells
    null when missing or a missing-value token, nothing else changed."""
    headers, data = split_headers(records)
    j = data.join(headers.select("file_id", "names"), "file_id")
    cells = j.select("file_id", "record_no", "cells", F.posexplode("names").alias("_pos", "column_name"))
    v = F.when(F.col("_pos") < F.size("cells"), F.element_at("cells", F.col("_pos") + 1))
    return cells.select(
        "file_id", "record_no", "column_name", F.when(~v.isin(*tokens), v).alias("value")
    )


def catalogue_shaped(records: DataFrame, columns: Sequence[str] = CATALOGUE_COLUMNS, tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """One row per data record with one column per catalogue column: the cell under the same
    normalised header, null when absent, missing or a missing-value token."""
    headers, data = split_headers(records)
    j = data.join(headers.select("file_id", "names"), "file_id")
    out = []
    for c in columns:
        pos = F.array_position("names", F.lit(c))
        v = F.when((pos > 0) & (pos <= F.size("cells")), F.element_at("cells", pos.cast("int")))
        out.append(F.when(~v.isin(*tokens), v).alias(c))
    return j.select("file_id", "record_no", *out)


def header_drift(records: DataFrame, expected: Sequence[str] = CATALOGUE_COLUMNS) -> DataFrame:
    """Per file and column name: repeated, missing or extra against the expected columns."""
    headers, _ = split_headers(records)
    exp = F.array(*[F.lit(c) for c in expected])
    present = headers.select("file_id", F.explode("names").alias("column_name")).groupBy("file_id", "column_name").agg(
        F.count(F.lit(1)).alias("n")
    )
    present = present.select(
        "file_id",
        "column_name",
        F.when(F.col("n") > 1, F.lit("repeated"))
        .when(~F.array_contains(exp, F.col("column_name")), F.lit("extra"))
        .alias("status"),
    ).where(F.col("status").isNotNull())
    missing = headers.select(
        "file_id", F.explode(F.array_except(exp, F.col("names"))).alias("column_name")
    ).select("file_id", "column_name", F.lit("missing").alias("status"))
    return present.unionByName(missing)
