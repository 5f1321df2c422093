"""Typed scans of the platform tables, schema upgrades and tenant consolidation."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feewise.sources.schemas import SCHEMAS

# Student limit written by the schema upgrade on every settings row.
MIGRATED_MAX_STUDENTS = 2147483647

# Columns that an older snapshot may lack, with the value an upgrade fills in.
# Columns of a table that are not listed here are required.
OPTIONAL_COLUMNS: dict[str, dict[str, Any]] = {
    "settings": {
        "email": None, "phone": None, "trial_end_date": None, "subscription_end_date": None,
        "payment_status": "inactive", "last_payment_date": None, "next_renewal_date": None,
        "max_students": MIGRATED_MAX_STUDENTS,
    },
    "invoices": {"plan_type": None, "invoice_number": None},
    "enquiries": {"scheme": "NONE"},
    "students": {
        "sex": None, "father_name": None, "mobile_number1": None, "mobile_number2": None,
        "address1": None, "address2": None, "city": None, "pincode": None,
        "qualification": None, "date_of_join": None, "age": None, "scheme": None,
        "date_of_birth": None, "concession": None, "net_fees": "0.00", "total_fees": "0.00",
        "fees": "0.00", "balance_fees": "0.00", "created_at": None, "updated_at": None,
    },
}

# Values that the upgrade writes on every row, whatever was stored.
FORCED_COLUMNS: dict[str, dict[str, Any]] = {
    "settings": {"max_students": MIGRATED_MAX_STUDENTS},
}


def table_path(base: str, table: str) -> str:
    """Location of ``table`` under ``base``: a ``<table>.parquet`` file or folder."""
    return os.path.join(base, f"{table}.parquet")


def read_table(spark: SparkSession, base: str, table: str) -> DataFrame:
    """Scan ``table`` under ``base`` with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(base, table))


def conform_schema(df: DataFrame, table: str) -> DataFrame:
    """Bring a snapshot of ``table`` to the declared schema in one projection.

    Present columns keep their values (NULL included) and are cast to the declared
    type; absent optional columns get their upgrade default; forced columns are
    overwritten on every row. A missing required column raises ``ValueError``.
    """
    schema = SCHEMAS[table]
    present = {c.lower(): c for c in df.columns}
    optional = OPTIONAL_COLUMNS.get(table, {})
    forced = FORCED_COLUMNS.get(table, {})
    missing = [f.name for f in schema.fields if f.name not in present and f.name not in optional]
    if missing:
        raise ValueError(f"{table} snapshot lacks required columns: {', '.join(missing)}")
    cols: list[Column] = []
    for f in schema.fields:
        if f.name in forced:
            expr = F.lit(forced[f.name])
        elif f.name in present:
            expr = F.col(present[f.name])
        else:
            expr = F.lit(optional[f.name])
        cols.append(expr.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def registered_only(df: DataFrame, tenants: DataFrame) -> DataFrame:
    """Rows of institutes present in the registry; repeated names do not multiply rows."""
    return df.join(tenants.select("tenant"), "tenant", "left_semi")


def consolidate_tenants(
    tenants: DataFrame, frames: Mapping[str, DataFrame] | Sequence[DataFrame], table: str
) -> DataFrame:
    """Combine per-institute snapshots of ``table`` into one table of registered institutes.

    ``frames`` maps a tenant name to that institute's snapshot (without a ``tenant``
    column), or is a sequence of snapshots that already carry ``tenant``. Each is
    conformed first, so columns an old snapshot lacks get their defaults, not NULL.
    """
    parts: list[DataFrame] = []
    if isinstance(frames, Mapping):
        for name, frame in frames.items():
            parts.append(conform_schema(frame.withColumn("tenant", F.lit(name)), table))
    else:
        parts = [conform_schema(frame, table) for frame in frames]
    if not parts:
        raise ValueError("no snapshots to consolidate")
    combined = parts[0]
    for part in parts[1:]:
        combined = combined.unionByName(part)
    return registered_only(combined, tenants)


def read_conformed(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a possibly older snapshot of ``table`` and bring it to the declared schema.

    A folder may hold files of different age. Their footers tell which columns each has;
    files with the same columns are read together with the declared types, and columns
    they lack get their upgrade defaults rather than NULL.
    """
    declared = SCHEMAS[table]
    groups: dict[tuple[str, ...], list[str]] = {}
    for file in spark.read.parquet(path).inputFiles() or [path]:
        present = {f.name.lower() for f in spark.read.parquet(file).schema.fields}
        groups.setdefault(tuple(f.name for f in declared.fields if f.name.lower() in present), []).append(file)
    parts = [conform_schema(spark.read.schema(T.StructType([declared[c] for c in columns])).parquet(*files), table)
             for columns, files in groups.items()]
    return reduce(DataFrame.unionByName, parts)
