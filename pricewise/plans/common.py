"""Table loading and reference statements shared by the jobs."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from pricewise.operators.clean import clean_transfers
from pricewise.sources.tables import spread

_HERE = Path(__file__).parent


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``data_dir``, spread over the cores when it is small."""
    return spread(spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet"))


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_transfers(load(spark, data_dir, "transfers"))


def reference_sql(name: str) -> str | None:
    """The SQL statement of what job ``name`` returns, when one exists."""
    p = _HERE / f"{name}.sql"
    return p.read_text() if p.exists() else None


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
