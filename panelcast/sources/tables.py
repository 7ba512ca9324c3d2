"""Explicit schemas of the stored tables and a reader that enforces them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from panelcast.catalog import SIDE_TABLES

_S, _I, _L, _D, _TS = (
    T.StringType(),
    T.IntegerType(),
    T.LongType(),
    T.DoubleType(),
    T.TimestampNTZType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


def _side_schema(measures: tuple[str, ...]) -> T.StructType:
    return _schema(("country", _S), ("iso3", _S), ("year", _I), *[(m, _D) for m in measures])


SCHEMAS: dict[str, T.StructType] = {
    "indicator_obs": _schema(
        ("indicator", _S), ("country", _S), ("iso3", _S), ("year", _I), ("value", _D), ("loaded_at", _TS)
    ),
    "indicator_pages": _schema(
        ("payload_id", _L), ("indicator", _S), ("page", _I), ("fetched_at", _TS), ("body", _S)
    ),
    "sdmx_payloads": _schema(
        ("payload_id", _L), ("dataset", _S), ("indicator", _S), ("fetched_at", _TS), ("body", _S)
    ),
    "news_articles": _schema(
        ("article_id", _L), ("date", _S), ("title", _S), ("text", _S), ("source", _S)
    ),
    "article_annotations": _schema(("article_id", _L), ("annotated_at", _TS), ("annotation", _S)),
    "model_forecasts": _schema(
        ("iso3", _S), ("year", _I), ("target", _S), ("horizon", _I), ("y_true", _D), ("y_pred", _D),
        ("lower_ci", _D), ("upper_ci", _D), ("model", _S),
    ),
    "model_metrics": _schema(
        ("target", _S), ("horizon", _I), ("model", _S), ("train_end_year", _I), ("test_year", _I),
        ("rmse", _D), ("mae", _D), ("r2", _D), ("accuracy_pct", _D), ("n_test", _L), ("ci_width", _D),
    ),
    **{name: _side_schema(measures) for name, measures in SIDE_TABLES.items()},
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table, with its explicit schema when one is known."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_side_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in SIDE_TABLES}
