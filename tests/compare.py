"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd

TABLES = (
    "indicator_obs", "indicator_pages", "sdmx_payloads", "automation_risk", "remote_work_trends",
    "ai_adoption_index", "skills_gap", "news_articles", "article_annotations", "model_forecasts", "model_metrics",
)


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        p = Path(data_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else str(v)) for v in row)


def assert_same_rows(spark_rows: list[tuple], duck_rows: list[tuple], rel: float = 1e-7, abs_tol: float = 1e-7):
    assert len(spark_rows) == len(duck_rows), f"row count {len(spark_rows)} != {len(duck_rows)}"
    a = sorted(([_norm(v) for v in r] for r in spark_rows), key=_key)
    b = sorted(([_norm(v) for v in r] for r in duck_rows), key=_key)
    for ra, rb in zip(a, b):
        for va, vb in zip(ra, rb):
            if isinstance(va, float) or isinstance(vb, float):
                assert va is not None and vb is not None or va is vb, (ra, rb)
                if va is not None:
                    assert math.isclose(float(va), float(vb), rel_tol=rel, abs_tol=abs_tol), (ra, rb)
            else:
                assert str(va) == str(vb), (ra, rb)
