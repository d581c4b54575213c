import math
import os
import tempfile

import pytest

TABLES = ["notices", "population_series", "population_wide", "climate_monthly",
          "pixel_readings", "zone_pixels"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str = "sf0.01") -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    from surveil.session import local_session
    scratch = tempfile.mkdtemp(prefix="surveil-tests-")
    s = local_session("surveil-tests", cores=4, checkpoint_dir=os.path.join(scratch, "shared"))
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def base():
    return sf_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return sf_dir("odd")


@pytest.fixture(scope="session")
def duck():
    import duckdb

    def run(sql: str, folder: str):
        con = duckdb.connect()
        con.execute("SET TimeZone='UTC'")
        for t in TABLES:
            p = os.path.join(folder, f"{t}.parquet")
            if os.path.exists(p):
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
        return con.execute(sql).df()
    return run


def _norm(v):
    if v is None:
        return None
    try:
        import pandas as pd
        if v is pd.NaT or v is pd.NA:
            return None
    except ImportError:
        pass
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def rows_of(pdf, cols):
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def assert_same(spark_df, duck_pdf, key, cols=None, rel=1e-6, abs_tol=1e-6):
    """Compare a Spark result with a DuckDB result on the given key columns.

    ``abs_tol`` lets rounded measures differ by one unit in the last digit,
    where a tie falls on different sides after summing in another order.
    """
    cols = cols or spark_df.columns
    left = spark_df.select(*cols).toPandas()
    assert len(left) == len(duck_pdf), f"row counts differ: spark {len(left)} vs duckdb {len(duck_pdf)}"
    lmap = {}
    kidx = [cols.index(k) for k in key]
    for r in rows_of(left, cols):
        lmap[tuple(r[i] for i in kidx)] = r
    assert len(lmap) == len(left), "spark result has repeated keys"
    for r in rows_of(duck_pdf, cols):
        k = tuple(r[i] for i in kidx)
        assert k in lmap, f"key {k} missing from spark result"
        l = lmap[k]
        for c, a, b in zip(cols, l, r):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, f"{k} {c}: {a} vs {b}"
                else:
                    assert math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol), f"{k} {c}: {a} vs {b}"
            else:
                assert a == b, f"{k} {c}: {a!r} vs {b!r}"
