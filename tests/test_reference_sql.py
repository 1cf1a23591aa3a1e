"""Each query with reference SQL gives the same rows as DuckDB running that SQL on the same tables."""

import math
import os

import duckdb
import pytest

from trilha.plans import queries as Q
from trilha.plans.reference_sql import reference_sql

TABLES = ("resultado_municipio", "resultado_uf", "meta_municipio", "meta_uf", "meta_brasil", "dim_uf")
OPEN_COLUMNS = {"_arquivo_origem", "_ingerido_em", "detalhe"}
SQL = reference_sql(include_open=True)


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v + 0.0, 6) + 0.0
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), 6) + 0.0
    return v


def canon(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def duck(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_dir, folder, name):
    source = os.path.join(data_dir, folder)
    df = getattr(Q, name)(spark, source)
    cols = [c for c in df.columns if c not in OPEN_COLUMNS]
    got = canon(df.select(*cols).collect())
    dcols, drows = duck(source, SQL[name])
    assert [c for c in dcols if c not in OPEN_COLUMNS] == cols
    idx = [dcols.index(c) for c in cols]
    want = canon([tuple(r[i] for i in idx) for r in drows])
    assert len(got) == len(want)
    assert got == want
