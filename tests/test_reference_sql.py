"""Each query with reference SQL gives the same rows as DuckDB running that
SQL over the same Parquet tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from caselens.plans import queries
from caselens.plans.oracles import ORACLE_SQL
from caselens.sources.tables import TABLE_COLUMNS
from tests.compare import rows_of, same_rows


def _duckdb(folder: str):
    con = duckdb.connect()
    for name in TABLE_COLUMNS:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_reference_sql(spark, data_root, folder_name, name):
    folder = os.path.join(data_root, folder_name)
    got_df = getattr(queries, name)(spark, folder)
    got = got_df.toPandas()
    want = _duckdb(folder).execute(ORACLE_SQL[name]).df()
    assert list(want.columns) == list(got.columns), (list(want.columns), list(got.columns))
    ok, why = same_rows(rows_of(got, got.columns), rows_of(want, want.columns))
    assert ok, why
