"""Each job against the SQL statement kept beside its code, run in DuckDB."""

import math

import duckdb
import pytest

from tweetscope.operators import geo
from tweetscope.plans import exploration
from tweetscope.streaming import reactions


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    for t in ("geotweets", "tweet_lines", "query_texts", "stop_words", "message_changes"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return folder, con


def test_country_name_aliases(spark, tables):
    folder, con = tables
    got = _rows(tuple(r) for r in exploration.country_name_aliases(spark, folder).collect())
    assert got == _rows(con.execute(geo.COUNTRY_NAME_ALIASES_SQL).fetchall())
