import math

import duckdb


def normalize(rows, digits=6):
    out = []
    for r in rows:
        t = []
        for v in r:
            if isinstance(v, float):
                t.append(None if math.isnan(v) else round(v, digits))
            elif isinstance(v, list):
                t.append(tuple(v))
            else:
                t.append(v)
        out.append(tuple(t))
    return sorted(out, key=lambda x: tuple((v is None, str(v)) for v in x))


def duck(folder, sql, tables):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def assert_same(spark_df, expected_rows, digits=6):
    got = normalize([tuple(r) for r in spark_df.collect()], digits)
    exp = normalize(expected_rows, digits)
    assert len(got) == len(exp), (len(got), len(exp))
    assert got == exp
