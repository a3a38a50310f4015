"""Small document tables, and DuckDB over the tables of a folder."""

import os

import duckdb

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows, extra=()):
    """rows: (doc_id, text) or (doc_id, text, lang, source). extra: names of more columns, all filled with 'x'."""
    full = [(*r, *(None, None)[:4 - len(r)], len(r[1] or "")) for r in rows]
    df = spark.createDataFrame(full, DOCUMENTS)
    for name in extra:
        df = df.selectExpr("*", f"'x' AS `{name}`")
    return df.repartition(3)


def reference(folder, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{os.path.join(folder, 'documents.parquet')}')")
    return sorted(con.execute(sql).fetchall(), key=repr)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)
