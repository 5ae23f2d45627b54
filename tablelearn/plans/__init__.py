"""End-to-end jobs over named tables; each takes (spark, data_dir) and returns a DataFrame."""

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def expected_sql(name: str) -> str | None:
    """DuckDB SQL stating what query `name` returns, over tables registered as views.

    Present only for queries whose result SQL can state exactly; tests compare the
    Spark job with it.
    """
    path = os.path.join(SQL_DIR, f"{name}.sql")
    if not os.path.exists(path):
        return None
    with open(path, encoding="utf-8") as fh:
        return fh.read()


def sql_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))
