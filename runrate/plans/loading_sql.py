"""SQL equivalent of the row counts returned by :mod:`runrate.plans.loading`."""

from runrate.sources.schemas import BASE_TABLES, TABLES


def _counts(table: str) -> str:
    not_null_condition = " AND ".join(
        f"{column} IS NOT NULL" for column in TABLES[table].required
    )
    return f"""SELECT '{table}' AS table_name, count(*) AS rows_read,
                      count(*) FILTER ({not_null_condition}) AS rows_loaded,
                      rows_read - rows_loaded AS rows_rejected FROM {table}"""


BASE_TABLES_LOAD = "\nUNION ALL ".join(map(_counts, BASE_TABLES))
