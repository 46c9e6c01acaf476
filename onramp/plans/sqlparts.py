"""SQL text snippets shared by the reference SQL of the models.

The reference SQL is plain ANSI-style SQL over views named after the tables;
the test suite runs it on DuckDB and compares it with the Spark plans.
"""

ISO_RE = (r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?"
          r"(Z|[+-]\d{2}(:?\d{2})?)?$")
DECIMAL_RE = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
INTEGER_RE = r"^[+-]?\d+$"


def iso(col: str) -> str:
    """ISO-8601 text as a UTC timestamp without zone; text without zone is UTC."""
    t = f"trim({col})"
    with_time = (f"CASE WHEN regexp_matches({t}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') "
                 f"THEN {t} || 'T00:00:00' ELSE {t} END")
    zoned = (f"CASE WHEN regexp_matches({with_time}, '(Z|[+-]\\d{{2}}(:?\\d{{2}})?)$') "
             f"THEN {with_time} ELSE {with_time} || 'Z' END")
    return (f"(CASE WHEN regexp_matches({t}, '{ISO_RE}') "
            f"THEN timezone('UTC', TRY_CAST({zoned} AS TIMESTAMPTZ)) END)")


def decimal(col: str) -> str:
    return (f"(CASE WHEN regexp_matches(trim({col}), '{DECIMAL_RE}') "
            f"THEN TRY_CAST(trim({col}) AS DOUBLE) END)")


def integer(col: str) -> str:
    return (f"(CASE WHEN regexp_matches(trim({col}), '{INTEGER_RE}') "
            f"THEN TRY_CAST(trim({col}) AS BIGINT) END)")


def run(col: str = "source_file") -> str:
    return f"nullif(regexp_extract({col}, 'run=([^/]*)', 1), '')"


def ts(text: str) -> str:
    """A UTC timestamp literal from ISO text such as 2025-03-14T18:00:00Z."""
    return f"TIMESTAMP '{text.replace('T', ' ').rstrip('Z')}'"


def newest(table: str, live: str = "TRUE") -> str:
    """Rows of a landed table's newest run with a non-NULL id and ``live`` true."""
    return (f"(SELECT * FROM (SELECT *, {run()} AS run FROM {table}) s "
            f"WHERE run = (SELECT max({run()}) FROM {table}) AND id IS NOT NULL AND {live})")


def pick_one(source: str, order: str, tiebreak: str) -> str:
    """One row per id of ``source``: first by ``order`` then ``tiebreak``."""
    return (f"(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY "
            f"{order + ', ' if order else ''}{tiebreak}, source_file) AS rn FROM {source} q) "
            f"WHERE rn = 1)")


def nulls_last(cols: str) -> str:
    return ", ".join(f"{c.strip()} ASC NULLS LAST" for c in cols.split(","))


def with_ctes(ctes: list[tuple[str, str]], body: str) -> str:
    return "WITH " + ",\n".join(f"{n} AS ({q})" for n, q in ctes) + "\n" + body
