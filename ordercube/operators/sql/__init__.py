"""DuckDB SQL that states what several jobs return, used to test them.

The SQL is written from the job definitions, independently of the Spark
plans, and runs over the landed tables registered as views by name.
"""

from __future__ import annotations

import re
from pathlib import Path

from ordercube.sources.tables import ORDER_FIELDS

HERE = Path(__file__).parent

# Characters trimmed from text values (Unicode separators plus ASCII
# control blanks), as an RE2 character class for DuckDB.
_WS = r"[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]"
_NULL_TOKENS = "('nan', 'NaN', 'null', 'NULL', 'None', 'NaT', '')"
_PLAIN = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"


def trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def norm_sql(expr: str) -> str:
    t = trim_sql(expr)
    return f"CASE WHEN {t} IN {_NULL_TOKENS} THEN NULL ELSE {t} END"


def num_sql(expr: str) -> str:
    return (f"(CASE WHEN regexp_full_match({expr}, '{_PLAIN}') AND isfinite(TRY_CAST({expr} AS DOUBLE)) "
            f"THEN TRY_CAST({expr} AS DOUBLE) END)")


def render(text: str, dedup: bool = True) -> str:
    """Expand the macros of the SQL files: ``{norm_columns}``,
    ``{typed_source}``, ``{num:col}`` (plain number), ``{tnum:col}`` (plain
    number of the trimmed text) and ``{trim:col}``."""
    norm_columns = ",\n        ".join(f"{norm_sql(c)} AS {c}" for c in ORDER_FIELDS + ["source_file"])
    text = text.replace("{norm_columns}", norm_columns)
    text = text.replace("{typed_source}", "dedup" if dedup else "norm")
    text = re.sub(r"\{tnum:([a-z_]+)\}", lambda m: num_sql(trim_sql(m.group(1))), text)
    text = re.sub(r"\{trim:([a-z_]+)\}", lambda m: trim_sql(m.group(1)), text)
    return re.sub(r"\{num:([a-z_]+)\}", lambda m: num_sql(m.group(1)), text)


def load(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()


def current_orders_ctes(dedup: bool = True) -> str:
    """The chain of CTEs ending in ``current_orders`` (without ``WITH``)."""
    body = "\n".join(line for line in load("current_orders").splitlines() if not line.startswith("--"))
    return render(body, dedup)


def _body(name: str) -> str:
    return "\n".join(line for line in render(load(name)).splitlines() if not line.startswith("--"))


def listings_sql(name: str) -> str:
    """Listing queries over the landed pulls: ``ingested`` records and
    ``fresh`` pulls are available as common table expressions."""
    ingest = _body("listings_ingest")
    fresh = _body("listings_fresh_pulls").replace("WITH RECURSIVE ", "", 1)
    fresh_select = fresh[fresh.rindex("SELECT ok.pull_id"):]
    fresh_ctes = fresh[:fresh.rindex("SELECT ok.pull_id")].rstrip().rstrip(",")
    if name == "listings_ingest":
        return ingest
    head = f"WITH RECURSIVE ingested AS (\n{ingest}\n),\n{fresh_ctes},\nfresh AS (\n{fresh_select}\n)\n"
    if name == "listings_fresh_pulls":
        return head + "SELECT * FROM fresh"
    body = _body(name)
    if body.strip().upper().startswith("WITH "):
        return head.rstrip() + ",\n" + body.strip()[5:]
    return head + body


def chained(first: str, alias: str, second: str) -> str:
    """``second`` (a query over a table named ``alias``) over the result of
    ``first``: both as one statement."""
    a = _body(first).strip()
    b = _body(second).strip()
    a_ctes, a_select = (a[5:a.rindex("\nSELECT ")].rstrip(), a[a.rindex("\nSELECT "):]) if a.upper().startswith("WITH ") \
        else ("", a)
    prefix = f"WITH {a_ctes},\n{alias} AS ({a_select}\n)" if a_ctes else f"WITH {alias} AS ({a_select}\n)"
    if b.upper().startswith("WITH "):
        return prefix + ",\n" + b[5:]
    return prefix + "\n" + b


def over_current_orders(select_sql: str) -> str:
    """Wrap a query over ``current_orders`` (and the other CTEs) into one
    self-contained statement over the landed tables."""
    select_sql = "\n".join(line for line in render(select_sql).strip().splitlines()
                            if not line.startswith("--"))
    if select_sql.upper().startswith("WITH "):
        return f"WITH {current_orders_ctes()},\n{select_sql[5:]}"
    return f"WITH {current_orders_ctes()}\n{select_sql}"
