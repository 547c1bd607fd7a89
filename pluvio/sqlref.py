"""Reference SQL (DuckDB dialect) that states what some jobs return.

Each `.sql` file sits beside the code it describes and reads named relations; `chain`
stacks them into one statement with common table expressions so it can run over the
raw input tables.
"""

from __future__ import annotations

from importlib import resources


def load(package: str, name: str) -> str:
    """Text of `<name>.sql` in `pluvio.<package>`, without comment lines."""
    text = resources.files(f"pluvio.{package}").joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def chain(steps: list[tuple[str, str]], final: str) -> str:
    """`WITH a AS (...), b AS (...) SELECT * FROM (<final>)` from (name, sql) pairs in order."""
    ctes = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in steps)
    return f"WITH {ctes}\nSELECT * FROM (\n{final}\n)"


def current_hourly_sql() -> str:
    return load("sources", "current_hourly_readings")


def feed_silver_sql() -> str:
    return chain([("current_hourly", current_hourly_sql())], load("operators", "feed_daily_facts"))


def feed_gold_sql() -> str:
    return chain(
        [("current_hourly", current_hourly_sql()), ("silver", load("operators", "feed_daily_facts"))],
        load("operators", "gold_features"),
    )


def over_gold(final: str) -> str:
    """A statement over the `gold` relation built from the raw tables."""
    return chain(
        [
            ("current_hourly", current_hourly_sql()),
            ("silver", load("operators", "feed_daily_facts")),
            ("gold", load("operators", "gold_features")),
        ],
        final,
    )
