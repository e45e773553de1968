"""DuckDB reference SQL for jobs whose result SQL can state.

Each ``<job>.sql`` file beside the plans computes, from the raw tables
registered as views under their own names, the rows that job must return.
The tests run both and compare them.
"""

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL, for every ``.sql`` file shipped in this package."""
    files = resources.files("tidewater.plans")
    return {f.name[: -len(".sql")]: f.read_text() for f in files.iterdir() if f.name.endswith(".sql")}
