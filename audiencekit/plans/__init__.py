"""Jobs over a store folder: each takes (spark, store_dir) and returns a DataFrame."""

from importlib import resources


# Reference SQL sits beside the code of the jobs it states: batch jobs here, feed jobs in
# the streaming package.
_SQL_PACKAGES = ("audiencekit.plans", "audiencekit.streaming")


def _sql_files() -> dict:
    files = {}
    for package in _SQL_PACKAGES:
        folder = resources.files(package).joinpath("sql")
        if folder.is_dir():
            for path in folder.iterdir():
                if path.name.endswith(".sql"):
                    files[path.name[: -len(".sql")]] = path
    return files


def reference_sql(name: str) -> str | None:
    """SQL (DuckDB dialect, over the store's tables as views) stating what job `name`
    returns, for checking results; None where no such statement exists."""
    path = _sql_files().get(name)
    return path.read_text() if path is not None else None


def reference_sql_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(_sql_files())
