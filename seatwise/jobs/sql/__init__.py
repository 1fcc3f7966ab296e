"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state exactly.

Each ``<job>.sql`` file reads the raw tables (``booking``, ``company``, ``users``,
``upload_lines``, ``front_desk_account``) as views and returns what the job of the same name returns. The
tests compare each job with its statement.
"""

from importlib import resources


def load_all() -> dict[str, str]:
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return out
