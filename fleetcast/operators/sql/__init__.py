"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` file reads the store's tables as views named after them
(``readings``, ``models``, ``forecast_log``, ...) and returns the same rows
as the job of that name; tests compare the two.
"""

from __future__ import annotations

from importlib import resources


# Jobs whose SQL agrees only to within rounding: a double mean rounded at a tie
# depends on summation order, which neither engine fixes.
APPROXIMATE = frozenset({"hourly_means", "recent_channel_means", "stream_hourly_means"})


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
