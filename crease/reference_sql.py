"""Reference SQL for the queries that have one.

Each ``<query>.sql`` file sits beside the module that computes the query. It is plain SQL over
views named after the raw tables (team, player, match_details, player_match, ball_by_ball), written
row by row without the plan optimisations of the Spark code, and serves as an independent
statement of what the query returns. ``{season}`` stands for the season of a season report.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("crease.operators", "crease.plans", "crease.streaming", "crease.sources")


def sql_text(name: str, season: int = 2008) -> str:
    """The reference SQL of query ``name`` with the season filled in."""
    for package in _PACKAGES:
        candidate = resources.files(package) / f"{name}.sql"
        if candidate.is_file():
            return candidate.read_text(encoding="utf-8").replace("{season}", str(int(season)))
    raise KeyError(f"no reference SQL for {name!r}")


def available() -> list[str]:
    """Names of every query with reference SQL."""
    names = []
    for package in _PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                names.append(entry.name[: -len(".sql")])
    return sorted(names)
