"""Independent DuckDB reference queries that define each job's expected output on the exported tables.

``sql/<job>.sql`` contains a single SELECT. It can reference the relations in ``sql/shared/`` by name;
the ones it depends on are prepended as CTEs. The tests compare each job's output with its reference query.
"""

import re
from pathlib import Path

from fleetgauge.schema import METRICS

_SQL_DIR = Path(__file__).parent / "sql"
# In a query, a <<...>> template expands to a comma-separated list with one entry for each of the
# 17 metrics, substituting {n}, {column}, {header}, {qualifier} and {json_field}.
_METRIC_TEMPLATE_PATTERN = re.compile(r"<<(\S.*?)>>", re.DOTALL)


def list_jobs_with_sql() -> list[str]:
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_expected_sql(job: str) -> str:
    """Return the fully rendered reference query for ``job``."""
    return render_sql((_SQL_DIR / f"{job}.sql").read_text())


def render_sql(query: str) -> str:
    """Prepend the shared relations that ``query`` depends on as CTEs, and expand the metric templates."""
    shared_ctes = {
        path.stem: path.read_text()
        for path in sorted((_SQL_DIR / "shared").glob("*.sql"))
    }
    required_ctes: dict[str, str] = {}

    def collect_dependencies(statement: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statement):
            if name in shared_ctes and name not in required_ctes:
                collect_dependencies(shared_ctes[name])
                required_ctes[name] = shared_ctes[name]

    collect_dependencies(query)
    cte_sql = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body})" for name, body in required_ctes.items()
    )
    statement = f"WITH {cte_sql}\nSELECT * FROM (\n{query})" if required_ctes else query
    return _METRIC_TEMPLATE_PATTERN.sub(_expand_metric_template, statement)


def _expand_metric_template(match: re.Match[str]) -> str:
    return ", ".join(
        match[1].format(n=index, **metric._asdict())
        for index, metric in enumerate(METRICS, start=1)
    )
