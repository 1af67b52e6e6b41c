"""DuckDB statements that state what the star-schema jobs return.

Each ``<job>.sql`` file is a final SELECT over the shared definitions in
``star_base.sql`` (staging, dimensions replayed over the daily extracts,
facts, calendar and both stars), written against the source tables as views
named after them. They are used to check the Spark jobs on small data.
"""

from __future__ import annotations

from pathlib import Path

from warestar.functions.text import EDGE_WHITESPACE

HERE = Path(__file__).parent

# Year range and extra sales-star predicate of jobs that use an active slice.
SLICES = {
    "sliced_sales_kpis": (2014, 2015, "AND category IN ('Novelty Shop', 'Gift Store', 'No|Such') "
                                      "AND salesterritory IN ('Islands', 'Lowlands')"),
}


def names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if p.stem != "star_base")


def check_sql(name: str) -> str | None:
    """The full DuckDB statement for job ``name``, or None when there is none."""
    path = HERE / f"{name}.sql"
    if not path.exists() or name == "star_base":
        return None
    y0, y1, extra = SLICES.get(name, (2013, 2016, ""))
    base = (HERE / "star_base.sql").read_text()
    base = (base.replace("{WS}", EDGE_WHITESPACE.replace("'", "''"))
                .replace("{Y0}", str(y0)).replace("{Y1}", str(y1)).replace("{SALES_FILTER}", extra))
    body = "\n".join(line for line in path.read_text().splitlines() if not line.startswith("--"))
    return base.rstrip() + "\n" + body.strip() + "\n"
