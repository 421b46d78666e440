"""DuckDB statements stating what each batch question returns.

They are the executable specification the Spark plans are tested against:
each file in ``sql/`` is one question's final SELECT over the shared
cleansing relations in ``sql/cleansing_ctes.sql`` (``silver_sales``,
``silver_quarantine``, ``daily``), run over the landed tables registered
under their own names.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files("shelfline.plans").joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    folder = resources.files("shelfline.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir()
                  if p.name.endswith(".sql") and p.name != "cleansing_ctes.sql")


def with_cleansing(body: str) -> str:
    """Prefix ``body`` with the cleansing relations.

    ``body`` is either a final SELECT or further CTEs starting with ','
    followed by the final SELECT.
    """
    ctes = "\n".join(line for line in _read("cleansing_ctes").splitlines()
                     if not line.startswith("--"))
    body = body.strip()
    if body.startswith(","):
        return f"WITH {ctes}{body}"
    return f"WITH {ctes}\n{body}"


def reference_sql(name: str) -> str:
    """Self-contained DuckDB text for question ``name``."""
    return with_cleansing(_read(name))
