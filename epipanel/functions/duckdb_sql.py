"""SQL text for the DuckDB cross-checks.

The analyses are written with the DataFrame API; their DuckDB counterparts
are plain SQL strings built with these helpers so that rounding, percentages
and number formats are spelled the same way everywhere. Every helper returns
an SQL expression as text. Literals are written as doubles (``1e2``) because
DuckDB reads ``100.0`` as a DECIMAL.
"""

from __future__ import annotations

_EXACT_DOUBLE_LIMIT = "4503599627370496e0"


def pct(num: str, den: str) -> str:
    """100 * num / den in double, NULL for a zero or NULL denominator."""
    return f"(1e2 * CAST({num} AS DOUBLE) / NULLIF(CAST({den} AS DOUBLE), 0e0))"


def ratio(num: str, den: str) -> str:
    return f"(CAST({num} AS DOUBLE) / NULLIF(CAST({den} AS DOUBLE), 0e0))"


def rnd(expr: str, places: int) -> str:
    """Round half away from zero on the binary value of a double."""
    scale = f"1e{places}"
    x = f"CAST({expr} AS DOUBLE)"
    return (
        f"(CASE WHEN abs({x}) * {scale} >= {_EXACT_DOUBLE_LIMIT} THEN {x} "
        f"ELSE sign({x}) * floor(abs({x}) * {scale} + 5e-1) / {scale} + 0e0 END)"
    )


def num(expr: str) -> str:
    """German number text with two decimals; a trailing ',00' is dropped."""
    return (
        f"replace(translate(format('{{:,.2f}}', {rnd(expr, 2)}), ',.', '.,'), ',00', '')"
    )


def day(expr: str) -> str:
    return f"strftime({expr}, '%d.%m.%Y')"


def life_band(expr: str) -> str:
    return (
        f"(CASE WHEN {expr} < 60 THEN 'Very Low' WHEN {expr} < 70 THEN 'Low' "
        f"WHEN {expr} < 80 THEN 'Normal' ELSE 'High' END)"
    )


def latest_factor_base(population_from: str = "s") -> str:
    """Socioeconomics rows on that table's latest date, joined to deaths and
    vaccinations on location and date, each side without exact copies."""
    return f"""
    SELECT s.location, s.continent, s.date,
           {population_from}.population AS population,
           d.population AS deaths_population, s.population AS socio_population,
           s.extreme_poverty, s.gdp_per_capita, s.population_density, s.median_age,
           s.handwashing_facilities, s.life_expectancy,
           d.total_cases, d.total_deaths, v.people_vaccinated, v.people_fully_vaccinated
    FROM (SELECT DISTINCT * FROM socioeconomics
          WHERE date = (SELECT max(date) FROM socioeconomics)) s
    JOIN (SELECT DISTINCT * FROM deaths) d ON d.location = s.location AND d.date = s.date
    JOIN (SELECT DISTINCT * FROM vaccinations) v ON v.location = s.location AND v.date = s.date
    """
