"""Outcomes against socioeconomic factors on the latest date.

Every analysis starts from ``latest_factor_base``: the socioeconomics rows on
that table's greatest date (taken before any filter), joined to deaths and
vaccinations of the same location and date. Four bases differ in filters and
in where the population comes from:

=========  ==========================================  ==============
base       extra filters                               population from
=========  ==========================================  ==============
poverty    none, so roll-ups stay                      deaths
gdp        continent, gdp_per_capita, total_cases set  deaths
social     continent and total_cases set               socioeconomics
age        as social, median_age rounded to a year     socioeconomics
=========  ==========================================  ==============

"The measures" are total_cases, total_deaths, people_vaccinated and
people_fully_vaccinated. Two shapes cover most analyses: a rate per location
beside a factor, and a mean rate per factor value or band. Means are
unweighted.

``countries_only`` leaves roll-ups such as World out of the poverty means,
``null_label`` names the band of countries without a life expectancy, and
``formatted=False`` returns numbers instead of display text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epipanel.functions import duckdb_sql as q
from epipanel.functions.expressions import (
    case_bucket,
    num,
    pct,
    ratio,
    round_half_away,
    scale_thousands,
)
from epipanel.operators.relational import drop_rollups, filter_not_null, latest_factor_base
from epipanel.sources.tables import FACTORS

# Outcome name -> measure column, in the order outcomes are reported.
MEASURES = {
    "cases": "total_cases",
    "deaths": "total_deaths",
    "first_dose": "people_vaccinated",
    "fully_vaccinated": "people_fully_vaccinated",
}
VACCINATION_MEASURES = ("people_vaccinated", "people_fully_vaccinated")

SOCIAL_COLUMNS = [
    "location",
    "continent",
    "population",
    "population_density",
    "median_age",
    "handwashing_facilities",
    "life_expectancy",
    "total_cases",
    "total_deaths",
    "people_vaccinated",
    "people_fully_vaccinated",
]


# --------------------------------------------------------------------------
# Bases
# --------------------------------------------------------------------------
def poverty_base(socio: DataFrame, deaths: DataFrame, vacc: DataFrame) -> DataFrame:
    return latest_factor_base(socio, deaths, vacc, population_from="deaths")


def gdp_base(socio: DataFrame, deaths: DataFrame, vacc: DataFrame) -> DataFrame:
    return filter_not_null(poverty_base(socio, deaths, vacc), "continent", "gdp_per_capita", "total_cases")


def social_base(socio: DataFrame, deaths: DataFrame, vacc: DataFrame) -> DataFrame:
    base = latest_factor_base(socio, deaths, vacc, population_from="socioeconomics")
    return filter_not_null(base, "continent", "total_cases")


def age_base(socio: DataFrame, deaths: DataFrame, vacc: DataFrame) -> DataFrame:
    return social_base(socio, deaths, vacc).withColumn("median_age", round_half_away("median_age", 0))


def _measure_filter(df: DataFrame, measure: str) -> DataFrame:
    """Vaccination measures must be reported; cases and deaths are not
    filtered."""
    return df.filter(F.col(measure).isNotNull()) if measure in VACCINATION_MEASURES else df


# --------------------------------------------------------------------------
# Poverty: mean rate per extreme-poverty level
# --------------------------------------------------------------------------
def _poverty(p: tuple[DataFrame, DataFrame, DataFrame], measure: str, by_rate: bool, countries_only: bool) -> DataFrame:
    base = _measure_filter(poverty_base(*p).filter(F.col("extreme_poverty").isNotNull()), measure)
    base = drop_rollups(base) if countries_only else base
    name = f"{measure}_per_population"
    agg = base.groupBy("extreme_poverty").agg(F.avg(ratio(measure, "population")).alias("m"))
    out = agg.select("extreme_poverty", round_half_away(F.col("m") * F.lit(100.0), 4).alias(name))
    order = F.col(name).desc_nulls_last() if by_rate else F.col("extreme_poverty").desc()
    return out.orderBy(order, F.col("extreme_poverty").desc())


def poverty_cases(
    socio: DataFrame, deaths: DataFrame, vacc: DataFrame, countries_only: bool = False
) -> DataFrame:
    """Mean total cases per population per extreme-poverty level, by rate."""
    return _poverty((socio, deaths, vacc), "total_cases", by_rate=True, countries_only=countries_only)


def poverty_deaths(
    socio: DataFrame, deaths: DataFrame, vacc: DataFrame, countries_only: bool = False
) -> DataFrame:
    """Mean total deaths per population per extreme-poverty level."""
    return _poverty((socio, deaths, vacc), "total_deaths", by_rate=False, countries_only=countries_only)


def poverty_first_dose(
    socio: DataFrame, deaths: DataFrame, vacc: DataFrame, countries_only: bool = False
) -> DataFrame:
    """Mean people vaccinated per population per extreme-poverty level."""
    return _poverty((socio, deaths, vacc), "people_vaccinated", by_rate=False, countries_only=countries_only)


def poverty_fully_vaccinated(
    socio: DataFrame, deaths: DataFrame, vacc: DataFrame, countries_only: bool = False
) -> DataFrame:
    """Mean people fully vaccinated per population per extreme-poverty level."""
    return _poverty((socio, deaths, vacc), "people_fully_vaccinated", by_rate=False, countries_only=countries_only)


# --------------------------------------------------------------------------
# GDP: rate per country beside GDP per person in thousands
# --------------------------------------------------------------------------
def _gdp(p: tuple[DataFrame, DataFrame, DataFrame], measure: str, ascending: bool, formatted: bool) -> DataFrame:
    base = _measure_filter(gdp_base(*p), measure)
    name = f"{measure}_per_population"
    out = base.select(
        "location",
        round_half_away(pct(measure, "population"), 2).alias(name),
        num(scale_thousands("gdp_per_capita"), formatted).alias("gdp_per_capita"),
        pct(measure, "population").alias("_rate"),
    )
    order = F.col("_rate").asc_nulls_first() if ascending else F.col("_rate").desc_nulls_last()
    return out.orderBy(order, "location").drop("_rate")


def gdp_cases(
    socio: DataFrame, deaths: DataFrame, vacc: DataFrame, formatted: bool = True
) -> DataFrame:
    """Total cases per population beside GDP per person, by rate descending."""
    return _gdp((socio, deaths, vacc), "total_cases", ascending=False, formatted=formatted)


def gdp_deaths(
    socio: DataFrame, deaths: DataFrame, vacc: DataFrame, formatted: bool = True
) -> DataFrame:
    """Total deaths per population beside GDP per person, by rate descending."""
    return _gdp((socio, deaths, vacc), "total_deaths", ascending=False, formatted=formatted)


def gdp_first_dose(
    socio: DataFrame, deaths: DataFrame, vacc: DataFrame, formatted: bool = True
) -> DataFrame:
    """People vaccinated per population beside GDP per person, ascending."""
    return _gdp((socio, deaths, vacc), "people_vaccinated", ascending=True, formatted=formatted)


def gdp_fully_vaccinated(
    socio: DataFrame, deaths: DataFrame, vacc: DataFrame, formatted: bool = True
) -> DataFrame:
    """People fully vaccinated per population beside GDP per person, ascending."""
    return _gdp((socio, deaths, vacc), "people_fully_vaccinated", ascending=True, formatted=formatted)


# --------------------------------------------------------------------------
# Social detail, life expectancy bands and handwashing
# --------------------------------------------------------------------------
def social_detail(socio: DataFrame, deaths: DataFrame, vacc: DataFrame) -> DataFrame:
    """Each country's social attributes and cumulative outcomes."""
    return social_base(socio, deaths, vacc).select(*SOCIAL_COLUMNS)


def life_expectancy_detail(
    socio: DataFrame, deaths: DataFrame, vacc: DataFrame, null_label: str | None = None
) -> DataFrame:
    """``social_detail`` with each country's life-expectancy band: under 60
    'Very Low', under 70 'Low', under 80 'Normal', otherwise 'High' (NULL
    included unless ``null_label`` is given)."""
    return social_detail(socio, deaths, vacc).withColumn(
        "life_expectancy_category", case_bucket("life_expectancy", null_label=null_label)
    )


def _life_expectancy(
    p: tuple[DataFrame, DataFrame, DataFrame], measure: str, null_label: str | None
) -> DataFrame:
    band = case_bucket("life_expectancy", null_label=null_label)
    banded = social_base(*p).withColumn("life_expectancy_category", band)
    agg = banded.groupBy("life_expectancy_category").agg(
        F.avg(ratio(measure, "population")).alias("m")
    )
    out = agg.select(
        "life_expectancy_category",
        round_half_away(F.col("m") * F.lit(100.0), 2).alias("avg_variable_per_population"),
    )
    return out.orderBy(F.col("avg_variable_per_population").desc_nulls_last(), "life_expectancy_category")


def life_expectancy_cases(
    socio: DataFrame, deaths: DataFrame, vacc: DataFrame, null_label: str | None = None
) -> DataFrame:
    """Mean total cases per population per life-expectancy band."""
    return _life_expectancy((socio, deaths, vacc), "total_cases", null_label=null_label)


def life_expectancy_deaths(
    socio: DataFrame, deaths: DataFrame, vacc: DataFrame, null_label: str | None = None
) -> DataFrame:
    """Mean total deaths per population per life-expectancy band."""
    return _life_expectancy((socio, deaths, vacc), "total_deaths", null_label=null_label)


def life_expectancy_first_dose(
    socio: DataFrame, deaths: DataFrame, vacc: DataFrame, null_label: str | None = None
) -> DataFrame:
    """Mean people vaccinated per population per band; a band without
    values stays with a NULL rate."""
    return _life_expectancy((socio, deaths, vacc), "people_vaccinated", null_label=null_label)


def life_expectancy_fully_vaccinated(
    socio: DataFrame, deaths: DataFrame, vacc: DataFrame, null_label: str | None = None
) -> DataFrame:
    """Mean people fully vaccinated per population per band."""
    return _life_expectancy((socio, deaths, vacc), "people_fully_vaccinated", null_label=null_label)


def _handwashing(p: tuple[DataFrame, DataFrame, DataFrame], measure: str, formatted: bool) -> DataFrame:
    base = _measure_filter(social_base(*p).filter(F.col("handwashing_facilities").isNotNull()), measure)
    out = base.select(
        "location",
        num("handwashing_facilities", formatted).alias("handwashing_facilities"),
        round_half_away(pct(measure, "population"), 2).alias("variable"),
        pct(measure, "population").alias("_rate"),
    )
    return out.orderBy(F.col("variable").desc_nulls_last(), F.col("_rate").desc_nulls_last(), "location").drop("_rate")


def handwashing_cases(
    socio: DataFrame, deaths: DataFrame, vacc: DataFrame, formatted: bool = True
) -> DataFrame:
    """Total cases per population beside the share with handwashing facilities."""
    return _handwashing((socio, deaths, vacc), "total_cases", formatted=formatted)


def handwashing_deaths(
    socio: DataFrame, deaths: DataFrame, vacc: DataFrame, formatted: bool = True
) -> DataFrame:
    """Total deaths per population beside the share with handwashing facilities."""
    return _handwashing((socio, deaths, vacc), "total_deaths", formatted=formatted)


def handwashing_first_dose(
    socio: DataFrame, deaths: DataFrame, vacc: DataFrame, formatted: bool = True
) -> DataFrame:
    """People vaccinated per population beside handwashing facilities."""
    return _handwashing((socio, deaths, vacc), "people_vaccinated", formatted=formatted)


def handwashing_fully_vaccinated(
    socio: DataFrame, deaths: DataFrame, vacc: DataFrame, formatted: bool = True
) -> DataFrame:
    """People fully vaccinated per population beside handwashing facilities."""
    return _handwashing((socio, deaths, vacc), "people_fully_vaccinated", formatted=formatted)


# --------------------------------------------------------------------------
# Median age
# --------------------------------------------------------------------------
def _aged(socio: DataFrame, deaths: DataFrame, vacc: DataFrame) -> DataFrame:
    return age_base(socio, deaths, vacc).filter(F.col("median_age").isNotNull())


def median_age_cases_by_location(socio: DataFrame, deaths: DataFrame, vacc: DataFrame) -> DataFrame:
    """Each country's cumulative cases per population beside its rounded
    median age."""
    out = _aged(socio, deaths, vacc).select(
        "location",
        "median_age",
        round_half_away(pct("total_cases", "population"), 2).alias("variable"),
        pct("total_cases", "population").alias("_rate"),
    )
    return out.orderBy(F.col("_rate").desc_nulls_last(), "location").drop("_rate")


def median_age_cases(socio: DataFrame, deaths: DataFrame, vacc: DataFrame) -> DataFrame:
    """Mean cumulative cases per population for each whole-year median age."""
    agg = _aged(socio, deaths, vacc).groupBy("median_age").agg(
        round_half_away(F.avg(pct("total_cases", "population")), 2).alias("variable")
    )
    return agg.orderBy(F.col("median_age").desc())


def median_age_ranking(socio: DataFrame, deaths: DataFrame, vacc: DataFrame) -> DataFrame:
    """Countries from youngest to oldest rounded median age."""
    return _aged(socio, deaths, vacc).select("continent", "location", "median_age").orderBy(
        "median_age", "location"
    )


def continent_median_age(socio: DataFrame, deaths: DataFrame, vacc: DataFrame) -> DataFrame:
    """Mean of the countries' rounded median ages per continent."""
    agg = _aged(socio, deaths, vacc).groupBy("continent").agg(
        round_half_away(F.avg("median_age"), 2).alias("avg_median_age")
    )
    return agg.orderBy("avg_median_age", "continent")


def continent_age_vs_cases(socio: DataFrame, deaths: DataFrame, vacc: DataFrame) -> DataFrame:
    """Per continent, the mean rounded median age beside the mean cumulative
    cases per population. Both come from one aggregation; the case mean
    includes countries without an age, and a continent without any age is
    dropped."""
    agg = age_base(socio, deaths, vacc).groupBy("continent").agg(
        round_half_away(F.avg("median_age"), 2).alias("avg_median_age"),
        round_half_away(F.avg(ratio("total_cases", "population")) * F.lit(100.0), 2).alias("avg_cases"),
    )
    return agg.filter(F.col("avg_median_age").isNotNull()).orderBy("avg_median_age", "continent")


# --------------------------------------------------------------------------
# Snapshot, correlations, quintiles and regression
# --------------------------------------------------------------------------
def latest_factor_snapshot(socio: DataFrame, deaths: DataFrame, vacc: DataFrame) -> DataFrame:
    """One row per location on the latest socioeconomic date with its
    attributes and cumulative outcomes; population from deaths and
    socio_population from socioeconomics. Roll-ups stay."""
    base = latest_factor_base(socio, deaths, vacc, population_from="deaths")
    return base.select(
        "location",
        "continent",
        "date",
        "population",
        "socio_population",
        *FACTORS,
        "total_cases",
        "total_deaths",
        "people_vaccinated",
        "people_fully_vaccinated",
    )


def _factor_long(base: DataFrame, extra: list[str]) -> DataFrame:
    """One row per base row and factor: (factor, value, *extra)."""
    pairs = F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).cast("double").alias("value")) for f in FACTORS])
    return base.select(*extra, F.inline(pairs))


def factor_correlations(socio: DataFrame, deaths: DataFrame, vacc: DataFrame) -> DataFrame:
    """Pearson correlation of each factor with each outcome rate (measure
    divided by population) across countries. NULL when fewer than two pairs
    or when either side has no variance."""
    base = social_base(socio, deaths, vacc)
    rates = [F.struct(F.lit(o).alias("outcome"), ratio(m, "population").alias("y")) for o, m in MEASURES.items()]
    long = _factor_long(base.select("population", *FACTORS, *MEASURES.values()), ["population", *MEASURES.values()])
    long = long.select("factor", "value", F.inline(F.array(*rates)))
    both = F.col("value").isNotNull() & F.col("y").isNotNull()
    x = F.when(both, F.col("value"))
    y = F.when(both, F.col("y"))
    agg = long.groupBy("factor", "outcome").agg(
        F.count(x).alias("pairs"),
        F.covar_pop(x, y).alias("cov"),
        F.stddev_pop(x).alias("sx"),
        F.stddev_pop(y).alias("sy"),
    )
    corr = F.when(F.col("pairs") >= 2, F.try_divide(F.col("cov"), F.col("sx") * F.col("sy")))
    return agg.select("factor", "outcome", "pairs", corr.alias("correlation"))


def factor_quintile_outcomes(
    socio: DataFrame, deaths: DataFrame, vacc: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Mean case and death rates of countries in approximate quintiles of
    each factor. Cut values come from ``percentile_approx`` (rank error at
    most 1/accuracy of the row count), computed with map-side sketches; a
    row goes to the first band whose upper cut is at least its value."""
    base = social_base(socio, deaths, vacc)
    long = _factor_long(base, ["population", "total_cases", "total_deaths"]).filter(
        F.col("value").isNotNull()
    )
    cuts = long.groupBy("factor").agg(
        F.percentile_approx("value", [0.2, 0.4, 0.6, 0.8], accuracy).alias("cuts")
    )
    # One row per factor: the size is fixed by the factor list, not the data.
    banded = long.join(F.broadcast(cuts), "factor")
    band = (
        F.when(F.col("value") <= F.col("cuts")[0], 1)
        .when(F.col("value") <= F.col("cuts")[1], 2)
        .when(F.col("value") <= F.col("cuts")[2], 3)
        .when(F.col("value") <= F.col("cuts")[3], 4)
        .otherwise(5)
    )
    return (
        banded.withColumn("band", band)
        .groupBy("factor", "band")
        .agg(
            F.min("value").alias("lower"),
            F.max("value").alias("upper"),
            F.count(F.lit(1)).alias("countries"),
            F.avg(pct("total_cases", "population")).alias("avg_cases"),
            F.avg(pct("total_deaths", "population")).alias("avg_deaths"),
        )
    )


def factor_regression(
    socio: DataFrame, deaths: DataFrame, vacc: DataFrame, measure: str = "total_cases"
) -> DataFrame:
    """Ordinary least squares of 100 * measure / population on the six
    factors, with an intercept and no penalty.

    Spark computes means and covariances in one global aggregation over the
    training rows; only those numbers reach the driver, where the normal
    equations of the standardized columns are solved. When the factors are collinear
    (or there are fewer rows than terms) the least-squares fit is not unique
    and the minimum-norm solution in standardized units is reported.
    Returns one row per term plus 'r2' and 'rows'.
    """
    import numpy as np

    base = social_base(socio, deaths, vacc)
    train = filter_not_null(
        base.filter(F.col("population").isNotNull() & (F.col("population") != 0)), measure, *FACTORS
    ).select(*[F.col(f).cast("double").alias(f) for f in FACTORS], pct(measure, "population").alias("y"))
    cols = [*FACTORS, "y"]
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    moments = train.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(c).alias(f"mean_{c}") for c in cols],
        *[F.covar_pop(a, b).alias(f"cov_{a}_{b}") for a, b in pairs],
    ).first()
    n = int(moments["n"])
    spark = base.sparkSession
    if n == 0:
        terms = [("intercept", None), *[(f, None) for f in FACTORS], ("r2", None), ("rows", 0.0)]
        return spark.createDataFrame(terms, "term string, coefficient double")
    means = {c: float(moments[f"mean_{c}"]) for c in cols}
    spreads = {f: max(float(moments[f"cov_{f}_{f}"]), 0.0) ** 0.5 for f in FACTORS}
    scale = {f: 1 / spreads[f] if spreads[f] > 0 else 0.0 for f in FACTORS} | {"y": 1.0}
    size = len(cols)
    products = np.zeros((size, size))
    for a, b in pairs:
        i, j = cols.index(a), cols.index(b)
        products[i, j] = products[j, i] = n * float(moments[f"cov_{a}_{b}"]) * scale[a] * scale[b]
    gram, cross, syy = products[:-1, :-1], products[:-1, -1], float(products[-1, -1])
    b = np.linalg.lstsq(gram, cross, rcond=None)[0]
    coef = [b[i] / spreads[f] if spreads[f] > 0 else 0.0 for i, f in enumerate(FACTORS)]
    intercept = means["y"] - sum(c * means[f] for c, f in zip(coef, FACTORS))
    sse = max(syy - 2.0 * float(b @ cross) + float(b @ gram @ b), 0.0)
    r2 = 1.0 - sse / syy if syy > 0 else None
    terms = [("intercept", float(intercept)), *[(f, float(c)) for f, c in zip(FACTORS, coef)]]
    terms += [("r2", r2), ("rows", float(n))]
    return spark.createDataFrame(terms, "term string, coefficient double")


def factor_regression_cases(socio: DataFrame, deaths: DataFrame, vacc: DataFrame) -> DataFrame:
    """Linear model of cumulative cases per population on the six factors."""
    return factor_regression(socio, deaths, vacc, "total_cases")


def factor_regression_deaths(socio: DataFrame, deaths: DataFrame, vacc: DataFrame) -> DataFrame:
    """Linear model of cumulative deaths per population on the six factors."""
    return factor_regression(socio, deaths, vacc, "total_deaths")


# --------------------------------------------------------------------------
# The same results stated in DuckDB SQL, used by the tests.
# --------------------------------------------------------------------------
_POVERTY_BASE = q.latest_factor_base("d")
_SOCIAL_BASE = f"SELECT * FROM ({q.latest_factor_base('s')}) WHERE continent IS NOT NULL AND total_cases IS NOT NULL"
_GDP_BASE = (
    f"SELECT * FROM ({_POVERTY_BASE}) WHERE continent IS NOT NULL AND gdp_per_capita IS NOT NULL "
    "AND total_cases IS NOT NULL"
)
_AGE_BASE = f"SELECT * REPLACE ({q.rnd('median_age', 0)} AS median_age) FROM ({_SOCIAL_BASE})"


def _poverty_sql(measure: str, by_rate: bool) -> str:
    name = f"{measure}_per_population"
    cond = f" AND {measure} IS NOT NULL" if measure in VACCINATION_MEASURES else ""
    order = f"{name} DESC NULLS LAST" if by_rate else "extreme_poverty DESC"
    return f"""
SELECT extreme_poverty, {q.rnd('avg(' + q.ratio(measure, 'population') + ') * 1e2', 4)} AS {name}
FROM ({_POVERTY_BASE}) WHERE extreme_poverty IS NOT NULL{cond}
GROUP BY extreme_poverty ORDER BY {order}, extreme_poverty DESC
"""


POVERTY_CASES_SQL = _poverty_sql("total_cases", True)
POVERTY_DEATHS_SQL = _poverty_sql("total_deaths", False)
POVERTY_FIRST_DOSE_SQL = _poverty_sql("people_vaccinated", False)
POVERTY_FULLY_VACCINATED_SQL = _poverty_sql("people_fully_vaccinated", False)


def _gdp_sql(measure: str, ascending: bool) -> str:
    cond = f" WHERE {measure} IS NOT NULL" if measure in VACCINATION_MEASURES else ""
    rate = q.pct(measure, "population")
    order = f"{rate} ASC NULLS FIRST" if ascending else f"{rate} DESC NULLS LAST"
    return f"""
SELECT location, {q.rnd(rate, 2)} AS {measure}_per_population,
       {q.num(q.rnd('CAST(gdp_per_capita AS DOUBLE) / 1e3', 0))} AS gdp_per_capita
FROM ({_GDP_BASE}){cond} ORDER BY {order}, location
"""


GDP_CASES_SQL = _gdp_sql("total_cases", False)
GDP_DEATHS_SQL = _gdp_sql("total_deaths", False)
GDP_FIRST_DOSE_SQL = _gdp_sql("people_vaccinated", True)
GDP_FULLY_VACCINATED_SQL = _gdp_sql("people_fully_vaccinated", True)

SOCIAL_DETAIL_SQL = f"SELECT {', '.join(SOCIAL_COLUMNS)} FROM ({_SOCIAL_BASE})"

LIFE_EXPECTANCY_DETAIL_SQL = (
    f"SELECT {', '.join(SOCIAL_COLUMNS)}, {q.life_band('life_expectancy')} AS life_expectancy_category "
    f"FROM ({_SOCIAL_BASE})"
)


def _life_sql(measure: str) -> str:
    return f"""
SELECT {q.life_band('life_expectancy')} AS life_expectancy_category,
       {q.rnd('avg(' + q.ratio(measure, 'population') + ') * 1e2', 2)} AS avg_variable_per_population
FROM ({_SOCIAL_BASE}) GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1
"""


LIFE_EXPECTANCY_CASES_SQL = _life_sql("total_cases")
LIFE_EXPECTANCY_DEATHS_SQL = _life_sql("total_deaths")
LIFE_EXPECTANCY_FIRST_DOSE_SQL = _life_sql("people_vaccinated")
LIFE_EXPECTANCY_FULLY_VACCINATED_SQL = _life_sql("people_fully_vaccinated")


def _handwashing_sql(measure: str) -> str:
    cond = f" AND {measure} IS NOT NULL" if measure in VACCINATION_MEASURES else ""
    rate = q.pct(measure, "population")
    return f"""
SELECT location, {q.num('handwashing_facilities')} AS handwashing_facilities, {q.rnd(rate, 2)} AS variable
FROM ({_SOCIAL_BASE}) WHERE handwashing_facilities IS NOT NULL{cond}
ORDER BY variable DESC NULLS LAST, {rate} DESC NULLS LAST, location
"""


HANDWASHING_CASES_SQL = _handwashing_sql("total_cases")
HANDWASHING_DEATHS_SQL = _handwashing_sql("total_deaths")
HANDWASHING_FIRST_DOSE_SQL = _handwashing_sql("people_vaccinated")
HANDWASHING_FULLY_VACCINATED_SQL = _handwashing_sql("people_fully_vaccinated")

MEDIAN_AGE_CASES_BY_LOCATION_SQL = f"""
SELECT location, median_age, {q.rnd(q.pct('total_cases', 'population'), 2)} AS variable
FROM ({_AGE_BASE}) WHERE median_age IS NOT NULL
ORDER BY {q.pct('total_cases', 'population')} DESC NULLS LAST, location
"""

MEDIAN_AGE_CASES_SQL = f"""
SELECT median_age, {q.rnd('avg(' + q.pct('total_cases', 'population') + ')', 2)} AS variable
FROM ({_AGE_BASE}) WHERE median_age IS NOT NULL GROUP BY median_age ORDER BY median_age DESC
"""

MEDIAN_AGE_RANKING_SQL = f"""
SELECT continent, location, median_age FROM ({_AGE_BASE})
WHERE median_age IS NOT NULL ORDER BY median_age, location
"""

CONTINENT_MEDIAN_AGE_SQL = f"""
SELECT continent, {q.rnd('avg(median_age)', 2)} AS avg_median_age
FROM ({_AGE_BASE}) WHERE median_age IS NOT NULL GROUP BY continent ORDER BY avg_median_age, continent
"""

CONTINENT_AGE_VS_CASES_SQL = f"""
SELECT * FROM (
  SELECT continent, {q.rnd('avg(median_age)', 2)} AS avg_median_age,
         {q.rnd('avg(' + q.ratio('total_cases', 'population') + ') * 1e2', 2)} AS avg_cases
  FROM ({_AGE_BASE}) GROUP BY continent)
WHERE avg_median_age IS NOT NULL ORDER BY avg_median_age, continent
"""

LATEST_FACTOR_SNAPSHOT_SQL = f"""
SELECT location, continent, date, population, socio_population, {', '.join(FACTORS)},
       total_cases, total_deaths, people_vaccinated, people_fully_vaccinated
FROM ({_POVERTY_BASE})
"""


def _correlation_sql() -> str:
    parts = []
    for f in FACTORS:
        for o, m in MEASURES.items():
            y = q.ratio(m, "population")
            x = f"CASE WHEN {y} IS NOT NULL THEN CAST({f} AS DOUBLE) END"
            yy = f"CASE WHEN {f} IS NOT NULL THEN {y} END"
            parts.append(
                f"SELECT '{f}' AS factor, '{o}' AS outcome, count({x}) AS pairs, "
                f"CASE WHEN count({x}) >= 2 AND var_pop({x}) > 0 AND var_pop({yy}) > 0 "
                f"THEN corr({yy}, {x}) END AS correlation FROM ({_SOCIAL_BASE})"
            )
    return "\nUNION ALL\n".join(parts)


FACTOR_CORRELATIONS_SQL = _correlation_sql()
