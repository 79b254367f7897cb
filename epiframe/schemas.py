"""Table specifications for the six outbreak feeds.

Each spec names the table, gives its typed Spark schema, lists which columns
are counts (blank counts become 0 when a table is staged) and maps the raw CSV
header of the public outbreak files onto the snake_case column names used
everywhere else in the library.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_S = StringType()
_L = LongType()
_D = DoubleType()
_DT = DateType()


@dataclass(frozen=True)
class TableSpec:
    """A staged table: its name, typed columns, raw CSV header names and the columns a file may lack."""

    name: str
    columns: tuple[tuple[str, DataType], ...]
    raw_headers: dict[str, str] = field(default_factory=dict)
    optional: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        return StructType([StructField(n, t, True) for n, t in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [n for n, _ in self.columns]

    @property
    def numeric_columns(self) -> list[str]:
        return [n for n, t in self.columns if isinstance(t, (LongType, DoubleType))]


# Raw header -> column name, for the CSV files of the public outbreak data set.
# Headers are quoted exactly as they appear in those files.
COUNTY_DAILY = TableSpec(
    "county_daily",
    (
        ("uid", _L), ("iso2", _S), ("iso3", _S), ("code3", _S), ("fips", _S),
        ("admin2", _S), ("province_state", _S), ("country", _S), ("lat", _D),
        ("lon", _D), ("combined_key", _S), ("date", _DT), ("confirmed", _L),
        ("deaths", _L),
    ),
    {
        "UID": "uid", "iso2": "iso2", "iso3": "iso3", "code3": "code3", "FIPS": "fips",
        "Admin2": "admin2", "Province_State": "province_state",
        "Country_Region": "country", "Lat": "lat", "Long_": "lon",
        "Combined_Key": "combined_key", "Date": "date", "Confirmed": "confirmed",
        "Deaths": "deaths",
    },
)

COUNTRY_DAILY = TableSpec(
    "country_daily",
    (
        ("date", _DT), ("country", _S), ("confirmed", _L), ("deaths", _L),
        ("recovered", _L), ("active", _L), ("new_cases", _L), ("new_deaths", _L),
        ("new_recovered", _L), ("who_region", _S),
    ),
    {
        "Date": "date", "Country/Region": "country", "Confirmed": "confirmed",
        "Deaths": "deaths", "Recovered": "recovered", "Active": "active",
        "New cases": "new_cases", "New deaths": "new_deaths",
        "New recovered": "new_recovered", "WHO Region": "who_region",
    },
)

PROVINCE_DAILY = TableSpec(
    "province_daily",
    (
        ("province_state", _S), ("country", _S), ("lat", _D), ("lon", _D),
        ("date", _DT), ("confirmed", _L), ("deaths", _L), ("recovered", _L),
        ("active", _L), ("who_region", _S),
    ),
    {
        "Province/State": "province_state", "Country/Region": "country",
        "Lat": "lat", "Long": "lon", "Date": "date", "Confirmed": "confirmed",
        "Deaths": "deaths", "Recovered": "recovered", "Active": "active",
        "WHO Region": "who_region",
    },
)

GLOBAL_DAILY = TableSpec(
    "global_daily",
    (
        ("date", _DT), ("confirmed", _L), ("deaths", _L), ("recovered", _L),
        ("active", _L), ("new_cases", _L), ("new_deaths", _L),
        ("new_recovered", _L), ("country_count", _L),
    ),
    {
        "Date": "date", "Confirmed": "confirmed", "Deaths": "deaths",
        "Recovered": "recovered", "Active": "active", "New cases": "new_cases",
        "New deaths": "new_deaths", "New recovered": "new_recovered",
        "No. of countries": "country_count",
    },
)

COUNTRY_LATEST = TableSpec(
    "country_latest",
    (
        ("country", _S), ("confirmed", _L), ("deaths", _L), ("recovered", _L),
        ("active", _L), ("new_cases", _L), ("new_deaths", _L),
        ("new_recovered", _L), ("confirmed_last_week", _L), ("week_change", _L),
        ("week_pct_increase", _D), ("who_region", _S),
    ),
    {
        "Country/Region": "country", "Confirmed": "confirmed", "Deaths": "deaths",
        "Recovered": "recovered", "Active": "active", "New cases": "new_cases",
        "New deaths": "new_deaths", "New recovered": "new_recovered",
        "Confirmed last week": "confirmed_last_week",
        "1 week change": "week_change", "1 week % increase": "week_pct_increase",
        "WHO Region": "who_region",
    },
)

# The delivered snapshot file also holds two ratios, which the typed table leaves out.
_RATIOS = {"Deaths / 100 Cases": "deaths_per_100_cases", "Recovered / 100 Cases": "recovered_per_100_cases"}
COUNTRY_LATEST_FILE = TableSpec(
    "country_latest",
    COUNTRY_LATEST.columns[:8] + tuple((name, _D) for name in _RATIOS.values()) + COUNTRY_LATEST.columns[8:],
    COUNTRY_LATEST.raw_headers | _RATIOS,
    optional=tuple(_RATIOS.values()),
)

COUNTRY_PROFILE = TableSpec(
    "country_profile",
    (
        ("country", _S), ("continent", _S), ("population", _L),
        ("total_cases", _L), ("new_cases", _L), ("total_deaths", _L),
        ("new_deaths", _L), ("total_recovered", _L), ("new_recovered", _L),
        ("active_cases", _L), ("serious_critical", _L), ("total_tests", _L),
        ("who_region", _S),
    ),
    {
        "Country/Region": "country", "Continent": "continent",
        "Population": "population", "TotalCases": "total_cases",
        "NewCases": "new_cases", "TotalDeaths": "total_deaths",
        "NewDeaths": "new_deaths", "TotalRecovered": "total_recovered",
        "NewRecovered": "new_recovered", "ActiveCases": "active_cases",
        "Serious,Critical": "serious_critical", "TotalTests": "total_tests",
        "WHO Region": "who_region",
    },
)

TABLES: dict[str, TableSpec] = {
    t.name: t
    for t in (COUNTY_DAILY, COUNTRY_DAILY, PROVINCE_DAILY, GLOBAL_DAILY, COUNTRY_LATEST, COUNTRY_PROFILE)
}


def spec(name: str) -> TableSpec:
    try:
        return TABLES[name]
    except KeyError:
        raise ValueError(f"unknown table {name!r}; known: {sorted(TABLES)}") from None
