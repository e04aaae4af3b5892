"""Area keys built from census state and county codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def county_key(state: Column, county: Column) -> Column:
    """Five-digit county key: state padded to 2 digits, county to 3.

    Null when either code is null, negative or too long to fit, rather than
    silently truncated.
    """
    ok = (state >= 0) & (state <= 99) & (county >= 0) & (county <= 999)
    return F.when(ok, F.concat(F.lpad(state.cast("string"), 2, "0"),
                               F.lpad(county.cast("string"), 3, "0")))


def key_after_marker(geo_id: Column, marker: str = "US") -> Column:
    """The area key after the summary-level marker of a published geography id."""
    return F.substring_index(geo_id, marker, -1)


def level_of_key(geoid: Column) -> Column:
    """``county`` for a 5-character key, ``tract`` for an 11-character key, else null."""
    return (F.when(F.length(geoid) == 5, F.lit("county"))
            .when(F.length(geoid) == 11, F.lit("tract")))


# Postal abbreviations of the states, the District of Columbia and Puerto
# Rico with their two-digit FIPS codes.
STATE_FIPS = {
    "AL": 1, "AK": 2, "AZ": 4, "AR": 5, "CA": 6, "CO": 8, "CT": 9, "DE": 10, "DC": 11,
    "FL": 12, "GA": 13, "HI": 15, "ID": 16, "IL": 17, "IN": 18, "IA": 19, "KS": 20,
    "KY": 21, "LA": 22, "ME": 23, "MD": 24, "MA": 25, "MI": 26, "MN": 27, "MS": 28,
    "MO": 29, "MT": 30, "NE": 31, "NV": 32, "NH": 33, "NJ": 34, "NM": 35, "NY": 36,
    "NC": 37, "ND": 38, "OH": 39, "OK": 40, "OR": 41, "PA": 42, "RI": 44, "SC": 45,
    "SD": 46, "TN": 47, "TX": 48, "UT": 49, "VT": 50, "VA": 51, "WA": 53, "WV": 54,
    "WI": 55, "WY": 56, "PR": 72,
}


def state_code(state: int | str) -> int:
    """FIPS code of a state given as a number, a numeric string or a postal abbreviation."""
    if isinstance(state, int):
        return state
    text = str(state).strip()
    if text.isdigit():
        return int(text)
    try:
        return STATE_FIPS[text.upper()]
    except KeyError:
        raise ValueError(f"unknown state {state!r}") from None


def in_area(geoid: Column, state: int | str = "*", county: int | str = "*") -> Column:
    """Predicate on a county or tract key: the given state (code or abbreviation) and county, ``*`` for all."""
    test = F.lit(True)
    if state != "*":
        test = test & (F.substring(geoid, 1, 2) == F.lit(f"{state_code(state):02d}"))
    if county != "*":
        test = test & (F.substring(geoid, 3, 3) == F.lit(f"{int(county):03d}"))
    return test
