"""Survey code lists and the person-level classifications built on them.

Codes follow the public census person code lists: ``relate`` 1 household
head, 2 spouse, 3 child; ``related`` 1114 unmarried partner; ``marst`` 1
married with spouse present, 2 married with spouse absent; ``empstat`` 1
employed, 2 unemployed, 3 not in labor force; ``wkswork2`` 6 means 50-52
weeks; ``sex`` 1 man, 2 woman.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column

from surveyframe.functions.binning import code_labels, cut
from surveyframe.functions.rules import is_in, rule_cascade

HEAD = 1
SPOUSE = 2
CHILD = 3
UNMARRIED_PARTNER = 1114
MARRIED_CODES = (1, 2)

# Living arrangements, in display order.
ARRANGEMENTS = ("Home", "Married", "Alone", "Other")
# Census years of the long-run comparison series.
SELECTED_YEARS = (1960, 1970, 1980, 1990, 2000, 2010, 2014)

# Age groups: (0, 24] Younger, (24, 100] Older.
AGE_BREAKS = (0, 24, 100)
AGE_LABELS = ("Younger", "Older")
# Education: (0, 6] HS or less, (6, 9] Some college, (9, 11] BA+.
EDUC_BREAKS = (0, 6, 9, 11)
EDUC_LABELS = ("HS or less", "Some college", "BA+")
SEX_LABELS = {1: "Men", 2: "Women"}
EMPLOYMENT_LABELS = {1: "Employed", 2: "Unemployed", 3: "Not in labor force"}

FULL_YEAR_WEEKS = 6
FULL_TIME_HOURS = 35


def living_arrangement(relate: Column, related: Column, marst: Column, partner: Column,
                       married_codes: Sequence[int] = MARRIED_CODES,
                       split_partners: bool = False) -> Column:
    """Classify a person's living arrangement; the first rule that holds wins.

    Child of the head: Home. Head whose marital status is one of
    ``married_codes``: Married (a missing status counts as not married).
    Spouse: Married. Unmarried partner: Married. Head of a household with a
    partner: Married. Any other head: Alone. Everyone else: Other. An unknown
    ``relate`` or ``related`` reached before a match gives null.

    With ``split_partners`` the two partner rules give ``Partner`` and the
    lone-head rule gives ``Head``, so partnerships can be pooled later.
    """
    partnered = "Partner" if split_partners else "Married"
    alone = "Head" if split_partners else "Alone"
    return rule_cascade([
        (relate == CHILD, "Home"),
        ((relate == HEAD) & is_in(marst, married_codes), "Married"),
        (relate == SPOUSE, "Married"),
        (related == UNMARRIED_PARTNER, partnered),
        ((relate == HEAD) & (partner == 1), partnered),
        (relate == HEAD, alone),
    ], "Other")


def job_status(empstat: Column, wkswork2: Column, uhrswork: Column) -> Column:
    """Unemployed, NILF, FT (employed all year at 35+ hours) or PT; unknown tests give null."""
    return rule_cascade([
        (empstat == 2, "Unemployed"),
        (empstat == 3, "NILF"),
        ((empstat == 1) & (wkswork2 == FULL_YEAR_WEEKS) & (uhrswork >= FULL_TIME_HOURS), "FT"),
    ], "PT")


def age_group(age: Column) -> Column:
    """Younger for ages up to 24, Older for 25 to 100, else null."""
    return cut(age, AGE_BREAKS, AGE_LABELS)


def college(educ: Column) -> Column:
    """Education level from the general education code; other codes give null."""
    return cut(educ, EDUC_BREAKS, EDUC_LABELS)


def sex_label(sex: Column) -> Column:
    """Men for code 1, Women for code 2, else null."""
    return code_labels(sex, SEX_LABELS)


def employment_label(empstat: Column) -> Column:
    """Employed, Unemployed or Not in labor force; other codes give null."""
    return code_labels(empstat, EMPLOYMENT_LABELS)


def selected_year(year: Column, years: Sequence[int] = SELECTED_YEARS) -> Column:
    """Row filter keeping the census years of the long-run series.

    A plain ``IN`` list: a filter drops rows whose test is null just as it
    drops false ones, and this form reaches the Parquet scan (row-group
    skipping, and partition pruning on tables partitioned by year).
    """
    return year.isin(list(years))
