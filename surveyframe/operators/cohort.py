"""The young-adult cohort: selection, household partner flag and living arrangement."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyframe.functions.rules import is_in
from surveyframe.functions.survey import HEAD, MARRIED_CODES, UNMARRIED_PARTNER, living_arrangement
from surveyframe.operators.households import flag_partner_households
from surveyframe.operators.weighted import strict_sum
from surveyframe.sources.extracts import current_person_rows
from surveyframe.sources.tables import read_table

MIN_AGE = 18
MAX_AGE = 35  # exclusive
FIRST_YEAR = 1960

COHORT_COLUMNS = ["serial", "year", "pernum", "perwt", "age", "sex", "relate", "related",
                  "marst", "educ", "empstat", "wkswork2", "uhrswork", "statefip"]


def cohort_filter(min_age: int = MIN_AGE, max_age: int = MAX_AGE, first_year: int = FIRST_YEAR) -> Column:
    """``min_age <= age < max_age`` and ``year >= first_year``."""
    return (F.col("age") >= min_age) & (F.col("age") < max_age) & (F.col("year") >= first_year)


def classify(people: DataFrame, married_codes: Sequence[int] = MARRIED_CODES,
             split_partners: bool = False, name: str = "arrangement") -> DataFrame:
    """Add the living arrangement of each person (needs ``partner``)."""
    return people.withColumn(name, living_arrangement(
        F.col("relate"), F.col("related"), F.col("marst"), F.col("partner"),
        married_codes=married_codes, split_partners=split_partners))


def _person_rows(persons: DataFrame, batches: DataFrame | None, columns: Sequence[str], where: Column) -> DataFrame:
    """Distinct current rows of delivered ``persons``; without ``batches`` they are stored as such already."""
    if batches is None:
        return persons.where(where).select(*columns)
    return current_person_rows(persons, batches, columns, where)


def build_cohort(persons: DataFrame, batches: DataFrame | None, columns: Sequence[str] = COHORT_COLUMNS,
                 partner_scope: str = "cohort", married_codes: Sequence[int] = MARRIED_CODES,
                 split_partners: bool = False, year_filter: Column | None = None,
                 min_age: int = MIN_AGE, max_age: int = MAX_AGE,
                 first_year: int = FIRST_YEAR) -> DataFrame:
    """Distinct current cohort rows with ``partner``, ``partners`` and ``arrangement``.

    ``partner_scope`` says where household partners are looked for:
    ``cohort`` (only partners inside the age range, the standard series) or
    ``household`` (any current member of the household, whatever the age).
    ``year_filter`` narrows the years before anything is shuffled; as a
    household lies within one year, it narrows partner lookups equally.
    ``batches=None`` says that ``persons`` are distinct current rows.
    """
    keep = list(dict.fromkeys([*columns, "serial", "year", "relate", "related", "marst"]))
    selection = _selection(year_filter, min_age, max_age, first_year)
    cohort = _person_rows(persons, batches, keep, selection)
    members = _partner_members(persons, batches, partner_scope, selection, year_filter)
    flagged = flag_partner_households(cohort, members)
    return classify(flagged, married_codes, split_partners).select(
        *columns, "partner", "partners", "arrangement")


def _selection(year_filter: Column | None, min_age: int, max_age: int, first_year: int) -> Column:
    selection = cohort_filter(min_age, max_age, first_year)
    return selection if year_filter is None else selection & year_filter


def _partner_members(persons: DataFrame, batches: DataFrame | None, partner_scope: str, selection: Column,
                     year_filter: Column | None) -> DataFrame:
    """Current unmarried-partner rows where household partners are looked for.

    They are read with only the columns the flag needs; the copy key is
    kept, so their distinct count equals that of whole rows.
    """
    if partner_scope == "cohort":
        partner_rows = selection & (F.col("related") == UNMARRIED_PARTNER)
    elif partner_scope == "household":
        partner_rows = F.col("related") == UNMARRIED_PARTNER
        if year_filter is not None:
            partner_rows = partner_rows & year_filter
    else:
        raise ValueError(f"unknown partner scope {partner_scope!r}")
    return _person_rows(persons, batches, ["serial", "year", "related"], partner_rows)


def waits_for_partner(married_codes: Sequence[int] = MARRIED_CODES) -> Column:
    """True for a head whose arrangement depends on the household partner flag.

    That is a head who is not married by ``married_codes`` and not an
    unmarried partner. Every other row is classified from its own columns
    (a row with an unknown ``relate`` or ``related`` stays unknown either way).
    """
    relate, related = F.col("relate"), F.col("related")
    return F.coalesce((relate == HEAD) & ~is_in(F.col("marst"), married_codes)
                      & (related != UNMARRIED_PARTNER), F.lit(False))


def summarise_cohort(persons: DataFrame, batches: DataFrame | None, columns: Sequence[str],
                     facets: Mapping[str, Column], measures: Mapping[str, Column], where: Column | None = None,
                     partner_scope: str = "cohort", married_codes: Sequence[int] = MARRIED_CODES,
                     split_partners: bool = False, year_filter: Column | None = None,
                     min_age: int = MIN_AGE, max_age: int = MAX_AGE,
                     first_year: int = FIRST_YEAR) -> DataFrame:
    """Cohort rows summed by year, ``facets`` and ``arrangement``, without shuffling persons by household.

    ``columns`` are the person columns that ``facets`` (grouping
    expressions) and ``measures`` (sums or counts) read. ``where`` narrows the
    rows that are summed; household partners are still looked for in the whole
    cohort. Other options are those of :func:`build_cohort`. Returns ``year``, the facets, the measures
    and ``arrangement``, with several rows per group: callers add them up.

    Rows classified from their own columns collapse to a few groups per
    value of the facets, and heads waiting for the partner flag
    (:func:`waits_for_partner`) collapse to one group per household and
    value. Only then are partner households joined, by household key, which
    the other groups leave null so they match nothing. The join has about
    one row per household on each side, and a very large household is
    combined map-side before any shuffle.
    """
    keep = list(dict.fromkeys([*columns, "serial", "year", "relate", "related", "marst"]))
    selection = _selection(year_filter, min_age, max_age, first_year)
    cohort = _person_rows(persons, batches, keep, selection if where is None else selection & where)
    waiting = waits_for_partner(married_codes)
    settled = living_arrangement(F.col("relate"), F.col("related"), F.col("marst"), F.lit(0),
                                 married_codes=married_codes, split_partners=split_partners)
    groups = cohort.groupBy(
        waiting.alias("_waiting"), F.when(waiting, F.col("serial")).alias("serial"), "year",
        *[facet.alias(name) for name, facet in facets.items()], F.when(~waiting, settled).alias("_settled"),
    ).agg(*[measure.alias(name) for name, measure in measures.items()])
    members = _partner_members(persons, batches, partner_scope, selection, year_filter)
    flagged = flag_partner_households(groups, members, salts=1)
    partnered = F.lit("Partner" if split_partners else "Married")
    alone = F.lit("Head" if split_partners else "Alone")
    arrangement = (F.when(~F.col("_waiting"), F.col("_settled"))
                   .when(F.col("partner") == 1, partnered).otherwise(alone))
    return flagged.select("year", *facets, *measures, arrangement.alias("arrangement"))


def build_weighted_cohort(persons: DataFrame, batches: DataFrame | None, columns: Sequence[str] = ("year", "perwt"),
                          labels: Mapping[str, Column] | None = None, reads: Sequence[str] = (), **options) -> DataFrame:
    """Cohort weights by ``arrangement``, for analyses that only sum weights.

    Returns ``columns`` (which must include ``perwt``), ``labels`` and
    ``arrangement``, summed strictly (a missing weight makes the sum missing)
    by :func:`summarise_cohort`, which takes the ``options``. ``labels`` are
    values made from the person columns ``reads``, such as
    ``{"sex": sex_label(F.col("sex"))}``; they are made before rows are summed,
    so there are few groups. Weighted sums over the result equal those over
    :func:`build_cohort`; row counts do not.
    """
    columns, labels = list(columns), dict(labels or {})
    if "perwt" not in columns or "serial" in columns:
        raise ValueError("the weighted cohort needs perwt and cannot keep serial; use build_cohort for persons")
    facets = {**{c: F.col(c) for c in columns if c not in ("perwt", "year")}, **labels}
    summed = summarise_cohort(persons, batches, [*columns, *reads], facets, {"perwt": strict_sum(F.col("perwt"))}, **options)
    return summed.select(*columns, *labels, "arrangement")


def load_home_status(spark: SparkSession, root: str, columns: Sequence[str], where: Column | None = None) -> DataFrame:
    """``columns`` of the cohort's persons whose arrangement is known, and whether they live with parents (``home``).

    Neither depends on the household's partners, so none are looked up and no person is shuffled by household.
    """
    selection = cohort_filter() if where is None else cohort_filter() & where
    people = _person_rows(read_table(spark, root, "person_records"), read_table(spark, root, "extract_batches"),
                          list(dict.fromkeys([*columns, "relate", "related", "marst"])), selection)
    arrangement = living_arrangement(F.col("relate"), F.col("related"), F.col("marst"), F.lit(0))
    return people.where(arrangement.isNotNull()).select(*columns, (arrangement == "Home").alias("home"))


def load_cohort(spark: SparkSession, root: str, **options) -> DataFrame:
    """The cohort of the person tables stored under ``root``."""
    return build_cohort(read_table(spark, root, "person_records"),
                        read_table(spark, root, "extract_batches"), **options)


def load_weighted_cohort(spark: SparkSession, root: str, **options) -> DataFrame:
    """The weighted cohort (see :func:`build_weighted_cohort`) of the tables under ``root``."""
    return build_weighted_cohort(read_table(spark, root, "person_records"),
                                 read_table(spark, root, "extract_batches"), **options)


def write_cohort(cohort: DataFrame, path: str) -> None:
    """Store the cohort as Parquet partitioned by year; rebalancing gives each year a few files of even size."""
    cohort.hint("rebalance", "year").write.mode("overwrite").partitionBy("year").parquet(path)
