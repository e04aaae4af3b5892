"""Every analysis with a stored DuckDB statement returns the same rows as that statement."""

import os

import pytest

from surveyframe.plans import brackets, catalog, home_shares, incomes, living, maps, persons
from surveyframe.plans.oracles import oracle_queries
from tests.conftest import DATA_DIR

ANALYSES = {
    "person_batch_ingest": persons.person_batch_ingest,
    "person_quarantine": persons.person_quarantine,
    "batch_reconciliation": persons.batch_reconciliation,
    "orphan_person_rows": persons.orphan_person_rows,
    "household_rollup": persons.household_rollup,
    "household_structure_check": persons.household_structure_check,
    "weighted_population": persons.weighted_population,
    "approx_households": persons.approx_households,
    "young_adult_cohort": living.young_adult_cohort,
    "arrangement_totals": living.arrangement_totals,
    "home_vs_married": living.home_vs_married,
    "all_arrangement_shares": living.all_arrangement_shares,
    "home_rate_at_25": living.home_rate_at_25,
    "home_rate_at_25_wide": living.home_rate_at_25_wide,
    "home_rate_at_25_by_sex": living.home_rate_at_25_by_sex,
    "cohort_sample_sizes": living.cohort_sample_sizes,
    "home_vs_married_by_sex": living.home_vs_married_by_sex,
    "home_vs_married_by_age": living.home_vs_married_by_age,
    "home_by_age_all_years": living.home_by_age_all_years,
    "home_vs_married_recent": living.home_vs_married_recent,
    "older_by_education": living.older_by_education,
    "younger_by_employment": living.younger_by_employment,
    "home_vs_married_by_job": living.home_vs_married_by_job,
    "arrangement_by_state": living.arrangement_by_state,
    "home_vs_married_any_age_partner": living.home_vs_married_any_age_partner,
    "home_vs_married_fanout": living.home_vs_married_fanout,
    "pooled_partner_shares": living.pooled_partner_shares,
    "strict_married_shares": living.strict_married_shares,
    "home_share_change": living.home_share_change,
    "home_share_change_by_state": living.home_share_change_by_state,
    "income_by_arrangement": living.income_by_arrangement,
    "home_share_significance": home_shares.home_share_significance,
    "home_share_decomposition": home_shares.home_share_decomposition,
    "home_share_and_rent": home_shares.home_share_and_rent,
    "parents_of_adults_at_home": home_shares.parents_of_adults_at_home,
    "area_ranking": incomes.area_ranking,
    "resend_change_log": persons.resend_change_log,
    "missing_answer_imputation": persons.missing_answer_imputation,
    "variable_vintage_crosswalk": catalog.variable_vintage_crosswalk,
    "household_partner_flags": living.household_partner_flags,
    "arrangement_totals_ordered": living.arrangement_totals_ordered,
    "estimates_ingest": incomes.estimates_ingest,
    "estimate_quarantine": incomes.estimate_quarantine,
    "income_change_table": incomes.income_change_table,
    "income_change_counts": incomes.income_change_counts,
    "income_change_counts_by_state": incomes.income_change_counts_by_state,
    "real_income_change_counts": incomes.real_income_change_counts,
    "real_income_change_table": incomes.real_income_change_table,
    "price_rebase": incomes.price_rebase,
    "bracket_share": brackets.bracket_share,
    "top_bracket_by_state": brackets.top_bracket_by_state,
    "state_median_income": brackets.state_median_income,
    "area_key_build": brackets.area_key_build,
    "summary_table_flatten": brackets.summary_table_flatten,
    "variable_search": catalog.variable_search,
    "variable_catalog_ingest": catalog.variable_catalog_ingest,
    "tract_income_change_counts": incomes.tract_income_change_counts,
    "inflation_adjusted_estimates": incomes.inflation_adjusted_estimates,
    "income_change_by_area": maps.income_change_by_area,
    "income_change_by_area_literal": maps.income_change_by_area_literal,
    "geography_coverage": maps.geography_coverage,
    "boundary_ingest": maps.boundary_ingest,
    "bracket_distribution": brackets.bracket_distribution,
}


def test_every_statement_has_an_analysis():
    assert set(oracle_queries()) <= set(ANALYSES)


def _folders():
    """sf0.01, and the small tables with nulls, repeated rows and repeated keys when present."""
    found = ["sf0.01"]
    if os.path.isdir(os.path.join(DATA_DIR, "odd")):
        found.append("odd")
    return found
