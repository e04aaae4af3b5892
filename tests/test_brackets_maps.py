"""Income distribution, map layers and outline checks on hand-built rows."""

import pytest

from surveyframe.plans import brackets, maps
from tests.tables import write_tables

LABELS = ["all_households"] + [f"b{i}" for i in range(2, 17)] + ["200000_plus"]


def _bracket(geoid, state, county, estimates, tract=None, endyear=2015, span=5):
    return {"geoid": geoid, "geography": {"name": f"{geoid} County", "state": state, "county": county, "tract": tract},
            "endyear": endyear, "span": span, "table_number": "B19001", "estimates": estimates,
            "moes": [1.0] * len(estimates) if estimates else None, "labels": LABELS}


def _shape(geoid, ring="0 0,1 0,0 1,0 0"):
    return {"geoid": geoid, "statefp": geoid[:2], "countyfp": geoid[2:], "name": f"N{geoid}",
            "geometry": f"POLYGON(({ring}))", "aland": 1, "awater": 0}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    full = [200.0] + [10.0] * 15 + [25.0]
    rows = [_bracket("06001", 6, 1, full), _bracket("06001", 6, 1, full),
            _bracket("06003", 6, 3, [0.0] + [0.0] * 16), _bracket("06005", 6, 5, full[:16]),
            _bracket("06007", 6, 7, None), _bracket("06001000100", 6, 1, full, tract="000100"),
            _bracket("01001", 1, 1, [100.0] + [5.0] * 15 + [None])]
    shapes = [_shape("06001"), _shape("06003", "0 0,1 0,0 1"), _shape("06009"), _shape("01001")]
    return write_tables(spark, str(tmp_path_factory.mktemp("brackets")), income_brackets=rows, area_shapes=shapes)


def test_bracket_share(spark, root):
    got = {r.geoid: r for r in brackets.bracket_share(spark, root).collect()}
    assert len(got) == 6
    assert got["06001"].share == pytest.approx(12.5)
    assert got["06003"].share is None and got["06005"].rich is None and got["06007"].total is None


def test_distribution_only_full_rows(spark, root):
    rows = brackets.bracket_distribution(spark, root).collect()
    assert {r.geoid for r in rows} == {"06001", "06003", "06001000100", "01001"}
    assert len([r for r in rows if r.geoid == "06001"]) == 16
    top = [r for r in rows if r.geoid == "06001" and r.label == "200000_plus"][0]
    assert top.share == pytest.approx(0.125)


def test_state_rollup_is_household_weighted(spark, root):
    got = {r.state: r for r in brackets.top_bracket_by_state(spark, root).collect()}
    assert got[6].total == 200.0 and got[6].rich == 25.0
    # A county without its top bracket makes both sums of its state unknown.
    assert (got[1].total, got[1].rich, got[1].share) == (None, None, None)


def test_state_median_is_interpolated_in_pooled_brackets(spark, tmp_path):
    def county(state, number, **households):
        counts = [float(households.get(f"p{p}", 0)) for p in range(2, 18)]
        return _bracket(f"{state:02d}{number:03d}", state, number, [sum(counts), *counts])

    rows = [county(1, 1, p2=10, p11=20), county(1, 3, p11=10, p12=20), county(1, 3, p11=10, p12=20),  # the last row is a copy
            _bracket("01005", 1, 5, None), _bracket("01007", 1, 7, [9.0] * 16), _bracket("01009", 1, 9, [1.0] * 16 + [None]),
            _bracket("01001000100", 1, 1, [1.0] * 17, tract="000100"),
            county(2, 1, p16=1, p17=5), county(4, 1), _bracket("05001", 5, 1, None)]
    root = write_tables(spark, str(tmp_path), income_brackets=rows)
    got = {r.state: (r.households, r.median, r.left_out) for r in brackets.state_median_income(spark, root).collect()}
    # State 1: 10 households below 50,000, then 30 up to 60,000: the 30th of 60 lies two thirds into that bracket.
    assert got == {1: (60.0, pytest.approx(50000 + 10000 * 20 / 30), 3), 2: (6.0, 200000.0, 0), 4: (0.0, None, 0), 5: (0.0, None, 1)}


def test_flatten_positions(spark, root):
    rows = brackets.summary_table_flatten(spark, root).collect()
    short = sorted((r.position, r.label) for r in rows if r.geoid == "06005")
    assert short[0] == (1, "all_households") and short[-1] == (16, "b16")
    assert not [r for r in rows if r.geoid == "06007"]


def test_top_bracket_layer(spark, root):
    got = {r.geoid: r for r in maps.top_bracket_layer(spark, root).collect()}
    assert set(got) == {"06001", "06003", "06009"}
    assert got["06001"].popup == "FIPS: 06001 County<br>Wealthy share: 12.5%"
    assert got["06009"].popup == "FIPS: NA<br>Wealthy share: NA%" and got["06009"].fill == "#808080"
    assert got["06001"].position == 0.5 and got["06001"].lo == got["06001"].hi == 12.5


def test_both_layers_are_named(spark, sf0001):
    assert {r.layer for r in maps.palette_fill_exact(spark, sf0001).select("layer").distinct().collect()} == {"change", "bracket"}


def test_outline_checks(spark, root):
    got = {r.geoid: r for r in maps.boundary_ingest(spark, root).collect()}
    assert (got["06001"].vertices, got["06001"].closed, got["06001"].key_ok) == (4, True, True)
    assert (got["06003"].vertices, got["06003"].closed) == (3, False)


def test_state_given_by_abbreviation(spark, root):
    by_code = sorted(r.geoid for r in maps.top_bracket_layer(spark, root, state=6).collect())
    by_name = sorted(r.geoid for r in maps.top_bracket_layer(spark, root, state="CA").collect())
    assert by_code == by_name
