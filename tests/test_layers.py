"""Map layers against a brute-force restatement in plain Python.

The layers have no SQL statement of their result (their colours come from
CIELAB interpolation), so each row is recomputed here from the layer's own
statistic with straightforward scalar code: the value's place on the
column's range, then the colour at that place on the palette.
"""

import math
import os

import pytest

from surveyframe.functions.colors import NA_COLOUR, PALETTES, with_palette_colour
from surveyframe.plans import brackets, maps
from tests.conftest import DATA_DIR

WHITE = (95.047, 100.0, 108.883)
SRGB_TO_XYZ = [[0.4124564, 0.3575761, 0.1804375],
               [0.2126729, 0.7151522, 0.0721750],
               [0.0193339, 0.1191920, 0.9503041]]
XYZ_TO_SRGB = [[3.2404542, -1.5371385, -0.4985314],
               [-0.9692660, 1.8760108, 0.0415560],
               [0.0556434, -0.2040259, 1.0572252]]


def _lab(code):
    rgb = [int(code[i:i + 2], 16) / 255 for i in (1, 3, 5)]
    lin = [100 * (c / 12.92 if c <= 0.04045 else ((c + 0.055) / 1.055) ** 2.4) for c in rgb]
    xyz = [sum(SRGB_TO_XYZ[r][k] * lin[k] for k in range(3)) / WHITE[r] for r in range(3)]
    f = [t ** (1 / 3) if t > 0.008856 else 7.787 * t + 16 / 116 for t in xyz]
    return 116 * f[1] - 16, 500 * (f[0] - f[1]), 200 * (f[1] - f[2])


def _hex(lab):
    fy = (lab[0] + 16) / 116
    fs = [lab[1] / 500 + fy, fy, fy - lab[2] / 200]
    xyz = [(f ** 3 if f ** 3 > 0.008856 else (f - 16 / 116) / 7.787) * w / 100 for f, w in zip(fs, WHITE)]
    out = "#"
    for row in XYZ_TO_SRGB:
        c = sum(m * v for m, v in zip(row, xyz))
        c = 1.055 * c ** (1 / 2.4) - 0.055 if c > 0.0031308 else 12.92 * c
        out += f"{min(max(round(c * 255), 0), 255):02X}"
    return out


def brute_colour(position, palette):
    """Colour at ``position`` on the palette, interpolating neighbouring stops in CIELAB."""
    if position is None:
        return NA_COLOUR
    stops = [_lab(c) for c in PALETTES[palette]]
    p = min(max(position, 0.0), 1.0) * (len(stops) - 1)
    i = min(int(math.floor(p)), len(stops) - 2)
    t = p - i
    return _hex(tuple(a + (b - a) * t for a, b in zip(stops[i], stops[i + 1])))


def brute_positions(values):
    known = [v for v in values if v is not None]
    lo, hi = (min(known), max(known)) if known else (None, None)

    def place(v):
        if v is None:
            return None
        return 0.5 if hi == lo else (v - lo) / (hi - lo)
    return lo, hi, place


@pytest.mark.parametrize("palette", sorted(PALETTES))
def test_palette_matches_brute_force(spark, palette):
    # Every 1/400 of the range, the stops themselves, points outside [0, 1] and a missing value.
    points = [i / 400 for i in range(401)] + [k / 8 for k in range(9)] + [-0.3, 1.7, 1e-12, 1 - 1e-12, None]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(points)], "i int, p double")
    got = {r.i: r.fill for r in with_palette_colour(df, "p", "fill", palette).collect()}
    wrong = {points[i]: (fill, brute_colour(points[i], palette))
             for i, fill in got.items() if fill != brute_colour(points[i], palette)}
    assert not wrong


def _roots():
    found = [os.path.join(DATA_DIR, "sf0.01")]
    odd = os.path.join(DATA_DIR, "odd")
    if os.path.isdir(odd):
        found.append(odd)
    return found


def _check_layer(rows, value, palette):
    lo, hi, place = brute_positions([getattr(r, value) for r in rows])
    for r in rows:
        assert (r.lo, r.hi) == pytest.approx((lo, hi)) if lo is not None else r.lo is None
        expected = place(getattr(r, value))
        assert (r.position is None) == (expected is None)
        if expected is not None:
            assert r.position == pytest.approx(expected, abs=1e-12)
        assert r.fill == brute_colour(r.position, palette)


@pytest.mark.parametrize("root", _roots())
def test_income_change_layer_matches_brute_force(spark, root):
    layer = maps.income_change_layer(spark, root).collect()
    by_area = {r.geoid: r.value for r in maps.income_change_by_area(spark, root).collect()}
    assert {r.geoid: r.value for r in layer} == by_area
    _check_layer(layer, "value", maps.CHANGE_PALETTE)


@pytest.mark.parametrize("root", _roots())
def test_top_bracket_layer_matches_brute_force(spark, root):
    layer = maps.top_bracket_layer(spark, root).collect()
    shares = {r.geoid: r.share for r in brackets.bracket_share(spark, root)
              .where("endyear = 2015 AND span = 5").collect()}
    for r in layer:
        assert r.geoid.startswith("06")
        if r.share is not None:
            assert r.share == pytest.approx(shares[r.geoid])
    _check_layer(layer, "share", maps.BRACKET_PALETTE)
