"""Continuous colour scales for map layers.

A value is placed on the column's range (``position`` in [0, 1]) and
coloured by interpolating a palette's stops linearly in CIELAB space (D65
white), then converting back to sRGB and rounding each channel half-to-even.
All arithmetic is built-in column expressions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Nine-class sequential ColorBrewer palettes, light to dark.
PALETTES: dict[str, tuple[str, ...]] = {
    "Greens": ("#F7FCF5", "#E5F5E0", "#C7E9C0", "#A1D99B", "#74C476",
               "#41AB5D", "#238B45", "#006D2C", "#00441B"),
    "YlGnBu": ("#FFFFD9", "#EDF8B1", "#C7E9B4", "#7FCDBB", "#41B6C4",
               "#1D91C0", "#225EA8", "#253494", "#081D58"),
}
NA_COLOUR = "#808080"

# D65 reference white and the sRGB <-> XYZ matrices (XYZ scaled to 100).
_WHITE = (95.047, 100.000, 108.883)
_RGB_TO_XYZ = ((0.4124564, 0.3575761, 0.1804375),
               (0.2126729, 0.7151522, 0.0721750),
               (0.0193339, 0.1191920, 0.9503041))
_XYZ_TO_RGB = ((3.2404542, -1.5371385, -0.4985314),
               (-0.9692660, 1.8760108, 0.0415560),
               (0.0556434, -0.2040259, 1.0572252))
_EPSILON = 0.008856
_KAPPA_SLOPE = 7.787


def hex_to_lab(code: str) -> tuple[float, float, float]:
    """CIELAB coordinates of an sRGB hex colour."""
    code = code.lstrip("#")
    channels = [int(code[i:i + 2], 16) / 255.0 for i in (0, 2, 4)]
    linear = [(((c + 0.055) / 1.055) ** 2.4 if c > 0.04045 else c / 12.92) * 100.0 for c in channels]
    xyz = [sum(m * c for m, c in zip(row, linear)) for row in _RGB_TO_XYZ]
    f = []
    for value, white in zip(xyz, _WHITE):
        t = value / white
        f.append(math.copysign(abs(t) ** (1.0 / 3.0), t) if t > _EPSILON else _KAPPA_SLOPE * t + 16.0 / 116.0)
    return 116.0 * f[1] - 16.0, 500.0 * (f[0] - f[1]), 200.0 * (f[1] - f[2])


def scale_position(value: Column, lo: Column, hi: Column) -> Column:
    """Where ``value`` lies on ``[lo, hi]``: 0 at lo, 1 at hi, 0.5 for a constant range."""
    return (F.when(value.isNull(), F.lit(None).cast("double"))
            .when(hi == lo, F.lit(0.5))
            .otherwise((value - lo) / (hi - lo)))


def _pick(values: Sequence[float], index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(float(v)) for v in values]), index + 1)


def _interpolate(values: Sequence[float], scaled: Column, index: Column) -> Column:
    start = _pick(values, index)
    end = _pick(values, index + 1)
    return (F.when(scaled == index, start)
            .when(scaled >= F.lit(len(values) - 1), F.lit(float(values[-1])))
            .otherwise(start + (end - start) * (scaled - index)))


def _inverse_f(f: Column, white: float) -> Column:
    cube = f * f * f
    return F.when(cube > _EPSILON, cube).otherwise((f - 16.0 / 116.0) / _KAPPA_SLOPE) * (white / 100.0)


def _encode_channel(linear: Column) -> Column:
    encoded = F.when(linear > 0.0031308, F.pow(linear, 1.0 / 2.4) * 1.055 - 0.055).otherwise(linear * 12.92) * 255.0
    channel = F.least(F.greatest(F.bround(encoded, 0), F.lit(0.0)), F.lit(255.0)).cast("int")
    return F.lpad(F.hex(channel), 2, "0")


def with_palette_colour(df: DataFrame, position: str, name: str = "fill",
                        palette: str | Sequence[str] = "Greens") -> DataFrame:
    """Add column ``name``: the hex colour of ``position`` (in [0, 1]) on a palette; null gives grey.

    The conversion runs as a few successive projections, each referring to
    the previous step's columns, so no sub-expression is repeated and every
    step stays within generated code.
    """
    stops = PALETTES[palette] if isinstance(palette, str) else tuple(palette)
    labs = [hex_to_lab(code) for code in stops]
    segments = len(stops) - 1
    tmp = [f"_colour_{i}" for i in range(9)]
    clipped = F.least(F.greatest(F.col(position), F.lit(0.0)), F.lit(1.0))
    out = (df.withColumn(tmp[0], clipped * float(segments))
           .withColumn(tmp[1], F.least(F.floor(F.col(tmp[0])), F.lit(segments - 1)).cast("int")))
    lab_cols = []
    for i in range(3):
        out = out.withColumn(tmp[2 + i], _interpolate([lab[i] for lab in labs], F.col(tmp[0]), F.col(tmp[1])))
        lab_cols.append(F.col(tmp[2 + i]))
    lightness, a, b = lab_cols
    out = (out.withColumn(tmp[5], (lightness + 16.0) / 116.0))
    fy = F.col(tmp[5])
    out = (out.withColumn(tmp[6], _inverse_f(a / 500.0 + fy, _WHITE[0]))
           .withColumn(tmp[7], _inverse_f(fy, _WHITE[1]))
           .withColumn(tmp[8], _inverse_f(fy - b / 200.0, _WHITE[2])))
    x, y, z = F.col(tmp[6]), F.col(tmp[7]), F.col(tmp[8])
    digits = [_encode_channel(x * row[0] + y * row[1] + z * row[2]) for row in _XYZ_TO_RGB]
    colour = F.when(F.col(position).isNull(), F.lit(NA_COLOUR)).otherwise(F.concat(F.lit("#"), *digits))
    return out.withColumn(name, colour).drop(*tmp)
