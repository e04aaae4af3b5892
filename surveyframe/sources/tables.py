"""Declared schemas of the stored survey tables and a reader that applies them.

Every table is read with its declared schema rather than an inferred one, so
types are fixed before execution and timestamps arrive as session-zone
``timestamp`` values whatever the writer stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_I = T.IntegerType()
_L = T.LongType()
_D = T.DoubleType()
_S = T.StringType()
_TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PERSON_RECORDS = _struct(
    ("serial", _L), ("year", _I), ("pernum", _I), ("perwt", _D), ("hhwt", _D),
    ("age", _I), ("sex", _I), ("relate", _I), ("related", _I), ("marst", _I),
    ("educ", _I), ("educd", _I), ("empstat", _I), ("wkswork2", _I), ("uhrswork", _I),
    ("school", _I), ("race", _I), ("hispan", _I), ("gq", _I), ("gqtype", _I),
    ("nchild", _I), ("hhincome", _L), ("inctot", _L), ("statefip", _I),
    ("countyfip", _I), ("batch_id", _L), ("ingested_at", _TS),
)

EXTRACT_BATCHES = _struct(
    ("batch_id", _L), ("year", _I), ("file_name", _S), ("received_at", _TS),
    ("declared_rows", _L), ("layout", _S),
)

AREA_ESTIMATES = _struct(
    ("geo_id", _S), ("geoid2", _S), ("display_label", _S), ("vintage", _I),
    ("span", _I), ("variable", _S), ("estimate", _S), ("moe", _S),
    ("released_at", _TS),
)

GEOGRAPHY = _struct(("name", _S), ("state", _I), ("county", _I), ("tract", _S))

INCOME_BRACKETS = _struct(
    ("geoid", _S), ("geography", GEOGRAPHY), ("endyear", _I), ("span", _I),
    ("table_number", _S), ("estimates", T.ArrayType(_D, True)),
    ("moes", T.ArrayType(_D, True)), ("labels", T.ArrayType(_S, True)),
)

AREA_SHAPES = _struct(
    ("geoid", _S), ("statefp", _S), ("countyfp", _S), ("name", _S),
    ("geometry", _S), ("aland", _L), ("awater", _L),
)

STATE_SHAPES = _struct(
    ("statefip", _L), ("statefp", _S), ("name", _S), ("geometry", _S), ("aland", _L), ("awater", _L),
)

VARIABLE_CATALOG = _struct(
    ("name", _S), ("label", _S), ("concept", _S), ("vintage", _I),
    ("group_id", _S), ("value_type", _S),
)

PRICE_INDEX = _struct(("year", _I), ("cpi_rs", _D), ("preliminary", T.BooleanType()))

SCHEMAS: dict[str, T.StructType] = {
    "person_records": PERSON_RECORDS,
    "extract_batches": EXTRACT_BATCHES,
    "area_estimates": AREA_ESTIMATES,
    "income_brackets": INCOME_BRACKETS,
    "area_shapes": AREA_SHAPES,
    "state_shapes": STATE_SHAPES,
    "variable_catalog": VARIABLE_CATALOG,
    "price_index": PRICE_INDEX,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read stored table ``name`` from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
