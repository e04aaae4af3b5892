"""Delimited and JSON files: delivered person extracts, price indexes and variable metadata.

Readers take a declared schema so nothing is inferred: area keys stay text
(leading zeros kept) and numbers are typed before execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveyframe.sources.tables import PERSON_RECORDS, SCHEMAS, table_path


def read_csv(spark: SparkSession, path: str, schema: T.StructType, null_value: str = "NA",
             comment: str | None = None, malformed: str | None = None) -> DataFrame:
    """Read CSV files with a header row and a declared schema; ``null_value`` marks missing cells.

    A header whose names differ from the schema, or come in another order, is an error. ``malformed``
    names an extra column that holds the text of rows with unreadable values, and null for all others.
    """
    if malformed:
        schema = T.StructType([*schema.fields, T.StructField(malformed, T.StringType())])
    reader = (spark.read.schema(schema).option("header", True).option("enforceSchema", False).option("nullValue", null_value)
              .option("emptyValue", None).option("mode", "PERMISSIVE"))
    if malformed:
        reader = reader.option("columnNameOfCorruptRecord", malformed)
    if comment:
        reader = reader.option("comment", comment)
    return reader.csv(path)


def read_extract_files(spark: SparkSession, path: str) -> DataFrame:
    """Delivered person extract files stored as ``<path>/batch_id=<id>/<file>.csv[.gz]``.

    The batch id comes from the folder, the other 26 columns from the file
    in declared order. Files of the ``csv_with_notes`` layout carry note
    lines starting with ``#`` before the header; they are skipped.
    Missing cells are empty.
    """
    return read_csv(spark, path, PERSON_RECORDS, null_value="", comment="#").select(
        *[f.name for f in PERSON_RECORDS.fields])


def read_variable_metadata(spark: SparkSession, path: str, vintage: int | None = None) -> DataFrame:
    """Variables from saved metadata documents ``{"variables": {name: {label, concept, ...}}}``.

    Each document is read whole and exploded with built-in functions. The
    vintage comes from a ``vintage=<year>`` folder above the document, or
    from the argument.
    """
    entry = T.StructType([T.StructField("label", T.StringType()), T.StructField("concept", T.StringType()),
                          T.StructField("group", T.StringType()), T.StructField("predicateType", T.StringType())])
    doc = T.StructType([T.StructField("variables", T.MapType(T.StringType(), entry))])
    text = spark.read.text(path, wholetext=True)
    year = F.col("vintage").cast("int") if "vintage" in text.columns else F.lit(vintage).cast("int")
    parsed = text.select(year.alias("vintage"), F.from_json("value", doc).alias("doc"))
    return parsed.select("vintage", F.explode("doc.variables").alias("name", "v")).select(
        "name", "vintage", "v.label", "v.concept",
        F.col("v.group").alias("group_id"), F.col("v.predicateType").alias("value_type"))


def register_tables(spark: SparkSession, root: str) -> list[str]:
    """Register every stored table under ``root`` as a temporary view named after it.

    Afterwards ``spark.sql("SELECT ... FROM person_records ...")`` opens a
    lazy table that DataFrame verbs can refine further.
    """
    names = []
    for name, schema in SCHEMAS.items():
        spark.read.schema(schema).parquet(table_path(root, name)).createOrReplaceTempView(name)
        names.append(name)
    return names
