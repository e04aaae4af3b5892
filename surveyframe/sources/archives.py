"""CSV members of many ZIP archives, read on the executors.

Spark's CSV reader cannot look inside an archive, so archives are listed
and loaded with the ``binaryFile`` source (one archive per row) and parsed
by ``mapInPandas`` in chunks, each archive on the executor that read it.
Parallelism comes from the number of archives; an archive is never split.
All values come out as text; typing is left to built-in expressions.
"""

from __future__ import annotations

import fnmatch
import io
import zipfile
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveyframe.functions.areas import key_after_marker
from surveyframe.functions.published import parse_published

CHUNK_ROWS = 50_000


def read_zip_csv(spark: SparkSession, path: str, member: str, columns: Sequence[str],
                 skip_rows: int = 0, archive_glob: str = "*.zip") -> DataFrame:
    """Rows of the CSV member matching ``member`` (a glob) in every archive under ``path``.

    ``columns`` are the header names to keep, as text, plus ``archive`` and
    ``member``. ``skip_rows`` drops rows after the header, such as the
    descriptive second header of annotated exports. Archives without a
    matching member give no rows.
    """
    wanted = list(columns)
    schema = T.StructType([T.StructField("archive", T.StringType()), T.StructField("member", T.StringType())]
                          + [T.StructField(c, T.StringType()) for c in wanted])

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, content in zip(batch["path"], batch["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    for name in zf.namelist():
                        if not fnmatch.fnmatch(name.rsplit("/", 1)[-1], member):
                            continue
                        with zf.open(name) as fh:
                            skip = list(range(1, skip_rows + 1)) if skip_rows else None
                            for chunk in pd.read_csv(fh, dtype=str, keep_default_na=False, na_values=[""],
                                                     skiprows=skip, chunksize=CHUNK_ROWS):
                                out = pd.DataFrame({c: chunk[c] if c in chunk else None for c in wanted})
                                out.insert(0, "member", name)
                                out.insert(0, "archive", archive)
                                yield out.astype(object).where(out.notna(), None)

    files = (spark.read.format("binaryFile").option("pathGlobFilter", archive_glob)
             .option("recursiveFileLookup", "true").load(path))
    return files.select("path", "content").mapInPandas(parse, schema)


# Column names of the zipped county exports: geography id, area key, area name,
# and the estimate and its margin.
INCOME_EXPORT_COLUMNS = ("GEO.id", "GEO.id2", "GEO.display-label", "HC02_EST_VC02", "HC02_MOE_VC02")


# Exports are named after the last two digits of their vintage, their span and what they hold.
EXPORT_NAME = r"ACS_(\d\d)_(\d)YR_(.+)_with_ann\.csv$"


def read_income_exports(spark: SparkSession, path: str, member: str = "*_with_ann.csv",
                        skip_rows: int = 1) -> DataFrame:
    """County estimates from zipped exports, typed.

    Output: ``archive``, ``member``, ``vintage``, ``span`` and ``variable`` (from the
    member's name, null where it does not tell them), ``geoid`` (the 5-digit key after
    the geography marker), ``display_label``, ``estimate`` and ``moe`` as numbers.
    """
    raw = read_zip_csv(spark, path, member, INCOME_EXPORT_COLUMNS, skip_rows)
    part = lambda i: F.nullif(F.regexp_extract("member", EXPORT_NAME, i), F.lit(""))
    return raw.select(
        "archive", "member", (part(1).cast("int") + 2000).alias("vintage"), part(2).cast("int").alias("span"),
        part(3).alias("variable"),
        F.coalesce(key_after_marker(F.col("`GEO.id`")), F.col("`GEO.id2`")).alias("geoid"),
        F.col("`GEO.display-label`").alias("display_label"),
        parse_published(F.col("HC02_EST_VC02")).alias("estimate"),
        parse_published(F.col("HC02_MOE_VC02")).alias("moe"))
