"""Weather-code labels: the forecast's WMO weather codes and their French
descriptions, as the processed table stores them.

The lookup is a literal map expression, so labelling a forecast row is a
hash lookup inside generated code instead of a join.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The 28 WMO weather codes the forecast uses, with their French labels
# (several codes share a label).
WEATHER_CODES: list[tuple[int, str]] = [
    (0, "Ciel dégagé"),
    (1, "Principalement dégagé"),
    (2, "Partiellement nuageux"),
    (3, "Couvert"),
    (45, "Brouillard"),
    (48, "Brouillard"),
    (51, "Bruine faible"),
    (53, "Bruine modérée"),
    (55, "Bruine forte"),
    (56, "Bruine verglaçante"),
    (57, "Bruine verglaçante"),
    (61, "Pluie faible"),
    (63, "Pluie modérée"),
    (65, "Pluie forte"),
    (66, "Pluie verglaçante"),
    (67, "Pluie verglaçante"),
    (71, "Neige faible"),
    (73, "Neige modérée"),
    (75, "Neige forte"),
    (77, "Grains de neige"),
    (80, "Averses faibles"),
    (81, "Averses modérées"),
    (82, "Averses fortes"),
    (85, "Averses de neige"),
    (86, "Averses de neige"),
    (95, "Orage"),
    (96, "Orage avec grêle"),
    (99, "Orage avec grêle"),
]

KNOWN_CODES = [code for code, _ in WEATHER_CODES]


def _code_map() -> Column:
    pairs = itertools.chain.from_iterable((F.lit(code).cast("bigint"), F.lit(label))
                                          for code, label in WEATHER_CODES)
    return F.create_map(*pairs)


def describe_code(code: Column | str) -> Column:
    """The label of a weather code; null for a null or unknown code."""
    code = F.col(code) if isinstance(code, str) else code
    return F.when(code.isNotNull(), F.try_element_at(_code_map(), code.cast("bigint")))


def is_known_code(code: Column | str) -> Column:
    code = F.col(code) if isinstance(code, str) else code
    return code.isin(KNOWN_CODES)


def weather_code_table(spark: SparkSession) -> DataFrame:
    """The lookup as a 28-row table (weather_code, weather_description)."""
    return spark.createDataFrame(WEATHER_CODES, "weather_code bigint, weather_description string")
