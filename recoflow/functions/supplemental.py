"""Read the reason, campaign and rank carried as JSON text next to each recommendation.

The text is parsed into a VARIANT on the JVM (no Python), so malformed text costs one failed
parse and never fails the job. A value is returned only when it has the expected JSON type:
a string for reason and campaign, an integral number for rank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from recoflow.session import session_setting

INTEGRAL_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


def _json_type(variant: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(variant, path, "variant"))


def parse_supplemental(column: str | Column = "supplemental") -> dict[str, Column]:
    """Columns ``valid_json``, ``reason``, ``campaign`` and ``rec_rank`` from the JSON text.

    ``valid_json`` is true only for a complete JSON object; NULL, empty, cut-off text, arrays
    and scalars are not valid. Missing keys or values of another type give NULL.
    """
    text = F.col(column) if isinstance(column, str) else column
    # The parser ignores what follows a complete value; inside an array and an object, anything
    # but one value is an error.
    variant = F.try_variant_get(F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))), "$.v", "variant")
    alone = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
    is_object = F.coalesce(F.schema_of_variant(variant).startswith("OBJECT<") & alone, F.lit(False))

    def string_field(key: str) -> Column:
        path = f"$.{key}"
        return F.when(is_object & (_json_type(variant, path) == "STRING"),
                      F.try_variant_get(variant, path, "string"))

    rank_path = "$.rank"
    rec_rank = F.when(is_object & _json_type(variant, rank_path).isin(*INTEGRAL_TYPES),
                      F.try_variant_get(variant, rank_path, "int"))
    return {
        "valid_json": is_object,
        "reason": string_field("reason"),
        "campaign": string_field("campaign"),
        "rec_rank": rec_rank,
    }


def with_supplemental(df: DataFrame, column: str = "supplemental") -> DataFrame:
    """``df`` with the fields of :func:`parse_supplemental`.

    An object that repeats a key is complete all the same, and the last value counts. Spark reads
    the setting for that while it analyses the plan, so the session keeps its own.
    """
    with session_setting(df.sparkSession, REPEATED_KEYS, "true"):
        return df.withColumns(parse_supplemental(column))
