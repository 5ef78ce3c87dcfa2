"""Profile and flatten schemaless JSON in response bodies and request URLs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertmill.functions.documents import first_json_char, extract_url_parameter
from advertmill.functions.leaves import leaf_counts, leaf_values
from advertmill.operators.columns import with_columns_evaluated_once
from advertmill.operators.responses import IS_API, IS_OK
from advertmill.operators.sizing import broadcast_if_small, repartition_if_small
from advertmill.scratch import checkpoint


def profile_payload_fields(responses: DataFrame) -> DataFrame:
    """Count how often each field occurs per kind of API response, to detect schema drift.

    `leaves` counts a field's values, `null_leaves` its nulls and `bodies` the responses that
    contain it. `kind_bodies` is the total number of parseable responses of that kind.
    """
    api_responses = repartition_if_small(responses.where(f"{IS_API} AND {IS_OK}"))
    api_responses = with_columns_evaluated_once(
        api_responses, fields=leaf_counts("body")
    )
    parsed = (
        api_responses.where("fields IS NOT NULL")
        .select("seq", "kind", "fields")
        .distinct()
    )
    # Append a null sentinel so that each response adds one null-path row, used for the totals.
    counts = checkpoint(
        parsed.select("kind", F.inline(F.array_append("fields", F.lit(None))))
        .groupBy("kind", F.col("path").alias("field_path"))
        .agg(
            F.sum("leaves").alias("leaves"),
            F.sum("null_leaves").alias("null_leaves"),
            F.count("*").alias("bodies"),
        )
    )
    totals = counts.where("field_path IS NULL").selectExpr(
        "kind", "bodies AS kind_bodies"
    )
    return counts.where("field_path IS NOT NULL").join(
        broadcast_if_small(totals), "kind"
    )


def decode_url_parameters(
    responses: DataFrame, param_names: Sequence[str] = ("variables", "extensions")
) -> DataFrame:
    """Flatten the JSON objects in the given URL query parameters to one row per leaf."""
    param_values = F.array(
        *(extract_url_parameter("url", name) for name in param_names)
    )
    param_map = F.map_from_arrays(F.lit(list(param_names)), param_values)
    json_params = (
        responses.select("seq", F.explode(param_map).alias("parameter_name", "text"))
        .where(first_json_char("text") == "{")
        .distinct()
    )
    leaves = F.inline(leaf_values("text")).alias("leaf_path", "leaf_value")
    return json_params.select("seq", "parameter_name", leaves)
