"""Shared helpers for landed responses: filtering by kind, JSON extraction and validation.

A response can land more than once with the same `seq`. The body is by far the largest column, so
it is never shuffled for deduplication: operators parse it in the scan stage and deduplicate the
much smaller extracted rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from advertmill.functions import ColumnOrName
from advertmill.functions.documents import is_valid_json
from advertmill.functions.markup import extract_script_texts
from advertmill.operators.columns import with_columns_evaluated_once
from advertmill.operators.sizing import repartition_if_small

SEARCH_API = "search_api"
RELATED_API = "related_api"
REVIEWS_API = "reviews_api"
CAMPAIGNS_API = "campaigns_api"
SEARCH_PAGE = "search_page"
JOB_PAGE = "job_page"

_LARGE_BODY_KINDS = (SEARCH_API, SEARCH_PAGE, JOB_PAGE)

IS_OK = "status = 200"
IS_API = "endswith(kind, '_api')"
IS_PAGE = f"kind IN ('{SEARCH_PAGE}', '{JOB_PAGE}')"

# Identifiers for the job board's HTML elements, state scripts and two state variables.
SELECTOR_ATTRIBUTE = "data-automation"
STATE_SCRIPT = "server-state"
PAGE_STATE_MARKER = "SK_DL"
RESULTS_STATE_MARKER = "REDUX_DATA"


def filter_by_kind(responses: DataFrame, kind: str) -> DataFrame:
    """Return the responses of the given kind, including failed ones."""
    filtered = responses.where(F.col("kind") == kind)
    return repartition_if_small(filtered) if kind in _LARGE_BODY_KINDS else filtered


def filter_ok_responses(responses: DataFrame, kind: str) -> DataFrame:
    """Return the responses of the given kind with HTTP status 200."""
    return filter_by_kind(responses, kind).where(IS_OK)


def fetch_error_reason() -> Column:
    """Return the error code for a failed or empty response, otherwise null."""
    return F.expr(f"""CASE WHEN status IS NULL THEN 'no_answer'
                 WHEN NOT {IS_OK} THEN 'bad_status'
                 WHEN body IS NULL OR body = '' THEN 'empty_body' END""")


def error_if_null(value: ColumnOrName, error_code: str) -> Column:
    """Return `error_code` where `value` is null, otherwise null."""
    return F.when(F.isnull(value), error_code)


def with_valid_json(
    df: DataFrame, opening_chars: str = "{[", **texts: str
) -> DataFrame:
    """Add each `texts` column, nulled unless it is valid JSON starting with one of `opening_chars`."""
    validated_cols = {
        name: F.when(is_valid_json(source_col, opening_chars), F.col(source_col))
        for name, source_col in texts.items()
    }
    return with_columns_evaluated_once(df, **validated_cols)


def extract_state_lines(body: ColumnOrName = "body") -> Column:
    """Extract the lines of all state scripts in a page as an array."""
    return F.split(
        F.array_join(
            extract_script_texts(body, SELECTOR_ATTRIBUTE, STATE_SCRIPT), "\n"
        ),
        r"[\r\n]",
    )


def state_json(lines: ColumnOrName, marker: Column | str) -> Column:
    """Extract the value assigned on the last line containing `marker`.

    JavaScript's `undefined` is replaced with `null`.
    """
    last_match = F.try_element_at(
        F.filter(lines, lambda line: line.contains(marker)), F.lit(-1)
    )
    assigned_value = F.regexp_extract(last_match, r"(?s)\A(?>.*?= )(.*);", 1)
    return F.replace(assigned_value, F.lit("undefined"), F.lit("null"))


def validate_responses(responses: DataFrame) -> DataFrame:
    """Return one row per response with its `kind`, `url`, `verdict` and number of landed `copies`.

    The verdict is the first match among 'no_answer', 'bad_status', 'empty_body', 'bad_json' (API
    responses), 'no_state' (pages) and 'ok'.
    """
    state = F.when(
        F.expr(IS_PAGE), state_json(extract_state_lines(), PAGE_STATE_MARKER)
    )
    with_state = repartition_if_small(responses).withColumn("_state", state)
    content_verdict = (
        F.when(F.expr(IS_API) & ~is_valid_json("body"), "bad_json")
        .when(F.expr(IS_PAGE) & ~is_valid_json("_state", "{"), "no_state")
        .otherwise("ok")
    )
    verdict = F.coalesce(fetch_error_reason(), content_verdict).alias("verdict")
    return with_state.groupBy("seq", "kind", "url", verdict).agg(
        F.count("*").alias("copies")
    )
