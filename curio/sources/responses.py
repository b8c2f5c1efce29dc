"""Raw API responses: which ones a loader accepts, and the records they carry.

A response row has ``response_id``, ``endpoint``, ``request_key`` (keyed
lookups), ``page`` (paged lists), ``http_status``, ``body`` and
``fetched_at``.  Paged bodies are ``{count, next, previous, results}``;
``markup`` bodies are a JSON array of records; ``registry`` bodies are
``{result: "<JSON text of a plan or a list of plans>"}``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curio.functions.json import has_array_field, is_json, is_json_array, is_json_object
from curio.operators.top import first_per_key
from curio.schemas import LIST_ENDPOINTS, PAGED_ENDPOINTS, RECORD_ENDPOINTS

# Rejection reasons, in the order they are tested.
REASONS = ("status", "not_json", "no_results", "no_result", "not_array", "not_object", "no_id")


def registry_result_ok(body: Column) -> Column:
    """The body holds a ``result`` string that itself parses as JSON."""
    result = F.try_variant_get(F.try_parse_json(body), "$.result", "variant")
    text = F.get_json_object(body, "$.result")
    return F.coalesce((F.schema_of_variant(result) == F.lit("STRING")) & is_json(text), F.lit(False))


def rejection_reason(endpoint: Column | str = "endpoint", status: Column | str = "http_status",
                     body: Column | str = "body") -> Column:
    """Why a loader must reject the response, or NULL when it is accepted."""
    e = F.col(endpoint) if isinstance(endpoint, str) else endpoint
    s = F.col(status) if isinstance(status, str) else status
    b = F.col(body) if isinstance(body, str) else body
    return (F.when(F.coalesce(s != F.lit(200), F.lit(True)), F.lit("status"))
             .when(~F.coalesce(is_json(b), F.lit(False)), F.lit("not_json"))
             .when(e.isin(list(PAGED_ENDPOINTS)) & ~F.coalesce(has_array_field(b, "results"), F.lit(False)),
                   F.lit("no_results"))
             .when((e == F.lit("registry")) & ~registry_result_ok(b), F.lit("no_result"))
             .when(e.isin(list(LIST_ENDPOINTS)) & ~F.coalesce(is_json_array(b), F.lit(False)), F.lit("not_array"))
             .when(e.isin(list(RECORD_ENDPOINTS)) & ~F.coalesce(is_json_object(b), F.lit(False)), F.lit("not_object"))
             .when(e.isin(list(RECORD_ENDPOINTS)) & F.get_json_object(b, "$.id").isNull(), F.lit("no_id")))


def classify(responses: DataFrame) -> DataFrame:
    """Responses with a ``reason`` column (NULL for accepted ones)."""
    return responses.withColumn("reason", rejection_reason())


def rejected(responses: DataFrame) -> DataFrame:
    """Every response a loader must reject, with the reason."""
    return (classify(responses).where(F.col("reason").isNotNull())
            .select("response_id", "endpoint", "page", "request_key", "reason"))


def accepted(responses: DataFrame, endpoint: str) -> DataFrame:
    """Accepted responses of one endpoint."""
    return classify(responses.where(F.col("endpoint") == F.lit(endpoint))).where(F.col("reason").isNull())


def page_records(responses: DataFrame, endpoint: str) -> DataFrame:
    """One row per element of ``results`` of each accepted page of ``endpoint``.

    Columns: ``response_id``, ``page``, ``fetched_at``, ``pos`` (position in
    the page) and ``record`` (the element's JSON text).
    """
    return (accepted(responses, endpoint)
            .select("response_id", "page", "fetched_at",
                    F.posexplode(F.from_json("body", "struct<results:array<string>>")["results"])
                     .alias("pos", "record")))


def array_records(responses: DataFrame, endpoint: str) -> DataFrame:
    """One row per element of each accepted array body of ``endpoint``."""
    return (accepted(responses, endpoint)
            .select("response_id", "request_key", "fetched_at",
                    F.posexplode(F.from_json("body", "array<string>")).alias("pos", "record")))


def registry_records(responses: DataFrame) -> DataFrame:
    """One row per plan object held in accepted ``registry`` results.

    A result may be one plan or a list of plans.  The same fetch (request
    key and time) stored twice counts once.
    """
    result = F.get_json_object("body", "$.result")
    plans = (F.when(is_json_array(result), F.from_json(result, "array<string>"))
              .when(is_json_object(result), F.array(result)))
    fetches = first_per_key(accepted(responses, "registry").select("request_key", "fetched_at", "response_id", "body"),
                            ["request_key", "fetched_at"], ["response_id"], descending=True)
    return fetches.select("request_key", "fetched_at", F.explode(plans).alias("record"))


def parse_record(record: Column | str, fields: dict[str, str]) -> list[Column]:
    """Columns ``fields`` (name -> Spark type) read from a record's JSON text.

    Every field is read as text first (nested values keep their JSON text)
    and then cast, so numbers and quoted numbers read alike.
    """
    r = F.col(record) if isinstance(record, str) else record
    schema = "struct<" + ",".join(f"{name}:string" for name in fields) + ">"
    parsed = F.from_json(r, schema)
    out = []
    for name, type_name in fields.items():
        c = parsed[name]
        out.append((c if type_name == "string" else c.try_cast(type_name)).alias(name))
    return out
