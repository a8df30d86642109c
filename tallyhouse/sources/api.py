"""The product/customer JSON API.

Each response (one GET of one page) is kept as a row: ``response_id`` (fetch
order), ``endpoint``, ``page``, ``fetched_at``, ``http_status`` and ``body``.
A usable body is a JSON array of flat objects.  Bodies are parsed once into
Spark's VARIANT type, which -- unlike ``from_json`` into a struct -- keeps the
difference between an absent key and a key holding JSON null.

Each field takes its Spanish key when that key is present (even when its value
is null), else its English alternate, else NULL.  Elements are numbered from 1
within their response, counting every element; non-object elements are
skipped and objects without a usable ``id`` are rejected as keyless.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.functions.numbers import strict_integer

PRODUCTS_ENDPOINT = "/productos"
CUSTOMERS_ENDPOINT = "/clientes"

RESPONSES_SCHEMA = ("response_id BIGINT, endpoint STRING, page BIGINT, fetched_at TIMESTAMP, "
                    "http_status INT, body STRING")
REJECTS_SCHEMA = ("response_id BIGINT, endpoint STRING, outcome STRING, elements BIGINT, "
                  "non_objects BIGINT, keyless BIGINT, accepted BIGINT")

# Product fields: output column, Spanish key, English alternate, Spark type.
PRODUCT_FIELDS = [("category", "categoria", "Category", "string"),
                  ("price", "precio", "Price", "decimal(18,2)"),
                  ("stock", "stock", "Stock", "bigint")]
# Customer fields, the same way; the full name is handled separately.
CUSTOMER_FIELDS = [("email", "email", "Email", "string"),
                   ("phone", "telefono", "Phone", "string"),
                   ("city", "ciudad", "City", "string"),
                   ("country", "pais", "Country", "string")]


def _path(key: str) -> str:
    return "$['" + key.replace("'", "\\'") + "']"


def _present(e: Column, key: str) -> Column:
    """Is ``key`` present in the object (its value may be JSON null)?"""
    return F.try_variant_get(e, _path(key), "variant").isNotNull()


def _value(e: Column, key: str, sql_type: str) -> Column:
    """The key's value as ``sql_type``; JSON null and unconvertible values give NULL."""
    return F.try_variant_get(e, _path(key), sql_type)


def _id(e: Column) -> Column:
    """The object's id: a whole number, also one given as text; else NULL."""
    return strict_integer(_value(e, "id", "string"))


def pick(e: Column, spanish: str, alternate: str, sql_type: str,
         default: Column | None = None) -> Column:
    """Key-presence fallback: the Spanish key if present, else the alternate, else default."""
    fallback = default if default is not None else F.lit(None).cast(sql_type)
    return (F.when(_present(e, spanish), _value(e, spanish, sql_type))
            .when(_present(e, alternate), _value(e, alternate, sql_type))
            .otherwise(fallback))


def classify_responses(responses: DataFrame) -> DataFrame:
    """Responses with their outcome and, for usable ones, the element array.

    outcome: 'http_error' (status not 200), 'unparsable' (NULL or invalid
    JSON, such as a body cut off mid-text), 'not_array', or 'ok'.
    """
    parsed = F.try_parse_json(F.col("body"))
    return (responses
            .select("response_id", "endpoint", "http_status", parsed.alias("_v"))
            .withColumn("_items", F.when(F.col("http_status") == 200,
                                         F.try_variant_get("_v", "$", "array<variant>")))
            .withColumn("outcome",
                        F.when(F.col("http_status") != 200, F.lit("http_error"))
                        .when(F.col("_v").isNull(), F.lit("unparsable"))
                        .when(F.col("_items").isNull(), F.lit("not_array"))
                        .otherwise(F.lit("ok"))))


def elements(responses: DataFrame, endpoint: str) -> DataFrame:
    """One row per element of every usable response of ``endpoint``:
    response_id, element_no (from 1), the element, and whether it is an
    object with a usable id."""
    usable = classify_responses(responses.where(F.col("endpoint") == endpoint)) \
        .where(F.col("outcome") == "ok")
    exploded = usable.select("response_id", F.posexplode("_items").alias("_pos", "e"))
    is_object = F.coalesce(F.schema_of_variant("e").startswith("OBJECT"), F.lit(False))
    return exploded.select(
        "response_id", (F.col("_pos") + 1).cast("int").alias("element_no"), "e",
        is_object.alias("is_object"),
        (is_object & _id(F.col("e")).isNotNull()).alias("has_key"))


def api_product_rows(responses: DataFrame) -> DataFrame:
    """Normalised product rows of the products endpoint."""
    e = F.col("e")
    name = pick(e, "nombre", "ProductName", "string", default=F.lit(""))
    fields = [pick(e, s, a, t).alias(out) for out, s, a, t in PRODUCT_FIELDS]
    rows = elements(responses, PRODUCTS_ENDPOINT).where("has_key")
    return rows.select(_id(e).alias("product_id"), name.alias("name"),
                       fields[0], fields[1], fields[2], "response_id", "element_no")


def api_customer_rows(responses: DataFrame) -> DataFrame:
    """Normalised customer rows of the customers endpoint.

    full_name: ``nombre_completo`` if present (even null), else first name +
    one space + last name with an absent or null part as '' (not trimmed).
    """
    e = F.col("e")
    joined = F.concat(F.coalesce(_value(e, "FirstName", "string"), F.lit("")), F.lit(" "),
                      F.coalesce(_value(e, "LastName", "string"), F.lit("")))
    full_name = F.when(_present(e, "nombre_completo"),
                       _value(e, "nombre_completo", "string")).otherwise(joined)
    fields = [pick(e, s, a, t).alias(out) for out, s, a, t in CUSTOMER_FIELDS]
    rows = elements(responses, CUSTOMERS_ENDPOINT).where("has_key")
    return rows.select(_id(e).alias("customer_id"),
                       full_name.alias("full_name"), *fields, "response_id", "element_no")


def api_rejects(responses: DataFrame) -> DataFrame:
    """Per response: outcome and element counts (accepted, skipped, keyless).

    Counting happens inside each response's array with higher-order functions,
    so no shuffle is needed.
    """
    def is_object(x: Column) -> Column:
        return F.coalesce(F.schema_of_variant(x).startswith("OBJECT"), F.lit(False))

    def keyed(x: Column) -> Column:
        return is_object(x) & _id(x).isNotNull()

    items = F.col("_items")
    ok = F.col("outcome") == "ok"

    def count(pred) -> Column:
        return F.when(ok, F.size(F.filter(items, pred)).cast("bigint")).otherwise(F.lit(0).cast("bigint"))

    classified = classify_responses(responses)
    return classified.select(
        "response_id", "endpoint", "outcome",
        F.when(ok, F.size(items).cast("bigint")).otherwise(F.lit(0).cast("bigint")).alias("elements"),
        count(lambda x: ~is_object(x)).alias("non_objects"),
        count(lambda x: is_object(x) & ~keyed(x)).alias("keyless"),
        count(keyed).alias("accepted"))


def fetch_once(spark: SparkSession, requests: DataFrame, path: str, timeout: float = 30.0) -> DataFrame:
    """GET every request and keep the responses as a table at ``path``, which all entities then read.

    Reading :func:`fetch_responses` itself twice would fetch every page twice, and the answers might differ.
    """
    fetch_responses(spark, requests, timeout).write.mode("errorifexists").parquet(path)
    return spark.read.schema(schemas.struct_of(RESPONSES_SCHEMA)).parquet(path)


def fetch_responses(spark: SparkSession, requests: DataFrame, timeout: float = 30.0) -> DataFrame:
    """GET every request on the executors and return response rows.

    ``requests`` has ``request_no`` (fetch order), ``endpoint``, ``page`` and
    ``url``.  Any transport error becomes a response with status 0 and no body,
    so one bad page never fails the job.  No paging, retry or auth.
    """
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import urllib.error
        import urllib.request
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                status, body = 0, None
                try:
                    with urllib.request.urlopen(row.url, timeout=timeout) as resp:
                        status = int(getattr(resp, "status", None) or 200)
                        body = resp.read().decode("utf-8", errors="replace")
                except urllib.error.HTTPError as err:
                    status = int(err.code)
                    body = err.read().decode("utf-8", errors="replace")
                except Exception:
                    status, body = 0, None
                out.append((int(row.request_no), row.endpoint, int(row.page),
                            _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None),
                            status, body))
            yield pd.DataFrame(out, columns=["response_id", "endpoint", "page", "fetched_at",
                                             "http_status", "body"])

    return requests.select("request_no", "endpoint", "page", "url").mapInPandas(
        fetch, schemas.struct_of(RESPONSES_SCHEMA))
