"""Distributed reads from a remote HTTP service.

The service is reached through a *transport*: a picklable callable
``transport(endpoint, page=None, key=None, headers=None) -> (status, body)``
that performs one request.  Requests run on executors, spread over a
bounded number of partitions so the service is not flooded; only the first
page of a paged list (for its ``count``) is requested on the driver.

Responses come back as raw rows (``response_id``, ``endpoint``,
``request_key``, ``page``, ``http_status``, ``body``, ``fetched_at``).  Save
them once and derive every staging table from the saved rows, so retries
and re-executions never refetch.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import time
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curio.session import ensure_checkpoint_dir
from curio.sinks import has_table

RESPONSE_SCHEMA = ("response_id bigint, endpoint string, request_key string, page bigint, "
                   "http_status bigint, body string, fetched_at timestamp_ntz")


def page_count(count: int, page_size: int) -> int:
    """Pages needed for ``count`` records: 0 for none, 1 for ten, 2 for eleven."""
    return math.ceil(max(count, 0) / page_size)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _whole_page(transport: Callable, endpoint: str, page: int, headers: dict | None, attempts: int, pause: float) -> tuple[int, str]:
    """(records in the whole list, body) of a page, requested again while it fails."""
    reason = ""
    for attempt in range(attempts):
        time.sleep(pause * attempt)
        try:
            status, body = transport(endpoint, page=page, headers=headers)
            found = json.loads(body) if status == 200 else None
            if isinstance(found, dict) and isinstance(found.get("results"), list):
                return int(found["count"]), body
            reason = f"status {status}" if found is None else "no results"
        except OSError as error:
            reason = f"no answer: {error}"
        except (ValueError, KeyError, TypeError) as error:
            reason = f"unreadable: {error}"
    raise RuntimeError(f"{endpoint}: page {page} failed {attempts} times, last with {reason}")


def _fetched(pages: DataFrame, endpoint: str, transport: Callable, headers: dict | None, attempts: int, pause: float) -> DataFrame:
    """The whole response of each page number in column ``page``."""
    def fetch(batches):
        for pdf in batches:
            for page in pdf["page"]:  # a frame per page, so that a task holds one body at a time
                _, body = _whole_page(transport, endpoint, int(page), headers, attempts, pause)
                yield pd.DataFrame({"response_id": [int(page)], "endpoint": endpoint, "request_key": None, "page": int(page), "http_status": 200,
                                    "body": body, "fetched_at": _now()})

    return pages.select("page").mapInPandas(fetch, RESPONSE_SCHEMA)


def read_paginated(spark: SparkSession, endpoint: str, transport: Callable, *, page_size: int = 10,
                   partitions: int = 8, headers: dict | None = None, attempts: int = 3, pause: float = 0.5) -> DataFrame:
    """Fetch every page of a paged list ``{count, results}`` as raw responses.

    A page that fails is requested up to ``attempts`` times, with a pause of ``pause`` seconds more
    each time.  If it still fails, the read fails: left out, its records would
    vanish from a table that is refreshed in full.
    """
    count, _ = _whole_page(transport, endpoint, 1, headers, attempts, pause)
    pages = page_count(count, page_size)
    if pages == 0:
        return spark.createDataFrame([], RESPONSE_SCHEMA)
    numbers = spark.range(1, pages + 1, numPartitions=max(1, min(partitions, pages))).toDF("page")
    return _fetched(numbers, endpoint, transport, headers, attempts, pause)


def store_pages(spark: SparkSession, endpoint: str, transport: Callable, path: str, *, page_size: int = 10, step: int = 10_000,
                partitions: int = 8, headers: dict | None = None, attempts: int = 3, pause: float = 0.5) -> DataFrame:
    """Fetch every page of a paged list into the table at ``path``, going on where an earlier call stopped.

    The stored pages are the position: only the others are requested, ``step`` of them at a time, so a
    run that stops repeats one step at most.  The first page says how many there are, also for later
    calls.  Each reader requests a range of pages in order.  Failed pages are requested again as in :func:`read_paginated`.
    """
    def fetch(pages: DataFrame) -> None:
        _fetched(pages, endpoint, transport, headers, attempts, pause).write.mode("append").parquet(path)

    if not has_table(spark, path):
        fetch(spark.range(1, 2, numPartitions=1).toDF("page"))
    stored = spark.read.schema(RESPONSE_SCHEMA).parquet(path)
    pages = page_count(int(json.loads(stored.where("page = 1").first().body)["count"]), page_size)
    ensure_checkpoint_dir(spark)
    missing = spark.range(1, pages + 1).toDF("page").join(stored.select("page"), "page", "left_anti").checkpoint()
    first = missing.agg(F.min("page")).first()[0] or pages + 1
    for start in range(first, pages + 1, step):
        fetch(missing.where(F.col("page").between(start, start + step - 1)).repartitionByRange(partitions, "page").sortWithinPartitions("page"))
    return spark.read.schema(RESPONSE_SCHEMA).parquet(path)


def fetch_by_key(keys: DataFrame, key_col: str, endpoint: str, transport: Callable, *, partitions: int = 8,
                 headers: dict | None = None, credentials: Callable[[], dict] | None = None,
                 refresh_every: int | None = None) -> DataFrame:
    """One request per distinct non-NULL key of ``keys``, as raw responses.

    Keys stay distributed.  With ``credentials`` each partition asks for
    fresh headers at its start and again every ``refresh_every`` keys.
    """
    distinct = (keys.select(F.col(key_col).cast("string").alias("key")).where(F.col("key").isNotNull())
                .distinct().repartition(partitions))

    def fetch(batches):
        current = credentials() if credentials else headers
        done = 0
        for pdf in batches:
            rows = []
            for key in pdf["key"]:
                if credentials and refresh_every and done and done % refresh_every == 0:
                    current = credentials()
                st, b = transport(endpoint, key=key, headers=current)
                done += 1
                rows.append({"endpoint": endpoint, "request_key": key, "page": None, "http_status": int(st),
                             "body": b, "fetched_at": _now()})
            yield pd.DataFrame(rows, columns=["endpoint", "request_key", "page", "http_status", "body", "fetched_at"])

    fetched = distinct.mapInPandas(fetch, RESPONSE_SCHEMA.split(", ", 1)[1])
    return fetched.select(F.monotonically_increasing_id().alias("response_id"), *fetched.columns)


def save_responses(responses: DataFrame, path: str) -> DataFrame:
    """Store fetched responses once and return the stored table.

    Fetching is the only non-repeatable step: a task re-run after a lost
    executor would request the service again and may get other bodies.
    Writing the responses right away (each task commits atomically) and
    deriving every staging table from the stored copy keeps all later work
    deterministic, so Spark can recompute it freely.
    """
    responses.write.mode("overwrite").parquet(path)
    return responses.sparkSession.read.parquet(path)
