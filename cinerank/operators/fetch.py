"""Live title search against an external movie-metadata service.

Each distinct search text is fetched once, whatever the number of movies
(remakes) or requests that share it.  The texts are spread over
`partitions` tasks, each running at most `concurrency` requests at a time
with a per-request timeout, so the load on the service is bounded by
partitions x concurrency.  Responses come back in the search-log layout
(query_title, fetched_at, http_status, body; status 0 when no response
arrived), ready for `enrich.newer_fetches` and `enrich.parse_details`.
Failures are recorded, never raised; `fetch_with_retries` asks again for those
that may pass.

The service call is a function `fetch(text) -> (status, body)`; `http_fetch`
builds one for a JSON search endpoint taking the text as a query parameter.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from cinerank._shipping import ship_by_value
from cinerank.sources import workspace
from cinerank.sources.tables import write_table

ship_by_value(__name__)

Fetch = Callable[[str], tuple[int, str | None]]

_OUT = "query_title string, fetched_at timestamp, http_status int, body string"


def http_fetch(endpoint: str, token: str | None = None, params: dict | None = None,
               timeout: float = 10.0) -> Fetch:
    """GET `endpoint?query=<text>&<params>` with an optional bearer token."""

    def fetch(text: str) -> tuple[int, str | None]:
        query = urllib.parse.urlencode({"query": text, **(params or {})})
        req = urllib.request.Request(f"{endpoint}?{query}", headers={"accept": "application/json"})
        if token:
            req.add_header("Authorization", f"Bearer {token}")
        try:
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, None
        except Exception:
            return 0, None

    return fetch


def fetch_search_responses(texts: DataFrame, fetch: Fetch, partitions: int = 8,
                           concurrency: int = 4) -> DataFrame:
    """One fetched response per distinct `search_title` of `texts`."""

    def run(batches):
        with ThreadPoolExecutor(max_workers=concurrency) as pool:
            for pdf in batches:
                titles = pdf["search_title"].tolist()
                results = list(pool.map(fetch, titles))
                yield pd.DataFrame({
                    "query_title": titles,
                    "fetched_at": [pd.Timestamp(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))] * len(titles),
                    "http_status": [int(s) for s, _ in results],
                    "body": [b for _, b in results],
                })

    distinct = texts.select("search_title").where(F.col("search_title").isNotNull()).distinct()
    return distinct.repartition(partitions, "search_title").mapInPandas(run, schema=_OUT)


def fetch_with_retries(texts: DataFrame, ask: Callable[[DataFrame, int], DataFrame], attempts: int = 3,
                       pause: float = 0.0) -> DataFrame:
    """(query_title, http_status, body, n_attempts): the last response per distinct
    `search_title` of `texts`.

    `ask(texts, attempt)` sends the texts of one column `search_title` to the service,
    for example with `fetch_search_responses`.  Texts that got no response, a refusal
    for too many requests (429) or a server error are asked for again, after `pause`
    seconds that double each time.  Every attempt's responses are stored before they
    are read, so none is fetched twice when an executor is lost.
    """
    spark = texts.sparkSession
    left = texts.select("search_title").where(F.col("search_title").isNotNull()).distinct()
    rounds = []
    for attempt in range(1, attempts + 1):
        if attempt > 1 and pause:
            time.sleep(pause * 2 ** (attempt - 2))
        answers = ask(left, attempt).select("query_title", "http_status", "body", F.lit(attempt).alias("n_attempts"))
        answers = write_table(answers, workspace.fresh_dir(spark, "title-responses"))
        failed = F.col("http_status").isin(0, 429) | (F.col("http_status") >= 500)
        left = answers.where(failed).select(F.col("query_title").alias("search_title"))
        if attempt == attempts or left.isEmpty():
            rounds.append(answers)
            break
        rounds.append(answers.where(~failed))
    return reduce(DataFrame.unionByName, rounds)
