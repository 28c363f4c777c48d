"""Calling an external service once per row, with a timeout and bounded retries.

``call_per_row`` runs inside the tasks: every partition creates one client
from ``client_factory`` and calls it for its rows through a thread pool of
``concurrency`` threads, so a cluster makes at most ``partitions x
concurrency`` calls at a time.  A failed call becomes a row with its
outcome, never a job failure.

Tasks may run more than once (retries, speculation, repeated actions), so
calls must be idempotent, such as GETs.  Persist or write the result
instead of calling the service again for each action.
"""

from __future__ import annotations

import http.client
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any, Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.session import fresh_dir

OK = "ok"
HTTP_ERROR = "http_error"
TIMEOUT = "timeout"
CLIENT_ERROR = "client_error"


class CallTimeout(Exception):
    """The service did not answer within the timeout."""


@dataclass(frozen=True)
class Reply:
    status: int
    body: str | None


class Client(Protocol):
    def get(self, request: Any, timeout_s: float, attempt: int) -> Reply:
        """Answer one request or raise ``CallTimeout``."""


@dataclass(frozen=True)
class RetryPolicy:
    """Timeout per attempt and when to try again.

    A timeout, 429 (too many requests) or a 5xx status is retried until
    ``max_attempts`` attempts were made; any other status is final.
    """

    max_attempts: int = 3
    timeout_ms: int = 10_000

    def retryable(self, status: int | None) -> bool:
        return status is None or status == 429 or 500 <= status <= 599


@dataclass(frozen=True)
class CallResult:
    attempts: int
    status: int | None
    body: str | None
    outcome: str


def outcome_of(status: int | None) -> str:
    if status is None:
        return TIMEOUT
    return OK if 200 <= status <= 299 else HTTP_ERROR


def call_with_retries(client: Client, request: Any, policy: RetryPolicy) -> CallResult:
    """Call until a final answer or ``policy.max_attempts`` attempts."""
    status: int | None = None
    body: str | None = None
    attempt = 0
    while attempt < policy.max_attempts:
        attempt += 1
        try:
            reply = client.get(request, policy.timeout_ms / 1000.0, attempt)
            status, body = reply.status, reply.body
        except CallTimeout:
            status, body = None, None
        except Exception as err:  # such as a malformed address: trying again wouldn't help
            return CallResult(attempt, None, f"{type(err).__name__}: {err}", CLIENT_ERROR)
        if not policy.retryable(status):
            break
    return CallResult(attempt, status, body, outcome_of(status))


class HttpClient:
    """A blocking HTTP GET client; the request is the URL.

    Connection failures and socket timeouts count as no answer (timeout);
    HTTP error statuses are answers.
    """

    def __init__(self, headers: dict[str, str] | None = None) -> None:
        self.headers = headers or {}

    def get(self, request: Any, timeout_s: float, attempt: int) -> Reply:
        req = urllib.request.Request(str(request), headers=self.headers, method="GET")
        try:
            try:
                answer = urllib.request.urlopen(req, timeout=timeout_s)
            except urllib.error.HTTPError as err:
                answer = err
            with answer:
                return Reply(answer.status, answer.read().decode("utf-8", "replace"))
        except http.client.InvalidURL:
            raise
        except (http.client.HTTPException, OSError) as err:  # no answer, or one cut short
            raise CallTimeout(str(err)) from err


def percent_encoded(value: str | Column) -> Column:
    """Text for use inside a URL: each UTF-8 byte but ASCII letters, digits and ``-._~`` as ``%XX``.

    ``url_encode`` follows the rules of web forms instead, which write a space as ``+``.
    """
    form = F.url_encode(F.col(value) if isinstance(value, str) else value)
    return F.replace(F.replace(F.replace(form, F.lit("+"), F.lit("%20")), F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))


def with_parameters(address: str, **parameters: str | Column) -> Column:
    """A request URL per row: ``address`` with each column, encoded as in web forms, as a query parameter."""
    pairs = [F.concat(F.lit(name + "="), F.url_encode(F.col(c) if isinstance(c, str) else c))
             for name, c in parameters.items()]
    return F.concat_ws("?", F.lit(address), F.concat_ws("&", *pairs))


RESULT_DDL = "attempts INT, status INT, body STRING, outcome STRING"


def call_per_row(
    df: DataFrame,
    *,
    request: Column,
    client_factory: Callable[[], Client],
    policy: RetryPolicy = RetryPolicy(),
    concurrency: int = 8,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Call the service for every row: ``*keep, attempts, status, body, outcome``.

    ``request`` is what the client receives per row (a URL string, or a
    struct that arrives as a dict).  ``outcome`` is 'ok' for a final 2xx,
    'http_error' for another final status and 'timeout' when the last
    attempt got no answer; ``status`` and ``body`` are those of the last
    attempt, null after a timeout.  A request that the client can't make is
    'client_error', with the reason as ``body``.
    """
    if concurrency < 1:
        raise ValueError("concurrency must be positive")
    staged = df.select(*keep, request.alias("_request"))
    keep_fields = [f.simpleString() for f in staged.schema.fields if f.name in keep]
    schema = ", ".join(keep_fields + [RESULT_DDL])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = client_factory()
        with ThreadPoolExecutor(max_workers=concurrency) as pool:
            for batch in batches:
                requests = batch.column("_request").to_pylist()
                results = list(pool.map(lambda r: call_with_retries(client, r, policy), requests))
                columns = {name: batch.column(name) for name in keep}
                for name, kind in (("attempts", pa.int32()), ("status", pa.int32()), ("body", pa.string()),
                                   ("outcome", pa.string())):
                    columns[name] = pa.array([getattr(r, name) for r in results], kind)
                yield pa.RecordBatch.from_pydict(columns)

    return staged.mapInArrow(run, schema)


def call_once_per_target(df: DataFrame, *, target: Column, caller: str, call: Callable[[DataFrame], DataFrame],
                         keep: tuple[str, ...] = ()) -> DataFrame:
    """Call once for each distinct ``target`` and give the answer to every row that shares it.

    ``call`` gets a row per target, with the columns ``target`` and
    ``caller_id``, the lowest value of ``caller`` among its rows, and returns
    them with the answer's columns (see ``call_per_row``).  Its result is
    written to the shared folder before it is joined to the rows, so later
    actions call nothing.  Returns ``keep``, ``target``, ``caller_id`` and the
    answer.  Rows with a null target share one call.
    """
    asked = df.select(*keep, F.col(caller).alias("_caller"), target.alias("target"))
    answers = call(asked.groupBy("target").agg(F.min("_caller").alias("caller_id")))
    path = fresh_dir(df.sparkSession, "answers")
    answers.write.parquet(path)
    answers = df.sparkSession.read.schema(answers.schema).parquet(path).withColumnRenamed("target", "_target")
    joined = asked.join(answers, F.col("target").eqNullSafe(F.col("_target")))
    return joined.select(*keep, "target", *[c for c in answers.columns if c != "_target"])


def outcome_counts(results: DataFrame) -> DataFrame:
    """Per (outcome, status): ``elements`` and their total ``attempts``."""
    return results.groupBy("outcome", "status").agg(
        F.count(F.lit(1)).alias("elements"),
        F.sum("attempts").cast("bigint").alias("attempts"),
    )
