"""JSON APIs read on executors.

A table of requests (one row per endpoint, entity or time window) is spread
over tasks; each task calls the transport for its requests, follows
``next_page`` until it is absent, and returns one row per page with the HTTP
status and raw body. The transport is a plain function passed in by the
caller (so tests and other protocols plug in the same way); an HTTP error
status fails the task unless ``keep_errors`` is set.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame

PAGE_SCHEMA = "request_id string, page_no int, status_code int, body string"

#: fetch(request: dict, page_token: str | None) -> (status_code, body text)
Fetch = Callable[[dict, "str | None"], tuple[int, str]]


#: Pages returned to Spark at a time.
PAGES_HELD = 100


def _request_pages(fetch: Fetch, request: dict, keep_errors: bool) -> Iterator[dict]:
    """Every page of one request. A page token seen before would page for ever, so it fails the task."""
    name, token, page, seen = str(request["request_id"]), None, 0, set()
    while True:
        status, body = fetch(request, token)
        yield {"request_id": name, "page_no": page, "status_code": status, "body": body}
        if status != 200:
            if not keep_errors:
                raise RuntimeError(f"request {name} page {page}: HTTP {status}")
            return
        try:
            token = json.loads(body).get("next_page")
        except (ValueError, AttributeError):
            return
        if not token:
            return
        if token in seen:
            raise RuntimeError(f"request {name} page {page}: page token {token!r} was given before")
        seen.add(token)
        page += 1


def _pages(fetch: Fetch, keep_errors: bool):
    schema = pa.schema([("request_id", pa.string()), ("page_no", pa.int32()), ("status_code", pa.int32()),
                        ("body", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        requests = (request for batch in batches for request in batch.to_pylist())
        pages = (page for request in requests for page in _request_pages(fetch, request, keep_errors))
        while held := list(islice(pages, PAGES_HELD)):
            yield pa.RecordBatch.from_pylist(held, schema=schema)

    return run


def read_json_api(requests: DataFrame, fetch: Fetch, *, keep_errors: bool = False) -> DataFrame:
    """All pages of every request row (which must carry ``request_id``)."""
    return requests.mapInArrow(_pages(fetch, keep_errors), PAGE_SCHEMA)
