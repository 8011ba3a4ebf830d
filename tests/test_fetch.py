"""Fetch tests that use stub functions and synthetic files as endpoints, with no network access."""

from __future__ import annotations

import io
import json
from email.message import Message
from itertools import count
from urllib.error import HTTPError

import pytest
from courselake.plans.fetch import fetch_listing_pages
from courselake.sources import transports
from courselake.sources.transports import http_get
from tests.payloads import group, page
from tests.support import rows_of, write_catalogue


def test_replayed_crawl_uses_latest_response_and_stops_at_missing_page(spark, tmp_path):
    pages = [
        page(offset=48, day=1, status=500),
        *[page(group("C1"), offset=offset) for offset in (0, 48, 72, 120)],
    ]
    result_df = fetch_listing_pages(
        spark, write_catalogue(tmp_path, listing_pages=pages), start_row=50
    )
    assert rows_of(result_df, "page_offset", "outcome") == [
        (48, "loaded"),
        (72, "loaded"),
        (96, "unanswered"),
    ]


def test_http_get_url_encodes_keys_and_returns_http_errors_as_responses(monkeypatch):
    requests = []

    def raise_not_found(request, timeout):
        requests.append(request)
        raise HTTPError(
            request.full_url,
            404,
            "Not Found",
            Message(),
            io.BytesIO("déjà parti".encode()),
        )

    monkeypatch.setattr(transports, "urlopen", raise_not_found)
    send = http_get(
        "https://catalogue.example/courses/{request_key}",
        headers={"Accept": "application/json"},
    )
    assert send(request_key="A/1 ?") == (404, "déjà parti")
    assert requests[0].full_url == "https://catalogue.example/courses/A%2F1%20%3F"
    assert requests[0].get_header("Accept") == "application/json"
