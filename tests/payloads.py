"""Builders for synthetic landing-table responses."""

from __future__ import annotations

import json
from itertools import count

from courselake.schemas import ACCESSED_AT
from tests.support import at

_RESPONSE_IDS = count(1)


def group(reference: str | None, **members: object) -> dict:
    return {
        "groupValue": "g",
        "doclist": {"docs": [{"Course_Ref_No": reference, **members}]},
    }


def page_body(*groups: object) -> str:
    return json.dumps({"grouped": {"GroupID": {"groups": groups}}})


def page(
    *groups: object,
    crawl: int = 1,
    offset: int = 0,
    day: float = 10,
    **overrides: object,
) -> dict:
    request = {"crawl_id": crawl, "page_offset": offset}
    return _response(page_body(*groups), day, {**request, **overrides})


def document_body(reference: str | None, **members: object) -> str:
    return json.dumps({"data": {"courseReferenceNumber": reference, **members}})


def document(
    key: str | None, members: dict | None = None, day: float = 10, **overrides: object
) -> dict:
    return _response(
        document_body(key, **(members or {})), day, {"request_key": key, **overrides}
    )


def _response(body: str, day: float, overrides: dict) -> dict:
    return {
        "response_id": next(_RESPONSE_IDS),
        "status": 200,
        "body": body,
        ACCESSED_AT: at(day),
        **overrides,
    }
