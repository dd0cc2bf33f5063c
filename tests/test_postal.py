"""Tests for postal lookups. All responses are synthetic and no test opens a network connection."""

from __future__ import annotations

import io
import urllib.error
import urllib.request
import urllib.response

import pytest

from tallymart.operators.postal import PostalLookup, parse_postal_responses
from tallymart.plans.deliveries import refresh_postal_cache
from tallymart.queries.loading import POSTAL_URL_SETTING, postal_lookup_live
from tallymart.schemas import POSTAL_RESPONSES_SCHEMA
from tallymart.sources.postal_service import http_get
from tests.support.compare import collect_sorted_rows
from tests.support.inputs import (
    make_dataframe,
    make_sale,
    make_typed_sales,
    write_inputs,
)
from tests.support.postal import FakePostalService

RESPONSE_BODY_CASES = {
    ' {"uf": "X\\u00c1", "more": {"uf": [1]}}\n': (None, "XÁ", "ok"),
    '{"localidade": 12}': ("12", None, "ok"),
    '{"localidade": "", "uf": null}': ("", None, "ok"),
    "{}": (None, None, "not_found"),
    '{"UF": "XA"}': (None, None, "not_found"),
    **dict.fromkeys(
        ["", "null", "1", '"text"', "[]", '[{"uf": "XA"}]', "<html>", None],
        (None, None, "error"),
    ),
    **dict.fromkeys(
        ["{'uf': 'XA'}", '{"uf": "XA",}', '{"uf": "XA"', '{"uf": "XA", "a": NaN}'],
        (None, None, "error"),
    ),
    **{
        f'{{"uf": "XA"}}{suffix}': (None, None, "error")
        for suffix in ("x", "}", "]", "{}", ",{}", ',"a":1')
    },
}


def make_sales_with_postal_codes(spark, *codes):
    return make_typed_sales(spark, [make_sale(zip_raw=code) for code in codes])


def test_response_body_must_be_single_valid_json_object(spark):
    responses = make_dataframe(
        spark,
        [
            (f"{index:08}", 200, 1, body)
            for index, body in enumerate(RESPONSE_BODY_CASES)
        ],
        POSTAL_RESPONSES_SCHEMA,
    )
    assert (
        dict(
            zip(
                RESPONSE_BODY_CASES,
                (
                    row[1:]
                    for row in collect_sorted_rows(parse_postal_responses(responses))
                ),
            )
        )
        == RESPONSE_BODY_CASES
    )


def test_lookup_requests_each_valid_code_once_and_keeps_failed_rows(
    spark, layer, tmp_path
):
    fake = FakePostalService(tmp_path)
    sales = make_sales_with_postal_codes(
        spark,
        "00000-010",
        "00000010",
        "00000011",
        "00000012",
        "00000013",
        "123",
        "",
        None,
    )
    lookup_table = layer.table("lookups").overwrite(
        PostalLookup(fake.service).resolve(sales)
    )
    assert collect_sorted_rows(lookup_table.read()) == [
        ("", None, None, "invalid"),
        ("00000010", "Vila", "XA", "ok"),
        ("00000011", None, None, "not_found"),
        ("00000012", None, None, "error"),
        ("00000013", None, None, "error"),
        ("123", None, None, "invalid"),
    ]
    assert fake.codes() == ["00000010", "00000011", "00000012", "00000013"]
    assert {timeout for _, timeout, _, _ in fake.requests()} == {2.0}


def test_concurrency_is_bounded_and_timeouts_are_errors(spark, tmp_path):
    fake = FakePostalService(tmp_path, seconds_per_request=0.05)
    lookup = PostalLookup(fake.service, timeout_ms=20, max_concurrency=3)
    assert set(
        collect_sorted_rows(
            lookup.resolve(
                make_sales_with_postal_codes(spark, *(f"{n:07}0" for n in range(40)))
            ),
            "status",
        )
    ) == {("error",)}
    intervals = [(start, end) for _, _, start, end in fake.requests()]
    assert (
        max(
            sum(start <= timestamp < end for start, end in intervals)
            for timestamp, _ in intervals
        )
        <= 3
    )


def test_cache_refresh_requests_only_new_and_failed_codes(spark, layer, tmp_path):
    fake = FakePostalService(tmp_path)
    cache = layer.table("cache")
    shared_codes = ["00000010", "00000011", "00000012"]
    history_codes = [*shared_codes, "00000022"]
    delivery_codes = [*shared_codes, "00000020", "1"]
    for delivery_id, codes in (
        ("a", history_codes),
        ("b", delivery_codes),
        ("b", delivery_codes),
    ):
        refresh_postal_cache(
            cache,
            make_sales_with_postal_codes(spark, *codes),
            PostalLookup(fake.service),
            delivery_id,
        )
    assert fake.codes() == sorted([*history_codes, "00000012", "00000020"])
    requested = cache.read().where("asked_by = 'b'")
    assert collect_sorted_rows(requested, "zip_code", "added_by") == [
        ("00000012", "a"),
        ("00000020", "b"),
    ]


@pytest.mark.parametrize(
    ("status", "expected"), [(200, (200, "São")), (503, (503, None))]
)
def test_http_get_passes_timeout_and_returns_status(monkeypatch, status, expected):
    def fake_urlopen(url, timeout):
        assert timeout == 2
        if status != 200:
            raise urllib.error.HTTPError(url, status, "", {}, io.BytesIO())
        return urllib.response.addinfourl(io.BytesIO("São".encode()), {}, url, status)

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert http_get("https://postal.example/", 2) == expected


def test_live_lookup_handles_unreachable_service(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(POSTAL_URL_SETTING, "no-such-scheme://CODE")
    input_dir = write_inputs(
        tmp_path, {"staged_sales": [make_sale(), make_sale(zip_raw="12")]}
    )
    lookups = postal_lookup_live(session, input_dir)
    assert collect_sorted_rows(lookups, "zip_code", "status") == [
        ("01310100", "error"),
        ("12", "invalid"),
    ]
