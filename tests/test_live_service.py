"""Test live fetching through an in-process transport. The service, its URLs and its responses are fake."""

import io
import json
import urllib.error
from datetime import date
from urllib.parse import parse_qsl, urlsplit

import pytest
from garoa.collection import http
from garoa.collection.live import LiveService
from garoa.functions.clock import Period
from garoa.sources.tables import Table
from tests.rows import values

PERIOD = Period(date(2025, 11, 11), date(2025, 11, 11))


@pytest.fixture
def asked(tmp_path):
    path = tmp_path / "urls.txt"
    path.touch()
    return path


@pytest.fixture
def service_with(tmp_path, asked):
    def fake_transport(url, timeout_s):
        """Respond by latitude: 1 succeeds, 2 succeeds on the third try, 3 gets a 429 from the archive, 4 times out."""
        with asked.open("a") as request_log:
            request_log.write(url + "\n")
        query = dict(parse_qsl(urlsplit(url).query))
        latitude = float(query["latitude"])
        if latitude == 4 or (latitude == 2 and asked.read_text().count(url) < 3):
            raise TimeoutError("timed out")
        if latitude == 3 and "/archive" in url:
            return 429, "{}"
        return 200, json.dumps(
            {
                "daily" if "daily" in query else "hourly": {
                    "time": ["2025-11-10T23:00", "2025-11-11T00:00"]
                }
            }
        )

    def make_service(**overrides):
        urls = ("https://weather.invalid/archive", "https://weather.invalid/forecast")
        defaults = {"transport": fake_transport, "calls_per_second": 1000, "tasks": 2}
        return LiveService(*urls, str(tmp_path / "calls"), **{**defaults, **overrides})

    return make_service


def test_get_returns_status_and_body_on_http_error(monkeypatch):
    def raise_http_error(url, timeout):
        raise urllib.error.HTTPError(
            url, 503, "busy", {}, io.BytesIO("até já".encode())
        )

    monkeypatch.setattr("urllib.request.urlopen", raise_http_error)
    assert http.get("https://weather.invalid", 1) == (503, "até já")
