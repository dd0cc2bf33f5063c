"""A fake postal service that makes no network calls and logs each request to a file."""

from __future__ import annotations

import time
from pathlib import Path

from tallymart.sources.postal_service import HttpService


class FakePostalService:
    """Serves fake addresses. The postal code's last digit sets the outcome: 1 not found, 2 HTTP 500, 3 ConnectionError."""

    def __init__(self, folder: Path, seconds_per_request: float = 0.0) -> None:
        self._log = log_path = folder / "requests.log"
        log_path.touch()

        def fetch(url: str, timeout: float) -> tuple[int, str]:
            start_time = time.time()
            time.sleep(seconds_per_request)
            with log_path.open("a") as log_file:
                log_file.write(f"{url} {timeout} {start_time} {time.time()}\n")
            if url.endswith("3"):
                raise ConnectionError
            error_responses = {"1": (200, '{"erro": true}'), "2": (500, "")}
            return error_responses.get(
                url[-1], (200, '{"localidade": "Vila", "uf": "XA"}')
            )

        self.service = HttpService("CODE", fetch)

    def requests(self) -> list[tuple[str, float, float, float]]:
        """Return the postal code, timeout, start time and end time of each logged request."""
        return [
            (code, *map(float, times))
            for code, *times in map(str.split, self._log.read_text().splitlines())
        ]

    def codes(self) -> list[str]:
        """Return the requested postal codes in sorted order, including duplicates."""
        return sorted(code for code, *_ in self.requests())
