"""Fake HTTP backend for tests that selects responses by URL and logs every request to a file."""

from pathlib import Path

from shardlearn.sources.fetchers import UrlFetcher
from tests.support import solid_png

PHOTO_BYTES = solid_png((10, 20, 30))

# Responses keyed by the URL's last path segment. Any other URL raises, simulating a timeout.
RESPONSES = {
    "good": (200, PHOTO_BYTES),
    "placeholder": (404, PHOTO_BYTES),
    "page": (200, b"<html>Moved</html>"),
    "cut": (200, PHOTO_BYTES[:-20]),
    "garbled": (200, PHOTO_BYTES[:40] + b"????" + PHOTO_BYTES[44:]),
}


class FakeWeb:
    def __init__(self, folder):
        self._journal = Path(folder) / "requests.txt"
        self._journal.touch()
        log_path = str(self._journal)
        responses = dict(RESPONSES)

        def get(url):
            with open(log_path, "a") as file:
                file.write(f"{url}\n")
            return responses[url.rpartition("/")[2]]

        self.fetcher = UrlFetcher(get, threads=4)

    def requests(self):
        return sorted(self._journal.read_text().splitlines())
