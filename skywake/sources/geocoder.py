"""Reverse geocoding clients and their retry and concurrency settings."""

from __future__ import annotations

import http.client
import math
import threading
import time
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import dataclass
from functools import partial
from typing import Protocol
from urllib.parse import urlencode, urlsplit

from pyspark.sql import Column

from skywake.functions.address import COUNTRIES, SUM_LIMIT, rule_address

HTTP_CLIENTS = 64
HTTP_CONNECTIONS = 8
_INITIAL_BACKOFF_S = 0.05


class NoAddressError(LookupError):
    """Raised when the geocoder has no address for the coordinates. Not retryable."""


class Geocoder(Protocol):
    """Interface for reverse geocoding clients."""

    def lookup(self, latitude: float, longitude: float) -> str:
        """Return a location's address. All errors except :class:`NoAddressError` are retryable."""

    def close(self) -> None:
        """Release connections."""


class RuleGeocoder:
    """Stub geocoder that returns the same results as :func:`~.functions.address.rule_address`."""

    def lookup(self, latitude: float, longitude: float) -> str:
        """Return a country derived from the sum of the coordinates."""
        coordinate_sum = latitude + longitude
        index = (
            int(math.fmod(coordinate_sum, len(COUNTRIES)))
            if abs(coordinate_sum) < SUM_LIMIT
            else -1
        )
        if index < 0:
            raise NoAddressError(latitude, longitude)
        return COUNTRIES[index]

    def close(self) -> None:
        """Do nothing; the stub holds no resources."""


class HttpGeocoder:
    """Client that sends ``GET <url>?latitude=..&longitude=..`` over one keep-alive connection.

    ``connect`` is a connection factory taking a host and a timeout. It defaults to the connection
    class for the URL's scheme.
    """

    def __init__(
        self,
        url: str,
        timeout_s: float = 10.0,
        connect: Callable[..., http.client.HTTPConnection] | None = None,
    ) -> None:
        url_parts = urlsplit(url)
        connection_classes = {
            "http": http.client.HTTPConnection,
            "https": http.client.HTTPSConnection,
        }
        if url_parts.scheme not in connection_classes:
            raise ValueError(f"not an http or https URL: {url}")
        self._prefix = (
            f"{url_parts.path or '/'}?{url_parts.query}{'&' if url_parts.query else ''}"
        )
        self._connection = (connect or connection_classes[url_parts.scheme])(
            url_parts.netloc, timeout=timeout_s
        )

    def lookup(self, latitude: float, longitude: float) -> str:
        """Request a location's address and return the response body on a 2xx status."""
        query = urlencode({"latitude": latitude, "longitude": longitude})
        try:
            self._connection.request("GET", self._prefix + query)
            response = self._connection.getresponse()
            body = response.read()
        except (OSError, http.client.HTTPException):
            self._connection.close()
            raise
        if 200 <= response.status < 300:
            return body.decode("utf-8", errors="replace")
        if (
            response.status >= 500
            or response.status == http.HTTPStatus.TOO_MANY_REQUESTS
        ):
            raise ConnectionError(f"the geocoder answered {response.status}")
        raise NoAddressError(latitude, longitude)

    def close(self) -> None:
        """Close the connection. A subsequent lookup reopens it."""
        self._connection.close()


@dataclass(frozen=True)
class GeocodingService:
    """Configuration for a job's address lookups.

    Attributes:
        connect: Picklable client factory. Each task reuses its clients for all lookups.
        retries: Maximum retries after a failed connection or lookup, with exponential backoff.
        clients: Number of tasks that run lookups, which limits the load on the service.
            If unset, Spark sizes partitions by bytes, which is suitable only for a fast client.
        connections: Number of concurrent lookups per task, each using its own client.
        expression: Builds an equivalent column expression over ``x`` and ``y``, for a geocoder
            that needs no remote calls. Jobs that only add addresses use it instead of clients.
    """

    connect: Callable[[], Geocoder] = RuleGeocoder
    retries: int = 0
    clients: int | None = None
    connections: int = 1
    expression: Callable[[], Column] | None = None

    @classmethod
    def at(
        cls,
        url: str | None,
        retries: int = 0,
        clients: int = HTTP_CLIENTS,
        connections: int = HTTP_CONNECTIONS,
    ) -> GeocodingService:
        """Return the HTTP service for ``url``, or the built-in stub if no URL is given."""
        return (
            cls(partial(HttpGeocoder, url), retries, clients, connections)
            if url
            else STUB_GEOCODING_SERVICE
        )


class ClientPool:
    """Per-task pool of geocoder clients. Suppresses all client connect, lookup and close errors."""

    def __init__(self, service: GeocodingService) -> None:
        self._service = service
        self._clients: dict[int, Geocoder] = {}
        self._threads = ThreadPoolExecutor(service.connections)

    def answers(
        self, latitudes: Iterable[float], longitudes: Iterable[float]
    ) -> list[str | None]:
        """Return the address of each location in input order, with None for failed lookups."""
        map_fn = self._threads.map if self._service.connections > 1 else map
        return list(map_fn(self._answer, latitudes, longitudes))

    def close(self) -> None:
        """Shut down the thread pool and close all clients."""
        self._threads.shutdown()
        for client in self._clients.values():
            with suppress(Exception):
                client.close()

    def _answer(self, latitude: float, longitude: float) -> str | None:
        thread_id = threading.get_ident()
        for attempt in range(self._service.retries + 1):
            try:
                if thread_id not in self._clients:
                    self._clients[thread_id] = self._service.connect()
                return self._clients[thread_id].lookup(latitude, longitude)
            except NoAddressError:
                break
            except Exception:
                if attempt < self._service.retries:
                    time.sleep(_INITIAL_BACKOFF_S * 2**attempt)
        return None


STUB_GEOCODING_SERVICE = GeocodingService(expression=rule_address)
