"""The requests that one task makes to the web service."""

import re
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from http import HTTPStatus
from http.client import HTTPConnection, HTTPException, HTTPSConnection
from typing import NamedTuple
from urllib.parse import urlsplit

from reelworks.sources.service import DEFAULT_WAIT_SECONDS

TIMEOUT_SECONDS = 10


class Response(NamedTuple):
    """One answer. It has no status after a timeout or a broken connection."""

    status: int | None = None
    retry_after: str | None = None
    body: str | None = None


Transport = Callable[[str, Mapping[str, str], float], Response]


class KeepAliveTransport:
    """GET requests to one host over a connection that each task opens once."""

    def __init__(self) -> None:
        self.connection: HTTPConnection | None = None

    def __call__(
        self, url: str, headers: Mapping[str, str], timeout: float
    ) -> Response:
        parts = urlsplit(url)
        reused = self.connection is not None
        if not reused:
            connect = HTTPSConnection if parts.scheme == "https" else HTTPConnection
            self.connection = connect(parts.netloc, timeout=timeout)
        try:
            self.connection.request(
                "GET", parts._replace(scheme="", netloc="").geturl(), headers=headers
            )
            response = self.connection.getresponse()
            body = response.read().decode("utf-8", "replace")
        except (OSError, HTTPException) as error:
            self.connection.close()
            self.connection = None
            # Servers hang up on idle connections; that is no answer to this request.
            return (
                self(url, headers, timeout)
                if reused and isinstance(error, ConnectionError)
                else Response()
            )
        return Response(response.status, response.getheader("Retry-After"), body)


@dataclass(frozen=True)
class Client:
    """How to reach the service. The token travels with the tasks, never in a plan or a log."""

    base_url: str
    token: str = field(repr=False)
    timeout: float = TIMEOUT_SECONDS
    transport: Transport = field(default_factory=KeepAliveTransport)
    sleep: Callable[[float], None] = time.sleep

    def replies(self, target: str, max_attempts: int) -> Iterator[Response]:
        """Request ``target`` until an answer is final or the attempts are spent."""
        headers = {
            "Accept": "application/json",
            "Authorization": f"Bearer {self.token}",
        }
        for attempts_left in reversed(range(max_attempts)):
            reply = self.transport(
                self.base_url.rstrip("/") + target, headers, self.timeout
            )
            yield reply
            pause = get_retry_delay(reply)
            if pause is None or not attempts_left:
                return
            if pause:
                self.sleep(pause)


def get_retry_delay(reply: Response) -> int | None:
    """The seconds to wait before asking again, or None if the answer is final."""
    if reply.status == HTTPStatus.TOO_MANY_REQUESTS:
        stated = re.fullmatch("[0-9]+", reply.retry_after or "")
        return int(stated[0]) if stated else DEFAULT_WAIT_SECONDS
    final = (
        reply.status in (None, HTTPStatus.OK) or reply.status >= HTTPStatus.BAD_REQUEST
    )
    return None if final else 0
