"""Result and error types for jobs that process multiple months."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

log = logging.getLogger(__name__)


class Refused(RuntimeError):
    """A month or the genre list could not be ingested; its stored data is unchanged."""


@dataclass(frozen=True)
class Outcome:
    """A job's successful months (``done``) and its rejected months with their reasons (``refused``)."""

    done: Sequence[date]
    refused: Mapping[date, str]

    def logged(self, job_name: str) -> "Outcome":
        """Log the outcome and return ``self``."""
        log.info(
            "%s: %d months done, %d refused",
            job_name,
            len(self.done),
            len(self.refused),
        )
        for reason in sorted(set(self.refused.values())):
            months = sorted(
                str(month)
                for month, month_reason in self.refused.items()
                if month_reason == reason
            )
            log.warning("%s refused %s: %s", job_name, ", ".join(months), reason)
        return self

    def raise_if_refused(self) -> None:
        """Raise ``Refused`` if any month was rejected."""
        if self.refused:
            raise Refused(
                "; ".join(
                    f"{month}: {reason}"
                    for month, reason in sorted(self.refused.items())
                )
            )
