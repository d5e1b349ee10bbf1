"""Exceptions raised when a job's input is invalid."""

from collections.abc import Mapping


class TillwrightError(Exception):
    """Base class for the library's own exceptions."""


class InputError(TillwrightError):
    """A required table or column is missing."""


class QualityGateError(TillwrightError):
    """The data failed a quality gate. ``failures`` maps each failed check to its row count."""

    def __init__(self, gate: str, failures: Mapping[str, int], hint: str = ""):
        self.gate = gate
        self.failures = dict(sorted(failures.items()))
        details = ", ".join(
            f"{check}={row_count}" for check, row_count in self.failures.items()
        )
        super().__init__(f"the {gate} gate failed: {details}{hint and '; '}{hint}")
