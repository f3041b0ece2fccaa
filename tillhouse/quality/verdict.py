"""Pass/fail results for data quality checks."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row

MAX_EXAMPLES = 5


class CheckFailedError(RuntimeError):
    """Raised when an enforced data quality check fails."""


@dataclass(frozen=True)
class Verdict:
    """The result of `check`, with a few example failures and, if available, a DataFrame of all `findings`."""

    check: str
    examples: tuple[Row, ...]
    findings: DataFrame | None = field(default=None, compare=False)

    @classmethod
    def on(cls, check_name: str, findings_df: DataFrame) -> "Verdict":
        """Create a verdict that passes if `findings_df` is empty."""
        return cls(check_name, tuple(findings_df.take(MAX_EXAMPLES)), findings_df)

    @property
    def passed(self) -> bool:
        return not self.examples

    def require(self) -> None:
        """Raise `CheckFailedError` if the check failed."""
        if not self.passed:
            raise CheckFailedError(str(self))

    def __str__(self) -> str:
        heading = f"{self.check}: {'passed' if self.passed else 'failed, for example'}"
        return "\n  ".join(
            [heading, *(str(example.asDict()) for example in self.examples)]
        )
