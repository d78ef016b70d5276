"""CSV dialects used in the data lake, expressed as Spark CSV reader and writer options."""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class CsvDialect:
    """Quoting and trimming rules for CSV values.

    Attributes:
        doubles_quotes: whether embedded quotes are escaped by doubling instead of with a backslash.
        trims: whether leading and trailing characters up to U+0020 are stripped on write.
    """

    doubles_quotes: bool
    trims: bool

    def untrimmed(self) -> CsvDialect:
        return replace(self, trims=False)

    @property
    def write_options(self) -> dict[str, str]:
        ignore_whitespace = str(self.trims).lower()
        return {
            **self._quoting,
            "ignoreLeadingWhiteSpace": ignore_whitespace,
            "ignoreTrailingWhiteSpace": ignore_whitespace,
        }

    @property
    def read_options(self) -> dict[str, str]:
        # An explicit line separator stops the reader from normalizing line breaks inside values.
        return {**self._quoting, "multiLine": "true", "lineSep": "\n"}

    @property
    def _quoting(self) -> dict[str, str]:
        # When the escape character is a quote, the parser defaults charToEscapeQuoteEscaping to NUL, so override it.
        return (
            {"escape": '"', "charToEscapeQuoteEscaping": '"'}
            if self.doubles_quotes
            else {}
        )


# Spark's defaults, which consumers of the valid and invalid zones expect.
PUBLISHED_DIALECT = CsvDialect(doubles_quotes=False, trims=True)

# RFC 4180, as used by spreadsheets. All values round-trip, except that empty strings are read back as null.
LOSSLESS_DIALECT = CsvDialect(doubles_quotes=True, trims=False)
