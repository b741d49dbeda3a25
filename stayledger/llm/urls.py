"""Column functions for parsing URLs. Host and path are empty strings for nulls and for text without ``://``."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayledger.llm.tasks import sanitize_text

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def extract_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase its ASCII letters."""
    return ascii_lower(F.regexp_extract(sanitize_text(url), _HOST_AND_PATH, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(sanitize_text(url), _HOST_AND_PATH, 2)


def ascii_lower(text: Column) -> Column:
    """Lowercase only the ASCII letters in ``text``."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)
