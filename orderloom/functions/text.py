"""Text functions whose results don't depend on the locale of the JVM."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    collate,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    trim,
    upper,
)

WORD = r"[\p{L}\p{M}\p{N}]+"


def upper_sql(text: str) -> str:
    """Return SQL for Unicode uppercasing. Plain `upper` yields a dotted I in a Turkish locale."""
    return f"collate(upper(collate({text}, 'UNICODE')), 'UTF8_BINARY')"


def words(text: Column) -> Column:
    """Split text into case-folded alphanumeric tokens, preserving their order."""
    case_folded = collate(lower(upper(collate(text, "UNICODE"))), "UTF8_BINARY")
    return regexp_extract_all(case_folded, lit(WORD), 0)


def normalize_spelling(text: Column) -> Column:
    """Strip accents and extra spaces. Only the NFD normalization runs outside the JVM."""

    @arrow_udf("string")
    def normalize_nfd(texts: pa.Array) -> pa.Array:
        return pc.utf8_normalize(texts, "NFD")

    unaccented = regexp_replace(normalize_nfd(text), r"\p{M}", "")
    return trim(regexp_replace(unaccented, " +", " "))
