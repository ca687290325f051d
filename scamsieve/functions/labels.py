"""Label expressions: exact dictionary lookup and lenient numeric parsing.

Unusable labels become null instead of failing the job, so a dirty source keeps
its good rows and the dropped ones can be counted.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

LEGIT = 0
SCAM = 1

# Label words of the labelled sources, matched exactly (case and spaces count).
SMS_LABELS = {"spam": SCAM, "1": SCAM, "ham": LEGIT, "0": LEGIT}
URL_LABELS = {"phishing": SCAM, "legitimate": LEGIT}

# All digits before the point that an int can have, and as many after it as still fit.
_NUMERIC = "decimal(38,28)"


def lookup_label(raw: Column | str, mapping: Mapping[str, int]) -> Column:
    """Exact, case- and space-sensitive lookup; other values and null give null."""
    raw_col = F.col(raw) if isinstance(raw, str) else raw
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(int(value))]
    return F.try_element_at(F.create_map(*pairs), raw_col).cast("int")


def parse_number(raw: Column | str) -> Column:
    """The label read as a decimal number; non-numeric values give null."""
    raw_col = F.col(raw) if isinstance(raw, str) else raw
    return raw_col.cast("string").try_cast(_NUMERIC)


def cast_label(raw: Column | str) -> Column:
    """The label as a number truncated toward zero; unparseable values give null."""
    return parse_number(raw).try_cast("int")


def numeric_label(raw: Column | str, accepted: tuple[int, ...] = (LEGIT, SCAM)) -> Column:
    """The label when it is a number equal to one of ``accepted``, else null.

    ``'1'`` and ``'1.0'`` both give 1; ``'0.5'``, ``'2'`` and ``'-1'`` give null.
    """
    value = parse_number(raw)
    return F.when(value.isin(*accepted), value.cast("int"))
