"""Expressions over a two-logit column ``[legit, scam]``.

Any scorer (a fitted pipeline, a fixed token-weight table, a user's batch
function) only has to append such a column; predictions, probabilities,
verdicts, review lines and losses are derived from it here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

THRESHOLD = 0.5
DIGITS = 4
SCAM_WORDING = "SCAM DETECTED"
LEGIT_WORDING = "LEGIT"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def legit_logit(logits: Column | str) -> Column:
    return F.get(_col(logits), 0)


def scam_logit(logits: Column | str) -> Column:
    return F.get(_col(logits), 1)


def predicted_class(logits: Column | str) -> Column:
    """1 (scam) when the scam logit is strictly larger, else 0; ties are legit."""
    return (scam_logit(logits) > legit_logit(logits)).cast("int")


def scam_probability(logits: Column | str) -> Column:
    """Softmax share of the scam logit, ``1 / (1 + e^(a - b))``.

    Written so that no intermediate is infinite over infinite: for ``[-1000,
    1000]`` the exponent overflows to infinity and the result is exactly 1.0.
    """
    return F.lit(1.0) / (F.lit(1.0) + F.exp(legit_logit(logits) - scam_logit(logits)))


def legit_probability(logits: Column | str) -> Column:
    """Softmax share of the legit logit, ``1 / (1 + e^(b - a))``."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(scam_logit(logits) - legit_logit(logits)))


def verdict_columns(
    logits: Column | str,
    threshold: float = THRESHOLD,
    digits: int = DIGITS,
) -> dict[str, Column]:
    """Label, confidence and both probabilities, rounded after the label is decided.

    The label is ``scam`` only when the unrounded scam probability is above the
    threshold, so a scam row may show 0.5. Null logits give null fields.
    """
    p = scam_probability(logits)
    q = legit_probability(logits)
    label = F.when(p > F.lit(threshold), F.lit("scam")).when(p.isNotNull(), F.lit("legit"))
    return {
        "label": label,
        "confidence": F.round(F.greatest(p, q), digits),
        "scam_probability": F.round(p, digits),
        "legit_probability": F.round(q, digits),
    }


def with_verdict(df, logits: Column | str = "logits", **kwargs):
    """Append ``label, confidence, scam_probability, legit_probability``."""
    cols = verdict_columns(logits, **kwargs)
    return df.withColumns(cols)


def verdict_wording(label: Column | str, scam: str = SCAM_WORDING, legit: str = LEGIT_WORDING) -> Column:
    lab = _col(label)
    return F.when(lab == F.lit("scam"), F.lit(scam)).when(lab.isNotNull(), F.lit(legit))


def percent_text(confidence: Column | str, digits: int = 1) -> Column:
    """A rounded probability as a percentage with one decimal, e.g. ``87.4%``.

    The arithmetic is decimal, so 0.8735 becomes 87.35 and then 87.4 exactly.
    """
    pct = F.round(_col(confidence).cast("decimal(12,6)") * F.lit(100), digits)
    return F.concat(pct.cast(f"decimal(10,{digits})").cast("string"), F.lit("%"))


def scores_text(scam_p: Column | str, legit_p: Column | str) -> Column:
    """``scam=0.1192  legit=0.8808`` from the rounded probabilities."""
    return F.format_string("scam=%.4f  legit=%.4f", _col(scam_p), _col(legit_p))


def cross_entropy(logits: Column | str, label: Column | str) -> Column:
    """Per-row loss ``ln(e^a + e^b) - logit of the true class``.

    Computed as ``max(m, 0) + ln(1 + e^-|m|)`` with ``m`` the wrong-class logit
    minus the true-class logit, which stays finite for logits of magnitude 1000.
    """
    a, b = legit_logit(logits), scam_logit(logits)
    lab = _col(label)
    m = F.when(lab == F.lit(1), a - b).otherwise(b - a)
    return F.greatest(m, F.lit(0.0)) + F.log1p(F.exp(-F.abs(m)))
