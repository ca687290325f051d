"""Fixed token-weight scoring model.

Logits are ``[0, z]`` with ``z = bias + sum of the weights of the distinct tokens of the
text that appear in the weight table``. The whole model is a short list of numbers, so it
becomes part of the expression, and scoring is a narrow map with no shuffle and no Python,
in batches and streams alike.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scamsieve.functions import text as TX

DEFAULT_BIAS = -2.0


@dataclass(frozen=True)
class TokenWeightModel:
    """A bias plus one weight per token; scores raw text into ``[0, z]`` logits."""

    weights: tuple[tuple[str, float], ...]
    bias: float = DEFAULT_BIAS
    max_tokens: int | None = None  # None: all tokens of a text

    @classmethod
    def from_table(
        cls,
        table: DataFrame,
        bias: float = DEFAULT_BIAS,
        max_tokens: int | None = None,
    ) -> "TokenWeightModel":
        """Load a ``(token, weight)`` table; a repeated token is an error."""
        rows = table.select("token", "weight").where(F.col("token").isNotNull()).collect()
        tokens = [r["token"] for r in rows]
        repeated = sorted(t for t, n in Counter(tokens).items() if n > 1)
        if repeated:
            raise ValueError(f"token-weight table repeats token(s): {repeated[:10]}")
        return cls(tuple((r["token"], float(r["weight"])) for r in rows), bias, max_tokens)

    def _known_tokens(self) -> Column:
        return F.array(*[F.lit(token) for token, _ in self.weights]).cast("array<string>")

    def _weight_map(self) -> Column:
        pairs: list[Column] = []
        for token, weight in self.weights:
            pairs += [F.lit(token), F.lit(float(weight))]
        if not pairs:
            return F.create_map().cast("map<string,double>")
        return F.create_map(*pairs)

    def z(self, text: Column | str) -> Column:
        """Scam logit ``z`` of a text column; null text gives null.

        ``array_intersect`` (a hash-set operation) keeps the distinct tokens that
        have a weight, so the weight lookups run only for those few tokens.
        """
        present = F.array_intersect(TX.tokens(text, self.max_tokens), self._known_tokens())
        wmap = self._weight_map()
        total = F.aggregate(
            present,
            F.lit(0.0),
            lambda acc, t: acc + F.coalesce(F.try_element_at(wmap, t), F.lit(0.0)),
        )
        return F.lit(self.bias) + total

    def logits(self, text: Column | str) -> Column:
        """``[0, z]`` as ``array<double>``; null text gives null.

        The null test is on the text, so the tokenising expression appears once.
        """
        text_col = F.col(text) if isinstance(text, str) else text
        return F.when(text_col.isNotNull(), F.array(F.lit(0.0), self.z(text_col)))

    def append_logits(self, df: DataFrame, text_col: str = "text", out_col: str = "logits") -> DataFrame:
        return df.withColumn(out_col, self.logits(text_col))
