"""Score job: attach a verdict to every row of a table.

The model is loaded once per run: either a saved MLlib pipeline (a folder) or a
fixed token-weight table. Scoring is a narrow map -- no shuffle -- so it scales
with the input's partitions. Input columns are kept; the text is scored as
given unless ``clean=True`` applies the corpus cleaning first.

Run from the command line::

    python -m scamsieve.plans.score --input /data/inbound --text-col text \\
        --model /models/m --out /data/scored
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from scamsieve.functions import scores as S
from scamsieve.functions import text as TX
from scamsieve.operators.fixed_model import TokenWeightModel
from scamsieve.sources import schemas
from scamsieve.sources.tables import SourceUnavailable, read_declared, write_table

VERDICT_COLUMNS = ["label", "confidence", "scam_probability", "legit_probability"]


def load_fixed_model(
    spark: SparkSession, weights_path: str, bias: float = -2.0, max_tokens: int | None = None
):
    """Load a token-weight table as a scorer; a missing table is a clear error."""
    try:
        table = read_declared(spark, weights_path, schemas.TOKEN_WEIGHTS)
    except SourceUnavailable as exc:
        raise FileNotFoundError(f"scoring model not found at {weights_path}: {exc}") from exc
    return TokenWeightModel.from_table(table, bias=bias, max_tokens=max_tokens)


def score_frame(df: DataFrame, model, text_col: str = "text", clean: bool = False) -> DataFrame:
    """``df`` plus ``label, confidence, scam_probability, legit_probability``."""
    if clean:
        work = df.withColumn("_scored_text", TX.clean_text(text_col))
        scored = model.append_logits(work, "_scored_text", "_logits").drop("_scored_text")
    else:
        scored = model.append_logits(df, text_col, "_logits")
    return S.with_verdict(scored, "_logits").drop("_logits")


def score(
    spark: SparkSession,
    input_df: DataFrame,
    model,
    output_path: str,
    text_col: str = "text",
    clean: bool = False,
    mode: str = "errorifexists",
) -> DataFrame:
    """Score ``input_df`` with a loaded model, write the rows and return the table."""
    return write_table(score_frame(input_df, model, text_col, clean), output_path, mode)


def load_any_model(spark: SparkSession, path: str):
    """A saved pipeline folder, or else a token-weight table."""
    from scamsieve.model.classifier import is_saved_model, load_model

    if is_saved_model(spark, path):
        return load_model(spark, path)
    return load_fixed_model(spark, path)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Score a table of texts.")
    parser.add_argument("--input", required=True, help="table to score")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--text-col", default="text")
    parser.add_argument("--model", required=True, help="saved pipeline folder or token-weight table")
    parser.add_argument("--out", required=True, help="output folder for the scored table")
    parser.add_argument("--clean", action="store_true", help="apply the corpus text cleaning first")
    args = parser.parse_args(argv)
    from scamsieve.session import build_session

    spark = build_session()
    model = load_any_model(spark, args.model)
    df = spark.read.format(args.format).load(args.input)
    score(spark, df, model, args.out, args.text_col, args.clean).show(truncate=60)


if __name__ == "__main__":
    main()
