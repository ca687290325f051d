"""Column expressions: text cleaning, tokens, labels, order keys, probabilities and verdicts."""
