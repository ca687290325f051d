"""MLlib text classifier, round-based training with early stopping, batch models."""
