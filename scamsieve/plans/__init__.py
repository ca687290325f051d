"""End-to-end jobs (prepare, train, evaluate, score) and named queries over a folder of tables."""
