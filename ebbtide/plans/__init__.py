"""Multi-step jobs: graphs, models, explanations and metrics."""
