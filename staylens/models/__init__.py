"""Statistical models of prices, demand and reviews. Model fitting is deterministic."""
