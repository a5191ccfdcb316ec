"""Features, rating predictors, recommenders and other learned models."""
