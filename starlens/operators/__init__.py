"""DataFrame operators of the rating-prediction jobs."""
