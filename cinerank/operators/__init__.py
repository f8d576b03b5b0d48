"""DataFrame-to-DataFrame operators: genres, statistics, ranking, similarity, recommendation."""
