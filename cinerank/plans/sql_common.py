"""SQL building blocks for the DuckDB statements that state each query's result.

The statements run over views named after the tables (``ratings``, ``movies``,
``profiles``, ``rating_lines``, ``movie_lines``).
"""

# Valid ratings: four non-null fields and a rating that is a number.
VALID_CTE = """valid AS (
    SELECT user_id, movie_id, rating, ts FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
      AND ts IS NOT NULL AND NOT isnan(rating)
)"""

# One row per movie and blank-trimmed genre label.
GENRES_CTE = """movie_genres AS (
    SELECT movie_id, trim(g, ' \t') AS genre
    FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS g FROM movies WHERE genres IS NOT NULL)
)"""

# Valid ratings paired with each genre of their movie.
RATED_CTE = VALID_CTE + """,
""" + GENRES_CTE + """,
rated AS (
    SELECT g.genre, v.user_id, v.movie_id, v.rating FROM valid v JOIN movie_genres g USING (movie_id)
)"""


def round1(expr: str) -> str:
    """Python-style rounding to one decimal in DuckDB (printf rounds the binary value)."""
    return f"CAST(printf('%.1f', {expr}) AS DOUBLE)"
