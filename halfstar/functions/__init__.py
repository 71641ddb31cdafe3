"""Column expressions and small aggregate helpers used across the operators."""

from halfstar.functions.columns import (
    HALF_STAR_VALUES,
    MAIN_GENRES,
    RATING_MAX,
    RATING_MIN,
    clamp,
    double_grid,
    exact_ceil,
    genre_flag_name,
    genre_flags,
    latest_rating_winner,
    on_half_star_grid,
    rmse_columns,
    seeded_hash,
)

__all__ = [
    "HALF_STAR_VALUES", "MAIN_GENRES", "RATING_MAX", "RATING_MIN", "clamp", "double_grid",
    "exact_ceil", "genre_flag_name", "genre_flags", "latest_rating_winner",
    "on_half_star_grid", "rmse_columns", "seeded_hash",
]
