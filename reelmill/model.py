"""The recommendation model: one latent factor vector per user and one per movie."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class AlsSettings:
    """Alternating least squares (ALS) hyperparameters. The defaults match the production model.

    A vector's penalty is ``regularization`` times its number of ratings times its squared L2 norm.
    With ``implicit`` feedback, a rating r means "liked", with confidence 1 + ``alpha`` * r.
    """

    rank: int = 10
    iterations: int = 10
    regularization: float = 0.1
    alpha: float = 1.0
    implicit: bool = True
    seed: int = 42


@dataclass(frozen=True)
class FactorModel:
    """User and movie factor tables, each with ``id`` and ``features`` columns.

    A user's score for a movie is the dot product of their vectors. ``settings`` holds the recorded
    hyperparameters, and ``location`` is the path the tables are read from, if the model was loaded.
    """

    users: DataFrame
    movies: DataFrame
    settings: Mapping[str, object] = field(default_factory=dict)
    location: str | None = None

    @cached_property
    def rank(self) -> int:
        """The number of latent factors, taken from ``settings`` or inferred from the tables."""
        if "rank" in self.settings:
            return self.settings["rank"]
        for factors in (self.movies, self.users):
            if first_row := factors.select(F.size("features")).first():
                return first_row[0]
        return AlsSettings.rank

    def fit_settings(self) -> AlsSettings:
        """Return the settings for updating the model, using defaults for any not recorded."""
        return AlsSettings(**{**self.settings, "rank": self.rank})

    def vectors(self) -> DataFrame:
        """Union both factor tables, adding a ``side`` column set to ``user`` or ``movie``."""
        users = self.users.select(F.lit("user").alias("side"), "id", "features")
        movies = self.movies.select(F.lit("movie").alias("side"), "id", "features")
        return users.unionByName(movies)


def cast_to_storage_schema(factors: DataFrame) -> DataFrame:
    """Cast a factor table to the schema used by saved models."""
    return factors.select(
        F.col("id").cast("bigint"), F.col("features").cast("array<float>")
    )
