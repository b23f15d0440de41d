"""Model persistence. A saved model is a directory with two factor tables and a settings file."""

import json
import logging
from dataclasses import dataclass, replace

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.common import files
from reelmill.common.scratch import checkpoint
from reelmill.errors import InvalidInputError, MissingInputError
from reelmill.model import FactorModel, cast_to_storage_schema
from reelmill.schemas import FACTOR_SCHEMA
from reelmill.sources.tables import (
    create_literal_df,
    read_table,
    table_path,
    write_table,
)

_USERS = "user_factors"
_MOVIES = "item_factors"
_SETTINGS = "model_settings.json"
_INCOMPLETE_MARKER = "unfinished"
# Subdirectory names in MLlib's model format.
_MLLIB_USERS = "userFactors"
_MLLIB_MOVIES = "itemFactors"
_MLLIB_METADATA = "metadata"

log = logging.getLogger(__name__)


def save_model(
    model: FactorModel, location: str, for_mllib: bool = False
) -> FactorModel:
    """Save a model, overwriting any existing one, and return it reloaded from ``location``.

    The location is marked incomplete during the write, so a crash cannot leave a loadable mix of
    old and new factors. To replace a model that is being served, use a ``ModelRegistry``.

    If ``for_mllib`` is set or the location already holds an MLlib model, the model is also written
    in the format that ``ALSModel.load`` reads. Other files at the location are left untouched.
    """
    spark = model.users.sparkSession
    if ModelRegistry(spark, location).versions():
        raise InvalidInputError(
            f"{location} is a registry; publish the model to it instead"
        )
    for_mllib = for_mllib or files.exists(
        spark, files.join_path(location, _MLLIB_USERS)
    )
    if (
        for_mllib
        and not model.vectors().filter(F.col("id").try_cast("int").isNull()).isEmpty()
    ):
        raise InvalidInputError(
            f"An MLlib model, as at {location}, cannot hold ids beyond 32 bits"
        )
    settings = {**model.settings, "rank": model.rank}
    if model.location == files.qualify_path(spark, location):
        model = replace(
            model, users=checkpoint(model.users), movies=checkpoint(model.movies)
        )
    settings_path = files.join_path(location, _SETTINGS)
    files.write_text(spark, settings_path, _INCOMPLETE_MARKER)
    users = write_table(cast_to_storage_schema(model.users), location, _USERS)
    movies = write_table(cast_to_storage_schema(model.movies), location, _MOVIES)
    if for_mllib:
        _write_mllib_layout(FactorModel(users, movies, settings), location)
    files.write_text(spark, settings_path, json.dumps(settings, sort_keys=True))
    return load_model(spark, location)


def export_for_mllib(model: FactorModel, location: str) -> DataFrame:
    """Export a model for ``ALSModel.load``, overwriting any existing one.

    Only factors whose ID fits in 32 bits are exported. Returns the ``side`` and ``id`` of the
    excluded factors, whose IDs are never remapped.
    """
    fits_int32 = F.col("id").try_cast("int").isNotNull()
    excluded_ids = checkpoint(model.vectors().filter(~fits_int32).select("side", "id"))
    in_place = model.location == files.qualify_path(model.users.sparkSession, location)
    if in_place and not excluded_ids.isEmpty():
        raise InvalidInputError(
            f"Exporting over {location} would lose its ids beyond 32 bits"
        )
    filtered_model = replace(
        model,
        users=model.users.filter(fits_int32),
        movies=model.movies.filter(fits_int32),
    )
    settings = {**model.settings, "rank": model.rank}
    save_model(replace(filtered_model, settings=settings), location, for_mllib=True)
    return excluded_ids


def load_model(spark: SparkSession, location: str) -> FactorModel:
    """Load a model saved by ``save_model``, a ``ModelRegistry`` or MLlib's ALS."""
    if files.exists(spark, table_path(location, _USERS)):
        settings = _read_settings(spark, location)
        users = read_table(spark, table_path(location, _USERS), FACTOR_SCHEMA)
        movies = read_table(spark, table_path(location, _MOVIES), FACTOR_SCHEMA)
        return FactorModel(users, movies, settings, files.qualify_path(spark, location))
    if files.exists(spark, files.join_path(location, _MLLIB_USERS)):
        log.warning(
            "MLlib records only the rank; updates of %s use default settings", location
        )
        als_model = ALSModel.load(location)
        users = cast_to_storage_schema(als_model.userFactors)
        movies = cast_to_storage_schema(als_model.itemFactors)
        return FactorModel(
            users, movies, {"rank": als_model.rank}, files.qualify_path(spark, location)
        )
    registry = ModelRegistry(spark, location)
    return registry.load(registry.current_version())


@dataclass(frozen=True)
class ModelRegistry:
    """A directory of versioned models, where the highest published version is current.

    A version is published by a marker file once fully written and is then immutable, so its readers
    are unaffected by later versions. Only one publisher at a time is supported.
    """

    spark: SparkSession
    folder: str

    def versions(self) -> list[int]:
        """Return the published version numbers in ascending order."""
        markers = files.list_names(
            self.spark, files.join_path(self.folder, "_published")
        )
        return sorted(int(name) for name in markers if name.isdigit())

    def current_version(self) -> int:
        """Return the latest published version number, which is the one to serve."""
        versions = self.versions()
        if not versions:
            raise MissingInputError(f"No saved model at {self.folder}; train one first")
        return versions[-1]

    def load(self, version: int) -> FactorModel:
        """Load a published model version."""
        return load_model(self.spark, self._location(version))

    def publish(self, model: FactorModel) -> int:
        """Save the model as the next version, make it current and return its version number."""
        version = max(self.versions(), default=-1) + 1
        save_model(model, self._location(version))
        files.write_text(
            self.spark, files.join_path(self.folder, "_published", str(version)), ""
        )
        return version

    def _location(self, version: int) -> str:
        return files.join_path(self.folder, f"version-{version}")


def _write_mllib_layout(model: FactorModel, location: str) -> None:
    spark = model.users.sparkSession
    for name, factors in ((_MLLIB_USERS, model.users), (_MLLIB_MOVIES, model.movies)):
        mllib_factors = factors.withColumn("id", F.col("id").cast("int"))
        mllib_factors.write.parquet(files.join_path(location, name), mode="overwrite")
    metadata = {
        "class": "org.apache.spark.ml.recommendation.ALSModel",
        "timestamp": 0,
        "sparkVersion": spark.version,
        "uid": "ALS_reelmill",
        "paramMap": {
            "userCol": "user_id",
            "itemCol": "movie_id",
            "coldStartStrategy": "drop",
        },
        "defaultParamMap": {},
        "rank": model.rank,
    }
    metadata_df = create_literal_df(spark, "value string", [(json.dumps(metadata),)])
    metadata_df.coalesce(1).write.mode("overwrite").text(
        files.join_path(location, _MLLIB_METADATA)
    )


def _read_settings(spark: SparkSession, location: str) -> dict:
    path = files.join_path(location, _SETTINGS)
    if not files.exists(spark, path):
        return {}
    try:
        return json.loads(files.read_text(spark, path))
    except json.JSONDecodeError:
        raise InvalidInputError(
            f"The model at {location} was not saved completely"
        ) from None
