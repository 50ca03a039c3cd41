"""The storage layout of the warehouse."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from carelens.session import get_shared_folder
from carelens.sources.files import Folder
from carelens.sources.layer import Layer

RAW = "raw"
STAGING = "stg"
MART = "dm"


class Warehouse:
    """A root folder with one subfolder per layer. The raw, staging and mart folders are created if missing.

    Omitting `root` creates a trial warehouse in a new folder under the cluster's shared folder. Its
    views default to a separate catalog schema, so they do not overwrite the production views. Each
    method reopens its layer at the latest published release.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, schema: str | None = None
    ) -> None:
        self.spark = spark
        self.root = Folder(
            spark,
            root or f"{get_shared_folder(spark)}/carelens-warehouse-{uuid.uuid4().hex}",
        ).url
        self.schema = schema or (MART if root else f"{MART}_trial")
        for name in (RAW, STAGING, MART):
            Folder(spark, f"{self.root}/{name}").create()

    def layer(self, name: str) -> Layer:
        """Open the layer in the subfolder `name`."""
        return Layer(self.spark, f"{self.root}/{name}")

    def raw(self) -> Layer:
        """Open the raw layer, which stores source rows as delivered."""
        return self.layer(RAW)

    def staging(self) -> Layer:
        """Open the staging layer, which stores validated copies of the raw tables."""
        return self.layer(STAGING)

    def mart(self) -> Layer:
        """Open the mart layer, which stores the star schema."""
        return self.layer(MART)

    def exports(self) -> Folder:
        """Return the folder of dashboard CSV exports, which have fixed file names."""
        return Folder(self.spark, f"{self.root}/exports")

    def extracts(self) -> Layer:
        """Open the layer that stores snapshots, samples and summaries of the views."""
        return self.layer("extracts")

    def model(self, name: str) -> Layer:
        """Open the layer that stores one fitted model and its scores."""
        return self.layer(f"models/{name}")

    def live(self, name: str) -> Layer:
        """Open the layer that stores the tables maintained by one stream."""
        return self.layer(f"live/{name}")
