"""Storage zones and catalog databases of one deployment.

``landing`` holds the exports as delivered (one file or folder per entity),
``processing`` the converted, cleaned and joined tables, ``delivery`` what is
published to consumers.  Every table name maps to one folder per zone.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import SparkSession

from ..sources.files import landing_file, table_path
from .session import lake_root

# Session setting naming the format of the landing exports.
LANDING_FORMAT_CONF = "spark.marketlake.landingFormat"


@dataclass(frozen=True)
class Lake:
    landing: str
    processing: str
    delivery: str
    processing_db: str = "processing_zone"
    delivery_db: str = "delivery_zone"
    landing_format: str = "parquet"

    @classmethod
    def for_session(cls, spark: SparkSession, landing: str, root: str | None = None, **kwargs) -> Lake:
        """Zones under ``root``, by default the session's lake root, reading exports from ``landing``.

        The exports' format comes from ``spark.marketlake.landingFormat``
        (``parquet``, the default, or ``csv``: header-led text, one file or
        folder ``<entity>.csv`` per export, read with its declared schema).
        """
        root = root or lake_root(spark)
        kwargs.setdefault("landing_format", spark.conf.get(LANDING_FORMAT_CONF, "parquet"))
        return cls(
            landing=landing,
            processing=posixpath.join(root, "processing"),
            delivery=posixpath.join(root, "delivery"),
            **kwargs,
        )

    def landing_path(self, name: str) -> str:
        return landing_file(self.landing, name, self.landing_format)

    def processing_path(self, name: str) -> str:
        return table_path(self.processing, name)

    def delivery_path(self, name: str) -> str:
        return table_path(self.delivery, name)

    def work_path(self, name: str) -> str:
        """Folder for a job's own bookkeeping (stream progress, state)."""
        return table_path(posixpath.join(self.processing, "_work"), name)
