"""Directory layout for each job's tables under a single output root."""

from __future__ import annotations

from pyspark.sql import SparkSession

from oddsift.sources import files
from oddsift.sources.tables import TableFolder


class OutputLayout:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, str(path)
        self.clean = self._folder("clean", "import")
        self.profile = self._folder("profile", "profile")
        self.detect = self._folder("detect", "detect")
        self.scenarios = self._folder("scenarios", "scenarios")
        self.dashboard = self._folder("dashboard", "dashboard")
        self.feed = self._folder("feed", "quarantine")
        self.models = self._folder("models", "train-forest")
        self.claim_detectors = self._folder("claim_detectors", "fit-detectors")
        self.loaded = self._folder("loaded", "load-csv")
        self.streams = self._folder("streams", "stream")
        self.queries = self._folder("queries", "query")

    def _folder(self, name: str, written_by: str) -> TableFolder:
        return TableFolder(self.spark, files.join(self.path, name), written_by)
