"""Output directory layout, shared by all jobs so that each can locate the tables written upstream."""

from pyspark.sql import SparkSession

from creaseline.sources.store import Store
from creaseline.sources.workspace import new_work_folder


class OutputStores:
    """The stores of an output folder. Without one, a new folder under `spark.checkpoint.dir` is used."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self._root = Store(spark, output_dir or new_work_folder(spark, "output"))
        self.clean = self._root.child("clean")
        self.handover = self._root.child("handover")
        self.quarantine = self._root.child("quarantine")
        self.summaries = self._root.child("summaries")
        self.staging = self._root.child("staging")
        self.database = self._root.child("database")
        self.analyses = self._root.child("analyses")
        self.extracts = self._root.child("extracts")
        self.snapshot = self._root.child("snapshot")
        self.fingerprints = self._root.child("fingerprints")
        self.results = self._root.child("results")

    def ingested(self, dataset: str) -> Store:
        """Return the store for a CSV dataset's parsed rows and rejected lines."""
        return self._root.child(f"ingested/{dataset}")

    def maintained(self, table: str) -> Store:
        """Return the store for a table that updates or corrections are merged into."""
        return self._root.child(f"maintained/{table}")

    def live(self, table: str) -> Store:
        """Return the store for a streaming table and its checkpoint."""
        return self._root.child(f"live/{table}")

    def reports(self, job: str) -> Store:
        """Return the store for a job's run results and findings."""
        return self._root.child(f"reports/{job}")
