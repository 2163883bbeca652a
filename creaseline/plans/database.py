"""Spark SQL access to the tables and views of the published database."""

from functools import cached_property

from pyspark.sql import DataFrame

from creaseline.operators.reshape import create_literal_frame
from creaseline.plans.layers import SummaryTables
from creaseline.schemas import TEXT, columns
from creaseline.sources.store import Release


class Database:
    """A snapshot of one published or staged release, unaffected by later releases."""

    def __init__(self, release: Release):
        self.release = release
        self.summaries = SummaryTables.stored_in(release)

    @cached_property
    def contents(self) -> dict[tuple[str, str], DataFrame]:
        """All tables and views, keyed by (kind, name)."""
        views = self.summaries.views()
        tables = {
            ("table", name): self.release.read(name) for name in self.release.tables
        }
        return tables | {("view", name): views[name] for name in self.release.views}

    def objects(self) -> DataFrame:
        """Return the `kind` and `name` of every table and view."""
        return create_literal_frame(
            self.release.spark, sorted(self.contents), columns(kind=TEXT, name=TEXT)
        )

    def register(self, prefix: str = "") -> None:
        """Register every table and view as a temporary view for `spark.sql`."""
        for (_, name), df in self.contents.items():
            df.createOrReplaceTempView(prefix + name)

    def query(self, statement: str) -> DataFrame:
        """Run Spark SQL against the tables and views. The statement is parenthesized so that only queries parse."""
        dfs = {name: df for (_, name), df in self.contents.items()}
        ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in dfs)
        escaped = statement.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
        return self.release.spark.sql(f"WITH {ctes} (\n{escaped}\n)", **dfs)
