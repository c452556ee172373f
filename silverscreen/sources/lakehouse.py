"""Single source of truth for table locations."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from silverscreen.sources.catalog import create_database, register_table
from silverscreen.sources.folders import qualify_path
from silverscreen.sources.tables import Table, TableSpec
from silverscreen.staging import shared_folder


class Lakehouse:
    """A root directory with one subdirectory per table, and the catalog database where the tables are registered."""

    def __init__(self, spark: SparkSession, root: str, database: str = "silverscreen"):
        if not database.isidentifier():
            raise ValueError(f"{database!r} is not a plain database name")
        self.spark = spark
        self.root = qualify_path(spark, root)
        self.database = database
        self._tables: dict[TableSpec, Table] = {}
        create_database(spark, database, self.root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lakehouse":
        """Create an empty lakehouse in the cluster's shared directory to isolate a run from existing tables."""
        name = f"run_{uuid.uuid4().hex}"
        return cls(spark, f"{shared_folder(spark)}/{name}", name)

    def __getitem__(self, spec: TableSpec) -> Table:
        """Shorthand for `open`."""
        return self.open(spec)

    def open(self, spec: TableSpec) -> Table:
        """Return the table defined by `spec`, registering it in the catalog if it has already been written."""
        if spec not in self._tables:
            self._tables[spec] = Table(
                self.spark, spec, self.path(spec.name), self.database
            )
        return self._tables[spec]

    def attach(self, name: str, path: str, schema_ddl: str) -> str:
        """Register external Parquet data without copying it, and return the qualified table name."""
        table_name = f"{self.database}.{name}"
        register_table(
            self.spark,
            table_name,
            StructType.fromDDL(schema_ddl),
            qualify_path(self.spark, path),
        )
        return table_name

    def sql(self, statement: str) -> DataFrame:
        """Run a SQL statement in this database, so that open tables can be referenced by unqualified name."""
        previous_database = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(self.database)
        try:
            return self.spark.sql(statement)
        finally:
            self.spark.catalog.setCurrentDatabase(previous_database)

    def path(self, name: str) -> str:
        """Return the path of `name` under the root directory."""
        return f"{self.root}/{name}"

    def reopen(self) -> "Lakehouse":
        """Return a new instance that loads its state only from storage, as a restarted process would."""
        return Lakehouse(self.spark, self.root, self.database)
