"""Access to the warehouse tables of one data folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicflow.session import use_utc


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Lazy handle on the tables of a data folder; ``tables.work_orders`` reads one."""

    def __init__(self, spark: SparkSession, data_dir: str):
        use_utc(spark)
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)

    def table_names(self) -> list[str]:
        """Names of the Parquet tables in the folder, listed through the Hadoop file system."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(self.data_dir)
        fs = path.getFileSystem(conf)
        names = []
        for status in fs.listStatus(path):
            file_name = status.getPath().getName()
            if file_name.endswith(".parquet"):
                names.append(file_name[: -len(".parquet")])
        return sorted(names)
