"""Sources and sinks: CSV exports, the message topic, and the lake table.

Connectors are parameters. The topic is Kafka by default and any file format
otherwise; the lake is Parquet by default and Delta or any other file format
Spark can write. Paths are Hadoop URIs, so local folders, HDFS and object
stores all work.
"""

from hitlake.sources.catalog import read_table, run_dir, scratch_root, table_path
from hitlake.sources.csv import read_csv
from hitlake.sources.lake import append_lake, read_lake

__all__ = [
    "append_lake",
    "read_csv",
    "read_lake",
    "read_table",
    "run_dir",
    "scratch_root",
    "table_path",
]
