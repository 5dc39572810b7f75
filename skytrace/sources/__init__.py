"""Readers of the inputs (message log, snapshots, archives, dimension) and of job outputs."""
from .dimension import read_country_csv, read_country_dimension
from .messages import kafka_message_stream, read_message_log, stream_message_folder, stream_message_log
from .results import read_result_table
from .tables import read_table, stream_path, table_path

__all__ = [
    "kafka_message_stream",
    "read_country_csv",
    "read_country_dimension",
    "read_message_log",
    "read_result_table",
    "read_table",
    "stream_message_folder",
    "stream_message_log",
    "stream_path",
    "table_path",
]
