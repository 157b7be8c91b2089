"""Writers for text reports and tables."""

from tallyspark.sinks.reports import (
    json_value, keyed_json_lines, write_keyed_json, fixed_width_lines, write_fixed_width,
    write_table, read_lines_back,
)

__all__ = ["json_value", "keyed_json_lines", "write_keyed_json", "fixed_width_lines",
           "write_fixed_width", "write_table", "read_lines_back"]
