"""Writers for the layer tables."""

from eventmart.sinks.tables import (
    append_partitioned,
    publish_view,
    replace_partitions,
    write_replace,
    write_sorted,
)

__all__ = ["append_partitioned", "publish_view", "replace_partitions",
           "write_replace", "write_sorted"]
