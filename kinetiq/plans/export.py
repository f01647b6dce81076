"""Copy the warehouse tables into an external relational database over JDBC.

Each table is written in parallel by its partitions, with batched inserts;
`mode="overwrite"` with `truncate` keeps the target's table definition.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame


def export_tables(
    tables: Mapping[str, DataFrame], url: str, properties: Mapping[str, str],
    mode: str = "overwrite", batch_size: int = 10_000, partitions: int | None = None,
    names: Mapping[str, str] | None = None,
) -> dict[str, int]:
    """Write each table to `url`; returns rows written per table.

    `names` maps a warehouse table to its name in the database (for example
    members to Users); `partitions` caps concurrent connections per table.
    """
    written = {}
    for name, df in tables.items():
        out = df.coalesce(partitions) if partitions else df
        props = {**properties, "batchsize": str(batch_size), "truncate": "true"}
        out.write.jdbc(url, (names or {}).get(name, name), mode=mode, properties=props)
        written[name] = df.count()
    return written
