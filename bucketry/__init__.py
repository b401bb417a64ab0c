"""Bulk object-store management as Spark jobs.

A bucket is treated as a table of objects (key, content, user metadata). Every job is planned
with ordinary DataFrame operations -- prefix-shard filters, anti-joins on keys, grouped counts --
and its side effects (copies, puts, deletes) run on the executors, returning a ledger DataFrame
of what was done.

Subpackages:

* ``functions`` -- column expressions: prefix styles and key scopes, fill payloads and CRC checks.
* ``sources``   -- the estate tables (objects, inventory, notifications, ledgers) and filesystem
  buckets reached through ``pyarrow.fs``.
* ``operators`` -- DataFrame operators: scope, comparison of replicas, census, inventory,
  ledgers, requests, shards and fill planning.
* ``plans``     -- dry runs of sync, move and empty.
* ``streaming`` -- Structured Streaming jobs over change notifications.
* ``jobs``      -- sync, move, empty and fill, with frozen listings and ledgers.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
