"""shardstream: read, check, reshape and write sharded record logs with PySpark.

Main entry points:

* ``shardstream.operators.unpack.unpack`` / ``classify``: expand and label frames;
* ``shardstream.operators.pack.pack``: pack user records into frames (SQL);
* ``shardstream.operators.positions.select_from_positions``: per-shard starts;
* ``shardstream.operators.progress``: lost shards, reconciliation, capped reads;
* ``shardstream.operators.lineage``: ancestry, generations, reshard checks;
* ``shardstream.operators.offsets``: offset documents and commit files;
* ``shardstream.streaming.source.read_stream`` / ``streaming.sink.write_stream``;
* ``shardstream.sources.connector``: ``format("shardstream")`` for a live service;
* ``shardstream.plans.*``: ready-made jobs over a folder of log tables.
"""

__version__ = "0.1.0"
