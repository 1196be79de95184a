"""cellscope: mobile-network analytics as Spark DataFrame jobs.

The package is layered:

* ``sources``   - declared schemas, table readers and sinks;
* ``functions`` - column expressions (cell-id decoders, strict parsers, time
  helpers, distance, hour codecs);
* ``operators`` - DataFrame -> DataFrame operators grouped by domain (IoT
  usage, roaming, cells, subscriber experience, mobility, network KPIs,
  clustering);
* ``streaming`` - Structured Streaming versions of the incremental jobs;
* ``plans``     - runnable jobs that read a folder of input tables, pick
  parameters and return (and where asked, write) their result.
"""

__version__ = "0.1.0"
