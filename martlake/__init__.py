"""Spark-native data platform for an online shop.

Three data paths, all expressed as DataFrame plans:

* app logs: validate and route raw collector lines, flatten start and event
  logs, and report device activity and retention;
* shop database: extract, land and load the nightly tables, denormalise
  them and report GMV, conversion and repurchase;
* ad clicks: a self-updating fraud blacklist, running counts, top ads per
  province and a per-minute trend, in batch and Structured Streaming form.
"""
