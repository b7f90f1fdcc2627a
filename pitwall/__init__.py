"""pitwall: a Spark toolkit that builds and maintains a motorsport star-schema warehouse.

It turns a wide results extract, landed API responses and topic messages into seven
dimensions and three facts, keeps them current through incremental merges and
Structured Streaming, and audits their keys before publishing.
"""

__version__ = "0.1.0"
