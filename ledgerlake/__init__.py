"""ledgerlake: a PySpark library for a retail-banking lakehouse.

Transactions, customer extracts, product and FX reference data and a JSON
event feed move through bronze (raw, validated), silver (deduplicated, typed,
enriched) and gold (fact and aggregates) layers. Every step is a function from
DataFrames to DataFrames; I/O sits at the edges in ``ledgerlake.sources``.
"""

__version__ = "0.1.0"
