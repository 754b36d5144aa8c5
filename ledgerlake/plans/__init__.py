"""End-to-end flows and the packaged jobs built on the operators.

``flows`` runs the medallion layers, writing each and reading the next one
from what was written. ``jobs`` exposes every packaged job as a function of
``(spark, data_dir)`` over the landed tables of a data folder.
"""
