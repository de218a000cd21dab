"""blockroll: housing growth across US Census geographies, on Spark.

Reads block-level housing counts from several releases, reconciles split and
renumbered blocks, attaches geographic crosswalks, rolls the counts up to every
geographic level, and compares each area's growth with its parents and the nation.
"""

__version__ = "0.1.0"
