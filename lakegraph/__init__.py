"""lakegraph: investment-book analytics on Spark DataFrames.

Relational tables become a property graph held as DataFrames; portfolio, bank and
money-flow questions are answered with pattern joins; graph algorithms, document
processing, search and gap analysis all run as Spark jobs.
"""

__version__ = "0.1.0"
