"""tessera: sparse-matrix and graph analytics on Spark DataFrames.

Matrices are tables of ``(i, j, v)`` cells, graphs are adjacency lists
(``id, neighbors``) or weighted edge tables (``src, weight, dst``).  Every
operator maps DataFrames to DataFrames, so Catalyst plans the work and it
stays distributed:

* ``tessera.operators.matrix``  – sparse products, statistics and profiles
* ``tessera.operators.graph``   – components, shortest paths, degrees
* ``tessera.operators.propagation`` – the iterative engine behind the graph jobs
* ``tessera.functions``         – column expressions for parsing and formatting lines
* ``tessera.sources``           – text readers/writers, round snapshots, catalog tables
* ``tessera.plans``             – whole jobs from input paths to output paths
* ``tessera.streaming``         – incremental versions of the jobs as files land
"""

__version__ = "0.1.0"
