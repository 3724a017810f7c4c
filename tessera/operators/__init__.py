"""Matrix and graph operators, and the iterative propagation engine behind the graph jobs."""
