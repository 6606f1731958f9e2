"""Table jobs, marts, reports and models composed from the operators."""
