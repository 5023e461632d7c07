"""Table operators: staging, dimensions, fact, mart, merge, history reports
and data-quality checks."""
