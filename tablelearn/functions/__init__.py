"""Column-expression helpers: hash-based random draws and distribution tails."""
