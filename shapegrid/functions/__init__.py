"""Column expressions, and the small NumPy kernels that run inside tasks."""
