"""Row-wise column expressions and Arrow kernels that require no shuffle."""
