"""DataFrame -> DataFrame transforms. Each is narrow unless its docstring says it shuffles."""
