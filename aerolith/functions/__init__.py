"""Column-level functions (JVM built-ins only): time, geometry and JSON."""
