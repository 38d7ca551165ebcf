"""Column functions: JSON, time, price and key handling, all JVM-side."""
