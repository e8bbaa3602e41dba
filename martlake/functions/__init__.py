"""Column expressions: pure, JVM-side building blocks for the operators."""
