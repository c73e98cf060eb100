"""Column-expression helpers shared by every job (JVM-side, codegen friendly)."""
