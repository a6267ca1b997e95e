"""Column expressions shared by the jobs (JVM-side, inside whole-stage codegen)."""
