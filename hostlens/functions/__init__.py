"""Column expressions and pattern compilers shared by the jobs."""
